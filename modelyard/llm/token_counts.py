"""Token counts by byte-pair merging, without producing token ids.

A byte-level BPE vocabulary splits a text into pieces and then joins adjacent
symbols of each piece, lowest rank first.  The number of tokens of a piece is
its number of bytes minus the number of joins, so only joins are counted.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.words import once_per_worker, split_at_blanks, split_mark
from modelyard.sources.tables import read_table

# The split pattern of byte-level BPE vocabularies.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_PIECES = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes get the
    characters from U+0100 on, in byte order.
    """
    own = {b for b in range(256) if chr(b).isprintable() and chr(b) != " "} - {0xAD}
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain after all merges, always taking the lowest rank, leftmost first."""
    left = len(symbols)
    after = [*range(1, left), -1]
    before = list(range(-1, left - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if j < 0 or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two was merged in the meantime
        symbols[i] += symbols[j]
        symbols[j] = ""
        left -= 1
        after[i] = k = after[j]
        after[j] = -1
        if k >= 0:
            before[k] = i
            if (found := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (found, i))
        if (h := before[i]) >= 0 and (found := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (found, h))
    return left


class PieceLengths(dict):
    """Token count by piece; filled on demand and emptied when it holds ``CACHED_PIECES``."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.symbols = byte_symbols()
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = regex.compile(PIECES)

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED_PIECES:
            self.clear()
        size = merged_length([self.symbols[b] for b in piece.encode()], self.ranks)
        self[piece] = size
        return size

    def count(self, text: str) -> int:
        """Tokens of one text; a special token's string counts as that one token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces.findall(part))) for part in parts)


    def _after_blank(self, word: str) -> int:
        letters, mark = split_mark(word)
        if letters.isalpha():
            return self[" " + letters] + len(mark)
        return self.count(" " + word)

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text, counted once for every different word of the batch.

        A piece begins at a single blank, so a text has the tokens of its words
        with that blank.  Texts with other white space beside a blank are
        counted as a whole.
        """
        words, order, begins = split_at_blanks(texts)
        plain = np.array([w != "" and not w[0].isspace() and not w[-1].isspace() for w in words])
        sizes = np.array([self._after_blank(w) if ok else 0 for w, ok in zip(words, plain)], np.int64)
        totals = np.add.reduceat(sizes[order], begins[:-1])
        whole = np.add.reduceat(~plain[order], begins[:-1], dtype=np.int64) > 0
        first = order[begins[:-1]]
        for i, word in enumerate(first):
            if whole[i]:
                totals[i] = self.count(texts[i].as_py() or "")
            else:
                totals[i] += self.count(words[word]) - sizes[word]
        return totals


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every text.

    ``vocabulary`` is the path of a byte-level BPE file that the calling process
    can read; its content (a few MB) is sent to the tasks.  A null or empty text
    has 0 tokens.  All columns and rows are kept; an existing ``count_col`` is
    replaced.  Memory is bounded by the longest text and the piece cache.
    """
    with open(vocabulary, encoding="utf-8") as file:
        lengths = once_per_worker(docs.sparkSession, PieceLengths, file.read())

    @F.arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [lengths().count_all(texts.slice(at, 2000)) for at in range(0, len(texts), 2000)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return docs.withColumn(count_col, n_tokens(F.col(text_col)))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, path)
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
