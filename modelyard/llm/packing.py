"""Packing documents into fixed-length training windows.

Documents are tokenised, ended with a separator id and packed best-fit
decreasing: texts longer than a window are first cut into full windows, then
each remainder, longest first, goes into the open window it fits most tightly.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modelyard.llm.words import once_per_worker, split_at_blanks, text_slices
from modelyard.sources.tables import read_table

CACHED_WORDS = 1_000_000
# Ids held while packing; more documents than that are packed in several rounds.
BUFFERED_IDS = 3_000_000
TEXT_BYTES = 6_000_000  # of documents that are tokenised at once


class WordIds(dict):
    """Token ids, as bytes, by the text between blanks.

    When it holds ``CACHED_WORDS``, the later half goes: frequent words come early.

    For vocabularies whose tokens never span white space, where the ids of a
    text are those of its words in a row.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        self.tokenizer = Tokenizer.from_str(vocabulary)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self) >= CACHED_WORDS:
            for word in list(self)[CACHED_WORDS // 2:]:
                del self[word]
        words, order, begins = split_at_blanks(pc.replace_substring(texts, "\n", " "))
        # Tokens never join a letter and a mark, so a word and the marks after it are looked up apart.
        heads = [word.rstrip(punctuation) for word in words]
        parts = [(head, word[len(head):]) if head.isalpha() else (word, "") for head, word in zip(heads, words)]
        new = list({*(word for word, _ in parts), *(marks for _, marks in parts)} - self.keys())
        for at in range(0, len(new), 4096):  # the library's results take far more memory than the ids
            part = new[at:at + 4096]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self[word] = array("I", found.ids).tobytes()
        known = [self[word] + self[marks] if marks else self[word] for word, marks in parts]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids = np.frombuffer(b"".join(known), "<u4")
        lengths = sizes[order]
        ends = np.cumsum(lengths)
        shift = (np.cumsum(sizes) - sizes)[order] - (ends - lengths)
        ids = ids[np.repeat(shift, lengths) + np.arange(lengths.sum())]
        return np.split(ids, ends[begins[1:-1] - 1])


class OpenWindows:
    """Windows by remaining room: a tree of counts finds the tightest room that is large enough."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.by_room[room].append(window)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``length``, and its room."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Item numbers by window; every length is at most ``size``."""
    windows: list[list[int]] = []
    rooms = OpenWindows(size)
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = rooms.take(lengths[item])
        if found is None:
            found = len(windows), size
            windows.append([])
        window, room = found
        windows[window].append(item)
        if room > lengths[item]:
            rooms.put(window, room - lengths[item])
    return windows


def power_of_two_cuts(total: int) -> list[int]:
    """``total`` as falling powers of two."""
    return [1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1]


class Packer:
    """Packs the documents of one task; ``rows`` are pieces ready to be returned."""

    def __init__(self, size: int, slack: int, first_sequence: int):
        self.size, self.slack, self.sequence = size, slack, first_sequence
        self.pool: list[tuple] = []  # pieces (doc, start, ids, doc_tokens) waiting for a window
        self.rows: list[tuple] = []
        self.held = 0

    def add(self, doc: int | None, ids: bytes) -> None:
        total, window = len(ids) // 4, 4 * self.size
        full = len(ids) - len(ids) % window
        for at in range(0, full, window):
            self._write([(doc, at // 4, ids[at:at + window], total)])
        if full < len(ids):
            self.pool.append((doc, full // 4, ids[full:], total))
        self.held += total

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids) // 4, total, self.sequence, offset, ids))
            offset += len(ids) // 4
        self.sequence += 1

    def pack(self, last: bool) -> list[tuple]:
        """Pack the pool and hand over the finished rows.

        Windows with more than ``slack`` free places wait for later documents.
        The last ones are cut into windows of power-of-two lengths instead,
        which need no padding.
        """
        waiting, self.pool = self.pool, []
        for window in best_fit_decreasing([len(p[2]) // 4 for p in waiting], self.size):
            pieces = [waiting[i] for i in window]
            filled = sum(len(p[2]) for p in pieces) // 4
            if self.size - filled <= self.slack:
                self._write(pieces)
            elif not last:
                self.pool += pieces
            else:
                for length in power_of_two_cuts(filled):
                    part = []
                    while length:
                        doc, start, ids, total = pieces.pop(0)
                        part.append((doc, start, ids[:4 * length], total))
                        if len(ids) > 4 * length:
                            pieces.insert(0, (doc, start + length, ids[4 * length:], total))
                        length -= len(part[-1][2]) // 4
                    self._write(part)
        self.held = sum(len(p[2]) for p in self.pool) // 4
        if self.held >= BUFFERED_IDS // 2:  # lengths that do not fit together, such as just over half a window
            return self.pack(last=True)
        done, self.rows = self.rows, []
        return done


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("ids_crc32", pa.int64()), ("token_ids", pa.binary())])


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, size: int = 4096, slack: int = 32,
                   with_ids: bool = True) -> DataFrame:
    """Pack the documents (``doc_id``, ``text``) into windows of at most ``size`` tokens.

    One row per piece of a document: ``start`` counts the document's tokens
    before it, ``offset`` is its place in window ``sequence_id``, ``token_ids``
    are its ids as little-endian unsigned 32-bit integers and ``ids_crc32`` is
    their checksum.  ``with_ids=False`` leaves the ids out.  Every document ends
    with ``end_id``, so a null or empty text is one token.  Repeated rows and
    null ids are packed like any other; other columns are not read.

    Each task packs the documents it reads, so nothing is shuffled and memory is
    bounded by ``BUFFERED_IDS`` and the longest text.  A window is padded by at
    most ``slack`` places, or has the length of a power of two.
    """
    with open(vocabulary, encoding="utf-8") as file:
        words = once_per_worker(docs.sparkSession, WordIds, file.read())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, slack, TaskContext.get().partitionId() << 40)
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker have left
        for batch in text_slices(batches, "text", TEXT_BYTES):
            for doc, ids in zip(batch["doc_id"].to_pylist(), words().encode(batch["text"])):
                packer.add(doc, ids.tobytes() + end)
            if packer.held >= BUFFERED_IDS:
                yield from _batches(packer.pack(last=False), with_ids)
        yield from _batches(packer.pack(last=True), with_ids)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        pack, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
              "offset bigint, ids_crc32 bigint" + ", token_ids binary" * with_ids)


def _batches(rows: list[tuple], with_ids: bool) -> Iterator[pa.RecordBatch]:
    """The finished pieces, few enough at a time that their ids take some megabytes."""
    for at in range(0, len(rows), 256):
        part = [(*facts, crc32(ids), ids) for *facts, ids in rows[at:at + 256]]
        columns = [pa.array(c, f.type) for c, f in zip(zip(*part), PIECES)]
        yield pa.RecordBatch.from_arrays(columns, schema=PIECES).select(PIECES.names[:len(PIECES) - (not with_ids)])


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed windows, with a checksum of its ids."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, data_dir, "documents"), path, with_ids=False)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
