"""Finding benchmark texts in training documents.

Every run of ten words of a benchmark item is a test string.  Documents are
searched for all of them at once by block shifts: the last bytes under the
search window tell how far it can move without passing a test string, so most
of a text is never looked at.  Where the shift is zero, the test strings that
end their common length with these bytes are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.storage import stored
from modelyard.llm.words import once_per_worker, text_slices
from modelyard.sources.tables import read_table

# ASCII letters in lower case and digits stay, other ASCII characters become spaces; the rest belongs to words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
BENCHMARK_BYTES = 4_000_000  # of benchmark texts that a task holds at once
TEXT_BYTES = 8_000_000  # of documents that are searched at once
LANES = 4096


def plain_words(text: bytes) -> bytes:
    """The text's words in lower case, with one space before, between and after them."""
    return b" ".join([b"", *text.translate(WORD_BYTES).split(), b""])


def joined_runs(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs (first, last) in order, with those that touch or overlap made one."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if joined and first <= joined[-1][1] + 1:
            joined[-1] = joined[-1][0], max(last, joined[-1][1])
        else:
            joined.append((first, last))
    return joined


class StringSearch:
    """All occurrences of byte strings of similar length; ``common`` is the length of the shortest."""

    def __init__(self, strings: list[bytes]):
        self.common = min(map(len, strings))
        self.block = min(8, self.common)
        self.reach = self.common - self.block
        self.bits = min(24, (64 * len(strings)).bit_length())
        self.shifts = np.full(1 << self.bits, self.reach + 1, np.int32)
        starts = np.frombuffer(b"".join(s[:self.common] for s in strings), np.uint8).reshape(-1, self.common)
        for at in range(self.reach + 1):  # later blocks allow smaller shifts and overwrite earlier ones
            self.shifts[self.places(starts.ravel(), np.arange(len(strings)) * self.common + at)] = self.reach - at
        self.buckets: dict[bytes, list[bytes]] = {}
        for string in strings:
            self.buckets.setdefault(string[self.reach:self.common], []).append(string)

    def places(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the shift table has the blocks that begin at these positions."""
        blocks = np.zeros(len(at), np.uint64)
        for i in range(self.block):
            blocks = blocks << np.uint64(8) | data[at + i]
        return (blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Position and string of every occurrence, in no set order.

        The text is searched in many lanes side by side; each begins where the one before ends.
        """
        data, ends = np.frombuffer(text, np.uint8), len(text) - self.common + 1
        if ends <= 0:
            return
        borders = np.linspace(0, ends, min(LANES, ends) + 1).astype(np.int64)
        at, until = borders[:-1], borders[1:]
        while len(at):
            shifts = self.shifts[self.places(data, at + self.reach)]
            for place in at[shifts == 0].tolist():
                for string in self.buckets.get(text[place + self.reach:place + self.common], ()):
                    if text.startswith(string, place):
                        yield place, string
            at = at + np.maximum(shifts, 1)
            at, until = at[at < until], until[at < until]


class PassageSearch:
    """Searches documents for all windows of the given benchmark items."""

    def __init__(self, items: tuple[list[tuple[str | None, str]], int]):
        self.items: dict[bytes, set[str | None]] = {}
        for name, text in items[0]:
            words = plain_words(text.encode()).split()
            for at in range(max(1, len(words) - items[1] + 1) if words else 0):
                self.items.setdefault(b" ".join([b"", *words[at:at + items[1]], b""]), set()).add(name)
        by_size: dict[int, list[bytes]] = {}
        for string in self.items:  # strings of similar length share a table, so that short ones don't slow the rest
            by_size.setdefault(len(string).bit_length(), []).append(string)
        self.searches = [StringSearch(strings) for strings in by_size.values()]

    def find(self, texts: list[bytes]) -> list[tuple[int, set[tuple[int, int]], set[str | None]]]:
        """Per text: its number of words, the runs of hit words (first, last), and the items found."""
        plain = [plain_words(text) for text in texts]
        found: list[tuple[int, set[tuple[int, int]], set[str | None]]] = [(p.count(b" ") - 1, set(), set()) for p in plain]
        # A text ends and the next begins with a space, so no test string, which has single spaces, spans both.
        data = b"".join(plain)
        hits = [hit for search in self.searches for hit in search.find(data)]
        if hits:
            begins = np.cumsum([0, *map(len, plain)])
            spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
            places = np.array([place for place, _ in hits])
            rows = np.searchsorted(begins, places, "right") - 1
            words = np.searchsorted(spaces, places) - np.searchsorted(spaces, begins[rows])
            for row, word, (_, string) in zip(rows.tolist(), words.tolist(), hits):
                found[row][1].add((word, word + string.count(b" ") - 2))
                found[row][2].update(self.items[string])
        return found


FOUND = "doc_id bigint, text string, n_words bigint, runs array<struct<first: bigint, last: bigint>>, items array<string>"


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document (``doc_id``, ``text``) stand in a passage of the benchmark (``item_id``, ``text``).

    Texts are compared by words: runs of letters, digits and non-ASCII
    characters, with A-Z in lower case.  A passage is ``window`` consecutive
    words of an item, or a shorter item as a whole.  One row per document:
    ``doc_id``, ``text``, ``n_words``, ``runs`` (first and last number of each
    run of hit words, from 0, in order and apart) and ``items`` (ids of the
    items found, as sorted strings).

    A null or wordless text has no words and hits nothing.  Repeated rows are
    searched like any other, and items with one id count as one; an item without
    id marks words but is not listed.  Other columns are not read.

    Tasks hold at most ``BENCHMARK_BYTES`` of benchmark texts, or one longer
    item.  A larger benchmark is searched for in several passes.
    """
    spark = docs.sparkSession
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, ceil(size / BENCHMARK_BYTES))
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast("array<struct<first: bigint, last: bigint>>").alias("runs"),
                        F.array().cast("array<string>").alias("items"))
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        searcher = once_per_worker(spark, PassageSearch, (list(zip(own["item_id"].to_pylist(), own["text"].to_pylist())), window))

        def search(batches: Iterator[pa.RecordBatch], searcher=searcher) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text", TEXT_BYTES):
                hits = searcher().find([text or b"" for text in batch["text"].cast(pa.large_binary()).to_pylist()])
                counts = [count for count, _, _ in hits]
                runs = [[{"first": a, "last": b} for a, b in joined_runs({*((r["first"], r["last"]) for r in old), *new})]
                        for old, (_, new, _) in zip(batch["runs"].to_pylist(), hits)]
                names = [sorted({*old, *new} - {None}) for old, (_, _, new) in zip(batch["items"].to_pylist(), hits)]
                columns = [pa.array(c, batch.schema.field(i + 2).type) for i, c in enumerate((counts, runs, names))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], *columns], batch.schema.names)

        found = found.mapInArrow(search, FOUND)
        if k < passes - 1:
            found = stored(found, "benchmark-passages")
    return found


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and a digest of the items they come from."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("runs", F.lit(0).cast("bigint"), lambda total, run: total + run["last"] - run["first"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("runs") > 0).alias("contaminated"))
