"""Join of near-duplicate texts: all pairs whose word 5-gram sets have a Jaccard similarity of 0.75 or more.

Sequences that occur in one text only cannot be common to two, so they are
dropped first; a text that keeps under 75% of its sequences has no partner.  The
rest is searched through inverted lists, as a T-occurrence problem: which texts
occur in at least T of a text's lists?
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.components import connected_components
from modelyard.llm.shingles import mix, shingle_sets
from modelyard.llm.storage import stored
from modelyard.sources.tables import read_table

WIDTH = 5
# Similarity as a percentage, so that the test is exact in whole numbers.
PERCENT = 75
# A block holds what one task has read, up to these limits; texts are numbered in it with 16 bits.
BLOCK_TEXTS, BLOCK_SHINGLES = 60_000, 3_000_000
# Sequences in over 0.1% of the sampled texts are taken as common, without being counted by one task.
SAMPLE_TEXTS, COMMON_TEXTS = 10_000, 10
# Texts that one search task compares with as many others.
SEARCH_TEXTS = 2_000
COMMON_RANK = 31
HUB_KEYS = 2
# From this length on, looking a few numbers up in a list is faster than merging it.
LONG_LIST = 50

PARTS = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("texts", pa.binary()),
                   ("ids", pa.list_(pa.int64())), ("names", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                   ("sets", pa.list_(pa.int64()))])
PART_FIELDS = ("bucket int, block bigint, keys binary, texts binary, ids array<bigint>, names array<bigint>, "
               "sizes array<int>, sets array<bigint>")
TEXTS = pa.schema([("doc_id", pa.int64()), ("name", pa.int64()), ("n_shingles", pa.int64()), ("set", pa.int64()),
                   ("shared", pa.list_(pa.int64()))])
TEXT_FIELDS = "doc_id bigint, name bigint, n_shingles bigint, set bigint, shared array<bigint>"


def common_shingles(texts: DataFrame) -> np.ndarray:
    """Sequences frequent in a sample of about ``SAMPLE_TEXTS`` texts: at most a few per sampled text."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(batch["text"], WIDTH)[0].view(np.int64))], ["shingle"])

    share = min(1.0, SAMPLE_TEXTS / max(1, texts.count()))
    counts = texts.sample(share, seed=1).select("text").mapInArrow(hashes, "shingle bigint").groupBy("shingle").count()
    frequent = counts.where(F.col("count") > COMMON_TEXTS).select("shingle").toArrow()
    return np.sort(np.asarray(frequent["shingle"]).astype(np.int64).view(np.uint64))


def shared_sets(texts: DataFrame) -> DataFrame:
    """One row per text (``doc_id``, ``name``, ``text``) with its sequences that other texts have too.

    ``set`` identifies the whole set of sequences and ``n_shingles`` is its
    size.  ``shared`` is null where fewer than 75% are shared; else it lists
    them, rare ones first.  Each sequence goes once to the task that counts it
    and, if shared, back to the block it came from.
    """
    buckets = min(60_000, 16 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    common = common_shingles(texts)

    def block_rows(block: int, parts: list[tuple]) -> pa.RecordBatch:
        ids, names, hashes, counts = (list(p) for p in zip(*parts))
        hashes, counts = np.concatenate(hashes), np.concatenate(counts)
        owner = np.repeat(np.arange(len(counts)), counts)
        ends = np.cumsum(counts)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
        sets = sums[ends] - sums[ends - counts] + counts.astype(np.uint64)
        empty = np.flatnonzero(counts == 0)
        sets[empty] = np.uint64(block << 16) + empty.astype(np.uint64)  # texts without words equal no other
        at = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
        known = common[at] == hashes if len(common) else np.zeros(len(hashes), bool)
        rows = [(block % buckets, block, ((hashes[known] >> np.uint64(6)) | np.uint64(COMMON_RANK << 58)).tobytes(),
                 owner[known].astype(np.uint16).tobytes(), sum(ids, []), sum(names, []), counts.tolist(),
                 mix(sets).view(np.int64).tolist())]
        hashes, owner = hashes[~known], owner[~known].astype(np.uint16)
        bucket = (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.uint16)
        order = np.argsort(bucket, kind="stable")
        keys, owner = hashes[order].astype(np.uint32), owner[order]
        limits = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
        for b in np.unique(bucket).tolist():
            part = slice(limits[b], limits[b + 1])
            rows.append((b, block, keys[part].tobytes(), owner[part].tobytes(), None, None, None, None))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PARTS)], schema=PARTS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, n_texts, n_shingles = TaskContext.get().partitionId() << 20, [], 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                hashes, counts = shingle_sets(part["text"], WIDTH)
                if parts and (n_texts + len(counts) > BLOCK_TEXTS or n_shingles + len(hashes) > BLOCK_SHINGLES):
                    yield block_rows(block, parts)
                    block, parts, n_texts, n_shingles = block + 1, [], 0, 0
                parts.append((part["doc_id"].to_pylist(), part["name"].to_pylist(), hashes, counts))
                n_texts, n_shingles = n_texts + len(counts), n_shingles + len(hashes)
        if parts:
            yield block_rows(block, parts)

    def keep_shared(table: pa.Table) -> pa.Table:
        """Of one bucket, the sequences of more than one text, ranked by how many texts have them."""
        rows = table.to_pylist()
        counted = [r for r in rows if r["ids"] is None]
        if counted:
            keys = [np.frombuffer(r["keys"], np.uint32) for r in counted]
            _, place, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
            times = times[place]
            high = np.uint64(counted[0]["bucket"] << 32)
            ranks = np.minimum(np.log2(times).astype(np.uint64), np.uint64(COMMON_RANK - 1)) << np.uint64(58)
            at = 0
            for r, own in zip(counted, keys):
                part = slice(at, at + len(own))
                several = times[part] > 1
                r["keys"] = (own.astype(np.uint64) | high | ranks[part])[several].tobytes()
                r["texts"] = np.frombuffer(r["texts"], np.uint16)[several].tobytes()
                at += len(own)
        return pa.Table.from_pylist([r for r in rows if r["ids"] is not None or r["keys"]], PARTS)

    def gather(table: pa.Table) -> pa.Table:
        """The texts of one block with their shared sequences."""
        rows = table.to_pylist()
        facts = next(r for r in rows if r["ids"] is not None)
        keys = np.frombuffer(b"".join(r["keys"] for r in rows), np.uint64)
        owner = np.frombuffer(b"".join(r["texts"] for r in rows), np.uint16)
        order = np.argsort(keys)
        order = order[np.argsort(owner[order], kind="stable")]
        keys, owner = keys[order].view(np.int64), owner[order]
        sizes = np.array(facts["sizes"], np.int64)
        found = np.bincount(owner, minlength=len(sizes))
        likely = (100 * found >= PERCENT * sizes) & (sizes > 0)
        lengths = np.where(likely, found, 0)
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), mask=np.append(~likely, False))
        shared = pa.ListArray.from_arrays(offsets, pa.array(keys[likely[owner]]))
        return pa.Table.from_arrays([pa.array(facts["ids"], pa.int64()), pa.array(facts["names"], pa.int64()),
                                     pa.array(sizes), pa.array(facts["sets"], pa.int64()), shared], schema=TEXTS)

    parts = texts.select("doc_id", "name", "text").mapInArrow(send, PART_FIELDS)
    kept = parts.groupBy("bucket").applyInArrow(keep_shared, PART_FIELDS)
    return kept.groupBy("block").applyInArrow(gather, TEXT_FIELDS)


def _similar(common: Column, one: Column, other: Column) -> Column:
    return 100 * common >= PERCENT * (one + other - common)


def _smallest_hash(seed: int) -> Column:
    return F.array_min(F.transform("shared", lambda shingle: F.xxhash64(shingle, F.lit(seed))))


def with_hubs(rows: DataFrame) -> DataFrame:
    """The different sets, once each, with the sets to compare them to first (``hubs``).

    These have the same smallest hash and a fitting size.  Of the sets with one
    smallest hash, the hub is that of which most is shared, such as the original
    of many edited copies.  A hub lists itself too.  Hubs are chosen from the
    hashes alone, so the sequences are sent only once, to bring equal sets together.
    """
    rows = rows.where("shared IS NOT NULL")
    unshared = (F.col("n_shingles") - F.size("shared")) / F.col("n_shingles")
    keyed = rows.select("set", "n_shingles", unshared.alias("unshared"), F.explode(
        F.array(*map(_smallest_hash, range(HUB_KEYS)))).alias("key")).distinct()
    hubs = keyed.groupBy("key").agg(F.min(F.struct("unshared", "set", "n_shingles")).alias("hub"),
                                    F.count("*").alias("members")).where("members > 1")
    pairs = keyed.join(hubs, "key").where((F.col("set") != F.col("hub.set")) & _similar(
        F.least("n_shingles", "hub.n_shingles"), F.col("n_shingles"), F.col("hub.n_shingles")))
    pairs = stored(pairs.select("set", F.col("hub.set").alias("hub")).distinct(), "hub-pairs")
    own = pairs.unionByName(pairs.select(F.col("hub").alias("set"), "hub")).groupBy("set").agg(F.collect_set("hub").alias("hubs"))
    sets = rows.groupBy("set").agg(F.first("n_shingles").alias("n_shingles"), F.first("shared").alias("shared"))
    return sets.join(own, "set", "left")


def links_to_hubs(sets: DataFrame) -> DataFrame:
    """Links between sets and their hubs, where they are similar.

    This joins most of a large group through few comparisons.
    """
    hubs = sets.where(F.array_contains("hubs", F.col("set"))).select(
        F.col("set").alias("b"), F.col("n_shingles").alias("size"), F.col("shared").alias("other"))
    near = sets.select(F.col("set").alias("a"), "n_shingles", "shared", F.explode("hubs").alias("b")).where("a <> b")
    common = F.size(F.array_intersect("shared", "other"))
    return near.join(hubs, "b").where(_similar(common, F.col("n_shingles"), F.col("size"))).select("a", "b")


def occurrences(lists: list[np.ndarray], least: int, allowed: np.ndarray) -> dict[int, int]:
    """The numbers found in at least ``least`` of the sorted lists, with how many lists have them.

    The longest lists are set aside.  The others are merged; only numbers that
    can still reach ``least`` are looked up in the long lists by binary search.
    Numbers that are not ``allowed`` are skipped.
    """
    lists = sorted(lists, key=len)
    n_long = min(least - 1, sum(len(own) > LONG_LIST for own in lists))
    short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
    numbers, times = np.unique(np.concatenate(short), return_counts=True)
    hopeful = allowed[numbers] & (times + n_long >= least)
    numbers, times = numbers[hopeful], times[hopeful]
    for left, own in zip(range(n_long - 1, -1, -1), reversed(long)):
        if not len(numbers):
            break
        times += own[np.minimum(np.searchsorted(own, numbers), len(own) - 1)] == numbers
        hopeful = times + left >= least
        numbers, times = numbers[hopeful], times[hopeful]
    return dict(zip(numbers.tolist(), times.tolist()))


def search(table: pa.Table) -> pa.Table:
    """Links that join the components of one task's sets, as few as are needed."""
    size = np.asarray(table["n_shingles"])
    component = np.unique(np.asarray(table["component"]), return_inverse=True)[1]
    side = np.asarray(table["side"])
    shared = table["shared"].combine_chunks()
    offsets = np.asarray(shared.offsets)
    keys = np.unique(np.asarray(shared.values)[offsets[0]:offsets[-1]], return_inverse=True)[1]
    offsets = offsets - offsets[0]
    owner = np.repeat(np.arange(len(size)), np.diff(offsets))
    order = np.argsort(keys, kind="stable")
    inverted = owner[order]
    ends = np.cumsum(np.bincount(keys))
    starts = np.concatenate([[0], ends[:-1]])
    # Only sequences of several components can link them, and only sets that have enough of those.
    of = component[inverted]
    several = (np.minimum.reduceat(of, starts) != np.maximum.reduceat(of, starts))[keys]
    hopeful = 100 * np.bincount(owner[several], minlength=len(size)) >= PERCENT * size
    largest = np.bincount(component[hopeful]).argmax() if hopeful.any() else -1
    links = []
    for i in np.flatnonzero(hopeful & (component != largest)):  # a link between components has an end here
        allowed = hopeful & (component != component[i]) & (100 * np.minimum(size, size[i]) >= PERCENT * np.maximum(size, size[i]))
        if side.any() and not side.all():
            allowed &= side != side[i]
        if not allowed.any():
            continue
        own = slice(offsets[i], offsets[i + 1])
        lists = [inverted[starts[k]:ends[k]] for k in keys[own][several[own]]]
        if len(lists) < -(-PERCENT * int(size[i]) // 100):
            continue
        for j, common in occurrences(lists, -(-PERCENT * int(size[i]) // 100), allowed).items():
            if component[i] != component[j] and 100 * common >= PERCENT * (size[i] + size[j] - common):
                links.append((i, j))
                component[component == component[j]] = component[i]
    sets = np.asarray(table["set"])
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": sets[found[:, 0]], "b": sets[found[:, 1]]})


def _first_shared() -> Column:
    """As many of a set's shared sequences, rare ones first, as it can miss, plus one."""
    missed = F.floor(F.col("n_shingles") * (100 - PERCENT) / 100) - (F.col("n_shingles") - F.size("shared"))
    return F.slice("shared", 1, (missed + 1).cast("int"))


def _in_several_components(rows: DataFrame) -> DataFrame:
    """The values of ``shingle`` that occur with more than one ``component``."""
    ends = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return ends.where("low <> high").select("shingle")


def links_between_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    """All remaining links: between sets of different components that share a rare sequence.

    Two similar sets share one of their first sequences, rare ones first, when
    each lists as many as it can miss, plus one.  So only sets with such a
    sequence in another component are searched, and of these only the ones that
    have 75% of their sequences in several components.  Every such sequence leads
    to one of the sets that list it, the one with the most to list, and all sets
    led to the same one are searched together.  Texts that have much in common
    thus meet in few cells.  Large cells are searched in pairs of blocks, so a
    task holds at most about ``2 * SEARCH_TEXTS``.
    """
    spark = sets.sparkSession
    first = sets.select("set", _first_shared().alias("first"))
    component = F.coalesce("component", "set").alias("component")
    firsts = first.join(components, first["set"] == components["node"], "left").select(component, F.explode("first").alias("shingle"))
    bridges = stored(_in_several_components(firsts), "bridging-shingles")
    open_sets = stored(first.select("set", F.explode("first").alias("shingle")).join(
        bridges, "shingle", "left_semi").select("set").distinct(), "bridged-sets")
    labelled = sets.join(open_sets, "set", "left_semi").join(components, sets["set"] == components["node"], "left").select(
        "set", component, "n_shingles", F.explode("shared").alias("shingle"))
    labelled = stored(labelled, "bridged-shingles")
    mixed = stored(_in_several_components(labelled), "mixed-shingles")
    # From here on, a set is its sequences that lie in several components.
    labelled = stored(labelled.join(mixed, "shingle").groupBy("set").agg(
        F.first("component").alias("component"), F.first("n_shingles").alias("n_shingles"),
        F.array_sort(F.collect_list("shingle")).alias("shared")).where(
            100 * F.size("shared") >= PERCENT * F.col("n_shingles")), "open-sets")
    first = labelled.select("set", F.size(_first_shared()).alias("n"), F.explode(_first_shared()).alias("shingle"))
    cells = first.groupBy("shingle").agg(F.min(F.struct(-F.col("n"), "set"))["set"].alias("cell"),
                                         F.count("*").alias("members")).where("members > 1")
    members = stored(first.join(cells, "shingle").select("cell", "set").distinct(), "search-cells")
    blocks = members.groupBy("cell").agg(F.ceil(F.count("*") / SEARCH_TEXTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    pairs = members.join(blocks, "cell").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = pairs.select("set", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                         (F.col("own") > F.col("other")).alias("side"))
    # A fixed number of partitions: the rows are few, but each group takes long.
    held = tasks.join(labelled, "set").repartition(
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")), "cell", "i", "j")
    return held.groupBy("cell", "i", "j").applyInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``name`` (a hash of its text), ``n_shingles``,
    ``component_id`` and ``kept``.

    Words are separated by ASCII white space, and ASCII letters count as lower
    case.  Documents are linked when the Jaccard similarity of their sets of
    5-word sequences is at least 0.75; ``component_id`` is the smallest id that
    links reach.  A text with fewer words has one sequence; one without words
    has none and is linked with nothing.  Ids may be null or repeated; a
    component without any id has a null one.  The document with the smallest id,
    then hash, is ``kept``; identical rows share their result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("name"))
    rows = stored(shared_sets(texts), "shared-shingles")
    sets = stored(with_hubs(rows), "shingle-sets")
    links = stored(links_to_hubs(sets), "hub-links")
    components = stored(connected_components(links), "near-copies")
    others = stored(links_between_components(sets, components), "other-links")
    if not others.isEmpty():
        components = connected_components(links.unionByName(others))
    labelled = rows.join(components, rows["set"] == components["node"], "left").withColumn(
        "component", F.coalesce("component", "set"))
    labelled = stored(labelled.select("doc_id", "name", "n_shingles", "component"), "labelled-texts")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "name")).alias("first")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("name") == F.col("first.name"))
    return labelled.join(labelled.groupBy("component").agg(first), "component").select(
        "doc_id", "name", "n_shingles", F.col("first.doc_id").alias("component_id"), stays.alias("kept"))


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without those that are linked to a row that stays: one per component."""
    found = near_duplicates(docs, text_col, id_col)
    dropped = stored(found.where("NOT kept").select("doc_id", "name").distinct(), "near-duplicates")
    return docs.join(dropped, docs[id_col].cast("bigint").eqNullSafe(dropped["doc_id"])
                     & (F.xxhash64(docs[text_col]) == dropped["name"]), "left_anti")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's set of 5-word sequences and the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")
