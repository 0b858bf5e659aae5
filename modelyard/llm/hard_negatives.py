"""Mining hard negatives: rows of another label that are nearly as close to an anchor as its positives.

The vectors are cut into slabs, each indexed by an R-tree that is packed by
sorting and tiling.  The boxes of a tree bound the inner products inside them,
so a search takes the most promising box first and leaves out those that lie
outside the wanted scores or cannot reach the best rows found so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.llm.storage import stored
from modelyard.llm.vectors import is_usable, whole_components
from modelyard.sources.tables import read_table

ROWS_PER_TREE, ANCHORS_PER_BLOCK = 8192, 32768
LEAF, CHILDREN, TILED = 256, 8, 3


def tiles(rows: np.ndarray, vectors: np.ndarray, coordinates: np.ndarray) -> Iterator[np.ndarray]:
    """Cut rows into slabs by the first coordinate, and each slab in turn by the others, down to leaves."""
    if not len(coordinates) or len(rows) <= LEAF:
        yield rows
        return
    rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    leaves = ceil(len(rows) / LEAF)
    slab = LEAF * ceil(leaves / ceil(leaves ** (1 / len(coordinates))))
    for at in range(0, len(rows), slab):
        yield from tiles(rows[at:at + slab], vectors, coordinates[1:])


class BoxTree:
    """Vectors under nested bounding boxes; ``levels`` holds the boxes' corners from the leaves to the root."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        widest = np.argsort(-vectors.var(axis=0), kind="stable")[:TILED]
        order = np.concatenate(list(tiles(np.arange(len(ids)), vectors, widest)))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        low = high = self.vectors
        self.levels, size = [], LEAF
        while not self.levels or len(low) > 1:
            starts = np.arange(0, len(low), size)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))
            size = CHILDREN


class AnchorSearch:
    """Searches of one tree for one anchor; the scores of a leaf are computed once for all of them."""

    def __init__(self, tree: BoxTree, anchor: np.ndarray):
        self.tree, self.anchor = tree, anchor
        self.up, self.down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        self.scores: dict[int, np.ndarray] = {}

    def bounds(self, level: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each of these boxes allows."""
        low, high = (corners[first:last] for corners in self.tree.levels[level])
        return low @ self.up + high @ self.down, high @ self.up + low @ self.down

    def best(self, wanted: np.ndarray, count: int, least: float = -np.inf, most: float = np.inf) -> list[tuple[float, int]]:
        """The first ``count`` wanted rows with scores from ``least`` to ``most``: (score, id), ties by smaller id."""
        found: list[tuple[float, int]] = []  # (-score, id), in order
        root = len(self.tree.levels) - 1
        queue = [(-np.inf, root, 0)]
        while queue:
            bound, level, node = heapq.heappop(queue)
            if len(found) == count and bound > found[-1][0]:
                break
            if level:
                first, last = node * CHILDREN, min((node + 1) * CHILDREN, len(self.tree.levels[level - 1][0]))
                low, high = self.bounds(level - 1, first, last)
                for child in np.flatnonzero((high >= least) & (low <= most)):
                    heapq.heappush(queue, (-min(high[child], most), level - 1, first + int(child)))
                continue
            rows = slice(node * LEAF, (node + 1) * LEAF)
            if node not in self.scores:
                self.scores[node] = self.tree.vectors[rows] @ self.anchor
            scores = self.scores[node]
            floor = -found[-1][0] if len(found) == count else least
            hits = np.flatnonzero(wanted[rows] & (scores >= floor) & (scores <= most))
            if len(hits):
                found = sorted([*found, *zip(-scores[hits], self.tree.ids[rows][hits].tolist())])[:count]
        return [(-score, row) for score, row in found]


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window of scores.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on them.  A score is the inner product with the anchor, over
    components ``floor(scale * x)``; higher scores come first, ties by smaller
    ``vec_id``.  An anchor's positives are its first ``positives`` other rows of
    the same label; its negatives have between ``window[0]`` and ``window[1]``
    percent of a positive's score.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows without id, label or a vector of finite numbers take no part.  A
    repeated row counts as often as it occurs, but once as an anchor, and never
    as its own positive.  Missing components at a vector's end count as zero.
    Other columns are not read.

    Trees and blocks of anchors have a bounded size; every tree meets every
    block, and each pair leaves its best few rows only.
    """
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding",
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    sizes = usable.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    # The id at the end of the sort key spreads equal vectors over several trees.
    slabs = usable.repartitionByRange(max(1, ceil(sizes.rows / ROWS_PER_TREE)), F.get("embedding", F.lit(0)), F.xxhash64("vec_id"))
    slabs = stored(slabs.withColumn("tree", F.spark_partition_id()), "vector-slabs")
    trees = (slabs.agg(F.max("tree")).first()[0] or 0) + 1
    blocks = max(1, ceil(sizes.anchors / ANCHORS_PER_BLOCK))

    searched = slabs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("tree", "block")
    anchors = slabs.where("is_anchor").groupBy(F.col("vec_id").alias("anchor_id")).agg(
        F.min(F.struct("label", "embedding")).alias("own")).select("anchor_id", "own.*")

    def in_every_tree(asked: DataFrame) -> DataFrame:
        placed = asked.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int"))
        return placed.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).groupBy("tree", "block")

    def searches(own: pa.Table, asked: pa.Table) -> Iterator[tuple[dict, np.ndarray, BoxTree, AnchorSearch]]:
        if not own.num_rows or not asked.num_rows:
            return
        width = max(int(np.diff(np.asarray(c.offsets)).max(initial=0)) for t in (own, asked) for c in t["embedding"].chunks)
        tree = BoxTree(np.asarray(own["vec_id"]), np.array(own["label"].to_pylist(), object), whole_components(own["embedding"], scale, width))
        vectors = whole_components(asked["embedding"], scale, width)
        for row, vector in zip(asked.drop_columns(["embedding"]).to_pylist(), vectors):
            yield row, tree.labels == row["label"], tree, AnchorSearch(tree, vector)

    def find_positives(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(row["anchor_id"], other, int(score)) for row, same, tree, search in searches(own, asked)
                 for score, other in search.best(same & (tree.ids != row["anchor_id"]), positives)]
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        for row, same, _, search in searches(own, asked):
            for place, positive, score in ((p["place"], p["positive_id"], p["positive_score"]) for p in row["positives"]):
                # Whole scores s with window[0] * score <= 100 * s <= window[1] * score.
                best = search.best(~same, negatives, -(-window[0] * score // 100), window[1] * score // 100)
                found += [(row["anchor_id"], place, positive, score, other, int(value)) for value, other in best]
        return _table(found, ["anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = searched.cogroup(in_every_tree(anchors)).applyInArrow(
        find_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("place", "positive_id", "positive_score")).alias("positives"))
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    hard = searched.cogroup(in_every_tree(anchors.join(near, "anchor_id"))).applyInArrow(
        find_negatives, "anchor_id bigint, place bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh row's label is moved on by one."""
    rows = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
