"""Mixing sources to target weights.

Every source is dealt into blocks.  A source's target decides how many of its
blocks the mix takes, and how often; a splitting tree then divides exactly these
numbers among the output shards, as if all blocks were drawn at random without
putting any back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.columns import BLANK_CLASS
from modelyard.llm.storage import stored
from modelyard.sources.tables import read_table

BLOCKS_PER_SOURCE = 4096
SHARD_WORDS = 50_000_000


def mixture_targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """``share`` of the total size, split by weight; what exceeds ``most`` times a source's size is split again."""
    limits = most * sizes
    targets = np.zeros(len(sizes))
    free = np.ones(len(sizes), bool)
    while free.any():
        rest = share * sizes.sum() - limits[~free].sum()
        targets = np.where(free, rest * weights / weights[free].sum(), limits)
        over = free & (targets > limits)
        if not over.any():
            break
        free &= ~over
        targets = np.where(free, targets, limits)
    return targets


def choose_blocks(sizes: np.ndarray, target: float) -> np.ndarray:
    """How often to take each block, in the given order, so that the sum comes close to the target."""
    total = sizes.sum()
    passes = int(target // total) if total else 0
    rest, chosen = target - passes * total, np.zeros(len(sizes), np.int64)
    for i, size in enumerate(sizes):
        if 0 < size <= rest:
            chosen[i], rest = 1, rest - size
    left = np.flatnonzero(chosen == 0)
    if len(left) and rest > 0:
        nearest = left[np.argmin(np.abs(sizes[left] - rest))]
        chosen[nearest] = passes < 2 and abs(sizes[nearest] - rest) < rest
    return passes + chosen


def shard_quotas(draws: np.ndarray, shards: int, shard: int, seed: int) -> np.ndarray:
    """How many of each source's draws belong to one shard.

    Follows the tree from all shards down to this one.  At each fork the draws
    are split between the halves by a multivariate hypergeometric sample whose
    seed depends on the fork only, so all shards see the same splits.
    """
    first, last, total = 0, shards, int(draws.sum())
    while last - first > 1:
        middle = (first + last) // 2
        left = total * middle // shards - total * first // shards
        random = np.random.default_rng([seed, first, last])
        part = random.multivariate_hypergeometric(draws, left, method="marginals")
        if shard < middle:
            draws, last = part, middle
        else:
            draws, first = draws - part, middle
    return draws


def place_in_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                 text_col: str = "text", source_col: str = "source", id_col: str = "doc_id", seed: int = 1) -> DataFrame:
    """Add where the mix uses each document.

    The sources, by code point and null last, weigh ``weights`` in turn, and
    share ``share`` times all words.  Returns ``doc`` (the row), ``size`` (its
    words), ``source_size``, ``target`` (its source's) and ``shards``: one entry
    per use, none if the mix leaves the document out, at most ``most`` in all.
    A null text has no words.  Equal rows stay together.  The result depends on
    the rows and the seed only.  Names and sizes of all sources, some bytes per
    source, are held by the driver and every task.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(f"[^{BLANK_CLASS}]+")).cast("bigint")
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"), words.alias("size"), F.pmod(
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(BLOCKS_PER_SOURCE)).alias("block"))
    blocks = stored(rows.groupBy("key", "block").agg(F.sum("size").alias("words")), "source-blocks")

    sources = blocks.groupBy("key").agg(F.sum("words").alias("words")).toPandas()
    sources = sources.sort_values("key", key=lambda keys: keys.map(lambda k: (k == "", k)), ignore_index=True)
    turn = np.resize(np.asarray(weights, float), len(sources))
    sizes = sources["words"].to_numpy(np.int64)
    goals = dict(zip(sources["key"], mixture_targets(sizes, turn, share, most)))

    def choose(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("block")  # a block's number is a hash, so this order is random
        own["uses"] = choose_blocks(own["words"].to_numpy(np.int64), goals[own["key"].iat[0]])
        return own

    chosen = stored(blocks.groupBy("key").applyInPandas(choose, "key string, block bigint, words bigint, uses bigint"),
                    "chosen-blocks")
    taken = chosen.groupBy("key").agg(F.sum("uses").alias("draws"), F.sum(F.col("uses") * F.col("words")).alias("words")).toPandas()
    taken = taken.set_index("key").reindex(sources["key"])
    draws = taken["draws"].to_numpy(np.int64)
    shards = int(max(1, min(taken["words"].sum() // SHARD_WORDS, draws.sum()))) if len(taken) else 1
    names = list(sources["key"])

    def quotas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                own = shard_quotas(draws, shards, int(shard), seed)
                if own.any():
                    yield pd.DataFrame({"key": names, "shard": shard, "quota": own})[own > 0]

    def deal(own: pd.DataFrame, quota: pd.DataFrame) -> pd.DataFrame:
        """Give the source's draws to the shards in random order; a second use follows all first ones."""
        own, quota = own.sort_values("block"), quota.sort_values("shard")
        uses = own["uses"].to_numpy()
        order = np.concatenate([np.flatnonzero(uses > n) for n in range(uses.max(initial=0))] or [[]]).astype(np.int64)
        order = np.random.default_rng([seed, len(order)]).permutation(order)
        placed = pd.Series(np.repeat(quota["shard"].to_numpy(), quota["quota"].to_numpy())).groupby(order).apply(list)
        own["shards"] = [placed.get(i, []) for i in range(len(own))]
        return own[["key", "block", "shards"]]

    per_shard = spark.range(shards).mapInPandas(quotas, "key string, shard bigint, quota bigint")
    placed = stored(chosen.groupBy("key").cogroup(per_shard.groupBy("key")).applyInPandas(
        deal, "key string, block bigint, shards array<bigint>"), "placed-blocks")
    facts = [(k, int(s), float(goals[k])) for k, s in zip(names, sizes)]
    known = spark.createDataFrame(facts, "key string, source_size bigint, target double")
    return rows.join(placed.join(known, "key"), ["key", "block"]).select("doc", "size", "source_size", "target", "shards")


def mix_sources(docs: DataFrame, seed: int = 1, **options) -> DataFrame:
    """The mixed documents, with the columns of ``docs``: one row per use, in random order within each shard."""
    used = place_in_mix(docs, seed=seed, **options).select("doc", F.posexplode("shards").alias("use", "shard"))
    order: Column = F.xxhash64(F.lit(seed), "use", F.to_json("doc"))
    used = used.withColumn("order", order)
    return used.repartition("shard", F.pmod("order", F.lit(64))).sortWithinPartitions("shard", "order").select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's size and target."""
    placed = place_in_mix(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return placed.select("doc.doc_id", "size", "source_size", "target",
                         (F.col("size") * F.size("shards")).cast("bigint").alias("taken"))
