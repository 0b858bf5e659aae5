"""Entity inserts: exact keys, per-batch repeats, earlier-batch keys, idempotent reruns."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from modelyard.operators import entities as EN

SCHEMA = ("write_id long, batch_id long, PartitionKey string, RowKey string, "
          "props map<string,string>, written_at timestamp")


def _writes(spark, rows):
    return spark.createDataFrame([(w, b, pk, rk, props, None) for w, b, pk, rk, props in rows], SCHEMA)


# Made-up writes, one key per rule: (write, batch, key parts, properties) and why it is refused, if it is.
CASES = [
    (101, 1, "sensor", "once", {"price": "5"}, None),
    (102, 1, "sensor", "twice-at-first", {"price": "1"}, "repeated_in_batch"),
    (103, 1, "sensor", "twice-at-first", {"price": "5"}, "repeated_in_batch"),
    (104, 1, None, "half a key", {}, "null_key"),
    (105, 1, "sensor", None, {}, "null_key"),
    (201, 2, "sensor", "once", {"price": "5"}, "already_stored"),
    (202, 2, "sensor", "twice-at-first", {"price": "5.0"}, None),
    (203, 2, "Sensor", "once", {"price": " 5"}, None),
    (204, 2, "sensor ", "once", {"price": "5"}, None),
    (301, 3, "sensor", "twice-at-first", {"price": "05"}, "already_stored"),
    (302, 3, "sensor", "once", {}, "repeated_in_batch"),
    (303, 3, "sensor", "once", {}, "repeated_in_batch"),
]


def test_rules_hold_for_batches_reruns_and_bulk(spark):
    work = tempfile.mkdtemp(prefix="entities-", dir="/tmp")
    store, rejects = f"{work}/store", f"{work}/rejects"
    writes = _writes(spark, [c[:5] for c in CASES] + [CASES[0][:5]])  # the first write is stored twice
    for step, own in enumerate((F.col("batch_id") == 1, F.col("batch_id") > 1, F.lit(True))):  # the last run repeats all
        EN.insert_entities(spark, writes.where(own), store, rejects, f"{work}/staging-{step}")
    expected = {c[0]: c[5] for c in CASES}
    found = {r.write_id: None for r in EN.read_store(spark, store).collect()}
    found |= {r.write_id: r.reason for r in EN.read_rejects(spark, rejects).collect()}
    assert found == expected == {r.write_id: r.reason for r in EN.write_outcomes(writes).collect()}

    entities = EN.read_store(spark, store)
    assert [r.props for r in EN.get_entity(entities, "sensor", "once").collect()] == [{"price": "5"}]
    assert EN.get_entity(entities, "SENSOR", "once").count() == 0
    assert {r.PartitionKey for r in EN.filter_by_property(entities, "price", "5", ["price"]).collect()} == {"sensor", "sensor "}


def test_history_numbers_the_writes_of_each_key(spark):
    history = {r.write_id: r for r in EN.write_history(_writes(spark, [c[:5] for c in CASES] * 2)).collect()}
    assert {w: r.reason for w, r in history.items()} == {c[0]: c[5] for c in CASES}
    places = {}
    for write, _, partition, row, *_ in CASES:
        places.setdefault((partition, row), []).append(write)
    assert {w: r.seq for w, r in history.items()} == {
        w: None if None in key else n for key, own in places.items() for n, w in enumerate(own, 1)}


def test_lookup_by_table_of_keys(spark):
    rows = [(1, 1, "probe", "A", {"price": "5"}), (2, 1, "probe", "B", {}), (3, 2, "meter", "A", {})]
    work = tempfile.mkdtemp(prefix="entities-keys-", dir="/tmp")
    EN.insert_entities(spark, _writes(spark, rows), f"{work}/store", f"{work}/rejects", f"{work}/s")
    keys = spark.createDataFrame([("probe", "A"), ("probe", "A"), ("meter", "A"), ("none", "Z")],
                                 "PartitionKey string, RowKey string")
    found = sorted((r.PartitionKey, r.RowKey) for r in EN.get_entities(EN.read_store(spark, f"{work}/store"), keys).collect())
    assert found == [("meter", "A"), ("probe", "A")]


def test_empty_partition_key_is_found(spark):
    work = tempfile.mkdtemp(prefix="entities-empty-", dir="/tmp")
    EN.insert_entities(spark, _writes(spark, [(1, 1, "", "A", {"price": "5"}), (2, 1, "7", "A", {})]),
                       f"{work}/store", f"{work}/rejects", f"{work}/s")
    store = EN.read_store(spark, f"{work}/store")
    assert [r.props for r in EN.get_entity(store, "", "A").collect()] == [{"price": "5"}]
    assert EN.get_entity(store, "7", "A").count() == 1
