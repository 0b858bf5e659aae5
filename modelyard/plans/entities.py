"""Entity store jobs over the stored entity writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators import entities as EN
from modelyard.session import new_work_dir
from modelyard.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "entity_insert_batches",
    "entity_insert_rejects",
    "entity_get",
    "entity_filter_price",
    "entity_history",
)


@dataclass
class EntityStore:
    store: str
    rejects: str


def build_store(spark: SparkSession, data_dir: str) -> EntityStore:
    """Insert all current writes into a new entity store."""
    out = new_work_dir(spark, "entities")
    store = EntityStore(f"{out}/store", f"{out}/rejects")
    EN.insert_entities(spark, read_table(spark, data_dir, "entity_writes"), store.store,
                       store.rejects, f"{out}/staging")
    return store


def entity_insert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored entity table after inserting every batch."""
    store = EN.read_store(spark, build_store(spark, data_dir).store)
    return store.select("PartitionKey", "RowKey", "write_id", "batch_id", "props")


def entity_insert_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the insert job refused, with the first reason that applies."""
    return EN.read_rejects(spark, build_store(spark, data_dir).rejects)


def entity_get(spark: SparkSession, data_dir: str, partition_key: str = "Car",
               row_key: str = "Voltara") -> DataFrame:
    """One stored entity by its full key (default ('Car', 'Voltara'))."""
    store = EN.read_store(spark, build_store(spark, data_dir).store)
    return EN.get_entity(store, partition_key, row_key)


def entity_filter_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored entities whose 'price' property is exactly '5', with text and color."""
    store = EN.read_store(spark, build_store(spark, data_dir).store)
    return EN.filter_by_property(store, "price", "5", ["text", "color"])


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every write to each key in order, stored or refused, and why."""
    return EN.write_history(read_table(spark, data_dir, "entity_writes"))
