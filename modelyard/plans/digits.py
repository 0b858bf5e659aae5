"""Digit image shards: gzip IDX image and label files paired by stem and position."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import images as IM
from modelyard.session import new_work_dir
from modelyard.sources import landing as LD
from modelyard.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "load_digit_shards",
    "digit_class_counts",
    "digit_shard_problems",
    "train_digit_classifier",
)

DIGIT_SIZE = 28
ITERATIONS = 60


def read_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digits of all stored shard pairs, and a row with the reason for each pair left out.

    Written once (``digit-shards-*``), so digits and report come from one reading.
    """
    path = new_work_dir(spark, "digit-shards")
    LD.read_digit_pairs(read_table(spark, data_dir, "digit_shards")).write.parquet(path)
    return spark.read.schema(LD.DIGIT).parquet(path)


def digit_shard_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid shard pair with the reason its images are left out."""
    pairs = LD.read_digit_pairs(read_table(spark, data_dir, "digit_shards"))
    return pairs.where(F.col("reason").isNotNull()).select("shard", "n_images", "n_labels", "reason")


def load_digit_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per digit image of a valid pair: shard, position, label and pixels."""
    return read_shards(spark, data_dir).where(F.col("reason").isNull()).select(
        "shard", "pos", "label", "height", "width", "pixels")


def digit_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded digit images per label, with their mean pixel value."""
    digits = load_digit_shards(spark, data_dir)
    per_image = digits.select("label", F.aggregate("pixels", F.lit(0).cast("bigint"),
                                                   lambda acc, p: acc + p).alias("_sum"),
                              F.size("pixels").alias("_n"))
    return per_image.groupBy("label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        (F.sum("_sum") / F.sum("_n")).cast("double").alias("mean_pixel"))


def train_digit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, accuracy and loss of the training and test digits of a ten-class classifier over the pixels.

    Every seventh image of a shard is a test image.  Writes under ``digit-model-*``
    the ``model`` and ``rejects``: defective shard pairs, and images of another
    size or with a label above 9, with the reason.  Without training images
    there is no model, and the test images have no accuracy.
    """
    out = new_work_dir(spark, "digit-model")
    shards = read_shards(spark, data_dir)
    unusable = (F.when((F.col("height") != DIGIT_SIZE) | (F.col("width") != DIGIT_SIZE), "not_28x28")
                .when(F.col("label") > 9, "label_above_9"))
    reason = F.coalesce("reason", unusable)
    shards.where(reason.isNotNull()).select("shard", "pos", reason.alias("reason")).write.parquet(f"{out}/rejects")
    pixels = F.transform("pixels", lambda p: p / F.lit(255.0))
    images = shards.where(reason.isNull()).select(
        F.when(F.col("pos") % 7 == 6, "test").otherwise("train").alias("split"),
        F.col("label").cast("double").alias("label"), array_to_vector(pixels).alias("features"))
    images = images.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = images.where(F.col("split") == "train")
        if train.isEmpty():
            found = images.groupBy("split").agg(F.count("*").alias("n_images")).select(
                "*", F.lit(None).cast("double").alias("accuracy"), F.lit(None).cast("double").alias("loss"))
        else:
            model = IM.network([], ITERATIONS, DIGIT_SIZE * DIGIT_SIZE).fit(train)
            model.write().save(f"{out}/model")
            found = IM.accuracy_and_loss(IM.scored_classes(model, images), ["split"])
        return spark.createDataFrame(found.collect(), "split string, n_images bigint, accuracy double, loss double")
    finally:
        images.unpersist()
