"""Image jobs: landed files to labelled pixels, a trained classifier, and batch inference.

Landed files are ``<folder>/<class>_<n>.png``; archives of more images and junk
files land beside them.  A file is usable when its name parses, its class is
in the vocabulary and its bytes decode.  File numbers give the holdout: numbers
up to 180 train, the rest test.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions import image_columns as IC
from modelyard.operators import images as IM
from modelyard.operators import landed_images as LI
from modelyard.session import new_work_dir
from modelyard.sources import landing as LD
from modelyard.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "parse_image_names",
    "image_ordinal_split",
    "image_blob_scan",
    "image_blob_quarantine",
    "image_class_balance",
    "image_sample_with_replacement",
    "scale_pixels",
    "resize_image_32",
    "expand_image_archives",
    "archive_rejects",
    "decode_image_payload",
    "image_to_rgb",
    "train_image_classifier",
    "image_training_history",
    "classify_image_folder",
    "classify_image_requests",
)

SAMPLE_DRAWS = 100
SAMPLE_SEED = 122423


def class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_names").select("class_idx", "class_name")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of landed files (blob_id, path, content, ...)."""
    return read_table(spark, data_dir, "image_blobs")


def parse_image_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every '.png' file with its parsed class and number, and whether the name is valid."""
    return LI.parse_names(landed_files(spark, data_dir), class_names(spark, data_dir))


def image_ordinal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split of well-named images by file number."""
    return LI.ordinal_split(landed_files(spark, data_dir), class_names(spark, data_dir))


def image_blob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable landed images as RGB pixels with class labels from their names."""
    return LI.scan(landed_files(spark, data_dir), class_names(spark, data_dir))


def image_blob_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files the loader cannot use, with the first reason that applies."""
    return LI.quarantine(landed_files(spark, data_dir), class_names(spark, data_dir))


def image_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable images per class and split, every class listed."""
    return LI.class_balance(image_blob_scan(spark, data_dir), class_names(spark, data_dir))


def image_sample_with_replacement(spark: SparkSession, data_dir: str, draws: int = SAMPLE_DRAWS,
                                  seed: int = SAMPLE_SEED) -> DataFrame:
    """``draws`` well-named images drawn uniformly with replacement, repeatable for a seed."""
    population = image_ordinal_split(spark, data_dir).select("blob_id", "class_name", "num")
    return LI.sample_with_replacement(population, "blob_id", draws, seed)


def scale_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable images' RGB samples divided by 255, as floats."""
    return image_blob_scan(spark, data_dir).select("blob_id", IC.scaled(F.col("pixels")).alias("scaled"))


def resize_image_32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable images resized to 32x32 RGB with the antialiasing Lanczos filter."""
    scan = image_blob_scan(spark, data_dir)
    return scan.select("blob_id", "height", "width",
                       LD.resize_to_32(F.col("pixels"), F.col("height"), F.col("width")).alias("resized"))


def expand_image_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file member of every landed zip archive."""
    return LD.expand_archives(read_table(spark, data_dir, "image_blobs"))


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed archives, and members of them, that cannot be extracted, with the reason."""
    return LD.archive_rejects(read_table(spark, data_dir, "image_blobs"))


# --- image requests ---------------------------------------------------------------------

def distinct_image_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image requests with stored copies removed (copies share the id and the body)."""
    return read_table(spark, data_dir, "image_requests").select("request_id", "body").distinct()


def decode_image_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and decoded pixels of every distinct image request."""
    decoded = IM.decode_image_bodies(distinct_image_requests(spark, data_dir))
    return decoded.select("request_id", "status", "height", "width", "channels", "pixels")


def image_to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded request images as three-channel RGB of the same size."""
    ok = decode_image_payload(spark, data_dir).where(F.col("status") == "ok")
    return ok.select("request_id", "height", "width",
                     IC.rgb_samples(F.col("pixels"), F.col("channels")).alias("rgb"))


# --- training and inference ---------------------------------------------------------------

@dataclass
class ImageModelRun:
    model: MultilayerPerceptronClassificationModel
    model_path: str
    history: list[tuple[int, str, float, float]]
    final: list[tuple[str, int, float, float]]


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    scan = image_blob_scan(spark, data_dir)
    prepared = IM.model_input(scan, "pixels", "height", "width")
    return prepared.select("blob_id", "class_name", "class_idx", "num", "features",
                           F.col("class_idx").cast("double").alias("label"),
                           IC.ordinal_split(F.col("num")).alias("split"))


def train_image_model(spark: SparkSession, data_dir: str, with_history: bool = False) -> ImageModelRun:
    """Train the softmax image classifier on the current images; on request, evaluate it after every epoch."""
    out = new_work_dir(spark, "image-model")
    # Files set aside (bad names, unknown classes, undecodable data) are listed beside the model.
    image_blob_quarantine(spark, data_dir).write.mode("overwrite").parquet(f"{out}/quarantine")
    features_path = f"{out}/features"
    labelled_features(spark, data_dir).write.mode("overwrite").parquet(features_path)
    data = spark.read.parquet(features_path)
    train = data.where(F.col("split") == "train")
    history: list[tuple[int, str, float, float]] = []

    def record(epoch: int, model) -> None:
        metrics = IM.accuracy_and_loss(IM.scored_classes(model, data), ["split"]).collect()
        for row in metrics:
            name = "train" if row["split"] == "train" else "validation"
            history.append((epoch, name, float(row["accuracy"]), float(row["loss"])))

    model = IM.train_in_epochs(train, on_epoch=record if with_history else None)
    model_path = f"{out}/model"
    model.write().overwrite().save(model_path)
    final_rows = IM.accuracy_and_loss(IM.scored_classes(model, data), ["split"]).collect()
    final = [(r["split"], int(r["n_images"]), float(r["accuracy"]), float(r["loss"])) for r in final_rows]
    return ImageModelRun(model, model_path, history, final)


def train_image_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test size, accuracy and loss of the trained image classifier."""
    run = train_image_model(spark, data_dir)
    return spark.createDataFrame(run.final, "split string, n_images bigint, accuracy double, loss double")


def image_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and loss after every epoch, on the train and validation images."""
    run = train_image_model(spark, data_dir, with_history=True)
    return spark.createDataFrame(run.history, "epoch int, split string, accuracy double, loss double")


def classify_image_folder(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted class of every usable landed image, flagged when it differs from the name."""
    model = MultilayerPerceptronClassificationModel.load(
        model_path or train_image_model(spark, data_dir).model_path)
    scored = IM.scored_classes(model, labelled_features(spark, data_dir))
    named = scored.join(F.broadcast(class_names(spark, data_dir).withColumnRenamed("class_idx", "predicted")
                                    .withColumnRenamed("class_name", "predicted_name")), "predicted", "left")
    return named.select("blob_id", F.col("predicted").alias("predicted_idx"), "predicted_name",
                        (F.col("predicted") != F.col("class_idx")).alias("wrong"))


def classify_image_requests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """One class name per distinct image request, or the reason it could not be read.

    Every request goes through the model in one pass: a request that cannot be
    decoded is given an all-zero placeholder image and its class is dropped.
    """
    model = MultilayerPerceptronClassificationModel.load(
        model_path or train_image_model(spark, data_dir).model_path)
    decoded = IM.decode_image_bodies(distinct_image_requests(spark, data_dir))
    ok = F.col("status") == "ok"
    blank = F.array_repeat(F.lit(0).cast("smallint"), IM.N_FEATURES)
    prepared = decoded.select(
        "request_id", "status",
        F.when(ok, IC.rgb_samples(F.col("pixels"), F.col("channels"))).otherwise(blank).alias("rgb"),
        F.when(ok, F.col("height")).otherwise(F.lit(IM.IMAGE_SIZE)).alias("height"),
        F.when(ok, F.col("width")).otherwise(F.lit(IM.IMAGE_SIZE)).alias("width"))
    scored = IM.scored_classes(model, IM.model_input(prepared, "rgb", "height", "width"))
    names = class_names(spark, data_dir).withColumnRenamed("class_idx", "predicted")
    out = scored.select("request_id", "status", F.when(F.col("status") == "ok", F.col("predicted")).alias("predicted"))
    return out.join(F.broadcast(names), "predicted", "left").select("request_id", "status", "class_name")


# Reference SQL (DuckDB) of the name-based image jobs, used by the tests.
_NAMES_SQL = r"""
WITH f AS (SELECT blob_id, path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM image_blobs
           WHERE NOT path LIKE '%.zip'),
p AS (SELECT *, regexp_extract(file_name, '^([^_]+)_([0-9]+)\.png$', 1) AS word,
             TRY_CAST(regexp_extract(file_name, '^([^_]+)_([0-9]+)\.png$', 2) AS INTEGER) AS n FROM f),
named AS (SELECT p.*, c.class_name, c.class_idx FROM p LEFT JOIN class_names c ON c.class_name = p.word)
"""

PARSE_IMAGE_NAMES_SQL = _NAMES_SQL + """
SELECT blob_id, file_name, CASE WHEN class_idx IS NOT NULL AND n IS NOT NULL THEN class_name END AS class_name,
       CASE WHEN class_idx IS NOT NULL AND n IS NOT NULL THEN n END AS num,
       class_idx IS NOT NULL AND n IS NOT NULL AS valid
FROM named WHERE path LIKE '%.png'
"""

IMAGE_ORDINAL_SPLIT_SQL = _NAMES_SQL + """
SELECT blob_id, class_name, n AS num, CASE WHEN n < 181 THEN 'train' ELSE 'test' END AS split
FROM named WHERE class_idx IS NOT NULL AND n IS NOT NULL
"""
