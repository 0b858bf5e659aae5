"""Landed binary files: PNG images, zip archives of images and gzip IDX digit shards.

Files arrive as rows of (path, content), either from a table of landed files
or from ``spark.read.format("binaryFile")`` over a landing folder.  Spark has
no decoder for these formats in a binary column, so the byte-level work runs
in Arrow-batched Python tasks (``arrow_udf`` / ``mapInPandas``); everything
around it (filtering, joins, aggregation) is plain DataFrame work.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.functions.idx import IMAGES_MAGIC, LABELS_MAGIC, parse_idx
from modelyard.functions.image_arrays import decoded_images, grouped_images, sample_lists
from modelyard.functions.lanczos import resize_rgb
from modelyard.functions.png import PngError, decode_png

DECODED_IMAGE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.ShortType())),
])
ARCHIVE_MEMBER = "archive string, member string, length bigint, content binary"
DIGIT = ("shard string, n_images bigint, n_labels bigint, reason string, pos int, label int, height int, width int, "
         "pixels array<smallint>")

# Members yielded per output batch when expanding archives, to bound memory.
_MEMBERS_PER_BATCH = 256
# IDX suffixes of a shard pair: <stem>-images-idx3-ubyte.gz and <stem>-labels-idx1-ubyte.gz.
IDX_PATTERN = r"^(.*)-(images-idx3|labels-idx1)-ubyte\.gz$"


def read_landing_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under a landing folder as (path, modified_at, length, content)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", F.col("modificationTime").alias("modified_at"),
                                    "length", "content")


def _decoded(data: bytes | None) -> tuple:
    try:
        return True, *decode_png(data)
    except PngError:
        return False, None, None, None, None


@F.arrow_udf(DECODED_IMAGE)
def _decode_png_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return decoded_images((_decoded(data.as_py()) for content in batches for data in content), "ok")


def decode_png_column(content: Column) -> Column:
    """struct(ok, height, width, channels, pixels) of PNG bytes; ok=false if undecodable.

    Marked as not repeatable, so that a filter on ``ok`` does not decode the image a second time.
    """
    return _decode_png_batch.asNondeterministic()(content)


@F.arrow_udf(T.ArrayType(T.ShortType()))
def _resize_batch(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    def resized(samples: pa.ListScalar, height: int | None, width: int | None) -> np.ndarray | None:
        if samples.values is None or height is None or width is None:
            return None
        return resize_rgb(samples.values.to_numpy(), height, width)

    images = ((resized(samples, height.as_py(), width.as_py()),) for batch in batches for samples, height, width in zip(*batch))
    for group in grouped_images(images):
        yield sample_lists([samples for samples, in group])


def resize_to_32(rgb: Column, height: Column, width: Column) -> Column:
    """RGB samples resized to 32x32 with the antialiasing Lanczos filter; those of that size stay as they are."""
    same = (height == 32) & (width == 32)
    return F.when(same, rgb).otherwise(_resize_batch(F.when(~same, rgb), height, width))


def _member(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[bytes | None, str | None]:
    """The member's content, or why it cannot be extracted."""
    if info.flag_bits & 1:
        return None, "encrypted"
    if info.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        return None, "unsupported"
    try:
        data = archive.read(info)
    except (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError):
        return None, "corrupt"
    return (data, None) if len(data) == info.file_size else (None, "corrupt")


def _zip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["blob_id", "archive", "member", "length", "content", "reason"]
    for batch in batches:
        for blob_id, path, content in zip(batch["blob_id"], batch["archive"], batch["content"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
            except (zipfile.BadZipFile, OSError, ValueError, TypeError, NotImplementedError):
                yield pd.DataFrame([(blob_id, path, None, None, None, "unreadable")], columns=columns)
                continue
            files = [info for info in archive.infolist() if not info.filename.endswith("/")]
            for at in range(0, len(files), _MEMBERS_PER_BATCH):
                rows = []
                for info in files[at:at + _MEMBERS_PER_BATCH]:
                    data, reason = _member(archive, info)
                    rows.append((blob_id, path, info.filename, None if data is None else len(data), data, reason))
                yield pd.DataFrame(rows, columns=columns)


def _archive_parts(files: DataFrame, path_col: str, content_col: str) -> DataFrame:
    blob_id = F.col("blob_id") if "blob_id" in files.columns else F.lit(None).cast("bigint")
    zips = files.where(F.col(path_col).endswith(".zip")).select(
        blob_id.alias("blob_id"), F.col(path_col).alias("archive"), F.col(content_col).alias("content"))
    return zips.mapInPandas(_zip_batches, "blob_id bigint, archive string, member string, length bigint, "
                                          "content binary, reason string")


def archive_rejects(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Archives and members that cannot be extracted: (blob_id, archive, member, reason).

    An archive without a readable list of members is one row with a null
    member and the reason 'unreadable'; a member is 'encrypted', 'unsupported'
    (neither stored nor deflated) or 'corrupt'.
    """
    return _archive_parts(files, path_col, content_col).where("reason IS NOT NULL").select(
        "blob_id", "archive", "member", "reason")


def expand_archives(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """One row per file member of every '.zip' file: (archive, member, length, content).

    Directory entries are skipped; stored and deflated members both expand.  An
    archive is one row and expands in one task, so parallelism comes from the
    number of archives; expanded rows are yielded in bounded batches.
    """
    return _archive_parts(files, path_col, content_col).where("reason IS NULL").select(
        "archive", "member", "length", "content")


def _digit_rows(shard: str, files: dict[str, bytes | None], n_files: dict[str, int]) -> Iterator[pd.DataFrame]:
    """The digits of one pair of files, or one row with the reason it cannot be read."""
    read = {kind: parse_idx(content) if content is not None else {"count": None} for kind, content in files.items()}
    images, labels = read["images"], read["labels"]
    facts = {"shard": shard, "n_images": images["count"], "n_labels": labels["count"]}
    reason = next((f"missing_{kind}" for kind in files if not n_files[kind]), None)
    if reason is None and max(n_files.values()) > 1:
        reason = "duplicate_files"
    for kind, magic in (("images", IMAGES_MAGIC), ("labels", LABELS_MAGIC)):
        if reason is None and (read[kind]["problem"] or read[kind]["magic"] != magic):
            reason = f"{kind}_{read[kind]['problem'] or 'bad_magic'}"
    if reason is None and images["count"] != labels["count"]:
        reason = "count_mismatch"
    if reason is not None:
        yield pd.DataFrame([facts | {"reason": reason, "pos": None, "label": None, "height": None, "width": None, "pixels": None}])
        return
    pixels = np.frombuffer(images["data"], np.uint8).reshape(images["count"], images["rows"] * images["cols"])
    classes = np.frombuffer(labels["data"], np.uint8)
    for at in range(0, len(classes), 4096):
        part = pixels[at:at + 4096].astype(np.int16)
        yield pd.DataFrame(facts | {"reason": None, "pos": np.arange(at, at + len(part), dtype=np.int32),
                                    "label": classes[at:at + 4096].astype(np.int32), "height": np.int32(images["rows"]),
                                    "width": np.int32(images["cols"]), "pixels": list(part)})


def read_digit_pairs(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Digits of all landed IDX pairs, and one row with a ``reason`` for every pair that cannot be used.

    An image file and its label file, still compressed, meet by their stem in
    one task, which unzips each of them once.  Other files are left alone.
    """
    parts = files.select(F.regexp_extract(path_col, IDX_PATTERN, 1).alias("shard"),
                         F.substring(F.regexp_extract(path_col, IDX_PATTERN, 2), 1, 6).alias("kind"), F.col(content_col).alias("content"))
    own = lambda kind: F.col("kind") == kind
    pairs = parts.where(F.col("kind") != "").groupBy("shard").agg(
        *[F.first(F.when(own(kind), F.col("content")), ignorenulls=True).alias(kind) for kind in ("images", "labels")],
        *[F.count_if(own(kind)).alias(f"n_{kind}") for kind in ("images", "labels")])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield from _digit_rows(row.shard, {"images": row.images, "labels": row.labels},
                                       {"images": row.n_images, "labels": row.n_labels})

    return pairs.mapInPandas(read, DIGIT)
