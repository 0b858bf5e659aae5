"""Jobs over the raw census records: cleaning, validation, splits and features.

Raw records carry the source's padding (a leading space on every string, a
trailing one on some), a label with an occasional final '.', and sparse NULLs.
These jobs produce the clean training table, the quarantine of records that
cannot train a model, reproducible splits, category indexes and the encoded
feature vectors that the models consume.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import features as FT
from modelyard.operators import prep
from modelyard.session import new_work_dir
from modelyard.sources.census import CATEGORICAL, CENSUS_SCHEMA, FEATURES, KEY, LABEL, NUMERIC
from modelyard.sources.tables import read_table

# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "normalize_column_names",
    "census_project_columns",
    "census_band_filter",
    "table_profile",
    "preview_rows",
    "keyed_random_split",
    "seeded_random_split",
    "census_validate_quarantine",
    "census_clean_table",
    "label_index",
    "category_index",
    "one_hot_sparse",
    "assemble_features",
    "feature_table_explicit",
    "feature_table_auto",
)


def census_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw census records with normalised names and the declared types; a missing column is an error."""
    raw = prep.normalize_columns(read_table(spark, data_dir, "census_rows"))
    return raw.select(*[F.col(field.name).cast(field.dataType) for field in CENSUS_SCHEMA])


def prepared_records(raw: DataFrame) -> DataFrame:
    """Trimmed features, label text, numeric label and quarantine reason per record."""
    reason = prep.quarantine_reason(LABEL, FEATURES)
    text = prep.label_text(F.col(LABEL))
    return raw.select(
        KEY,
        *[F.trim(F.col(c)).alias(c) if c in CATEGORICAL else F.col(c) for c in FEATURES],
        text.alias(LABEL),
        prep.binary_label(text).alias("label"),
        reason.alias("reason"),
    )


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records fit for training (no quarantine reason), without the reason column."""
    prepared = prepared_records(census_records(spark, data_dir))
    return prepared.where(F.col("reason").isNull()).drop("reason")


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and normalised name of every census column, in schema order."""
    return prep.column_name_map(spark, read_table(spark, data_dir, "census_rows"))


def census_project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, label and three chosen numeric features of every record, as stored."""
    return census_records(spark, data_dir).select(KEY, "age", "education_num", "hours_per_week", LABEL)


def census_band_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with 65 < hours_per_week < 69, from a SQL-string predicate."""
    band = census_records(spark, data_dir).filter("hours_per_week > 65 and hours_per_week < 69")
    return band.select(KEY, "hours_per_week", prep.label_text(F.col(LABEL)).alias(LABEL))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and per-column type and NULL count of the census table."""
    return prep.table_profile(read_table(spark, data_dir, "census_rows"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 5,000 records, in no set order, for a look at the data."""
    return census_records(spark, data_dir).select(KEY, "age", "workclass", LABEL).limit(5000)


def keyed_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 70/30 split from a hash of the seed and the record key."""
    return census_records(spark, data_dir).select(KEY, prep.keyed_split(F.col(KEY)).alias("split"))


def seeded_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split drawn per row; repeats for the same input and partitioning."""
    return census_records(spark, data_dir).select(KEY, prep.seeded_split().alias("split"))


def write_validated(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the clean and quarantine tables under ``out_dir``; return their paths."""
    prepared = prepared_records(census_records(spark, data_dir))
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    prepared.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    prepared.where(F.col("reason").isNotNull()).select(KEY, "reason") \
        .write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path


def census_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records with their first reason; the clean table is written too."""
    _, quarantine_path = write_validated(spark, data_dir, new_work_dir(spark, "census-validated"))
    return spark.read.parquet(quarantine_path)


def census_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written clean training table: trimmed strings, label text and numeric label."""
    out = new_work_dir(spark, "census-clean")
    path = f"{out}/clean"
    clean_records(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric label of each label text: rank by count descending, ties by text."""
    text = prep.label_text(F.col(LABEL))
    counts = (census_records(spark, data_dir).select(text.alias(LABEL)).where(F.col(LABEL).isNotNull())
              .groupBy(LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    ranked = FT.category_index(counts.withColumn("column", F.lit(LABEL)).withColumnRenamed(LABEL, "value"))
    return ranked.select(F.col("value").alias(LABEL), "n", F.col("idx").cast("double").alias("label"))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency rank of every trimmed value of every categorical column."""
    counts = FT.category_counts(census_records(spark, data_dir), CATEGORICAL)
    return FT.category_index(counts).select("column", "value", "n", "idx")


def one_hot_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record and categorical column: index, block size k-1 and one-hot position."""
    records = census_records(spark, data_dir)
    index = FT.category_index(FT.category_counts(records, CATEGORICAL))
    sizes = index.groupBy("column").agg((F.count(F.lit(1)) - 1).cast("int").alias("size"))
    long = records.select(KEY, *[F.trim(F.col(c)).alias(c) for c in CATEGORICAL]).unpivot(
        [KEY], CATEGORICAL, "column", "value").where(F.col("value").isNotNull())
    coded = long.join(index.select("column", "value", "idx"), ["column", "value"]).join(sizes, "column")
    return coded.select(KEY, "column", "idx", "size",
                        F.when(F.col("idx") < F.col("size"), F.col("idx")).alias("position"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six numeric columns as one unscaled vector, one row per position."""
    records = census_records(spark, data_dir).select(KEY, *NUMERIC)
    assembler = VectorAssembler(inputCols=NUMERIC, outputCol="features", handleInvalid="skip")
    return FT.vector_entries(assembler.transform(records), [KEY], nonzero_only=False)


def explicit_feature_frame(spark: SparkSession, data_dir: str):
    """Clean records encoded with encoders fitted on all of them (categoricals first)."""
    clean = clean_records(spark, data_dir).drop("label")
    model = FT.fit_features(clean, CATEGORICAL, NUMERIC)
    return model, model.transform(clean)


def feature_table_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero feature-vector entries: one-hot blocks first, then numerics."""
    _, encoded = explicit_feature_frame(spark, data_dir)
    return FT.vector_entries(encoded, [KEY, "label"])


def auto_feature_roles(df: DataFrame, label: str = LABEL, keys: tuple[str, ...] = (KEY,)):
    """Categorical and numeric columns derived from the schema, in schema order."""
    order, categorical, numeric = [], [], []
    for f in df.schema.fields:
        if f.name == label or f.name in keys:
            continue
        order.append(f.name)
        (categorical if f.dataType.simpleString() == "string" else numeric).append(f.name)
    return order, categorical, numeric


def feature_table_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of type-derived features, in schema order."""
    clean = clean_records(spark, data_dir).drop("label")
    order, categorical, numeric = auto_feature_roles(clean)
    model = FT.fit_features(clean, categorical, numeric, order=order)
    return FT.vector_entries(model.transform(clean), [KEY, "label"])


# Reference SQL (DuckDB) stating what the census jobs return, used by the tests.
_LABEL_TEXT = r"regexp_replace(trim(income), '\.$', '')"

CENSUS_PROJECT_COLUMNS_SQL = "SELECT record_id, age, education_num, hours_per_week, income FROM census_rows"

CENSUS_BAND_FILTER_SQL = f"""
SELECT record_id, hours_per_week, {_LABEL_TEXT} AS income
FROM census_rows WHERE hours_per_week > 65 AND hours_per_week < 69
"""

KEYED_RANDOM_SPLIT_SQL = """
SELECT record_id,
       CASE WHEN ('0x' || substr(md5('122423:' || record_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS split
FROM census_rows
"""

LABEL_INDEX_SQL = f"""
WITH t AS (SELECT {_LABEL_TEXT} AS income FROM census_rows WHERE income IS NOT NULL)
SELECT income, count(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY count(*) DESC, income) - 1)::DOUBLE AS label
FROM t GROUP BY income
"""

_CATEGORY_COUNTS_SQL = """
WITH long AS (
  UNPIVOT (SELECT trim(workclass) AS workclass, trim(education) AS education,
                  trim(marital_status) AS marital_status, trim(occupation) AS occupation,
                  trim(relationship) AS relationship, trim(race) AS race, trim(sex) AS sex,
                  trim(native_country) AS native_country FROM census_rows)
  ON workclass, education, marital_status, occupation, relationship, race, sex, native_country
  INTO NAME "column" VALUE value),
counts AS (SELECT "column", value, count(*)::BIGINT AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
indexed AS (
  SELECT "column", value, n,
         (row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1)::INTEGER AS idx
  FROM counts)
"""

CATEGORY_INDEX_SQL = _CATEGORY_COUNTS_SQL + 'SELECT "column", value, n, idx FROM indexed'

_FEATURE_NULL = " OR ".join(f"{c} IS NULL" for c in FEATURES)

_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN income IS NULL THEN 'null_label'
               WHEN {_LABEL_TEXT} NOT IN ('<=50K', '>50K') THEN 'bad_label'
               WHEN {_FEATURE_NULL} THEN 'null_feature' END AS reason
FROM census_rows
"""

CENSUS_VALIDATE_QUARANTINE_SQL = f"SELECT record_id, reason FROM ({_QUARANTINE_SQL}) WHERE reason IS NOT NULL"

CENSUS_CLEAN_TABLE_SQL = f"""
SELECT record_id, {", ".join(f"trim({c}) AS {c}" if c in CATEGORICAL else c for c in FEATURES)},
       {_LABEL_TEXT} AS income,
       CASE WHEN {_LABEL_TEXT} = '>50K' THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM ({_QUARANTINE_SQL}) WHERE reason IS NULL
"""

ONE_HOT_SPARSE_SQL = _CATEGORY_COUNTS_SQL + """,
sizes AS (SELECT "column", (count(*) - 1)::INTEGER AS size FROM indexed GROUP BY "column"),
records AS (
  UNPIVOT (SELECT record_id, trim(workclass) AS workclass, trim(education) AS education,
                  trim(marital_status) AS marital_status, trim(occupation) AS occupation,
                  trim(relationship) AS relationship, trim(race) AS race, trim(sex) AS sex,
                  trim(native_country) AS native_country FROM census_rows)
  ON workclass, education, marital_status, occupation, relationship, race, sex, native_country
  INTO NAME "column" VALUE value)
SELECT r.record_id, r."column", i.idx, s.size, CASE WHEN i.idx < s.size THEN i.idx END AS position
FROM records r JOIN indexed i USING ("column", value) JOIN sizes s USING ("column")
"""

ASSEMBLE_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT record_id, {i}::INTEGER AS position, {c}::DOUBLE AS value FROM census_rows "
    f"WHERE {' AND '.join(f'{n} IS NOT NULL' for n in NUMERIC)}"
    for i, c in enumerate(NUMERIC))


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i}::INTEGER AS position, '{f.name}' AS name, '{f.dataType.simpleString()}' AS spark_type, "
    f"count(*)::BIGINT AS n_rows, {len(CENSUS_SCHEMA.fields)}::INTEGER AS n_columns, "
    f"count(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS n_null FROM census_rows"
    for i, f in enumerate(CENSUS_SCHEMA.fields))


def _feature_table_sql(order: list[str]) -> str:
    """Reference SQL of the non-zero entries of the feature vector in ``order``."""
    kept = f"SELECT * FROM ({_QUARANTINE_SQL}) WHERE reason IS NULL"
    unpivot_cols = ", ".join(f"trim({c}) AS {c}" for c in CATEGORICAL)
    blocks = []
    offset = "0"
    for c in order:
        if c in CATEGORICAL:
            blocks.append(
                f"SELECT record_id, ({offset}) + i.idx AS position, 1.0 AS value FROM kept_long k "
                f"JOIN idx i ON i.\"column\" = '{c}' AND i.value = k.value "
                f"WHERE k.\"column\" = '{c}' AND i.idx < (SELECT size FROM sizes WHERE \"column\" = '{c}')")
            offset = f"{offset} + (SELECT size FROM sizes WHERE \"column\" = '{c}')"
        else:
            blocks.append(f"SELECT record_id, ({offset}) AS position, {c}::DOUBLE AS value FROM kept "
                          f"WHERE {c} <> 0")
            offset = f"{offset} + 1"
    return f"""
WITH kept AS ({kept}),
kept_long AS (
  UNPIVOT (SELECT record_id, {unpivot_cols} FROM kept)
  ON {", ".join(CATEGORICAL)} INTO NAME "column" VALUE value),
counts AS (SELECT "column", value, count(*) AS n FROM kept_long GROUP BY ALL),
idx AS (SELECT "column", value,
               row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS idx FROM counts),
sizes AS (SELECT "column", count(*) - 1 AS size FROM counts GROUP BY "column"),
labels AS (SELECT {_LABEL_TEXT} AS income, (row_number() OVER (ORDER BY count(*) DESC, {_LABEL_TEXT}) - 1)::DOUBLE AS label
           FROM kept GROUP BY 1),
entries AS ({" UNION ALL ".join(blocks)})
SELECT e.record_id, l.label, e.position::INTEGER AS position, e.value::DOUBLE AS value
FROM entries e JOIN kept k USING (record_id)
JOIN labels l ON l.income = regexp_replace(trim(k.income), '\\.$', '')
"""


FEATURE_TABLE_EXPLICIT_SQL = _feature_table_sql(CATEGORICAL + NUMERIC)
FEATURE_TABLE_AUTO_SQL = _feature_table_sql(FEATURES)
