"""Census-style training records: schema, column roles and the CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from modelyard.operators.prep import normalize_columns, trim_strings

# Categorical feature columns, in the order their one-hot blocks are assembled.
CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship",
               "race", "sex", "native_country"]
# Numeric feature columns, in the order they follow the one-hot blocks.
NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
# The 14 features in the order of the source file.
FEATURES = ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
            "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
            "hours_per_week", "native_country"]
LABEL = "income"
KEY = "record_id"

# Declared schema of landed census records (the key, 14 features and the label).
CENSUS_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType())]
    + [T.StructField(c, T.IntegerType() if c in NUMERIC else T.StringType()) for c in FEATURES]
    + [T.StructField(LABEL, T.StringType())]
)


def read_census_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read census records from header CSV files.

    White space around every field is trimmed and an empty field is NULL.
    Types are inferred unless ``schema`` is given; declaring it saves the extra
    pass that inference makes over the files.  Hyphens in header names become
    underscores.
    """
    reader = (spark.read.option("header", True)
              .option("ignoreLeadingWhiteSpace", True)
              .option("ignoreTrailingWhiteSpace", True))
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    # Quoted fields keep inner white space in the parser; trim those too.
    return trim_strings(normalize_columns(reader.csv(path)))
