"""The census CSV reader: padded fields, hyphenated headers, '?' values, empty fields."""

from __future__ import annotations

import os
import tempfile

import pytest

from modelyard.sources.census import read_census_csv


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_padded_hyphenated_csv(spark):
    # Made-up records in the layout of the census source file.
    path = _write("age, work-class, hours-per-week, native-country, income\n"
                  " 61, Private , 22, Portugal, <=50K\n"
                  " 72, ?, 9, \"Bonaire, Saba\" , >50K.\n"
                  " 19, , 31, Côte-Bleue, <=50K\n")
    df = read_census_csv(spark, path)
    assert df.columns == ["age", "work_class", "hours_per_week", "native_country", "income"]
    assert dict(df.dtypes)["age"] == "int"
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(19, None, 31, "Côte-Bleue", "<=50K"),
                    (61, "Private", 22, "Portugal", "<=50K"),
                    (72, "?", 9, "Bonaire, Saba", ">50K.")]


def test_colliding_names_fail(spark):
    path = _write("a-b,a_b\n1,2\n")
    with pytest.raises(ValueError):
        read_census_csv(spark, path)
