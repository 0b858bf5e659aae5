"""Scoring requests: payloads of JSON arrays of census-style records.

Payloads are parsed with Spark's VARIANT type, which is strict JSON: Python
literal text (single quotes, ``None``, ``True``), truncated text and duplicate
keys do not parse.  The JSON type of every field stays visible, so a missing
field, a JSON null and a value of the wrong type can be told apart without
leaving the JVM.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.sources.census import CATEGORICAL, FEATURES, NUMERIC

# Variant type names that hold a JSON integer.
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def first_deliveries(requests: DataFrame, key: str = "request_id", time_col: str = "received_at") -> DataFrame:
    """One row per request id: the values of its earliest delivery.

    Copies and redeliveries share the id; the aggregation is partial per task,
    so a request stored many times is reduced before the shuffle.
    """
    others = [c for c in requests.columns if c not in (key, time_col)]
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(time_col))
    return (requests.groupBy(key)
            .agg(F.min(time_col).alias(time_col), first.alias("_first"))
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in others], time_col))


def parsed_payload(payload: Column) -> Column:
    """The payload as a VARIANT, or NULL when it is not strict JSON.

    The parser ignores text after a complete value, so the payload is parsed as
    the first element of an array that must end with a marker.  The marker is
    new for every plan, so no payload can contain it.
    """
    mark = uuid.uuid4().hex
    marked = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{mark}"]')))
    parts = F.array(F.try_variant_get(marked, "$", "array<variant>"))
    whole = lambda own: (F.array_size(own) == 2) & (F.try_variant_get(F.get(own, 1), "$", "string") == mark)
    return F.element_at(F.transform(parts, lambda own: F.when(whole(own), F.get(own, 0))), 1)


_BLANKS = re.compile(r"[ \t\n\r]*")


def array_parts(payload: str | None, decoder: json.JSONDecoder) -> list[str] | None:
    """The elements of a JSON array, each exactly as written; None if the text is no such array."""
    try:
        at = _BLANKS.match(payload).end()
        if payload[at] != "[":
            return None
        at = _BLANKS.match(payload, at + 1).end()
        parts: list[str] = []
        while payload[at] != "]" or parts:
            _, end = decoder.raw_decode(payload, at)
            parts.append(payload[at:end])
            at = _BLANKS.match(payload, end).end()
            if payload[at] == "]":
                break
            if payload[at] != ",":
                return None
            at = _BLANKS.match(payload, at + 1).end()
        return parts
    except (TypeError, ValueError, IndexError, RecursionError):
        return None


def element_texts(payload: Column) -> Column:
    """The elements of a JSON array as ``array<string>``: fields, their order and numbers stay as sent.

    A parsed value has lost how it was written, so the text itself is cut,
    Arrow-batched.  NULL where the payload is no array.
    """
    @F.arrow_udf("array<string>")
    def cut(payloads: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=str)
        return pa.array([array_parts(payload, decoder) for payload in payloads.to_pylist()], pa.list_(pa.string()))

    return cut.asNondeterministic()(payload)  # keeps the optimiser from moving it into other expressions


def payload_elements(variant: Column) -> Column:
    """The elements of a JSON array as an array of VARIANT (NULL if not an array)."""
    return F.try_variant_get(variant, "$", "array<variant>")


def element_fields(element: Column) -> Column:
    """The fields of an object element as ``map<string, variant>`` (NULL if not an object).

    Computing it once per element lets every field check be a map lookup.
    """
    return F.try_variant_get(element, "$", "map<string,variant>")


def field_type(fields: Column, name: str) -> Column:
    """JSON type of a field: NULL if absent, 'VOID' for null, else the variant type."""
    return F.schema_of_variant(fields[name])


def type_column(name: str) -> str:
    """Name of the field holding a feature's JSON type in ``checked_elements``."""
    return f"_type_{name}"


def _value(field: Column, kind: Column, name: str) -> Column:
    """The field as its feature's type; NULL if absent, null or of another JSON type."""
    if name in NUMERIC:
        return F.when(kind.isin(_INTEGER_TYPES), F.try_variant_get(field, "$", "int"))
    return F.when(kind == "STRING", F.try_variant_get(field, "$", "string"))


def _reason(element: Column, vocabulary: dict[str, list[str]] | None) -> Column:
    """Why an element cannot be scored, from its field types and feature values."""
    missing = F.lit(False)
    nulls = F.lit(False)
    wrong = F.lit(False)
    for c in FEATURES:
        missing = missing | element[type_column(c)].isNull()
        nulls = nulls | (element[type_column(c)] == "VOID")
        wrong = wrong | element[c].isNull()
    reason = (F.when(~element["is_object"], F.lit("not_object"))
              .when(missing, F.lit("missing_field"))
              .when(nulls, F.lit("null_field"))
              .when(wrong, F.lit("wrong_type")))
    if vocabulary:
        unseen = F.lit(False)
        for c in CATEGORICAL:
            # The vocabulary is the fitted model's own category list: small and
            # already on the driver, so it travels with the expression.
            unseen = unseen | ~element[c].isin(vocabulary[c])
        reason = reason.when(unseen, F.lit("unseen_category"))
    return reason


def checked_elements(elements: Column, vocabulary: dict[str, list[str]] | None = None,
                     texts: Column | None = None) -> Column:
    """Per element of an ``array<variant>``: struct(input, reason, the 14 typed features).

    ``input`` is the element's own entry of ``texts``, its JSON text as sent;
    without one, the parsed element written anew.  ``reason`` is the first reason the
    element cannot be scored, or NULL: 'not_object', 'missing_field',
    'null_field', 'wrong_type' and, when a vocabulary of seen category values
    is given, 'unseen_category' (compared exactly: case and spaces count).
    The features are JSON integers as int and JSON strings as string; a
    missing field, a null or another JSON type gives NULL.

    The work is staged in chained array transforms so that each element's
    field map, field types and values are computed once, and the result is
    exploded by the caller: the generator keeps the optimiser from copying the
    checks into every column that uses them.
    """
    sent = F.array().cast("array<string>") if texts is None else texts
    with_fields = F.transform(elements, lambda e, i: F.struct(
        F.coalesce(F.get(sent, i), F.to_json(e)).alias("input"), element_fields(e).alias("fields")))
    with_types = F.transform(with_fields, lambda s: F.struct(
        s["input"].alias("input"), s["fields"].alias("fields"),
        *[field_type(s["fields"], c).alias(type_column(c)) for c in FEATURES]))

    with_values = F.transform(with_types, lambda s: F.struct(
        s["input"].alias("input"), s["fields"].isNotNull().alias("is_object"),
        *[s[type_column(c)].alias(type_column(c)) for c in FEATURES],
        *[_value(s["fields"][c], s[type_column(c)], c).alias(c) for c in FEATURES]))
    return F.transform(with_values, lambda s: F.struct(
        s["input"].alias("input"), _reason(s, vocabulary).alias("reason"), *[s[c].alias(c) for c in FEATURES]))


def request_json_scan(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of the first delivery of every request, in array order, with the request's columns in ``keep``."""
    distinct = first_deliveries(requests.select(*dict.fromkeys(["request_id", "received_at", "payload", *keep])))
    checked = checked_elements(payload_elements(parsed_payload(F.col("payload"))))
    rows = distinct.select("request_id", *keep, F.posexplode(checked).alias("pos", "c"))
    return rows.select("request_id", *keep, F.col("pos").cast("int").alias("pos"), *[F.col(f"c.{f}").alias(f) for f in FEATURES])
