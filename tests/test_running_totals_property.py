"""Running totals equal plain Python prefix sums for any grouping and slicing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from modelyard.operators import metrics as M

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 50), st.integers(0, 9)),
    min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 9), descending=st.booleans())
def test_running_totals_match_prefix_sums(spark, rows, parts, descending):
    df = spark.createDataFrame(rows, "g string, s long, c long")
    got = {(r.g, r.s): (r.cum_c, r.cum_rows)
           for r in M.running_totals(df, ["g"], "s", ["c"], descending=descending, num_parts=parts).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: r[1], reverse=descending)
        total = 0
        for i, (_, s, c) in enumerate(ordered, start=1):
            total += c
            expected[(g, s)] = (total, i)
    assert got == expected
