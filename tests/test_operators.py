"""Operators on small made-up inputs, with brute-force expectations."""

import random
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators import frames, histogram, joins, profile, shares


def _dist(spark, counts):
    return spark.createDataFrame(list(counts.items()), "order_status string, status_count bigint")


def test_rollup_share_boundary(spark):
    out = shares.long_tail_rollup(_dist(spark, {"a": 94, "b": 3, "c": 2, "d": 1})).collect()
    assert [(r.position, r.slice, r.is_other, r.value) for r in out] == [
        (1, "a", False, 94),
        (2, "b", False, 3),
        (3, "Other", True, 3),
    ]
    assert out[2].label == "Other\n3 (3.0%)\n---\nc: 2 (2.0%)\nd: 1 (1.0%)"
    assert out[0].label == "a\n94 (94.0%)"


def test_rollup_without_tail_and_real_other_key(spark):
    out = shares.long_tail_rollup(_dist(spark, {"Other": 60, "x": 40})).collect()
    assert [(r.slice, r.is_other) for r in out] == [("Other", False), ("x", False)]


def test_rollup_single_member_and_none_key(spark):
    df = spark.createDataFrame([("a", 99), (None, 1)], "order_status string, status_count bigint")
    out = shares.long_tail_rollup(df).collect()
    assert out[-1].label == "Other\n1 (1.0%)\n---\nNone: 1 (1.0%)"
    assert sum(r.value for r in out) == 100


def test_summary_row_and_split(spark):
    df = _dist(spark, {"a": 97, "b": 3})
    split = {r.order_status: r.is_major for r in shares.threshold_split(df).collect()}
    assert split == {"a": True, "b": True}
    assert shares.append_summary_row(df).count() == 2
    df = _dist(spark, {"a": 98, "b": 1, "c": 1})
    rows = shares.append_summary_row(df).collect()
    assert sorted(rows) == sorted([("a", 98, False), ("Other", 2, True)])


def test_ordered_concat_and_total_on_empty(spark):
    empty = spark.createDataFrame([], "order_status string, status_count bigint")
    assert shares.ordered_concat(empty).collect()[0][0] == ""
    assert shares.global_total(empty).collect()[0][0] == 0
    df = _dist(spark, {"b": 2, "a": 2, "c": 5})
    assert shares.ordered_concat(df).collect()[0][0] == "c: 5\na: 2\nb: 2"


def _prices(spark, values, dtype="decimal(12,2)"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "price double").select(F.col("price").cast(dtype).alias("price"))


def test_histogram_edges(spark):
    out = histogram.histogram(_prices(spark, [0, 2, 100, None]), "price").collect()
    assert len(out) == 50
    nonzero = {r.bin: r.frequency for r in out if r.frequency}
    assert nonzero == {0: 1, 1: 1, 49: 1}
    assert out[0].bin_lower == 0.0 and out[-1].bin_upper == 100.0 and out[1].bin_lower == 2.0


def test_histogram_constant_column_and_empty(spark):
    out = histogram.histogram(_prices(spark, [5, 5]), "price").collect()
    assert out[0].bin_lower == 4.5 and out[-1].bin_upper == 5.5
    assert {r.bin: r.frequency for r in out if r.frequency} == {25: 2}
    assert histogram.histogram(_prices(spark, [None]), "price").count() == 0


def test_histogram_view_keeps_range_and_counts(spark):
    full = histogram.histogram(_prices(spark, [1, 1000]), "price", view=None).collect()
    view = histogram.histogram(_prices(spark, [1, 1000]), "price", view=(0, 50)).collect()
    assert [r.bin for r in view] == [0, 1, 2]
    assert view == full[:3]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-10_000, max_value=10_000), min_size=1, max_size=60), st.integers(1, 12))
def test_histogram_matches_numpy(spark, cents, bins):
    values = [c / 100 for c in cents]
    got = [r.frequency for r in histogram.histogram(_prices(spark, values), "price", bins=bins).collect()]
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    # exact bin index on integer cents, the rule numpy approximates in floats
    lo_c, hi_c = round(lo * 100), round(hi * 100)
    want = [0] * bins
    for c in cents:
        want[min((c - lo_c) * bins // (hi_c - lo_c), bins - 1)] += 1
    assert got == want
    assert sum(got) == len(values)


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 4, 10)], "v bigint")
    out = profile.numeric_column_profile(df).collect()
    assert out == [("v", 1.0, 3.0, 10.0)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=80))
def test_exact_median_with_narrowing_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    # a tiny slice limit forces the bracketing passes
    row = profile.numeric_column_profile(df, max_slice=3).collect()[0]
    present = [v for v in values if v is not None]
    if not present:
        assert row[1:] == (None, None, None)
    else:
        assert row.median_value == pytest.approx(float(np.percentile(present, 50)))
        assert (row.min_value, row.max_value) == (min(present), max(present))


def test_approximate_median_rank_error(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 10**6) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    med = profile.numeric_column_profile(df, approx=True).collect()[0].median_value
    ranks = sorted(values)
    lo = sum(1 for v in ranks if v < med)
    hi = sum(1 for v in ranks if v <= med)
    assert med in set(values)
    assert lo - 0.01 * len(values) <= len(values) / 2 <= hi + 0.01 * len(values)


def test_colour_scale_anchors(spark):
    df = spark.createDataFrame([(v,) for v in (0, 5, 10, 20, 30, None)], "v bigint")
    out = [r.v_color for r in profile.color_scale(df).collect()]
    assert out == ["AA0000", "D58000", "FFFF00", "80D500", "00AA00", None]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert {r.v_color for r in profile.color_scale(const).collect()} == {"FFFF00"}


def test_numeric_columns_skip_booleans_and_ids(spark):
    df = spark.createDataFrame([(1, 2.0, True, "x")], "order_id bigint, v double, b boolean, s string")
    assert profile.numeric_columns(df) == ["order_id", "v"]
    assert profile.numeric_columns(df, exclude_ids=True) == ["v"]


def test_ranks_within_period_have_no_gaps(spark):
    import datetime as dt

    m = dt.date(2022, 1, 1)
    rows = [(m, "B", 5.0), (m, "A", 5.0), (m, None, 1.0), (m, "C", None), (dt.date(2022, 2, 1), "A", 1.0)]
    df = spark.createDataFrame(rows, "month date, customer_state string, total_sales double")
    got = {(r.month.month, r.customer_state): r.rank_in_period for r in frames.rank_within_period(df).collect()}
    assert got == {(1, "C"): 1, (1, "A"): 2, (1, "B"): 3, (1, None): 4, (2, "A"): 1}
    fr = frames.time_frames(df).collect()
    assert {r.frame for r in fr} == {"2022-01", "2022-02"}


def test_month_range_is_inclusive_and_drops_null(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.date(2021, 12, 1),), (dt.date(2022, 1, 1),), (dt.date(2022, 12, 1),), (None,)], "month date"
    )
    assert frames.month_range_filter(df).count() == 2


def test_broadcast_only_small_lookups(spark, monkeypatch):
    lookup = spark.range(10).withColumnRenamed("id", "k")
    rows = spark.range(1000).withColumnRenamed("id", "k")

    def hint(df):
        return "strategy=broadcast" in rows.join(df, "k")._jdf.queryExecution().optimizedPlan().toString()

    assert hint(joins.broadcast_if_small(lookup))
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 10)
    assert joins.broadcast_if_small(lookup) is lookup
    assert not hint(joins.broadcast_if_small(lookup))


def test_sketch_median_query_is_within_rank_error(spark, data_root):
    import os

    from marketlens.plans import catalog

    d = os.path.join(data_root, "sf0.01")
    got = {r.column_name: r for r in catalog.numeric_column_profile_approx(spark, d).collect()}
    basket = catalog.basket_size_vs_value(spark, d).collect()
    for col in ("product_count", "total_order_value"):
        values = sorted(float(r[col]) for r in basket if r[col] is not None)
        n = len(values)
        med = got[col].median_value
        below = sum(1 for v in values if v < med)
        upto = sum(1 for v in values if v <= med)
        assert med in set(values)
        assert below - 0.01 * n <= n / 2 <= upto + 0.01 * n
        assert (got[col].min_value, got[col].max_value) == (values[0], values[-1])


@pytest.mark.parametrize(
    "numbers",
    [[7.0] * 50, [1.0] * 40 + [2.0, 3.0, 4.0] + [9.0] * 40, [1.0] * 30 + [5.0] * 30, [float(i * i) for i in range(101)]],
)
def test_median_of_repeated_and_distinct_values_in_small_slices(spark, numbers):
    df = spark.createDataFrame([(v,) for v in numbers], "v double")
    (_, low, median, high), = profile.profile_rows(df, max_slice=2)
    assert (low, median, high) == (min(numbers), statistics.median(numbers), max(numbers))
