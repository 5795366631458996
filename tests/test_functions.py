"""Column expressions: exact rounding, labels and wall-clock time."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions import (
    currency_text,
    elapsed_seconds,
    month_label,
    month_start,
    percent_text,
    rounded_quotient,
    share_label,
)


def _one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_percent_text_uses_exact_binary_value(spark):
    values = [6.25, 0.15, 0.25, 0.35, 2.675, 99.95, 100.0, 0.0, 0.05, 1 / 3 * 100]
    got = _one(spark, percent_text("p"), [(v,) for v in values], "p double")
    assert got == [f"{v:.1f}" for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=100, allow_nan=False), min_size=1, max_size=50))
def test_percent_text_matches_python_format(spark, values):
    got = _one(spark, percent_text("p"), [(v,) for v in values], "p double")
    assert got == [f"{v:.1f}" for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_share_of_counts_matches_python(spark, pairs):
    rows = [(n, n + d) for n, d in pairs]
    got = _one(spark, percent_text(F.col("n") / F.col("t") * 100), rows, "n bigint, t bigint")
    assert got == [f"{n / t * 100:.1f}" for n, t in rows]


def test_share_label_and_none(spark):
    got = _one(spark, share_label("k", "n", "p"), [("delivered", 903, 90.3), (None, 1, 0.1)],
               "k string, n bigint, p double")
    assert got == ["delivered\n903 (90.3%)", "None\n1 (0.1%)"]


def test_currency_text(spark):
    got = _one(spark, currency_text("x"), [(1234.5,), (0.0,), (-1234.5,), (None,), (1e7,)], "x double")
    assert got == ["$1,234.50", "$0.00", "$-1,234.50", None, "$10,000,000.00"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**20, 10**20), st.integers(1, 10**12)), min_size=1, max_size=30))
def test_rounded_quotient_is_exact_half_away(spark, pairs):
    rows = [(str(n), str(d)) for n, d in pairs]
    got = _one(spark, rounded_quotient(F.col("n").cast("decimal(38,0)"), F.col("d").cast("decimal(38,0)")),
               rows, "n string, d string")

    def want(n, d):
        q, r = divmod(abs(n), d)
        q += 1 if 2 * r >= d else 0
        return -q if n < 0 else q

    assert [int(g) for g in got] == [want(n, d) for n, d in pairs]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Europe/Berlin", "Pacific/Kiritimati"])
def test_wall_clock_expressions_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 2022-10-30 in Berlin and 2018-11-04 in Sao Paulo have daylight-saving shifts
        rows = [(dt.datetime(2022, 10, 31, 0, 30), dt.datetime(2022, 10, 29, 23, 30)),
                (dt.datetime(2018, 11, 4, 0, 30), dt.datetime(2018, 11, 3, 23, 30))]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        out = df.select(
            month_start("a").alias("m"), month_label("b").alias("l"), elapsed_seconds("a", "b").alias("s")
        ).collect()
        assert [(r.m, r.l, float(r.s)) for r in out] == [
            (dt.date(2022, 10, 1), "2022-10", 90000.0),
            (dt.date(2018, 11, 1), "2018-11", 3600.0),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

