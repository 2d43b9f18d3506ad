"""Column functions: stripping, amounts, null-aware sums and reporting periods."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.functions import amount, reporting_period, sum_if_exists, ustrip
from marketlake.functions.periods import period_of, quarter_end

SPACES = [chr(c) for c in range(0x110000) if chr(c).isspace()]


def test_ustrip_removes_exactly_what_python_strips(spark):
    samples = [s + "A b" + s for s in SPACES] + ["​X​", "﻿Y", "", "  "]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(ustrip(F.col("s"))).collect()]
    assert got == [s.strip() for s in samples]


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.sampled_from(SPACES + list("ab1.-")), max_size=12))
def test_ustrip_property(spark, text):
    got = spark.createDataFrame([(text,)], "s string").select(ustrip(F.col("s"))).first()[0]
    assert got == text.strip()


def test_amounts(spark):
    cases = [
        (" 1200 ", "1200.000000"),
        ("-3.5", "-3.500000"),
        (" 12\n", "12.000000"),
        ("1,200", None),
        ("12.", None),
        ("", None),
        (None, None),
        ("1e5", None),
        ("Full amount", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [None if r[0] is None else str(r[0]) for r in df.select(amount(F.col("s"))).collect()]
    assert got == [w for _, w in cases]


def test_sum_if_exists(spark):
    df = spark.createDataFrame([(None, None), (1, None), (5, -5)], "a int, b int")
    got = [r[0] for r in df.select(sum_if_exists(F.col("a"), F.col("b"))).collect()]
    assert got == [None, 1, 0]
    assert spark.range(1).select(sum_if_exists()).first()[0] is None


def test_reporting_period(spark):
    dates = ["2025-01-01", "2025-03-31", "2025-04-01", "2025-07-01", "2025-12-31", "2025-05-12"]
    want = [("2024", "TW4"), ("2024", "TW4"), ("2025", "TW1"), ("2025", "TW2"), ("2025", "TW3"), ("2025", "TW1")]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in dates], "d date")
    tahun, triwulan = reporting_period(F.col("d"))
    got = [(r[0], r[1]) for r in df.select(tahun, triwulan).collect()]
    assert got == want
    assert [period_of(d) for d in dates] == want


def test_quarter_end(spark):
    rows = [("2024", "TW1"), ("2024", "TW4"), ("2024", "TW5"), ("24", "TW1"), (None, "TW2")]
    df = spark.createDataFrame(rows, "t string, q string")
    got = [r[0] for r in df.select(quarter_end(F.col("t"), F.col("q"))).collect()]
    assert got == [dt.date(2024, 3, 31), dt.date(2024, 12, 31), None, None, None]


def test_bar_ids(spark):
    import hashlib

    from marketlake.functions import bar_id

    df = spark.createDataFrame([("ABCD", dt.date(2025, 5, 12))], "t string, d date")
    stable = df.select(bar_id(F.col("t"), F.col("d"))).first()[0]
    assert stable == hashlib.sha256(b"ABCD:2025-05-12").hexdigest()[:24]
    random_ids = [r[0] for r in df.select(bar_id(F.col("t"), F.col("d"), stable=False)).collect()]
    assert len(random_ids[0]) == 24 and int(random_ids[0], 16) >= 0
