"""Results that must not change when an input is large enough for range boundaries to be sampled."""

import datetime as dt

import pytest

from weldledger.functions.dates import normalize_dates
from weldledger.operators.numbering import number_rows


def test_numbers_have_no_gaps_on_many_wide_rows(spark):
    rows = spark.range(600_000).selectExpr("id * 7919 % 1000003 as row_id", "md5(string(id)) as other")
    got = number_rows(rows, ["row_id"], partitions=16).selectExpr(
        "count(distinct serial_no) n", "min(serial_no) low", "max(serial_no) high"
    )
    assert tuple(got.first()) == (600_000, 1, 600_000)


@pytest.mark.parametrize("full", [False, True])
def test_every_month_name(spark, full):
    names = "January February March April May June July August September October November December".split()
    rows = [(i, f"5-{(n if full else n[:3]).upper()}-2024") for i, n in enumerate(names, 1)]
    df = spark.createDataFrame(rows, "month int, weld_date string")
    got = {r.month: r.weld_date for r in normalize_dates(df).collect()}
    assert got == {m: dt.date(2024, m, 5).strftime("%d-%m-%Y") for m in range(1, 13)}
