"""Gapless numbering must not depend on how the input is split."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weldledger.operators.numbering import number_rows


@settings(max_examples=8, deadline=None)
@given(ids=st.lists(st.integers(min_value=-(2**40), max_value=2**40), min_size=0, max_size=200, unique=True),
       parts=st.integers(min_value=1, max_value=7))
def test_serials_follow_order_under_any_partitioning(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "row_id bigint").repartition(parts)
    got = sorted((r.row_id, r.serial_no) for r in number_rows(df, ["row_id"], partitions=parts + 1).collect())
    assert got == list(zip(sorted(ids), range(1, len(ids) + 1)))


def test_numbering_within_groups(spark):
    rows = [(g, i) for g in ("a", "b", "c") for i in range(50)]
    df = spark.createDataFrame(rows, "g string, v bigint").repartition(5)
    out = number_rows(df, ["v"], "n", by=["g"], partitions=4)
    got = {(r.g, r.v): r.n for r in out.collect()}
    assert all(got[(g, i)] == i + 1 for g, i in rows)


def test_filter_then_number_is_gapless(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "row_id").filter(F.col("row_id") % 3 == 0)
    serials = sorted(r.serial_no for r in number_rows(df, ["row_id"]).collect())
    assert serials == list(range(1, 335))
