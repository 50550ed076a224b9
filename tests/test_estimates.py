"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from weldledger.plans import profile, reports


def test_sketches_merge(spark):
    users = spark.range(0, 5000).select(F.concat(F.lit("u"), (F.col("id") % 3000).cast("string")).alias("u"), (F.col("id") % 2).alias("half"))
    per_half = users.groupBy("half").agg(F.hll_sketch_agg("u").alias("s"))
    merged = per_half.agg(F.hll_sketch_estimate(F.hll_union_agg("s")).alias("e")).first().e
    assert abs(merged - 3000) <= 150


def test_facet_cardinality(spark, sf001):
    from weldledger.operators.quality import unpivot_text
    from weldledger.plans.register import cleaned_joints

    est = profile.approx_facet_cardinality(spark, sf001)
    cells = unpivot_text(cleaned_joints(spark, sf001), ["snapshot_id"])
    exact = cells.filter("value IS NOT NULL AND value <> ''").groupBy("snapshot_id", "column_name").agg(
        F.count_distinct("value").alias("distinct_values")
    )
    for r in est.join(exact, ["snapshot_id", "column_name"]).collect():
        n = r.distinct_values
        assert r.approx_distinct == n if n < 100 else abs(r.approx_distinct - n) <= 0.05 * n


def test_weight_quantiles(spark, sf001):
    from weldledger.operators.joints import weight_expr

    est = reports.approx_weight_quantiles_by_area(spark, sf001)
    rows = reports.current(spark, sf001).select("site", "area", weight_expr().cast("double").alias("w")).filter("w > 0")
    groups = {}
    for r in rows.collect():
        groups.setdefault((r.site, r.area), []).append(r.w)
    for r in est.collect():
        ws = sorted(groups[(r.site, r.area)])
        n = len(ws)
        assert r.rows == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for w in ws if w < v)
            hi = sum(1 for w in ws if w <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
