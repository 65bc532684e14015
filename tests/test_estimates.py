"""Approximate, sampled and learned answers checked against brute force over the tables."""

import math

from pyspark.sql import functions as F

from chargeline.plans import archive
from chargeline.plans.vehicles import all_silver_rows


def test_approx_distinct_within_bound(spark, odd):
    est = {r.make: (r.vehicles_estimate, r.rows) for r in archive.approx_distinct_vehicles_by_make(spark, odd).collect()}
    exact = {r.make: (r.v, r.n) for r in all_silver_rows(spark, odd).groupBy("make").agg(
        F.count_distinct("dol_vehicle_id").alias("v"), F.count(F.lit(1)).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for make, (v, n) in exact.items():
        assert abs(est[make][0] - v) <= 0.1 * v + 1 and est[make][1] == n


def test_heavy_vin_prefixes_exact(spark, odd):
    rows = all_silver_rows(spark, odd).where(F.col("vin_1_10").isNotNull())
    n = rows.count()
    counts = {r.vin_1_10: r["count"] for r in rows.groupBy("vin_1_10").count().collect()}
    got = {r.vin_1_10: r.rows_estimate for r in archive.heavy_vin_prefixes(spark, odd).collect()}
    assert got == {k: v for k, v in counts.items() if v >= 0.01 * n}
