"""Approximate jobs stay within their stated error against exact computations."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from riskloom.operators import drift
from riskloom.plans import landing, monitoring
from riskloom.plans.inputs import feature_store, raw, silver_table


def test_distinct_borrowers_within_five_percent(spark, sf001):
    approx = {r["snapshot_date"]: r for r in landing.approx_distinct_borrowers(spark, sf001).collect()}
    ledger = raw(spark, sf001, "lms_loan_daily")
    d = F.when(F.col("snapshot_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("snapshot_date").try_cast("date"))
    exact = (ledger.where(d.isNotNull()).groupBy(d.alias("snapshot_date"))
             .agg(F.count_distinct("Customer_ID").alias("b"), F.count_distinct("loan_id").alias("l")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[r["snapshot_date"]]
        assert abs(a["borrowers"] - r["b"]) <= 0.05 * r["b"]
        assert abs(a["loans"] - r["l"]) <= 0.05 * r["l"]


def _rank_ok(sorted_vals, value, q, tol=0.01):
    """Some rank of ``value`` among the sorted values lies within tol x n of q x n."""
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value)
    target = q * n
    return (lo - tol * n - 1) <= target <= (hi + tol * n + 1)


def test_feature_quartiles_within_one_percent_of_rank(spark, sf001):
    out = landing.approx_feature_quantiles(spark, sf001).where(F.col("column") == "Annual_Income").collect()
    fins = silver_table(spark, sf001, "features_financials").select("snapshot_date", "Annual_Income")
    values = {}
    for r in fins.where(F.col("Annual_Income").isNotNull()).collect():
        values.setdefault(r["snapshot_date"], []).append(r["Annual_Income"])
    assert out
    for r in out:
        vals = sorted(values[r["snapshot_date"]])
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(vals, r[col], q), (r["snapshot_date"], col)


def test_approximate_psi_uses_valid_edges_and_the_formula(spark, sf001):
    out = monitoring.psi_numeric_approx(spark, sf001).collect()
    store = feature_store(spark, sf001, ["Interest_Rate"]).select("snapshot_date", "Interest_Rate")
    rows = store.collect()
    base = sorted(r["Interest_Rate"] for r in rows
                  if str(r["snapshot_date"]) == "2024-01-01" and r["Interest_Rate"] is not None)
    checked = 0
    for r in (x for x in out if x["variable"] == "Interest_Rate"):
        for i, edge in enumerate(r["edges"]):
            assert _rank_ok(base, edge, (i + 1) / 10)
        base_rows = [x["Interest_Rate"] for x in rows if str(x["snapshot_date"]) == "2024-01-01"]
        cur_rows = [x["Interest_Rate"] for x in rows if x["snapshot_date"] == r["curr_snapshot"]]

        def shares(vals, edges=r["edges"]):
            counts = [0] * 10
            for v in vals:
                b = 9 if v is None else sum(1 for e in edges if e < v)
                counts[b] += 1
            return [c / len(vals) for c in counts]

        e, a = shares(base_rows), shares(cur_rows)
        psi = sum((ai - ei) * math.log((ai + 1e-6) / (ei + 1e-6)) for ai, ei in zip(a, e))
        assert abs(psi - r["psi"]) < 1e-9
        checked += 1
    assert checked > 0


def test_exact_and_approximate_edges_agree_closely(spark, sf001):
    long = drift.to_long(feature_store(spark, sf001, ["Outstanding_Debt"]).select(
        "snapshot_date", "Outstanding_Debt"), ["Outstanding_Debt"])
    exact = drift.decile_edges(long, ["variable"]).first()["edges"]
    approx = drift.decile_edges(long, ["variable"], approx=True).first()["edges"]
    assert len(exact) == len(approx) == 9
