"""Point-in-time features and delayed labels on small made-up histories."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from riskloom.config import ACTIVITY_MEASURES
from riskloom.operators import gold, ledger

D = datetime.date
TS = datetime.datetime(2024, 1, 1)


def _clicks(spark, values):
    """Activity rows of customer C: {month: fe_1 value}; other measures null."""
    rows = []
    for m, v in values.items():
        rows.append(("C", m, float(v), *([None] * (len(ACTIVITY_MEASURES) - 1)), TS))
    cols = ["Customer_ID", "snapshot_date", *ACTIVITY_MEASURES, "extract_ts"]
    schema = "Customer_ID string, snapshot_date date, " + ", ".join(f"{c} double" for c in ACTIVITY_MEASURES) \
        + ", extract_ts timestamp"
    return spark.createDataFrame(rows, schema).select(*cols)


def _loans(spark, start):
    return spark.createDataFrame([("C", start)], "Customer_ID string, loan_start_date date")


def test_three_month_lookback(spark):
    clicks = _clicks(spark, {D(2023, 1, 1): 100, D(2023, 2, 1): 10, D(2023, 3, 1): 20, D(2023, 4, 1): 30,
                             D(2023, 5, 1): 999})
    r = gold.lookback_activity(clicks, _loans(spark, D(2023, 5, 1))).first()
    assert (r["avg_fe_1_L3M"], r["sum_fe_1_L3M"], r["fe_1_LM"]) == (20.0, 60.0, 30.0)


def test_lookback_without_last_month(spark):
    clicks = _clicks(spark, {D(2023, 1, 1): 100, D(2023, 2, 1): 10, D(2023, 3, 1): 20, D(2023, 5, 1): 999})
    r = gold.lookback_activity(clicks, _loans(spark, D(2023, 5, 1))).first()
    assert (r["avg_fe_1_L3M"], r["sum_fe_1_L3M"], r["fe_1_LM"]) == (15.0, 30.0, None)


def test_later_data_never_changes_features(spark):
    early = _clicks(spark, {D(2023, 2, 1): 10, D(2023, 3, 1): 20, D(2023, 4, 1): 30})
    late = _clicks(spark, {D(2023, 2, 1): 10, D(2023, 3, 1): 20, D(2023, 4, 1): 30, D(2023, 5, 1): 7,
                           D(2023, 6, 1): 8})
    a = gold.lookback_activity(early, _loans(spark, D(2023, 5, 1))).collect()
    b = gold.lookback_activity(late, _loans(spark, D(2023, 5, 1))).collect()
    assert a == b


def _ledger(spark, overdue_by_mob, start=D(2024, 1, 1)):
    rows = []
    for mob, amt in overdue_by_mob.items():
        snap = D(start.year + (start.month - 1 + mob) // 12, (start.month - 1 + mob) % 12 + 1, 1)
        rows.append(("L1", "C", start, mob, amt, snap, mob, 1 if (amt or 0) > 0 else 0))
    return spark.createDataFrame(rows, "loan_id string, Customer_ID string, loan_start_date date, "
                                       "installment_num int, overdue_amt double, snapshot_date date, mob int, "
                                       "dpd_flag int")


def test_label_definitions_differ_on_early_arrears(spark):
    led = _ledger(spark, {0: 0.0, 1: 0.0, 2: 50.0, 3: 0.0, 4: 0.0, 5: 0.0})
    at4 = gold.label_store(led).collect()
    assert [(r["label"], r["snapshot_date"]) for r in at4] == [(0, D(2024, 5, 1))]
    assert ledger.ever_overdue(led).first()["default_flag"] == 1
    cum = ledger.cumulative_label(led).first()
    assert (cum["label"], cum["label_def"], cum["snapshot_date"]) == (1, "30dpd_by_4mob", D(2024, 5, 1))


def test_no_label_before_month_four(spark):
    led = _ledger(spark, {0: 0.0, 1: 0.0, 2: 50.0, 3: 0.0})
    assert gold.label_store(led).count() == 0
    assert ledger.cumulative_label(led).count() == 0


def test_multi_hot_defaults_and_unknown(spark):
    df = spark.createDataFrame([(["Auto Loan"],), ([],), (None,), (["Boat Loan"],)],
                               "Type_of_Loan_list array<string>")
    out = gold.multi_hot_loan_types(df).collect()
    assert out[0]["LoanType_Auto_Loan"] == 1 and out[0]["LoanType_No_Loan"] == 0
    assert out[1]["LoanType_No_Loan"] == 1 and out[2]["LoanType_No_Loan"] == 1
    assert sum(v for k, v in out[3].asDict().items()) == 0
    assert "LoanType_Credit-Builder_Loan" in out[0].asDict()


def test_one_row_per_key_picks_the_most_complete(spark):
    df = spark.createDataFrame([("C", D(2024, 1, 1), None, "x"), ("C", D(2024, 1, 1), 3, "x")],
                               "Customer_ID string, snapshot_date date, a int, b string")
    out = gold.one_row_per_key(df, ["Customer_ID", "snapshot_date"]).collect()
    assert len(out) == 1 and out[0]["a"] == 3


def test_feature_store_keys_are_unique(spark, sf0001):
    from riskloom.plans.inputs import feature_store
    store = feature_store(spark, sf0001)
    n = store.count()
    assert n > 0
    assert store.select("Customer_ID", "loan_start_date").distinct().count() == n
    assert store.where(F.col("snapshot_date") != F.col("loan_start_date")).count() == 0


def test_activity_is_added_up_without_sorting_whole_rows(spark, capsys):
    measures = ["fe_1", "fe_2"]
    clicks = spark.createDataFrame(
        [("C", D(2023, 4, 1), 2, None, 7), ("C", D(2023, 4, 1), 1, None, 5), ("C", D(2023, 4, 1), 1, 4, 6), ("C", D(2023, 3, 1), 1, 10, None)],
        "Customer_ID string, snapshot_date date, extract_ts int, fe_1 int, fe_2 int")
    found = gold.lookback_activity(clicks, _loans(spark, D(2023, 5, 1)), measures)
    found.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    row = found.where("Customer_ID = 'C'").first()
    # The month before has two first extracts; the more complete one counts.
    assert (row["fe_1_LM"], row["fe_2_LM"], row["sum_fe_1_L3M"], row["avg_fe_2_L3M"]) == (4, 6, 14, 6.0)
