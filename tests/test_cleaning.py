"""Dirty-value cases of the silver cleaners, built as small rows (made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.operators import silver
from riskloom.sources.tables import RAW_SCHEMAS


def _attrs(spark, ages, ssns=None, occ=None):
    ssns = ssns or ["123-45-6789"] * len(ages)
    occ = occ or ["Chef"] * len(ages)
    rows = [("CUS_1", "Ann", a, s, o, "2024-01-01") for a, s, o in zip(ages, ssns, occ)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["features_attributes"])


def test_age_bounds_and_validity(spark):
    df = silver.clean_attributes(_attrs(spark, ["23_", "-500", "500", "_", "2_3", "34.9", None, "4312"]))
    got = [(r["Age"], r["Age_valid"]) for r in df.collect()]
    assert got == [(23, 1), (None, 0), (120, 1), (None, 0), (23, 1), (34, 1), (None, 0), (120, 1)]


def test_ssn_and_occupation_placeholder(spark):
    df = silver.clean_attributes(_attrs(spark, ["30", "30", "30"], ["123-45-6789", "123456789", "#F%$D@*&8"],
                                        ["_______", "Chef", " Chef"]))
    rows = df.collect()
    assert [r["SSN"] for r in rows] == ["123-45-6789", None, None]
    assert [r["Occupation"] for r in rows] == [None, "Chef", " Chef"]


def test_rows_without_key_or_date_are_dropped(spark):
    rows = [(None, "A", "30", None, None, "2024-01-01"), ("C", "B", "30", None, None, "n/a"),
            ("C", "B", "30", None, None, ""), ("C", "B", "30", None, None, "2024-02-01"),
            ("C", "B", "30", None, None, "2024-02-01")]
    df = silver.clean_attributes(spark.createDataFrame(rows, RAW_SCHEMAS["features_attributes"]))
    assert df.count() == 2


def _fin(spark, **cols):
    names = RAW_SCHEMAS["features_financials"].fieldNames()
    n = max(len(v) for v in cols.values())
    base = {c: [None] * n for c in names}
    base["Customer_ID"] = ["CUS_1"] * n
    base["snapshot_date"] = ["2024-01-01"] * n
    base.update(cols)
    rows = [tuple(base[c][i] for c in names) for i in range(n)]
    return silver.clean_financials(spark.createDataFrame(rows, RAW_SCHEMAS["features_financials"]))


def test_loan_list_parsing(spark):
    df = _fin(spark, Type_of_Loan=["Auto Loan, and Payday Loan", "Auto Loan and Payday Loan", None,
                                   "Auto Loan, Auto Loan"])
    rows = df.collect()
    assert [r["Type_of_Loan_list"] for r in rows] == [["Auto Loan", "Payday Loan"], ["Auto Loan Payday Loan"],
                                                      [], ["Auto Loan", "Auto Loan"]]
    assert [r["Num_of_Loan"] for r in rows] == [2, 1, 0, 2]


def test_history_length_and_padding(spark):
    df = _fin(spark, Credit_History_Age=["10 Years and 9 Months", "10 Years", None],
              Amount_invested_monthly=["__12.5__", "1_2", None],
              Monthly_Balance=["__-333333333333333333333333333__", "12.5", None])
    rows = df.collect()
    assert [r["Credit_History_Age_Months"] for r in rows] == [129, None, None]
    assert [r["Credit_History_Years"] for r in rows] == [10, 10, None]
    assert [r["Amount_invested_monthly"] for r in rows] == [12.5, None, None]
    assert [r["Monthly_Balance"] for r in rows] == [None, 12.5, None]


def test_count_caps_and_junk(spark):
    df = _fin(spark, Num_Bank_Accounts=["-1", "5_", "100"], Num_Credit_Card=["-100", "12", "3"],
              Interest_Rate=["5000", "_", "7.9"], Num_of_Delayed_Payment=["-3", "29_", "NaN"],
              Changed_Credit_Limit=["_", "1.005", "2_"], Annual_Income=["1234.565_", "x", "10"],
              Credit_Mix=["_", "Good", None], Payment_Behaviour=["!@9#%8", "Low_spend", None])
    rows = df.collect()
    assert [r["Num_Bank_Accounts"] for r in rows] == [None, 5, 11]
    assert [r["Num_Credit_Card"] for r in rows] == [-100, 11, 3]
    assert [r["Interest_Rate"] for r in rows] == [34, None, 7]
    assert [r["Num_of_Delayed_Payment"] for r in rows] == [-3, 28, None]
    assert [r["Changed_Credit_Limit"] for r in rows][0] is None
    assert [r["Changed_Credit_Limit"] for r in rows][2] is None
    assert [r["Credit_Mix"] for r in rows] == [None, "Good", None]
    assert [r["Payment_Behaviour"] for r in rows] == [None, "Low_spend", None]
    assert rows[1]["Annual_Income"] is None


def test_ledger_flags(spark):
    rows = [("L1", "C1", "2024-01-01", 10, 2, 100.0, 10.0, 0.0, 5.0, 90.0, "2024-03-01", None),
            ("L1", "C1", "2024-01-01", 10, 3, 100.0, 10.0, 0.0, None, 90.0, "2024-04-01", None),
            ("L1", "C1", "bad", 10, 3, 100.0, 10.0, 0.0, 0.0, 90.0, "2024-04-01", None)]
    df = silver.clean_ledger(spark.createDataFrame(rows, RAW_SCHEMAS["lms_loan_daily"]))
    got = df.select("mob", "dpd_flag", F.col("loan_start_month").cast("string").alias("m")).collect()
    assert [(r["mob"], r["dpd_flag"], r["m"]) for r in got] == [(2, 1, "2024-01-01"), (3, 0, "2024-01-01"),
                                                                (3, 0, None)]
