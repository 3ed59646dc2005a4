"""Boosted-tree pipeline: a planted signal is learned and a saved model scores the same."""

from __future__ import annotations

import datetime
import random
import tempfile

from riskloom.operators import preprocess

SCHEMA = ("Customer_ID string, loan_start_date date, snapshot_date date, Age int, Num_Bank_Accounts int, "
          "Changed_Credit_Limit double, Monthly_Balance double, Occupation string, Credit_Mix string, "
          "Payment_of_Min_Amount string, Payment_Behaviour string, Delay_from_due_date int, label int")


def _rows(n=600, seed=5):
    """Made-up loans whose default depends on delay and credit mix."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        delay = rnd.randint(0, 60)
        mix = rnd.choice(["Bad", "Good", "Standard", None])
        p = 0.1 + 0.6 * (delay > 30) + 0.2 * (mix == "Bad")
        out.append((f"C{i}", datetime.date(2024, 1, 1), datetime.date(2024, 1, 1),
                    rnd.choice([None, rnd.randint(18, 80)]), rnd.randint(0, 11), rnd.random(),
                    rnd.choice([None, rnd.random() * 100]), rnd.choice(["Chef", "Lawyer", None]), mix,
                    rnd.choice(["Yes", "No", "NM"]), rnd.choice(["Low", "High"]), delay,
                    1 if rnd.random() < min(p, 0.95) else 0))
    return out


def test_categories_that_differ_by_case_have_columns_of_their_own(spark):
    df = spark.createDataFrame([("Chef",), ("chef",), ("chef",), (None,)], "Occupation string")
    vocab = preprocess.fit_one_hot_frequency(df, ["Occupation"]).orderBy("position").collect()
    encoded = df.select(*preprocess.one_hot_exprs(vocab))
    assert encoded.columns == ["Occupation_chef", "Occupation_Chef_"]
    assert sorted(map(tuple, encoded.collect())) == [(0, 0), (0, 1), (1, 0), (1, 0)]
