"""Monthly runs: stored models score, a breach replaces them, a stopped history goes on."""

from __future__ import annotations

import datetime
import random
import tempfile

import pytest

from riskloom.plans import modeling

FEATURES = ("Customer_ID string, loan_start_date date, snapshot_date date, Age int, Num_Bank_Accounts int, "
            "Changed_Credit_Limit double, Monthly_Balance double, Occupation string, Credit_Mix string, "
            "Payment_of_Min_Amount string, Payment_Behaviour string, Delay_from_due_date int")
LABELS = "Customer_ID string, loan_start_date date, label int, snapshot_date date"
#: From this month on defaults follow the opposite rule, so that models trained before fail.
TURN = "2024-04-01"


def test_without_a_saved_model_scoring_fails(spark):
    with pytest.raises(FileNotFoundError):
        modeling.load_deployed(spark, tempfile.mkdtemp(prefix="models-"))
