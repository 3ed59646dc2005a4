"""Configuration values of the credit-default pipeline.

These are the business settings the jobs default to: which columns are
features, which loan types are expected, drift variables, alert floors and
the hyperparameter grid of the candidate search.
"""

from __future__ import annotations

# Raw sources landed every month, by table name.
RAW_SOURCES = ("features_attributes", "features_financials", "feature_clickstream", "lms_loan_daily")

# Static features taken from the attribute and financial snapshots.
ATTRIBUTE_FEATURES = ("Age", "Age_valid", "Occupation")
FINANCIAL_FEATURES = (
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Interest_Rate",
    "Num_of_Loan",
    "Type_of_Loan_list",
    "Delay_from_due_date",
    "Num_of_Delayed_Payment",
    "Changed_Credit_Limit",
    "Num_Credit_Inquiries",
    "Credit_Mix",
    "Outstanding_Debt",
    "Credit_Utilization_Ratio",
    "Credit_History_Age_Months",
    "Payment_of_Min_Amount",
    "Amount_invested_monthly",
    "Payment_Behaviour",
    "Monthly_Balance",
)

# The twenty monthly activity measures.
ACTIVITY_MEASURES = tuple(f"fe_{i}" for i in range(1, 21))

# Expected loan types and the default used for an empty list.
LOAN_TYPES = (
    "Auto Loan",
    "Credit-Builder Loan",
    "Debt Consolidation Loan",
    "Home Equity Loan",
    "Mortgage Loan",
    "Not Specified",
    "Payday Loan",
    "Personal Loan",
    "Student Loan",
)
DEFAULT_LOAN_TYPE = "No_Loan"

# Label definition: overdue at month on book four.
LABEL_MOB = 4
LABEL_DEF = "30dpd_4mob"
LABEL_DEF_CUMULATIVE = "30dpd_by_4mob"

# Training window: nine aligned months split six / one / one / one.
TRAINING_MONTHS = 9
SPLIT_PLAN = (("train", 6), ("val", 1), ("test", 1), ("oot", 1))
DEFAULT_AS_OF = "2024-12-01"

# Imputation configured for the candidate model.
IMPUTE_NUMERIC = ("Age", "Num_Bank_Accounts", "Changed_Credit_Limit", "Monthly_Balance")
IMPUTE_CATEGORICAL = ("Occupation", "Credit_Mix", "Payment_Behaviour")
ONE_HOT_COLUMNS = ("Occupation", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour")

# Rule-based imputation of the whole-history build: (column, rule, value).
IMPUTE_RULES = (
    ("Age", "median", None),
    ("Num_Bank_Accounts", "median", None),
    ("Changed_Credit_Limit", "constant", 0.0),
    ("Monthly_Balance", "constant", 0.0),
    ("Occupation", "constant", "Unknown"),
    ("Credit_Mix", "constant", "Unknown"),
    ("Payment_Behaviour", "constant", "Unknown"),
)

# Calendar split of the whole-history build, counted back from the latest month.
HISTORY_ORIGINATION_CUTOFF = "2023-03-01"
HISTORY_SPLITS = (("oot", 0, 0), ("test", 1, 3), ("val", 4, 6), ("train", 7, 21))

# Drift monitoring.
DRIFT_NUMERIC = (
    "Outstanding_Debt",
    "Interest_Rate",
    "avg_fe_5_L3M",
    "Delay_from_due_date",
    "Credit_Utilization_Ratio",
    "avg_fe_8_L3M",
    "avg_fe_4_L3M",
    "avg_fe_10_L3M",
)
DRIFT_CATEGORICAL = ("Credit_Mix", "Payment_of_Min_Amount")
DRIFT_BASELINE = "2024-01-01"
DRIFT_BINS = 10
PSI_EPSILON = 1e-6
# Drift tiers: below 0.10 Stable, below 0.25 Moderate, otherwise Significant.
DRIFT_TIERS = ((0.10, "Stable"), (0.25, "Moderate"))
DRIFT_TIER_TOP = "Significant"
HISTOGRAM_BUCKETS = 20

# Performance monitoring floors and cut-off.
ALERT_FLOORS = {"auc": 0.70, "gini": 0.50, "ks": 0.40}
SCORE_CUTOFF = 0.5
OUTCOME_LAG_MONTHS = 4

# Governance.
FIRST_DEPLOYMENT = "2024-06-01"
MODEL_PREFIX = "credit_model_"

# Candidate search: the grid, number of draws, folds and seeds.
SEARCH_GRID = {
    "n_estimators": (25, 50),
    "max_depth": (2, 3),
    "learning_rate": (0.01, 0.1),
    "subsample": (0.6, 0.8),
    "colsample_bytree": (0.6, 0.8),
    "gamma": (0, 0.1),
    "min_child_weight": (1, 3, 5),
}
SEARCH_DRAWS = 10
SEARCH_SEED = 42
CV_FOLDS = 2
MODEL_SEED = 88
FIXED_PARAMS = {
    "n_estimators": 50,
    "max_depth": 3,
    "learning_rate": 0.1,
    "subsample": 0.8,
    "colsample_bytree": 0.8,
    "gamma": 0,
    "min_child_weight": 1,
}
TOP_FEATURES = 20

# The version deployed at the end of the recorded scoring history.
DEPLOYED_VERSION = "credit_model_2024-05-01"
# Run months of the candidate choice, first and last.
RUN_MONTHS = ("2023-12-01", "2024-12-01")
