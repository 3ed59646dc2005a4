"""Declared schemas of the raw sources and their readers.

Raw tables arrive as one Parquet file (or folder) per table. They are read
with a declared schema, so a source that lacks a declared column fails at
read time instead of deep inside a job, and Catalyst can prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.config import ACTIVITY_MEASURES
from riskloom.functions.cleaning import parse_date

_S, _I, _D, _TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "lms_loan_daily": _schema(
        ("loan_id", _S), ("Customer_ID", _S), ("loan_start_date", _S), ("tenure", _I),
        ("installment_num", _I), ("loan_amt", _D), ("due_amt", _D), ("paid_amt", _D),
        ("overdue_amt", _D), ("balance", _D), ("snapshot_date", _S), ("extract_ts", _TS),
    ),
    "features_attributes": _schema(
        ("Customer_ID", _S), ("Name", _S), ("Age", _S), ("SSN", _S), ("Occupation", _S),
        ("snapshot_date", _S),
    ),
    "features_financials": _schema(
        ("Customer_ID", _S), ("Annual_Income", _S), ("Monthly_Inhand_Salary", _S),
        ("Num_Bank_Accounts", _S), ("Num_Credit_Card", _S), ("Interest_Rate", _S),
        ("Num_of_Loan", _S), ("Type_of_Loan", _S), ("Delay_from_due_date", _S),
        ("Num_of_Delayed_Payment", _S), ("Changed_Credit_Limit", _S),
        ("Num_Credit_Inquiries", _S), ("Credit_Mix", _S), ("Outstanding_Debt", _S),
        ("Credit_Utilization_Ratio", _S), ("Credit_History_Age", _S),
        ("Payment_of_Min_Amount", _S), ("Total_EMI_per_month", _S),
        ("Amount_invested_monthly", _S), ("Payment_Behaviour", _S), ("Monthly_Balance", _S),
        ("snapshot_date", _S),
    ),
    "feature_clickstream": _schema(
        ("Customer_ID", _S), ("snapshot_date", _S),
        *[(m, _I) for m in ACTIVITY_MEASURES], ("extract_ts", _TS),
    ),
    "score_log": _schema(
        ("Customer_ID", _S), ("loan_id", _S), ("prediction_score", _D), ("model_version", _S),
        ("snapshot_date", _S),
    ),
    "model_metadata": _schema(
        ("model_version", _S), ("path", _S), ("written_at", _TS), ("body", _S),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read raw table ``name`` under ``root``.

    With ``declared`` the declared schema is checked against the file's: a
    missing declared column raises; extra columns are kept as they are.
    """
    df = spark.read.parquet(table_path(root, name))
    if not declared or name not in RAW_SCHEMAS:
        return df
    present = set(df.columns)
    missing = [f.name for f in RAW_SCHEMAS[name].fields if f.name not in present]
    if missing:
        raise ValueError(f"raw source {name} lacks declared columns {missing}")
    casts = []
    for field in RAW_SCHEMAS[name].fields:
        current = df.schema[field.name].dataType
        casts.append(df[field.name] if current == field.dataType
                     else df[field.name].try_cast(field.dataType).alias(field.name))
    extras = [df[c] for c in df.columns if c not in RAW_SCHEMAS[name].fieldNames()]
    return df.select(*casts, *extras)


def read_exports(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read all Parquet exports of a raw source below ``path`` as one table.

    Columns are matched by name, whatever their order. Those that an export
    lacks are null in its rows, and undeclared ones are left out. As the schema
    is declared, no file has to be opened to find it.
    """
    exports = spark.read.schema(RAW_SCHEMAS[name]).option("recursiveFileLookup", True).parquet(path)
    return exports.withColumn("snapshot_date", parse_date("snapshot_date"))


def read_csv(spark: SparkSession, path: str, name: str, null_value: str = "") -> DataFrame:
    """Read a raw source exported as CSV with a header, typed by its declared schema.

    Values that do not fit the declared type become null (the reader runs in
    permissive mode), so one bad export line never fails a landing job.
    ``null_value`` is the export's marker for a missing value; with a marker
    other than the empty string, empty text stays empty text.
    """
    return (spark.read.schema(RAW_SCHEMAS[name])
                 .option("header", True)
                 .option("nullValue", null_value)
                 .option("mode", "PERMISSIVE")
                 .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
                 .csv(path))
