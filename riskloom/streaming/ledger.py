"""Streaming maintenance of the current ledger and of the month-four label store.

Ledger extracts are read as a file stream. Each micro-batch is merged into a
bucketed copy-on-write table (see ``upsert_table``): the current ledger keeps
the latest extract of each instalment, and the label store keeps, per loan
key and snapshot month, whether any counted row was overdue. Both merges are
order-independent (latest extract wins; overdue is a maximum), so late rows
update earlier months whenever they arrive, and the streaming checkpoint
makes restarts neither lose nor repeat batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.config import LABEL_DEF, LABEL_MOB
from riskloom.functions.cleaning import parse_date
from riskloom.sources.tables import RAW_SCHEMAS
from riskloom.streaming.upsert_table import BucketedUpsertTable

LEDGER_KEYS = ["loan_id", "installment_num"]
LABEL_KEYS = ["Customer_ID", "loan_start_date", "snapshot_date"]

CURRENT_LEDGER_SCHEMA = T.StructType([
    T.StructField("loan_id", T.StringType()), T.StructField("Customer_ID", T.StringType()),
    T.StructField("loan_start_date", T.DateType()), T.StructField("tenure", T.IntegerType()),
    T.StructField("installment_num", T.IntegerType()), T.StructField("loan_amt", T.DoubleType()),
    T.StructField("due_amt", T.DoubleType()), T.StructField("paid_amt", T.DoubleType()),
    T.StructField("overdue_amt", T.DoubleType()), T.StructField("balance", T.DoubleType()),
    T.StructField("snapshot_date", T.DateType()), T.StructField("extract_ts", T.TimestampType()),
])
LABEL_SCHEMA = T.StructType([
    T.StructField("Customer_ID", T.StringType()), T.StructField("loan_start_date", T.DateType()),
    T.StructField("label", T.IntegerType()), T.StructField("label_def", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])


def ledger_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                  files_per_trigger: int | None = None) -> DataFrame:
    """Ledger extract files under ``source_dir`` as a stream with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS["lms_loan_daily"]).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def typed_extract(rows: DataFrame) -> DataFrame:
    return rows.select("loan_id", "Customer_ID", parse_date("loan_start_date").alias("loan_start_date"),
                       "tenure", "installment_num", "loan_amt", "due_amt", "paid_amt", "overdue_amt",
                       "balance", parse_date("snapshot_date").alias("snapshot_date"), "extract_ts")


def latest_extract(rows: DataFrame) -> DataFrame:
    """The row with the greatest extract time per instalment (equal times are copies)."""
    values = [c for c in rows.columns if c not in LEDGER_KEYS]
    return (rows.groupBy(*LEDGER_KEYS).agg(F.max_by(F.struct(*values), F.col("extract_ts")).alias("_r"))
                .select(*LEDGER_KEYS, "_r.*").select(*[f.name for f in CURRENT_LEDGER_SCHEMA.fields]))


def label_rows(rows: DataFrame, mob: int = LABEL_MOB) -> DataFrame:
    """Per loan key and snapshot: overdue flag of the counted rows of one batch."""
    counted = rows.where(F.col("Customer_ID").isNotNull() & F.col("snapshot_date").isNotNull()
                         & F.col("loan_start_date").isNotNull()
                         & (F.col("installment_num") <= mob)
                         & (F.add_months("loan_start_date", mob) <= F.col("snapshot_date")))
    return (counted.groupBy(*LABEL_KEYS)
                   .agg(F.max(F.when(F.col("overdue_amt") > 0, 1).otherwise(0)).cast("int").alias("label"))
                   .select("Customer_ID", "loan_start_date", "label", F.lit(LABEL_DEF).alias("label_def"),
                           "snapshot_date"))


def merge_labels(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(*LABEL_KEYS).agg(F.max("label").alias("label"))
                .select("Customer_ID", "loan_start_date", F.col("label").cast("int"),
                        F.lit(LABEL_DEF).alias("label_def"), "snapshot_date"))


def current_ledger_table(spark: SparkSession, path: str, buckets: int = 64) -> BucketedUpsertTable:
    return BucketedUpsertTable(spark, path, LEDGER_KEYS, CURRENT_LEDGER_SCHEMA,
                               lambda df: latest_extract(df.drop("bucket")).withColumn(
                                   "bucket", F.pmod(F.xxhash64("loan_id", "installment_num"),
                                                    F.lit(buckets)).cast("int")),
                               buckets)


def label_table(spark: SparkSession, path: str, buckets: int = 64) -> BucketedUpsertTable:
    return BucketedUpsertTable(spark, path, LABEL_KEYS, LABEL_SCHEMA,
                               lambda df: merge_labels(df.drop("bucket")).withColumn(
                                   "bucket", F.pmod(F.xxhash64(*[F.col(k) for k in LABEL_KEYS]),
                                                    F.lit(buckets)).cast("int")),
                               buckets)


def _run(stream: DataFrame, table: BucketedUpsertTable, prepare, checkpoint: str, available_now: bool = True):
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.apply_batch(prepare(batch), batch_id)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_ledger_upsert(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                      glob: str = "*.parquet", files_per_trigger: int | None = None,
                      available_now: bool = True) -> BucketedUpsertTable:
    """Stream extracts into the current-ledger table; returns the table."""
    table = current_ledger_table(spark, table_path)
    stream = ledger_stream(spark, source_dir, glob, files_per_trigger)
    _run(stream, table, lambda b: latest_extract(typed_extract(b)), checkpoint, available_now)
    return table


def run_label_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                     glob: str = "*.parquet", files_per_trigger: int | None = None,
                     available_now: bool = True) -> BucketedUpsertTable:
    """Stream extracts into the label store; returns the table."""
    table = label_table(spark, table_path)
    stream = ledger_stream(spark, source_dir, glob, files_per_trigger)
    _run(stream, table, lambda b: label_rows(typed_extract(b)), checkpoint, available_now)
    return table
