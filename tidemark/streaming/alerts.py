"""Streaming alert jobs: target upsert, hourly counts, and the alert/case stream join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.plans.sync import apply_upsert, upsert_into_table
from tidemark.sources.tables import (
    read_latest_version,
    read_version,
    table_versions,
    write_table_version,
)
from tidemark.streaming.runner import FILES_PER_BATCH, file_stream, run_foreach_batch


#: What the upsert remembers of each alert: its latest version.
LATEST_SCHEMA = "alert_id bigint, scn bigint, delivery int, key_col bigint, column1 bigint"


def upsert_batch(start: DataFrame, latest_folder: str, target_folder: str):
    """``foreachBatch`` handler that keeps the target equal to one upsert of all alerts so far.

    An alert counts only in its latest version, so a version that moves it to another key takes it
    from its old one.  The latest versions are kept as a table with one row per alert; the target is
    the upsert of that table into ``start``, written as one new table version per batch.  Replaying
    a batch changes neither.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*schemas.column_names(LATEST_SCHEMA))
        if table_versions(spark, latest_folder):
            rows = rows.unionByName(read_latest_version(spark, latest_folder, LATEST_SCHEMA))
        version = F.struct("scn", "delivery", "key_col", "column1")
        latest = rows.groupBy("alert_id").agg(F.max(version).alias("v")).select("alert_id", "v.*")
        write_table_version(latest, latest_folder, spark)
        latest = read_latest_version(spark, latest_folder, LATEST_SCHEMA).filter(
            F.col("key_col").isNotNull() & F.col("scn").isNotNull())
        write_table_version(apply_upsert(start, latest), target_folder, spark)

    return handle


def merge_batch_into_table(table: str):
    """``foreachBatch`` handler merging each micro-batch into a catalog table (one MERGE each).

    For targets in a table format with row-level MERGE; only changed and new keys are written.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.filter(F.col("key_col").isNotNull() & F.col("scn").isNotNull())
        upsert_into_table(rows.select("key_col", "scn", "alert_id", "column1"), table)

    return handle


def run_alerts_merge_stream(spark: SparkSession, alerts_folder: str, table: str,
                            checkpoint: str) -> None:
    """Upsert alerts arriving in ``alerts_folder`` into catalog table ``table`` with MERGE."""
    stream = file_stream(spark, alerts_folder, schemas.ALERTS)
    run_foreach_batch(stream, merge_batch_into_table(table), checkpoint,
                      "alerts_merge_stream").awaitTermination()


def run_alerts_upsert_stream(spark: SparkSession, alerts_folder: str, target: DataFrame,
                             out_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Upsert alerts arriving in ``alerts_folder`` into a target that starts as ``target``.

    Alerts may carry a number in ``delivery``; of rows equal in id and SCN, the highest counts.
    Returns the target after all available alerts are applied.
    """
    folder = f"{out_dir}/target"
    if not table_versions(spark, folder):
        write_table_version(target.select(*schemas.column_names(schemas.SYNC_TARGET)), folder,
                            spark)
    start = read_version(spark, folder, 1, schemas.SYNC_TARGET)
    stream = file_stream(spark, alerts_folder, f"{schemas.ALERTS}, delivery int", files_per_batch)
    query = run_foreach_batch(stream, upsert_batch(start, f"{out_dir}/latest_alerts", folder),
                              f"{out_dir}/checkpoint", "alerts_stream_upsert")
    query.awaitTermination()
    return read_latest_version(spark, folder, schemas.SYNC_TARGET)


HOURLY_SCHEMA = ("window_start timestamp_ntz, window_end timestamp_ntz, alert_type string, "
                 "rows bigint, alerts bigint, amount decimal(28,2)")


SEEN_SCHEMA = ("alert_id bigint, scn bigint, window_start timestamp_ntz, alert_type string, "
               "amount decimal(18,2), window_day date")


def hourly_counts_batch(seen_folder: str, updates_folder: str):
    """``foreachBatch`` handler that keeps exact hourly counts of distinct alert rows.

    Distinct rows (by alert id and SCN) not seen before are appended to a table partitioned by
    the day of their window; the windows they touch are then recounted from that table and the
    new counts appended as updates.  A replayed batch finds its rows already seen, so counts
    never double.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(
            "alert_id", "scn",
            F.date_trunc("hour", F.col("alert_ts")).cast("timestamp_ntz").alias("window_start"),
            F.upper(F.trim("alert_type")).alias("alert_type"),
            F.col("original_column_alert").alias("amount"))
        rows = rows.dropDuplicates(["alert_id", "scn"]).withColumn(
            "window_day", F.to_date("window_start"))
        # Every window of the batch is recounted, whether or not its rows are new; this does
        # not depend on the seen table, so a replayed batch recounts the same windows.
        touched = rows.select("window_day", "window_start", "alert_type").distinct()
        if has_data(spark, seen_folder):
            seen = spark.read.schema(SEEN_SCHEMA).parquet(seen_folder)
            seen_keys = (seen.join(touched.select("window_day").distinct(), "window_day")
                         .select(F.col("alert_id").alias("_id"), F.col("scn").alias("_scn")))
            # A row without an SCN is one row too, in whichever batch it comes again.
            rows = rows.join(seen_keys, (F.col("alert_id") == F.col("_id"))
                             & F.col("scn").eqNullSafe(F.col("_scn")), "left_anti")
        rows.write.mode("append").partitionBy("window_day").parquet(seen_folder)
        seen = spark.read.schema(SEEN_SCHEMA).parquet(seen_folder)
        recount = (seen.join(touched, ["window_day", "window_start", "alert_type"])
                   .groupBy("window_start", "alert_type").agg(
                       F.count(F.lit(1)).alias("rows"),
                       F.count_distinct("alert_id").alias("alerts"),
                       F.sum("amount").cast("decimal(28,2)").alias("amount")))
        recount = recount.select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "alert_type", "rows", "alerts", "amount", F.lit(epoch).alias("epoch"))
        recount.write.mode("append").parquet(updates_folder)

    return handle


def has_data(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` already holds a committed Parquet dataset."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")) or (
        fs.exists(path) and len(fs.listStatus(path)) > 0)


def latest_counts(spark: SparkSession, updates_folder: str) -> DataFrame:
    """The newest emitted count of every (window, alert type)."""
    updates = spark.read.parquet(updates_folder)
    best = updates.groupBy("window_start", "alert_type").agg(
        F.max(F.struct("epoch", "window_end", "rows", "alerts", "amount")).alias("u"))
    return best.select("window_start", "u.window_end", "alert_type", "u.rows", "u.alerts",
                       "u.amount")


def run_hourly_counts_stream(spark: SparkSession, alerts_folder: str, out_dir: str,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Hourly alert counts per alert type over the stream; returns the latest counts."""
    stream = file_stream(spark, alerts_folder, schemas.ALERTS, files_per_batch)
    query = run_foreach_batch(
        stream, hourly_counts_batch(f"{out_dir}/seen", f"{out_dir}/updates"),
        f"{out_dir}/checkpoint", "alert_hourly_counts_stream")
    query.awaitTermination()
    return latest_counts(spark, f"{out_dir}/updates")


PAIR_COLUMNS = ["common_key_column", "alert_id", "alert_scn", "case_id", "case_scn", "alert_ts",
                "case_ts"]


def alert_case_pairs(alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """Alerts and cases sharing a link key where the case opens within [-1 day, +30 days].

    Works on streams or tables alike.  Repeated rows count once on each side.  On streams no
    watermark is set, so a row is paired however late it arrives; the join keeps its state.
    """
    a = (alerts.filter(F.col("common_key_column").isNotNull())
         .dropDuplicates(["alert_id", "scn"])
         .select(F.col("common_key_column").alias("a_key"), "alert_id",
                 F.col("scn").alias("alert_scn"), "alert_ts"))
    c = (cases.dropDuplicates(["case_id", "scn"])
         .select(F.col("common_key_column").alias("c_key"), "case_id",
                 F.col("scn").alias("case_scn"), "case_ts"))
    cond = ((F.col("a_key") == F.col("c_key"))
            & (F.col("case_ts") >= F.col("alert_ts") - F.expr("INTERVAL 1 DAY"))
            & (F.col("case_ts") <= F.col("alert_ts") + F.expr("INTERVAL 30 DAYS")))
    j = a.join(c, cond, "inner")
    return j.select(F.col("a_key").alias("common_key_column"), "alert_id", "alert_scn",
                    "case_id", "case_scn", "alert_ts", "case_ts")


def run_alert_case_stream_join(spark: SparkSession, alerts_folder: str, cases_folder: str,
                               out_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream-stream join of the two feeds into a Parquet sink; returns all pairs found."""
    alerts = file_stream(spark, alerts_folder, schemas.ALERTS, files_per_batch)
    cases = file_stream(spark, cases_folder, schemas.CASES, files_per_batch)
    query = (alert_case_pairs(alerts, cases).writeStream.queryName("alert_case_stream_join")
             .format("parquet").option("path", f"{out_dir}/pairs")
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(
        "common_key_column bigint, alert_id bigint, alert_scn bigint, case_id bigint, "
        "case_scn bigint, alert_ts timestamp_ntz, case_ts timestamp_ntz"
    ).parquet(f"{out_dir}/pairs")
