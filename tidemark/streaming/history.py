"""Streaming republishing of customer address histories as party versions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.history import HISTORY_ENTRY, history_messages, parse_history_messages
from tidemark.plans.history import change_history
from tidemark.streaming.alerts import has_data
from tidemark.streaming.runner import FILES_PER_BATCH, file_stream, run_foreach_batch

# Versions seen so far are kept in this many hash buckets of the customer id, so each
# micro-batch reads back only the buckets of the customers it touches.
SEEN_BUCKETS = 256


def _bucket(col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(SEEN_BUCKETS)).cast("int")


def republish_batch(addresses: DataFrame, seen_folder: str, messages_folder: str):
    """``foreachBatch`` handler: store the batch's versions, republish the touched customers.

    Each touched customer that matches an address row exactly gets a message with its history
    over every version seen so far (an empty history when nothing is kept).  Messages carry the
    batch number, and the latest message per customer wins.  Replaying a batch stores repeats
    that the history job removes anyway and republishes the same messages.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        keys = addresses.select(F.col("party_entity_number").alias("customer_id"))
        touched = (batch.select("customer_id").distinct()
                   .join(keys, "customer_id", "left_semi")
                   .withColumn("_bucket", _bucket("customer_id")))
        batch.withColumn("_bucket", _bucket("customer_id")).write.mode("append") \
            .partitionBy("_bucket").parquet(seen_folder)
        seen = spark.read.schema(f"{schemas.PARTY_VERSIONS}, _bucket int").parquet(seen_folder)
        scoped = seen.join(touched, ["_bucket", "customer_id"], "left_semi").drop("_bucket")
        hist = change_history(scoped, addresses)
        empty = F.array().cast(f"array<{HISTORY_ENTRY}>")
        out = touched.join(hist, "customer_id", "left").select(
            "customer_id", F.coalesce("address_history", empty).alias("address_history"))
        history_messages(out).withColumn("epoch", F.lit(epoch)).write.mode("append") \
            .parquet(messages_folder)

    return handle


def latest_messages(spark: SparkSession, messages_folder: str) -> DataFrame:
    """The compacted topic: the latest message per key."""
    msgs = spark.read.parquet(messages_folder)
    best = msgs.groupBy("key").agg(F.max(F.struct("epoch", "value")).alias("m"))
    return best.select("key", F.col("m.value").alias("value"))


def run_history_republish_stream(spark: SparkSession, versions_folder: str,
                                 addresses: DataFrame, out_dir: str,
                                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Republish histories as party versions stream in; return the latest history per customer."""
    stream = file_stream(spark, versions_folder, schemas.PARTY_VERSIONS, files_per_batch)
    handler = republish_batch(addresses, f"{out_dir}/seen", f"{out_dir}/messages")
    query = run_foreach_batch(stream, handler, f"{out_dir}/checkpoint",
                              "history_stream_republish")
    query.awaitTermination()
    if not has_data(spark, f"{out_dir}/messages"):
        return spark.createDataFrame([], f"customer_id string, address_history array<"
                                         f"{HISTORY_ENTRY}>")
    return parse_history_messages(latest_messages(spark, f"{out_dir}/messages"))
