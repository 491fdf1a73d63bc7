"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest: one row per distinct text seen so far.
A delivery is reduced to one row per text, anti-joined with the index (a sort-merge join that reads
the index without a shuffle) and its new texts are appended.  A text can be copied any number of
times: copies are counted by partial aggregation and never gathered.

Texts are equal when they are identical, character by character; a NULL text counts as empty.  In
one delivery the copy with the largest id stays (rows without an id lose to any id); a text that an
earlier delivery brought in keeps its first owner.  Rows that repeat an id and its text share the
decision.  Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialize


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``digest`` (SHA-256, 32 bytes) of every row."""
    return docs.select(
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
        .alias("digest"))


@dataclass(frozen=True)
class DigestIndex:
    """A bucketed table of digests, known to the catalog as ``table`` and stored at ``path``.

    ``buckets`` fixes the number of hash buckets for the life of the index; choose it so that one
    bucket of the largest expected index fits a task.
    """

    spark: SparkSession
    table: str
    path: str
    buckets: int = 64

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.table)

    def attach(self, id_type: str = "bigint") -> None:
        """Register an index that an earlier session wrote."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, "
            f"group_size BIGINT) USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
            f"INTO {self.buckets} BUCKETS LOCATION '{self.path}'")

    def add(self, digests: DataFrame) -> None:
        """Append the texts of a delivery that the index lacks (columns ``id``, ``digest``)."""
        texts = digests.groupBy("digest").agg(
            F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        if self.exists():
            known = self.spark.table(self.table).select("digest").hint("merge")
            texts = texts.join(known, "digest", "left_anti")
        # Dealt by the number of the bucket, so that one task writes a bucket, as one file, however
        # many tasks there are; dealt by digest, every task could write a file for every bucket.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        (texts.repartitionById(self.buckets, bucket).write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path)
         .saveAsTable(self.table))

    def rows(self) -> DataFrame:
        """``digest``, ``keep_id`` and ``group_size`` (copies in the delivery that brought it).

        Read as plain files, so that a join with rows that hold many copies of one text is
        shuffled on both sides and Spark can split its skewed partitions.
        """
        return (self.spark.read.schema(self.spark.table(self.table).schema).parquet(self.path)
                .select("digest", "keep_id", "group_size"))


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Add a delivery to the index and return its decisions, one row per input row.

    Columns: ``id``, ``keep_id`` (id of the row that stays for this text), ``group_size``,
    ``kept`` (this row stays) and ``digest``.  When no copy of a text has an id, all stay.
    """
    digests = materialize(text_digests(docs, id_col, text_col), "text_digests")
    index.add(digests)
    return (digests.join(index.rows(), "digest")
            .select("id", "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))
