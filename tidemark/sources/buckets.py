"""Tables stored in hash buckets of a key, so that joins and ordered jobs on that key don't shuffle them.

Worth it for large tables that many jobs read: the shuffle is paid once, when the table is stored.  A
key that holds a large share of the rows gets several files in its bucket, written by several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import file_system


@dataclass(frozen=True)
class BucketedTable:
    """A table known to the catalog as ``name`` and stored at ``path``.

    Two tables join without a shuffle when their keys have the same type and ``buckets`` are equal.
    Choose as many buckets as a shuffle of the table would have partitions.
    """

    spark: SparkSession
    name: str
    path: str
    key: str
    order: tuple[str, ...] = ()
    buckets: int = 1024

    def write(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as a new table; rows of a bucket file are sorted by key, then ``order``."""
        self._save(rows, "errorifexists")
        return self.read()

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` to the table in further files of each bucket; the first rows store a new table."""
        fs, done = file_system(self.spark, f"{self.path}/_SUCCESS")
        if fs.exists(done):
            self.read()
        self._save(rows, "append")

    def _save(self, rows: DataFrame, mode: str) -> None:
        dealt = rows.hint("rebalance", self.buckets, F.col(self.key))
        (dealt.write.format("parquet").bucketBy(self.buckets, self.key).sortBy(self.key, *self.order)
         .option("path", self.path).mode(mode).saveAsTable(self.name))

    def read(self) -> DataFrame:
        """The table; one that an earlier session stored is made known to this session's catalog."""
        if not self.spark.catalog.tableExists(self.name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                                for f in self.spark.read.parquet(self.path).schema)
            self.spark.sql(
                f"CREATE TABLE {self.name} ({columns}) USING parquet CLUSTERED BY (`{self.key}`) "
                f"SORTED BY ({', '.join(f'`{c}`' for c in (self.key, *self.order))}) "
                f"INTO {self.buckets} BUCKETS LOCATION '{self.path}'")
        return self.spark.table(self.name)
