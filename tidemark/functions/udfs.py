"""Escape hatches for rules the built-in functions cannot express.

``derive_struct`` applies a caller's Python function to a few columns of each row and returns a
struct; ``apply_per_customer`` hands each customer's rows, as an Arrow table, to a caller's
function.  Both run on the executors; prefer native expressions where they can say the same.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def derive_struct(df: DataFrame, fn: Callable, cols: list[str], schema: DataType | str,
                  name: str) -> DataFrame:
    """Add ``name`` = ``fn(*row values of cols)``, a struct of the given schema."""
    udf = F.udf(fn, schema)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))


def apply_per_customer(df: DataFrame, key: str, fn: Callable[[pa.Table], pa.Table],
                       schema: str) -> DataFrame:
    """Run ``fn`` on each customer's rows (one Arrow table per customer) and union the results.

    Columns the function does not need should be dropped first: the grouped function is opaque
    to column pruning.  One customer's rows must fit in a task's memory.
    """
    return df.groupBy(key).applyInArrow(fn, schema)
