"""Delivered customer files: quarantine broken records, load the good ones, republish what changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import schemas
from tidemark.operators.history import HISTORY_ENTRY, history_messages
from tidemark.plans.history import change_history
from tidemark.plans.party_load import load_party_updates
from tidemark.session import materialize
from tidemark.sources.csv import CSV_OPTIONS, read_csv_with_header
from tidemark.sources.messages import publish
from tidemark.sources.tables import read_latest_version, write_table_version

#: Columns that every delivered record must fill, and what the files call them.
DELIVERY_COLUMNS = {"customer_id": "party_number", "change_scn": "change_scn",
                    "effective_ts": "change_begin_date"}
_BROKEN = "_broken_record"


def typed_or_null(text: Column, kind: str) -> Column:
    """Text as a value of type ``kind``; NULL where it isn't one in exactly the delivered form."""
    if kind == "timestamp_ntz":
        form = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}$"
    elif kind == "bigint":
        form = r"^[+-]?\d+$"
    elif kind == "string":
        return F.when(text != "", text)
    else:
        raise ValueError(f"delivered files hold no {kind}")
    return F.when(text.rlike(form), text.try_cast(kind))


def read_records(spark: SparkSession, folder: str, ddl: str, names: dict[str, str]) -> DataFrame:
    """Records of the CSV files in ``folder`` (with a header row), with the ``reason`` why one is bad.

    ``names`` maps the columns of ``ddl`` that every record must fill to the files' names for them;
    other columns have the same name in both.  A record is bad if one of them is blank or malformed
    (the reason is the file's name of the first such column), if another column holds a malformed value
    (its name), or if it has more or fewer values than the header (``columns``).

    Returns the typed columns, empty text as NULL, ``reason`` (NULL for a good record) and ``delivered``,
    a struct of the values as text.
    """
    header = read_csv_with_header(spark, folder).columns
    text = (spark.read.options(**CSV_OPTIONS).option("columnNameOfCorruptRecord", _BROKEN)
            .option("columnPruning", "false")
            .schema(", ".join(f"`{c}` string" for c in [*header, _BROKEN])).csv(folder))
    fields = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(ddl).fields}
    reason = F.when(F.lit(False), F.lit(""))
    typed = []
    for column in [*names, *[c for c in fields if c not in names]]:
        raw, kind = F.col(f"`{names.get(column, column)}`"), fields[column]
        value = typed_or_null(raw, kind)
        if column in names:
            bad = F.coalesce(F.trim(raw) == "", F.lit(True)) if kind == "string" else value.isNull()
        else:
            bad = value.isNull() & (raw != "") if kind != "string" else None
        if bad is not None:
            reason = reason.when(bad, F.lit(names.get(column, column)))
        typed.append(value.alias(column))
    reason = reason.when(F.col(_BROKEN).isNotNull(), F.lit("columns"))
    delivered = F.struct(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in header])
    return text.select(*typed, reason.alias("reason"), delivered.alias("delivered")).select(
        *fields, "reason", "delivered")


def load_records(spark: SparkSession, folder: str, out_dir: str, ddl: str = schemas.PARTY_UPDATES,
                 names: dict[str, str] | None = None) -> None:
    """Write the good records of ``read_records`` to ``out_dir/records`` and the bad ones, as delivered
    and with their reason, to ``out_dir/quarantine``: each a new table version."""
    records = read_records(spark, folder, ddl, DELIVERY_COLUMNS if names is None else names)
    write_table_version(records.filter("reason IS NOT NULL").select("delivered.*", "reason"),
                        f"{out_dir}/quarantine", spark)
    write_table_version(records.filter("reason IS NULL").drop("reason", "delivered"),
                        f"{out_dir}/records", spark)


def changed_histories(before: DataFrame, after: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customers whose address history differs between two states of the customer table.

    ``address_history`` is the new one, empty where nothing is left of an old one.
    """
    old = change_history(before, addresses).withColumnRenamed("address_history", "_old")
    both = change_history(after, addresses).join(old, "customer_id", "full_outer")
    return both.filter(~F.col("address_history").eqNullSafe(F.col("_old"))).select(
        "customer_id", F.coalesce("address_history", F.array().cast(f"array<{HISTORY_ENTRY}>"))
        .alias("address_history"))


def run_customer_delivery(spark: SparkSession, folder: str, versions: DataFrame, addresses: DataFrame,
                          out_dir: str, sink: str, names: dict[str, str] | None = None) -> None:
    """From delivered customer files to messages.

    Loads the files as ``load_records`` does, merges the good records into ``versions``, writes the result
    as a new version of the table ``out_dir/party_versions``, and publishes to ``sink`` the address history
    of each customer for whom it changed.  Only customers in the files are compared.  Running it again on
    the table it wrote, with the same files, publishes nothing.
    """
    load_records(spark, folder, out_dir, names=names)
    records = read_latest_version(spark, f"{out_dir}/records", schemas.PARTY_UPDATES)
    write_table_version(load_party_updates(versions, records), f"{out_dir}/party_versions", spark)
    loaded = read_latest_version(spark, f"{out_dir}/party_versions", schemas.PARTY_VERSIONS)
    delivered = materialize(records.select("customer_id").distinct(), "delivered_customers")
    of_those = lambda table: table.join(delivered, "customer_id", "left_semi")
    publish(history_messages(changed_histories(of_those(versions), of_those(loaded), addresses)), sink)
