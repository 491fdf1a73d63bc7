"""Nesting of typed addresses into one history array per customer, and its JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Struct type of one history entry as published to consumers.
HISTORY_ENTRY = (
    "struct<address_type_code:string,address_type:string,address_line_1_text:string,"
    "address_start_date:timestamp_ntz,address_end_date:timestamp_ntz>"
)
HISTORY_SCHEMA = f"customer_id string, address_history array<{HISTORY_ENTRY}>"

# Timestamps in messages keep all six fractional digits, so they parse back to the same value.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def collect_ordered(df: DataFrame, keys: list[str], order: list[str], fields: dict[str, Column],
                    name: str) -> DataFrame:
    """One row per key with ``name``: the array of ``fields`` structs sorted by ``order``.

    Duplicates stay.  The sort keys ride along inside each struct so that ``sort_array`` orders
    the entries, and are then dropped; the aggregation is partial (map-side) before the shuffle.
    """
    sort_fields = [F.col(c).alias(f"_k{i}") for i, c in enumerate(order)]
    entry = F.struct(*sort_fields, *[col.alias(n) for n, col in fields.items()])
    grouped = df.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    names = list(fields)
    return grouped.select(
        *keys,
        F.transform("_entries", lambda e: F.struct(*[e[n].alias(n) for n in names])).alias(name),
    )


def history_fields() -> dict[str, Column]:
    """The five published fields of a history entry, from a classified version row."""
    return {
        "address_type_code": F.col("address_type_code"),
        "address_type": F.col("address_type"),
        "address_line_1_text": F.col("address_line_1_text"),
        "address_start_date": F.col("record_start_ts"),
        "address_end_date": F.col("record_end_ts"),
    }


def collect_history(df: DataFrame, key: str = "customer_id",
                    order: list[str] | None = None, name: str = "address_history") -> DataFrame:
    """One row per customer with its address history, entries in version order."""
    return collect_ordered(df, [key], order or ["record_start_ts", "change_scn"], history_fields(),
                           name)


def history_messages(df: DataFrame, key: str = "customer_id",
                     history: str = "address_history") -> DataFrame:
    """``key``/``value`` message rows: value is the UTF-8 JSON of {customer_id, address_history}.

    NULL fields are written as ``null``; timestamps as ISO-8601 with microseconds.
    """
    value = F.to_json(F.struct(F.col(key).alias("customer_id"), F.col(history).alias(history)),
                      JSON_OPTIONS)
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"))


def parse_history_messages(messages: DataFrame) -> DataFrame:
    """Inverse of ``history_messages``: the history rows encoded in the message values."""
    parsed = F.from_json("value", HISTORY_SCHEMA, JSON_OPTIONS)
    return messages.select(parsed.alias("m")).select("m.customer_id", "m.address_history")
