"""Message sinks: a Kafka topic when the connector is on the classpath, else a folder of JSON lines.

Messages are rows with a string ``key`` and a string ``value``.  They are written by the
executors straight from the DataFrame; nothing passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = "key string, value string"


def publish(messages: DataFrame, sink: str, options: dict[str, str] | None = None) -> str:
    """Write ``key``/``value`` rows to ``sink`` and return it.

    ``kafka://host:port,host:port/topic`` sends one record per row to the topic (needs the
    Spark Kafka connector).  Any other value is a folder that must not exist yet; it receives
    JSON-lines files with one ``{"key": ..., "value": ...}`` object per message.
    """
    rows = messages.select("key", "value")
    if sink.startswith("kafka://"):
        servers, _, topic = sink[len("kafka://"):].partition("/")
        writer = (rows.write.format("kafka")
                  .option("kafka.bootstrap.servers", servers).option("topic", topic))
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return sink
    rows.write.mode("errorifexists").option("compression", "none").json(sink)
    return sink


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages written to a folder sink by ``publish``."""
    return spark.read.schema(MESSAGE_SCHEMA).json(folder)
