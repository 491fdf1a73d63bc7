"""Jobs that link parties or addresses: household clusters and near-duplicate address lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import normalize_text
from tidemark.operators.graph import component_sizes, connected_components
from tidemark.operators.similarity import similar_pairs
from tidemark.sources.tables import read_table


def household_clusters_of(versions: DataFrame) -> DataFrame:
    """Customers clustered transitively by sharing a normalised street line in any version."""
    nodes = versions.select(F.col("customer_id").alias("node"))
    edges = versions.select(F.col("customer_id").alias("node"),
                            normalize_text("street_address_1").alias("hub"))
    labels = component_sizes(connected_components(nodes, edges))
    return labels.select(F.col("node").alias("customer_id"),
                         F.col("component").alias("cluster_id"),
                         F.col("size").alias("cluster_size"))


def household_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster id (smallest member id) and size for every customer."""
    return household_clusters_of(read_table(spark, base_dir, "party_versions"))


def near_duplicate_addresses_of(addresses: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Differently written address lines of one postal code that are probably the same place."""
    texts = addresses.select("postal_code",
                             normalize_text("address_line_1_text").alias("line"))
    return similar_pairs(texts, "postal_code", "line", threshold)


def near_duplicate_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of address lines, of address rows or delivered customer records, that are alike."""
    delivered = read_table(spark, base_dir, "party_updates").select(
        F.col("street_postal_code").alias("postal_code"),
        F.col("street_address_1").alias("address_line_1_text"))
    addresses = read_table(spark, base_dir, "party_addresses").select(*delivered.columns)
    return near_duplicate_addresses_of(addresses.unionByName(delivered))
