"""From raw documents to token files: the stages that prepare a corpus for training.

Each stage takes the documents that the one before it kept.  ``run`` writes every stage's result as
Parquet in the shared folder and reads it back, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, mixing, near_duplicates, token_files, toxicity
from tidemark.session import run_folder
from tidemark.sources.tables import read_table

#: The stages share their Python workers, so token ids of text units may take about 60 MB in each.
KNOWN_UNITS = 200_000


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, finds toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.scores(F.col("text")) < toxicity.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Of rows that repeat id and text one stays; NULL and empty texts are unlike any other.
    """
    dropped = (near_duplicates.near_duplicates(docs).filter(~F.col("kept"))
               .select(F.col("id").alias("_dropped")).distinct())
    kept = docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
    return (kept.withColumn("_text", F.xxhash64(F.coalesce("text", F.lit("")), F.col("text").isNull()))
            .dropDuplicates(["doc_id", "_text"]).drop("_text"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, small edits included."""
    return decontaminate.clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for, at most three times."""
    return mixing.take(docs, mixing.cyclic_weights(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    path = run_folder(spark, "corpus_tokens")
    token_files.write_token_files(docs, path, known_units=KNOWN_UNITS)
    return token_files.read_checksums(spark, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_items),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
