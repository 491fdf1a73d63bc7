"""Corpus queries: each applies one operator to a whole table of a folder of Parquet tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontaminate,
    exact_dedup,
    mixing,
    near_duplicates,
    secrets,
    surrogates,
    token_counts,
    token_files,
    toxicity,
)
from tidemark.session import materialize, run_folder
from tidemark.sources.tables import read_table

#: The token that ends a document.
END_OF_TEXT = 2


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(read_table(spark, base_dir, "documents")).withColumnRenamed(
        "id", "doc_id")


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    The key comes from the setting ``spark.tidemark.pii.key``; without it a new random key is drawn,
    and the surrogates can't be repeated.
    """
    key = spark.conf.get("spark.tidemark.pii.key", None) or uuid.uuid4().hex
    return surrogates.pseudonymise(read_table(spark, base_dir, "documents"), key).withColumnRenamed(
        "id", "doc_id")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, chosen by id, is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    model = toxicity.train(docs, labels)
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                       model.scores(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents, read the files back and sum them up per document."""
    path = run_folder(spark, "token_files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path,
                                  end_id=END_OF_TEXT)
    return token_files.read_checksums(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    found = near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), words=3,
                                            percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles",
                        F.col("component").alias("component_id"), "kept")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, and where they stand."""
    found = secrets.find_secrets(read_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["rank"] == secrets.KINDS.index(kind)))
    return found.select(
        F.col("id").alias("doc_id"),
        *[count(k).cast("long").alias(f"n_{k}") for k in secrets.BASE],
        F.sha2(secrets.spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        secrets.spans_text(F.concat("base", "linked")).alias("spans"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """A mix of all sources, weighing 5, 2 and 1 in turn, as large as all documents together."""
    docs = read_table(spark, base_dir, "documents")
    mixed = mixing.mix(docs, mixing.cyclic_weights(docs))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size",
                        F.col("targets")[0].alias("target"),
                        (F.col("size") * F.col("copies")[0]).alias("taken"))


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of equal documents stays, decided by a digest index that gets them in two deliveries.

    The upper half of the ids comes first, so that the largest id of each text owns it; of the second
    delivery, the index takes only texts that it lacks.
    """
    index = exact_dedup.DigestIndex(spark, f"digest_index_{uuid.uuid4().hex}",
                                    run_folder(spark, "digest_index"))
    digests = materialize(exact_dedup.text_digests(read_table(spark, base_dir, "documents")),
                          "text_digests")
    middle = digests.agg(F.percentile_approx("id", 0.5)).first()[0]
    upper = F.coalesce(F.col("id") >= F.lit(middle), F.lit(False))
    index.add(digests.filter(upper))
    index.add(digests.filter(~upper))
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    owners = index.rows().select("digest", "keep_id").join(sizes, "digest")
    return digests.join(owners, "digest").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, small edits included: one row per document and item."""
    found = decontaminate.contaminated_documents(read_table(spark, base_dir, "documents"),
                                                 read_table(spark, base_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
