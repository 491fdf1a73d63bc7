"""Alert triage model: learn which alerts end up linked to a case, score the open ones.

Training data are alerts that are no longer open; the label is whether a case with the alert's link
key exists.  Features come from each alert's first version, so the model sees only what was known when
the alert was raised: its type, amount, score, text length, whether it carries a link key, and when it
was raised and extracted.
The model is an MLlib logistic regression, fitted and applied on the executors; open alerts get
the predicted probability of escalation as their triage score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sequence import sequence
from tidemark.plans.feeds import latest_alerts
from tidemark.session import materialize
from tidemark.sources.tables import read_table

NUMERIC = ["amount", "amount_missing", "log_amount", "score", "score_missing", "text_len",
           "no_link_key", "lag_hours", "hour", "weekday"]


def alert_features(alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """Alerts with the features of their first version, today's status and the case-link label."""
    # The text itself stays out of the shuffles.
    alerts = alerts.withColumn("_text_len", F.length("alert_text")).drop("alert_text")
    today = latest_alerts(alerts).select(
        "alert_id", F.upper(F.trim("alert_status")).alias("status"),
        F.col("common_key_column").alias("_link"))
    first = sequence(alerts, "alert_id", ["scn"]).filter("_first").join(today, "alert_id")
    linked = (cases.filter(F.col("common_key_column").isNotNull())
              .select(F.col("common_key_column").alias("_link")).distinct()
              .withColumn("_linked", F.lit(1.0)))
    amount = F.col("original_column_alert").cast("double")
    lag = F.timestamp_diff("SECOND", F.col("alert_ts"), F.col("extract_ts")) / F.lit(3600.0)
    rows = first.join(linked, "_link", "left").select(
        "alert_id", "key_col", "alert_ts", "status",
        F.upper(F.trim("alert_type")).alias("alert_type"),
        F.coalesce(amount, F.lit(0.0)).alias("amount"),
        amount.isNull().cast("double").alias("amount_missing"),
        F.log1p(F.abs(F.coalesce(amount, F.lit(0.0)))).alias("log_amount"),
        F.coalesce(F.col("column1").cast("double"), F.lit(0.0)).alias("score"),
        F.col("column1").isNull().cast("double").alias("score_missing"),
        F.coalesce("_text_len", F.lit(0)).cast("double").alias("text_len"),
        F.col("common_key_column").isNull().cast("double").alias("no_link_key"),
        F.coalesce(lag, F.lit(0.0)).alias("lag_hours"),
        F.hour("alert_ts").cast("double").alias("hour"),
        F.dayofweek("alert_ts").cast("double").alias("weekday"),
        F.coalesce(F.col("_linked"), F.lit(0.0)).alias("label"))
    return rows


def escalation_pipeline() -> Pipeline:
    """Type encoding, feature vector and logistic regression."""
    indexer = StringIndexer(inputCol="alert_type", outputCol="type_idx", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["type_vec", *NUMERIC], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                            regParam=0.01, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def fit_escalation_model(features: DataFrame) -> PipelineModel:
    """Fit on past (not open) alerts."""
    return escalation_pipeline().fit(features.filter(F.col("status") != "OPEN"))


def score_open_alerts(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Open alerts with their escalation probability."""
    scored = model.transform(features.filter(F.col("status") == "OPEN"))
    return scored.select("alert_id", "key_col", "alert_type",
                         vector_to_array("probability")[1].alias("escalation_score"))


def held_out_auc(features: DataFrame, test_fraction: float = 0.25) -> float:
    """Area under the ROC curve on the newest share of the past alerts, trained on the older ones."""
    past = features.filter(F.col("status") != "OPEN").withColumn(
        "_day", F.datediff("alert_ts", F.lit("1970-01-01").cast("date")))
    [cut] = past.approxQuantile("_day", [1 - test_fraction], 0.001)
    train, test = past.filter(F.col("_day") < cut), past.filter(F.col("_day") >= cut)
    model = escalation_pipeline().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label",
                                              rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(test))


def alert_escalation_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the triage model on past alerts and return the scored open alerts."""
    features = materialize(alert_features(read_table(spark, base_dir, "alerts"),
                                          read_table(spark, base_dir, "cases")), "alert_features")
    return score_open_alerts(fit_escalation_model(features), features)
