"""Prediction jobs: hold-out split, the two models, scoring and storage.

Both models are trained on the purchase table (the value model on its
value-labelled subset) split by the seeded key hash, so a row keeps its
side in both.  The latest models are remembered for as long as the input
files stay the same; scoring jobs load them back from a model folder, as a separate
scoring service would.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.calendar import decode_day_name, decode_month_name, weekend_flag
from basketry.models import store
from basketry.operators import clustering, drift, marketing, prediction, rfm, sequences
from basketry.plans import batch
from basketry.session import saved, work_dir
from basketry.sources import read_scoring_requests
from basketry.sources.tables import table_version

REPURCHASE_MODEL = "repurchase"
VALUE_MODEL = "purchase_value"
CLUSTERING_MODEL = "clustering"

_MODELS: dict[tuple, dict] = {}



def _tables(spark: SparkSession, data_dir: str):
    table = batch.purchase_table(spark, data_dir)
    table = saved(table)
    return table, sequences.value_table(table)


class _Trained(dict):
    """Tables and splits of one data folder; each model is fitted on first use."""

    def __missing__(self, name):
        if name == "forest":
            train, _ = prediction.split(self["table"])
            self[name] = prediction.fit_repurchase_model(train)
        elif name == "boost":
            v_train, _ = prediction.split(self["values"])
            self[name] = prediction.fit_value_model(v_train)
        else:
            raise KeyError(name)
        return self[name]


def trained_on(table: DataFrame, values: DataFrame) -> dict:
    """The purchase table, its value-labelled rows, their hold-out sides and the two models."""
    return _Trained(table=table, values=values, test=prediction.split(table)[1], v_test=prediction.split(values)[1])


def trained(spark: SparkSession, data_dir: str) -> dict:
    """Tables, hold-out sides and the two models, computed once per state of the input files."""
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir, "invoice_lines"))
    if key not in _MODELS:
        _MODELS.clear()
        _MODELS[key] = trained_on(*_tables(spark, data_dir))
    return _MODELS[key]


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase-table row's side of the seeded 75/25 split."""
    return prediction.holdout_split(batch.purchase_table(spark, data_dir))


def repurchase_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows scored by the 100-tree repurchase forest."""
    m = trained(spark, data_dir)
    scored = prediction.score_probability(m["test"], m["forest"])
    return scored.select(
        "CustomerID", "InvoiceDate", "WillPurchaseNextMonth", "Probability",
        (F.col("Probability") > 0.5).cast("int").alias("Prediction"))


def repurchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy and class-1 precision, recall and F1 of the forest."""
    return prediction.classification_metrics(
        repurchase_classifier(spark, data_dir), "WillPurchaseNextMonth", "Prediction")


def feature_importances(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The eight purchase features ranked by the forest's importance."""
    return prediction.feature_importances(spark, trained(spark, data_dir)["forest"], n=n)


def purchase_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out value rows scored by the boosted value model."""
    m = trained(spark, data_dir)
    scored = prediction.score_value(m["v_test"], m["boost"])
    return scored.select("CustomerID", "InvoiceDate", "NextPurchaseValue", "PredictedValue")


def value_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out mean absolute error of the value model."""
    return prediction.regression_mae(purchase_value_model(spark, data_dir),
                                     "NextPurchaseValue", "PredictedValue")


def save_prediction_models(spark: SparkSession, data_dir: str, model_dir: str) -> str:
    """Save both fitted prediction models into ``model_dir``."""
    m = trained(spark, data_dir)
    store.save_model(m["forest"], model_dir, REPURCHASE_MODEL)
    store.save_model(m["boost"], model_dir, VALUE_MODEL)
    return model_dir


def prediction_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> tuple[PipelineModel, PipelineModel]:
    """The stored repurchase and value models: those in ``model_dir``, or the latest ones for the invoice lines as they are."""
    if model_dir is not None:
        return store.load_model(model_dir, REPURCHASE_MODEL), store.load_model(model_dir, VALUE_MODEL)
    version = table_version(spark, data_dir, "invoice_lines")
    return (store.stored_model(spark, REPURCHASE_MODEL, version, lambda: trained(spark, data_dir)["forest"]),
            store.stored_model(spark, VALUE_MODEL, version, lambda: trained(spark, data_dir)["boost"]))


def encode_requests(requests: DataFrame) -> DataFrame:
    """Requests with DayOfWeek, Month and IsWeekend decoded from names."""
    dow = decode_day_name(F.col("DayName"))
    return requests.select("*", dow.alias("DayOfWeek"), decode_month_name(F.col("MonthName")).alias("Month"),
                           weekend_flag(dow).alias("IsWeekend"))


def encode_calendar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and month names of scoring requests as numbers."""
    return encode_requests(read_scoring_requests(spark, data_dir)).select(
        "RequestID", "DayOfWeek", "Month", "IsWeekend")


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's scoring requests are from the purchases that the models learned from."""
    return drift.monthly_drift(encode_requests(read_scoring_requests(spark, data_dir)), batch.purchase_table(spark, data_dir))


def score_requests(requests: DataFrame, forest, boost) -> DataFrame:
    """Probability, value, expected value and strategy per request.

    A request with any missing feature (including an undecodable name)
    gets nulls in all four.
    """
    encoded = encode_requests(requests)
    scored = prediction.score_value(prediction.score_probability(encoded, forest), boost)
    p = F.col("Probability")
    return scored.select(
        "RequestID", "Probability", "PredictedValue",
        (p * F.col("PredictedValue")).alias("ExpectedValue"),
        marketing.strategy(p).alias("Strategy"))


def score_purchase_requests(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the request table with the stored models."""
    return score_requests(read_scoring_requests(spark, data_dir), *prediction_models(spark, data_dir, model_dir))


def labels_alike(clustered: DataFrame, model) -> bool:
    """Whether a clustering model gives every customer the ``Cluster`` it has."""
    again = clustering.assign_clusters(clustered.drop("Cluster"), model).select("CustomerID", F.col("Cluster").alias("Again"))
    return clustered.join(again, "CustomerID", "left").where(~F.col("Cluster").eqNullSafe(F.col("Again"))).isEmpty()


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all three models, reload them in a new session, compare scores.

    ``Same`` is false on every row if the reloaded clustering model puts any
    customer into another cluster.
    """
    from basketry.plans import segmentation

    model_dir = work_dir(spark, "model_store")
    save_prediction_models(spark, data_dir, model_dir)
    store.save_model(segmentation.clustering_model(spark, data_dir), model_dir, CLUSTERING_MODEL)
    segmentation.kmeans_segmentation(spark, data_dir).write.parquet(f"{model_dir}/clustered_customers")
    m = trained(spark, data_dir)
    requests = read_scoring_requests(spark, data_dir)
    before = score_requests(requests, m["forest"], m["boost"])
    fresh = spark.newSession()
    after = score_requests(read_scoring_requests(fresh, data_dir),
                           store.load_model(model_dir, REPURCHASE_MODEL, fresh),
                           store.load_model(model_dir, VALUE_MODEL, fresh))
    alike = labels_alike(fresh.read.parquet(f"{model_dir}/clustered_customers"), store.load_model(model_dir, CLUSTERING_MODEL, fresh))
    b = before.select("RequestID", F.col("Probability").alias("ProbabilityBefore"),
                      F.col("PredictedValue").alias("ValueBefore"))
    a = after.select("RequestID", F.col("Probability").alias("ProbabilityAfter"),
                     F.col("PredictedValue").alias("ValueAfter"))
    joined = b.join(a, "RequestID")
    same = (F.col("ProbabilityBefore").eqNullSafe(F.col("ProbabilityAfter"))
            & F.col("ValueBefore").eqNullSafe(F.col("ValueAfter")))
    return joined.select("RequestID", "ProbabilityBefore", "ProbabilityAfter",
                         "ValueBefore", "ValueAfter", (same & F.lit(alike)).alias("Same"))


def segment_expected_value(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Expected 30-day value of each customer's latest purchase, per segment, by the stored models."""
    forest, boost = prediction_models(spark, data_dir, model_dir)
    # Each customer's latest event by an aggregate (partial per task), not a
    # window, so a very large account is not sorted in one task.
    table = saved(batch.purchase_table(spark, data_dir))
    latest = table.groupBy("CustomerID").agg(
        F.max_by(F.struct(*[c for c in table.columns if c != "CustomerID"]), "InvoiceDate").alias("e")
    ).select("CustomerID", "e.*")
    scored = prediction.score_value(prediction.score_probability(latest, forest), boost)
    segments = rfm.rfm_segments(saved(batch.customer_features(spark, data_dir)))
    joined = scored.select("CustomerID", "Probability", "PredictedValue").join(
        segments.select("CustomerID", "RFM_Segment"), "CustomerID")
    ev = F.col("Probability") * F.col("PredictedValue")
    return joined.groupBy(F.col("RFM_Segment").alias("Segment")).agg(
        F.count(F.lit(1)).alias("Customers"),
        F.avg("Probability").alias("AvgProbability"),
        F.sum(ev).alias("ExpectedValue"),
        F.avg((F.col("Probability") >= marketing.HIGH_PROBABILITY).cast("double")).alias("HighShare"),
    )

