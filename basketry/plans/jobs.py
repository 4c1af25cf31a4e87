"""Jobs that store what they make and return the rows as stored.

Tables and models go under ``out_dir``, by default a fresh folder below the
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas
from basketry.models import store
from basketry.operators import catalogue, cleaning, clustering, demand, lifetime, prediction as models, recommendations, returns, sequences
from basketry.plans import batch, exports, prediction, segmentation
from basketry.session import saved, work_dir
from basketry.sources import read_invoice_lines
from basketry.sources.tables import write_table


def stored(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as the table ``name`` and read it back."""
    return df.sparkSession.read.parquet(write_table(df, f"{out_dir or work_dir(df.sparkSession, 'tables')}/{name}"))


def clean_invoice_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the invoice lines into a sales table by month and a returns table; returns the sales."""
    out_dir = out_dir or work_dir(spark, "tables")
    sales, returns = cleaning.clean_and_split(read_invoice_lines(spark, data_dir))
    stored(returns, "returns", out_dir)
    path = write_table(sales, f"{out_dir}/sales", partition_by=["Year", "Month"])
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schemas.SALES.fields])


def split_returns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the returns table."""
    return stored(batch.split_returns(spark, data_dir), "returns", out_dir)


def customer_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the customer features."""
    return stored(batch.customer_features(spark, data_dir), "customer_features", out_dir)


def rfm_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the RFM scores and segments."""
    return stored(batch.rfm_segments(spark, data_dir), "rfm", out_dir)


def purchase_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the training table of the repurchase model."""
    return stored(batch.purchase_table(spark, data_dir), "purchase_table", out_dir)


def quarantine_export_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the export lines that can't be parsed, with the reason."""
    return stored(exports.quarantine_export_rows(spark, data_dir), "quarantine", out_dir)


def kmeans_segmentation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the clustering model, and the customers as that model labels them."""
    out_dir = out_dir or work_dir(spark, "segmentation")
    features, _, chosen, fitted = segmentation.fitted_segmentation(spark, data_dir)
    store.save_model(fitted[chosen], f"{out_dir}/models", prediction.CLUSTERING_MODEL)
    model = store.load_model(f"{out_dir}/models", prediction.CLUSTERING_MODEL)
    return stored(clustering.assign_clusters(features, model), "clustered_customers", out_dir)


def feature_importances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the ranked features of the repurchase model."""
    return stored(prediction.feature_importances(spark, data_dir), "feature_importances", out_dir)


def repurchase_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the repurchase model, its importances, hold-out metrics and hold-out predictions."""
    out_dir = out_dir or work_dir(spark, "repurchase")
    store.save_model(prediction.trained(spark, data_dir)["forest"], f"{out_dir}/models", prediction.REPURCHASE_MODEL)
    feature_importances(spark, data_dir, out_dir)
    scored = stored(prediction.repurchase_classifier(spark, data_dir), "repurchase_predictions", out_dir)
    stored(models.classification_metrics(scored, "WillPurchaseNextMonth", "Prediction"), "repurchase_metrics", out_dir)
    return scored


def purchase_value_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the value model, its hold-out error and hold-out predictions."""
    out_dir = out_dir or work_dir(spark, "purchase_value")
    store.save_model(prediction.trained(spark, data_dir)["boost"], f"{out_dir}/models", prediction.VALUE_MODEL)
    scored = stored(prediction.purchase_value_model(spark, data_dir), "value_predictions", out_dir)
    stored(models.regression_mae(scored, "NextPurchaseValue", "PredictedValue"), "value_metrics", out_dir)
    return scored


def product_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each product's most similar ones, and ten products for every customer to buy next."""
    out_dir = out_dir or work_dir(spark, "recommendations")
    bought, products = recommendations.purchased_products(batch.sales(spark, data_dir))
    similar = saved(recommendations.product_similarities(bought, products))
    nearest = recommendations.nearest_products(similar)
    names = [products.select(F.col("Product").alias(c), F.col("StockCode").alias(name)) for c, name in (("Product", "StockCode"), ("Similar", "SimilarCode"))]
    stored(nearest.join(names[0], "Product").join(names[1], "Similar"), "product_similarities", out_dir)
    nearest = spark.read.parquet(f"{out_dir}/product_similarities").select("Product", "Similar", "Similarity")
    return stored(recommendations.recommend(bought, products, similar, nearest), "recommendations", out_dir)


def customer_lifetime_value(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the fitted purchase model, and what each customer will probably spend in the coming year."""
    out_dir = out_dir or work_dir(spark, "lifetime_value")
    histories = saved(lifetime.purchase_histories(saved(batch.purchase_events(spark, data_dir))))
    model = lifetime.fit_purchase_model(histories)
    stored(spark.createDataFrame([tuple(model)], ", ".join(f"{name} double" for name in model._fields)), "purchase_model", out_dir)
    return stored(lifetime.customer_values(histories, model), "customer_values", out_dir)


def repurchase_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 90) -> DataFrame:
    """Store the scores and metrics of a model that knows only what was known ``days`` before the latest sale.

    It learns from purchases whose 30 days were over by then, and is tested
    on later ones whose 30 days are over by now.
    """
    events = saved(batch.purchase_events(spark, data_dir))
    table = saved(sequences.purchase_table(events, hindsight=False))
    snapshot = events.select(F.max("InvoiceDate")).scalar()
    cutoff = snapshot - F.make_dt_interval(F.lit(days))
    settled = F.col("InvoiceDate") + F.make_dt_interval(F.lit(sequences.REPURCHASE_HORIZON_DAYS + 1))
    model = models.fit_repurchase_model(table.where(settled <= cutoff))
    scored = models.score_probability(table.where((F.col("InvoiceDate") >= cutoff) & (settled <= snapshot)), model)
    out_dir = out_dir or work_dir(spark, "repurchase_backtest")
    rows = stored(scored.select("CustomerID", "InvoiceDate", "WillPurchaseNextMonth", "Probability",
                                (F.col("Probability") > 0.5).cast("int").alias("Prediction")), "backtest_predictions", out_dir)
    stored(models.classification_metrics(rows, "WillPurchaseNextMonth", "Prediction"), "backtest_metrics", out_dir)
    return rows


def stock_code_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store one readable name for every stock code."""
    return stored(catalogue.stock_code_names(read_invoice_lines(spark, data_dir)), "stock_code_names", out_dir)


def weekly_demand_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the items of every product expected in the next 13 weeks, and how far such forecasts were off."""
    out_dir = out_dir or work_dir(spark, "demand")
    weeks = saved(demand.weekly_items(batch.sales(spark, data_dir)))
    last = weeks.select(F.max("WeekStart")).scalar()
    stored(demand.forecast_error(weeks, last), "forecast_error", out_dir)
    return stored(demand.forecast_weeks(weeks, last), "forecast", out_dir)


def match_returns_to_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the sales that returned items came from, and the returned items without an earlier sale."""
    out_dir = out_dir or work_dir(spark, "returns")
    moves = saved(returns.returned_items(read_invoice_lines(spark, data_dir), batch.sales(spark, data_dir)))
    stored(returns.unmatched_returns(moves), "unmatched_returns", out_dir)
    return stored(returns.match_returns(moves), "matched_returns", out_dir)
