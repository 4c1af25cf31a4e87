"""Batch jobs from raw invoice lines to customer and sequence tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import cleaning, customers, rfm, sequences, trends
from basketry.session import saved
from basketry.sources import read_invoice_lines, read_scoring_requests


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales lines (the sales table)."""
    return cleaning.clean_sales(read_invoice_lines(spark, data_dir))


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw invoice lines into the sales table.

    Drops incomplete and non-positive lines and the return-marked ones, and
    adds calendar parts, the line total and the return flag.
    """
    return sales(spark, data_dir)


def split_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The returns table: cleaned lines whose invoice number marks a return."""
    return cleaning.split_returns(read_invoice_lines(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts through each cleaning step, to check a load."""
    return cleaning.cleaning_audit(read_invoice_lines(spark, data_dir))


def profile_invoice_lines(spark: SparkSession, data_dir: str, show_sample: bool = True) -> DataFrame:
    """Per-column profile of the raw lines; optionally prints five rows."""
    lines = read_invoice_lines(spark, data_dir)
    if show_sample:
        cleaning.sample_rows(lines, 5).show(truncate=40)
    return cleaning.profile_table(lines)


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest invoice time among the sales: the recency reference."""
    return customers.snapshot_date(sales(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer recency, frequency, spend, items and product breadth."""
    return customers.customer_features(sales(spark, data_dir))


def approx_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features with sketch-based distinct counts."""
    return customers.approx_customer_features(sales(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, mean spend and mean invoices per customer."""
    return customers.overview_kpis(customer_features(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate active customers and invoices per month, exact revenue."""
    return customers.approx_monthly_customers(sales(spark, data_dir))


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartile edges of recency, frequency and spend, with fallback flags."""
    features = saved(customer_features(spark, data_dir))
    return rfm.quantile_edges(features, exact=True)


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartile edges (rank error 1e-4) with exact ends."""
    return rfm.quantile_edges(customer_features(spark, data_dir), exact=False)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM quartile scores and segment name per customer."""
    features = saved(customer_features(spark, data_dir))
    return rfm.rfm_segments(features)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per RFM segment and their share."""
    return rfm.segment_distribution(rfm_segments(spark, data_dir))


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean features of each RFM segment."""
    features = saved(customer_features(spark, data_dir))
    return rfm.segment_kpis(rfm.rfm_segments(features, extra=("AvgPurchaseValue",)))


def purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event per customer and invoice instant."""
    return sequences.purchase_events(sales(spark, data_dir))


def purchase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with previous-purchase features and the 30-day label."""
    return sequences.purchase_table(purchase_events(spark, data_dir))


def value_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase-table rows labelled with the next purchase's value."""
    return sequences.value_table(purchase_table(spark, data_dir))


def repurchase_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of events followed by a purchase within 30 days, per segment."""
    clean = sales(spark, data_dir)
    features = saved(customers.customer_features(clean))
    table = sequences.purchase_table(sequences.purchase_events(clean))
    return sequences.repurchase_rate_by_segment(table, rfm.rfm_segments(features))


def churn_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of each month's new customers after 3, 6 and 9 months."""
    return trends.churn_cohorts(sales(spark, data_dir))


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold and returned items per stock code."""
    return trends.returns_by_product(read_invoice_lines(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes bought together more often than chance, per country."""
    return trends.product_affinity(sales(spark, data_dir))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between RFM segments from month to month."""
    return rfm.segment_migration(sales(spark, data_dir))


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers stay away after each of their purchases."""
    return sequences.repurchase_survival(saved(purchase_events(spark, data_dir)))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the customers of scoring requests bought in the 30 days after them."""
    return sequences.request_outcomes(read_scoring_requests(spark, data_dir), saved(purchase_events(spark, data_dir)))
