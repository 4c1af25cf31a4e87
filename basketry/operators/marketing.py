"""Marketing views of the clusters: playbooks, reach and campaign returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ranking import broadcast_if_small, running_total

# Playbook names by words of a cluster description; the first match wins.
PLAYBOOK_RULES = [
    (("Recent", "High"), "High-Value Active Customers"),
    (("Recent", "Low"), "New or Low-Spend Customers"),
    (("Inactive", "High"), "Churning High-Value Customers"),
    (("Inactive",), "Lapsed Customers"),
]
DEFAULT_PLAYBOOK = "Moderate Value/Engagement Customers"

# Probability thresholds and the level and strategy below each.
LOW_PROBABILITY = 0.3
HIGH_PROBABILITY = 0.7


# What to do for the clusters of each playbook, most important first.
PLAYBOOK_ACTIONS = {
    "High-Value Active Customers": (
        "Enrol them in the loyalty programme", "Present premium versions of what they buy",
        "Invite them to VIP-only offers", "Reward them for referring others"),
    "New or Low-Spend Customers": (
        "Show the breadth of the range", "Promote entry-level products",
        "Send content that builds the relationship", "Give an incentive for the second purchase"),
    "Churning High-Value Customers": (
        "Offer a personal incentive to return", "Ask why they stopped buying",
        "Build a win-back offer from their purchases", "Assign them to VIP service"),
    "Lapsed Customers": (
        "Offer a strong incentive to return", "Say that they are missed and recommend products",
        "Check that reactivation pays for itself", "Make a last offer before mailings stop"),
    DEFAULT_PLAYBOOK: (
        "Cross-sell from their purchase history", "Reward more frequent orders",
        "Explain what the products do for them", "Survey what would make them buy more"),
}
STRATEGY_ACTIONS = {
    "Re-engagement": ("Send a special discount", "Present new products that match earlier purchases",
                      "Run a campaign that says they are missed"),
    "Nurturing": ("Recommend products personally", "Ship the next purchase free of charge",
                  "Send tips on using the products"),
    "Upsell": ("Suggest premium products or upgrades", "Put together a bundle deal",
               "Give early access to new products"),
}


def playbook(description: Column) -> Column:
    """Playbook name from case-sensitive words of a description."""
    expr = None
    for words, name in PLAYBOOK_RULES:
        cond = None
        for w in words:
            c = description.contains(w)
            cond = c if cond is None else cond & c
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_PLAYBOOK))


def segment_playbook(profiles: DataFrame) -> DataFrame:
    """One playbook per cluster from its profile description."""
    return profiles.select("Cluster", "Description", playbook(F.col("Description")).alias("Playbook"))


def _actions(name: str, actions: dict[str, tuple[str, ...]]) -> Column:
    texts = F.create_map(*[x for k, v in actions.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    return F.try_element_at(texts, F.col(name)).alias("Actions")


def playbook_actions(playbooks: DataFrame) -> DataFrame:
    """The four actions of each cluster's playbook."""
    return playbooks.select("Cluster", "Playbook", _actions("Playbook", PLAYBOOK_ACTIONS))


def strategy_actions(strategies: DataFrame, keys=("CustomerID", "InvoiceDate")) -> DataFrame:
    """The three actions of each scored purchase's strategy; null without a strategy."""
    return strategies.select(*keys, "Strategy", _actions("Strategy", STRATEGY_ACTIONS))


def customer_playbook_tags(clustered: DataFrame, playbooks: DataFrame) -> DataFrame:
    """Each customer with its cluster and the cluster's playbook.

    The playbook table has one row per cluster, which the planner sees.
    """
    return clustered.select("CustomerID", "Cluster").join(
        playbooks.select("Cluster", "Playbook"), "Cluster", "left"
    ).select("CustomerID", "Cluster", "Playbook")


def segment_economics(clustered: DataFrame) -> DataFrame:
    """Per cluster: size, mean basket value and allowed campaign reach."""
    per = clustered.groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("Size"),
        F.avg("AvgPurchaseValue").alias("AvgPurchaseValue"),
    )
    return per.select(
        "Cluster", "Size", "AvgPurchaseValue",
        F.floor(F.lit(0.1) * F.col("Size")).cast("long").alias("MinReach"),
        F.col("Size").alias("MaxReach"),
        F.floor(F.lit(0.5) * F.col("Size")).cast("long").alias("DefaultReach"),
    )


def campaign_roi(campaigns: DataFrame, economics: DataFrame) -> DataFrame:
    """Conversions, revenue, profit and ROI of each campaign per target cluster.

    A campaign with a null cluster targets every cluster: its target list is
    the (at most ten) cluster ids, exploded, so every pairing is an
    equi-join.  Conversions truncate toward zero after multiplying in
    doubles, in the order reach x (rate / 100).
    """
    cluster_ids = economics.select(F.collect_list("Cluster")).scalar()
    targets = campaigns.select(
        "*", F.explode(F.when(F.col("Cluster").isNull(), cluster_ids)
                       .otherwise(F.array(F.col("Cluster")))).alias("Target"))
    joined = targets.drop("Cluster").join(
        economics.withColumnRenamed("Cluster", "Target"), "Target")
    reach = F.coalesce(F.col("CustomersReached"), F.col("DefaultReach"))
    conversions = (reach.cast("double") * (F.col("ConversionRatePct") / F.lit(100.0))).cast("long")
    revenue = conversions * F.col("AvgPurchaseValue")
    profit = revenue - F.col("CampaignCost")
    roi = F.when(F.col("CampaignCost") > 0, profit / F.col("CampaignCost") * F.lit(100.0)).otherwise(F.lit(0.0))
    return joined.select(
        "CampaignID", F.col("Target").alias("Cluster"),
        reach.alias("Reach"), conversions.alias("Conversions"),
        revenue.alias("Revenue"), profit.alias("Profit"), roi.alias("ROI"),
        F.when(roi > 0, "Positive").otherwise("Negative").alias("Outcome"),
    )


def campaign_plan(roi: DataFrame, playbooks: DataFrame) -> DataFrame:
    """Campaign projections with each cluster's playbook, ranked by ROI."""
    w = Window.partitionBy("CampaignID").orderBy(F.desc("ROI"), F.asc("Cluster"))
    return roi.join(playbooks.select("Cluster", "Playbook"), "Cluster", "left").select(
        "CampaignID", "Cluster", "Playbook", "ROI", "Outcome",
        F.row_number().over(w).cast("int").alias("Rank"))


def campaign_targets(roi: DataFrame, scored: DataFrame) -> DataFrame:
    """The customers that each campaign contacts: as many of each target cluster as it reaches.

    ``scored`` is ``rfm_segments`` carrying ``Cluster``.  The best go first:
    highest RFM score, then latest purchase, then smallest id.  That order is
    the same for all campaigns, so each cluster is ranked once.
    """
    order = [F.col("RFM_Score").desc(), F.col("Recency"), F.col("CustomerID")]
    placed = running_total(scored.select("CustomerID", "Cluster", "RFM_Score", "Recency").where("Cluster is not null"), ["Cluster"], order, "Position")
    wanted = broadcast_if_small(roi.where("Reach > 0").select("CampaignID", "Cluster", "Reach"))
    return placed.join(wanted, "Cluster").where(F.col("Position") <= F.col("Reach")).select(
        "CampaignID", "CustomerID", "Cluster", F.col("Position").cast("int").alias("Position"))


def probability_level(p: Column) -> Column:
    """Low below 0.3, Moderate below 0.7, otherwise High."""
    return (F.when(p.isNull(), F.lit(None)).when(p < LOW_PROBABILITY, "Low")
            .when(p < HIGH_PROBABILITY, "Moderate").otherwise("High"))


def strategy(p: Column) -> Column:
    """Re-engagement below 0.3, Nurturing below 0.7, otherwise Upsell."""
    return (F.when(p.isNull(), F.lit(None)).when(p < LOW_PROBABILITY, "Re-engagement")
            .when(p < HIGH_PROBABILITY, "Nurturing").otherwise("Upsell"))


def purchase_strategy(scored: DataFrame, keys=("CustomerID", "InvoiceDate")) -> DataFrame:
    """Probability level and marketing strategy for each scored row."""
    p = F.col("Probability")
    return scored.select(*keys, "Probability", probability_level(p).alias("Level"),
                         strategy(p).alias("Strategy"))


def expected_purchase_value(scored: DataFrame, keys=("CustomerID", "InvoiceDate")) -> DataFrame:
    """Probability times predicted value for each scored row."""
    return scored.select(*keys, "Probability", "PredictedValue",
                         (F.col("Probability") * F.col("PredictedValue")).alias("ExpectedValue"))


def customer_scorecard(scored: DataFrame, playbooks: DataFrame) -> DataFrame:
    """One wide row per customer: features, RFM, cluster and playbook.

    ``scored`` is ``rfm_segments`` carrying ``AvgPurchaseValue`` and
    ``Cluster``.
    """
    return scored.join(playbooks.select("Cluster", "Playbook"), "Cluster", "left").select(
        "CustomerID", "Recency", "Frequency", "Monetary", "AvgPurchaseValue",
        "RFM_Score", "RFM_Segment", "Cluster", "Playbook")
