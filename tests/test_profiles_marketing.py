"""Cluster profiles, playbooks, campaign returns and strategies."""

import pytest

from basketry.operators import marketing

STATS_SCHEMA = ("Cluster int, Recency double, Frequency double, Monetary double, AvgPurchaseValue double, "
                "TotalItems double, UniqueProducts double, AvgItemsPerPurchase double, Count bigint, "
                "Percentage double")


@pytest.fixture(scope="module")
def golden_stats(spark):
    # Two clusters: a large everyday one and two very large accounts.
    rows = [
        (0, 91.50369003690037, 4.2732933579335795, 1998.5589953874537, 382.1318066389227,
         0.0, 0.0, 0.0, 4336, 99.95389580451821),
        (1, 162.5, 1.5, 122828.05, 80709.925, 0.0, 0.0, 0.0, 2, 0.04610419548178884),
    ]
    return spark.createDataFrame(rows, STATS_SCHEMA)


def test_playbook_rule_order(spark):
    df = spark.createDataFrame([(i, d) for i, d in enumerate([
        "Recent customers with Low purchase frequency and Low spending",
        "Inactive customers with Medium purchase frequency and Medium spending",
        "Moderate customers with Medium purchase frequency and Medium spending",
    ])], "Cluster int, Description string")
    names = [r["Playbook"] for r in marketing.segment_playbook(df).orderBy("Cluster").collect()]
    assert names == ["New or Low-Spend Customers", "Lapsed Customers", "Moderate Value/Engagement Customers"]


def test_golden_roi(spark):
    clustered = spark.createDataFrame(
        [(0, 382.1318066389227)] * 4336 + [(1, 80709.925)] * 2, "Cluster int, AvgPurchaseValue double")
    economics = marketing.segment_economics(clustered)
    campaigns = spark.createDataFrame([("default", None, 5000.0, 5.0, None)],
                                      "CampaignID string, Cluster int, CampaignCost double, "
                                      "ConversionRatePct double, CustomersReached bigint")
    roi = {r["Cluster"]: r for r in marketing.campaign_roi(campaigns, economics).collect()}
    assert (roi[0]["Reach"], roi[0]["Conversions"]) == (2168, 108)
    assert (roi[1]["Reach"], roi[1]["Conversions"]) == (1, 0)
    assert roi[0]["Revenue"] == pytest.approx(41270.235, abs=0.01)
    assert round(roi[0]["ROI"], 1) == 725.4 and roi[1]["ROI"] == -100.0
    assert roi[1]["Outcome"] == "Negative" and roi[0]["Outcome"] == "Positive"


def test_roi_truncation_and_zero_cost(spark):
    economics = spark.createDataFrame([(3, 10, 50.0, 1, 10, 5)],
                                      "Cluster int, Size bigint, AvgPurchaseValue double, MinReach bigint, "
                                      "MaxReach bigint, DefaultReach bigint")
    campaigns = spark.createDataFrame([("a", 3, 100.0, 29.0, 100), ("b", 3, 0.0, 5.0, None),
                                       ("c", 9, 100.0, 5.0, None)],
                                      "CampaignID string, Cluster int, CampaignCost double, "
                                      "ConversionRatePct double, CustomersReached bigint")
    roi = {r["CampaignID"]: r for r in marketing.campaign_roi(campaigns, economics).collect()}
    assert roi["a"]["Conversions"] == 28
    assert roi["b"]["ROI"] == 0.0 and roi["b"]["Outcome"] == "Negative"
    assert "c" not in roi


def test_strategy_thresholds(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate([0.29, 0.3, 0.69, 0.7])],
                               "CustomerID bigint, Probability double")
    rows = marketing.purchase_strategy(df, keys=("CustomerID",)).orderBy("CustomerID").collect()
    assert [r["Level"] for r in rows] == ["Low", "Moderate", "Moderate", "High"]
    assert [r["Strategy"] for r in rows] == ["Re-engagement", "Nurturing", "Nurturing", "Upsell"]
