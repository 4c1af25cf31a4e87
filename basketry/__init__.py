"""basketry: retail customer analytics on Spark.

From raw invoice lines the library cleans sales, builds per-customer
features, scores recency/frequency/monetary (RFM) segments, clusters
customers with k-means, trains repurchase and next-purchase-value models,
and projects marketing campaigns per segment.  Every step is a function
from DataFrames to DataFrames, so it runs unchanged from a laptop to a
large cluster.
"""

__version__ = "0.1.0"
