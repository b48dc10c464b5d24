"""Customer segments from the Parquet table ``orders`` of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dense_kmeans import dense_kmeans
from tessera.operators.separation import mean_silhouette
from tessera.session import computed_once, new_work_dir, read_table

FEATURES = ("orders", "spent", "days_since_last")


def customer_features(orders: DataFrame) -> DataFrame:
    """customer_id, orders, spent and days_since_last, the whole days from the latest order to the latest of all.

    Orders without a customer, a date or a finite total price don't count.
    """
    price = F.col("o_totalprice").cast("double")
    usable = orders.where("o_custkey is not null and o_orderdate is not null").where(price.isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf")))
    customers = usable.groupBy(F.col("o_custkey").alias("customer_id")).agg(
        F.count("*").alias("orders"), F.sum(price).alias("spent"), F.max("o_orderdate").cast("timestamp").alias("last")
    )
    customers = computed_once(customers)
    newest = customers.agg(F.max("last").alias("newest"))
    days = F.floor((F.unix_micros("newest") - F.unix_micros("last")) / F.lit(86_400_000_000))
    return customers.join(F.broadcast(newest)).select("customer_id", "orders", "spent", days.alias("days_since_last"))


def scaled(features: DataFrame) -> DataFrame:
    """vec_id and embedding: each feature with mean 0 and standard deviation 1, or 0 where it is constant."""
    stats = features.agg(*[f(c).alias(f"{n}_{c}") for c in FEATURES for n, f in (("mean", F.avg), ("dev", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    values = [
        (F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"dev_{c}"]) if stats[f"low_{c}"] != stats[f"high_{c}"] else F.lit(0.0) for c in FEATURES
    ]
    return features.select(F.col("customer_id").alias("vec_id"), F.array(*values).alias("embedding"))


def segment_customers(orders: DataFrame, ks: range, rounds: int = 5) -> tuple[DataFrame, dict[int, float]]:
    """Each customer's segment and features, and the mean silhouette of every number of segments tried.

    The number with the highest mean silhouette is taken, the lowest on ties.  Numbers above that of the customers are left out.
    """
    features = computed_once(customer_features(orders))
    n = features.count()
    if not n:
        return features.select("customer_id", F.lit(None).cast("int").alias("segment"), *FEATURES), {}
    vectors = computed_once(scaled(features))
    scores, segments = {}, {}
    for k in [k for k in ks if k <= n] or [n]:
        segments[k] = computed_once(dense_kmeans(vectors, k, rounds).select("vec_id", F.col("cluster").alias("segment")))
        scores[k] = mean_silhouette(vectors.join(segments[k], "vec_id").select(F.col("segment").alias("cluster"), "embedding"))
    best = max(scores, key=lambda k: (scores[k], -k))
    chosen = segments[best].withColumnRenamed("vec_id", "customer_id")
    return features.join(chosen, "customer_id").select("customer_id", "segment", *FEATURES), scores


def customer_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers in 3 to 7 segments by how often, how much and how recently they order.

    Writes the mean silhouette of every number of segments to ``silhouettes`` in ``out_dir``, or in a new work folder.
    """
    segments, scores = segment_customers(read_table(spark, data_dir, "orders"), range(3, 8))
    report = spark.createDataFrame(sorted(scores.items()), "k int, silhouette double")
    report.write.mode("overwrite").parquet(f"{out_dir or new_work_dir(spark, 'customer-segments')}/silhouettes")
    return segments
