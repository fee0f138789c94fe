"""Restaurant service quality metrics and clustering."""

from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from mealdesk.functions.breaches import ACCEPT_SECONDS
from mealdesk.functions.milestones import REJECTED_STATUS, milestone
from mealdesk.operators.joins import lookup
from mealdesk.plans.chats import get_contacted_order_ids
from mealdesk.sources.tables import read_tables
from mealdesk.sources.workspace import materialize

SLOW_KITCHEN_THRESHOLD = timedelta(minutes=20)


def compute_service_issue_rates(orders: DataFrame, chats: DataFrame) -> DataFrame:
    """Return each restaurant's distinct order row count and the rate of each service issue."""
    accepted_at = col("linked_at")
    issue_flags = {
        "rejected_share": col("status") == REJECTED_STATUS,
        "slow_accept_share": accepted_at - col("created_at")
        >= timedelta(seconds=ACCEPT_SECONDS),
        "slow_kitchen_share": milestone("picked_at") - accepted_at
        >= SLOW_KITCHEN_THRESHOLD,
        "contact_share": col("contacted"),
    }
    contacted_orders = get_contacted_order_ids(chats).withColumn("contacted", lit(True))
    return (
        lookup(
            orders.filter(col("res_id").isNotNull()).distinct(),
            contacted_orders,
            ["tab_id"],
        )
        .groupBy("res_id")
        .agg(
            count("*").alias("order_count"),
            *(
                (count_if(flag) / count("*")).alias(name)
                for name, flag in issue_flags.items()
            ),
        )
    )


def cluster_restaurants(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 4,
    min_orders: int = 10,
    starts: int = 3,
) -> DataFrame:
    """Cluster restaurants by k-means on standardised rates from ``compute_service_issue_rates``.

    K-means can converge to a poor local optimum, so the best of ``starts`` seeded runs is kept.
    """
    rates = compute_service_issue_rates(
        *read_tables(spark, data_dir, "order_history", "chat_history")
    )
    rates = materialize(
        rates.filter(col("order_count") >= min_orders), "service_shares"
    )
    if rates.isEmpty():
        return rates.withColumn("cluster", lit(0))

    feature_cols = rates.drop("res_id", "order_count").columns
    features_df = VectorAssembler(inputCols=feature_cols, outputCol="shares").transform(
        rates
    )
    scaler = StandardScaler(inputCol="shares", outputCol="features", withMean=True).fit(
        features_df
    )
    features_df = scaler.transform(features_df)
    models = [
        KMeans(k=clusters, seed=seed, tol=0.01, predictionCol="cluster").fit(
            features_df
        )
        for seed in range(starts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*rates.columns, "cluster")
