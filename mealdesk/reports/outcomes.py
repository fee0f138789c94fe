"""Reports on chat issues and satisfaction ratings by order state.

Both reports aggregate from the fact table's grain, but derive only the columns they group by.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, grouping_id, try_divide

from mealdesk.functions.columns import non_negative, sum_if
from mealdesk.functions.ratings import SATISFIED_CSAT, csat_score, nps_score
from mealdesk.plans.chat_orders import (
    LIFECYCLE_INPUTS,
    enrich_with_orders,
    with_order_stage,
)
from mealdesk.plans.orders import with_breach
from mealdesk.plans.tags import asof_latest_tag
from mealdesk.sources.days import REPORTING_PERIOD, DayRange
from mealdesk.sources.tables import Sources

# Promoters score at least PROMOTER_NPS, and detractors at most DETRACTOR_NPS.
PROMOTER_NPS = 9
DETRACTOR_NPS = 6


def _weighted_mean(value: Column) -> Column:
    """Return the mean of the non-null values, weighted by ``copies``."""
    return try_divide(
        F.sum(value * 1.0 * col("copies")), sum_if(value.isNotNull(), "copies")
    )


def stage_issue_cube(
    spark: SparkSession, data_dir: str, period: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Build a cube of chat and customer counts over order stage, breach and issue.

    ``level`` is the grouping ID: bits 4, 2 and 1 are set when stage, breach and issue respectively
    are rolled up. This distinguishes a subtotal from a null dimension value.
    """
    sources = Sources.read(spark, data_dir).for_run(period)
    dimensions = ["order_stage", "breach", "tags"]
    return (
        enrich_with_orders(
            sources.chat_history, sources.order_history, LIFECYCLE_INPUTS
        )
        .transform(with_order_stage)
        .transform(with_breach)
        .select(
            "tab_id", "resolved_at", "user_id", "aht", "order_stage", "breach", "copies"
        )
        .transform(asof_latest_tag, sources.order_tags, sources.tag_labels)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("copies").alias("fact_rows"),
            count_distinct("user_id").alias("users"),
            _weighted_mean(non_negative("aht")).alias("mean_aht"),
        )
        .select("level", *dimensions, "fact_rows", "users", "mean_aht")
    )


def satisfaction_by_breach(
    spark: SparkSession, data_dir: str, period: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Compute CSAT and net promoter score by SLA breach type and duration."""
    sources = Sources.read(spark, data_dir).for_run(period)
    csat, nps = csat_score(), nps_score()
    nps_contribution = (nps >= PROMOTER_NPS).cast("int") - (nps <= DETRACTOR_NPS).cast(
        "int"
    )
    return (
        enrich_with_orders(
            sources.chat_history, sources.order_history, [*LIFECYCLE_INPUTS, "nps"]
        )
        .transform(with_breach)
        .groupBy("breach", "breach_time")
        .agg(
            F.sum("copies").alias("fact_rows"),
            sum_if(csat.isNotNull(), "copies").alias("rated"),
            _weighted_mean(csat).alias("mean_csat"),
            _weighted_mean((csat >= SATISFIED_CSAT).cast("int")).alias(
                "satisfied_share"
            ),
            sum_if(nps.isNotNull(), "copies").alias("surveyed"),
            _weighted_mean(nps_contribution * 100).alias("net_promoter"),
        )
    )
