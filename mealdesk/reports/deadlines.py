"""SLA breach reports over all orders, including those without a support chat."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from mealdesk.functions.breaches import (
    ACCEPT_SECONDS,
    ASSIGN_SECONDS,
    BREACHES,
    ServiceStep,
    attribute_breach,
    breach_seconds,
    service_steps,
)
from mealdesk.functions.columns import first_match, normalize_text, sum_if
from mealdesk.functions.milestones import MILESTONE_SOURCES, milestone
from mealdesk.functions.times import day_of, whole_seconds
from mealdesk.operators.percentiles import summarize_histogram
from mealdesk.plans.orders import with_breach, with_order_times
from mealdesk.sources.tables import read_table

# The phases between consecutive milestones, in lifecycle order.
PHASES = ["accept", "assign", "approach", "wait", "ride"]


def city_daily_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SLA breaches by city, day and type, with daily and rolling 7-day breach rates."""
    orders = read_table(spark, data_dir, "order_history").filter(
        col("created_at").isNotNull()
    )
    breach_count = sum(col(label) for label in BREACHES)
    window_7d = Window.partitionBy("city").orderBy(unix_date("day")).rangeBetween(-6, 0)
    return (
        with_breach(with_order_times(orders.distinct()))
        .groupBy(
            normalize_text("city_name").alias("city"), day_of("created_at").alias("day")
        )
        .agg(
            count("*").alias("order_count"),
            *(count_if(col("breach") == label).alias(label) for label in BREACHES),
        )
        .withColumn("breach_rate", breach_count / col("order_count"))
        .withColumn(
            "breach_rate_7d",
            F.sum(breach_count).over(window_7d) / F.sum("order_count").over(window_7d),
        )
    )


def order_phase_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics and drop-off counts per delivery partner and lifecycle phase."""

    def build_phase(name: str, start: Column, end: Column) -> Column:
        state = when(end >= start, "finished").when(end < start, "reversed")
        return struct(
            lit(name).alias("phase"),
            state.when(start.isNotNull(), "unfinished").alias("state"),
            when(end >= start, whole_seconds(start, end)).alias("seconds"),
        )

    def count_in_state(state: str) -> Column:
        return sum_if(col("state") == state, "count")

    milestones = [milestone(name) for name in MILESTONE_SOURCES]
    group_cols = ["logistics_partner_id", "phase"]
    histogram = (
        read_table(spark, data_dir, "order_history")
        .distinct()
        .select(
            "logistics_partner_id",
            inline(array(*map(build_phase, PHASES, milestones, milestones[1:]))),
        )
        .filter(col("state").isNotNull())
        .groupBy(*group_cols, "state", "seconds")
        .count()
    )
    total_seconds = F.sum(col("seconds").cast("double") * col("count"))
    return summarize_histogram(
        histogram,
        group_cols,
        "seconds",
        {"p50_seconds": 50, "p90_seconds": 90},
        F.sum("count").alias("started"),
        *(
            count_in_state(state).alias(state)
            for state in ("unfinished", "reversed", "finished")
        ),
        try_divide(total_seconds, count_in_state("finished")).alias("mean_seconds"),
    )


def hidden_deadline_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each SLA independently, by breach label, to find misses the first breach masks."""
    step_results = [
        struct(
            lit(step.label).alias("step"),
            step.missed.alias("is_missed"),
            when(step.missed, step.seconds_late).alias("seconds_late"),
        )
        for step in service_steps()
    ]
    return (
        with_breach(with_order_times(read_table(spark, data_dir, "order_history")))
        .select("breach", inline(array(*step_results)))
        .groupBy("breach", "step")
        .agg(
            count_if(~col("is_missed")).alias("met"),
            count_if("is_missed").alias("missed"),
            count_if(col("is_missed").isNull()).alias("unjudged"),
            avg("seconds_late").alias("mean_seconds_late"),
        )
    )


def _group_orders_by_thresholds(
    timed_orders: DataFrame, thresholds: Sequence[Sequence[int]]
) -> DataFrame:
    """Group orders that reach the same ``thresholds`` at each step and so share all SLA outcomes.

    Each group has a ``count`` and one column per step label with the mean delay in seconds.
    The first two steps are measured from the order's creation.
    """
    steps = service_steps(accept_seconds=0, assign_seconds=0)

    def build_group_key(step: ServiceStep, step_thresholds: Sequence[int]) -> Column:
        highest_reached = first_match(
            (step.seconds_late >= s, s) for s in sorted(step_thresholds, reverse=True)
        )
        return struct(step.missed, highest_reached)

    return timed_orders.groupBy(
        "logistics_partner_id", *map(build_group_key, steps, thresholds)
    ).agg(
        count("*").alias("count"),
        *(
            avg(when(~step.missed, -1).otherwise(step.seconds_late)).alias(step.label)
            for step in steps
        ),
    )


def sla_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    accept_limits: Sequence[int] = (60, 90, 120, 180, 240),
    assign_limits: Sequence[int] = (240, 300, 420, 600),
) -> DataFrame:
    """Recompute breach attribution under alternative acceptance and rider assignment thresholds.

    Orders are scanned once and pre-aggregated into a few hundred groups, so only those groups
    are exploded across the threshold combinations.
    """

    def build_steps(
        accept_limit: Column | int, assign_limit: Column | int
    ) -> list[ServiceStep]:
        delays = [
            col(label) - limit
            for label, limit in zip(BREACHES, [accept_limit, assign_limit, 0, 0, 0])
        ]
        return [
            ServiceStep(label, delay >= 0, delay)
            for label, delay in zip(BREACHES, delays)
        ]

    orders = with_order_times(read_table(spark, data_dir, "order_history"))
    thresholds = [
        [ACCEPT_SECONDS, *accept_limits],
        [ASSIGN_SECONDS, *assign_limits],
        [0],
        [0],
        [0],
    ]
    steps = build_steps(col("accept_seconds"), col("assign_seconds"))
    row_count = col("count")
    breach = col("breach")
    is_unchanged = breach.eqNullSafe(
        attribute_breach(build_steps(ACCEPT_SECONDS, ASSIGN_SECONDS))
    )
    mean_seconds = F.sum(row_count * breach_seconds(steps, breach)) / F.sum(row_count)
    return (
        _group_orders_by_thresholds(orders, thresholds)
        .withColumn("accept_seconds", explode(lit(list(accept_limits))))
        .withColumn("assign_seconds", explode(lit(list(assign_limits))))
        .withColumn("breach", attribute_breach(steps))
        .groupBy("accept_seconds", "assign_seconds", "breach")
        .agg(
            F.sum(row_count).alias("order_rows"),
            F.sum(when(is_unchanged, 0).otherwise(row_count)).alias("relabelled"),
            mean_seconds.alias("mean_breach_seconds"),
        )
    )
