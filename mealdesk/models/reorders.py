"""Estimate the effect of SLA breaches on repeat orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit, xxhash64, zeroifnull

from mealdesk.functions.breaches import BREACHES
from mealdesk.functions.columns import all_present, normalize_text
from mealdesk.functions.segments import has_delivery_partner, is_known_user
from mealdesk.functions.times import day_of, week_start
from mealdesk.models.fixed_effects import regress_within_groups
from mealdesk.operators.intervals import count_open_intervals
from mealdesk.operators.joins import lookup
from mealdesk.plans.chats import get_contacted_order_ids
from mealdesk.plans.orders import get_latest_order_rows
from mealdesk.sources.days import REPORTING_PERIOD, DayRange, parse_day
from mealdesk.sources.tables import read_tables
from mealdesk.sources.workspace import materialize


def _with_surrounding_order_counts(orders: DataFrame, span: timedelta) -> DataFrame:
    """Add the customer's order counts for the ``span`` up to each order and the one after it."""
    ts = col("created_at")
    intervals = {"recent_orders": (ts, ts + span), "later_orders": (ts - span, ts)}
    result = orders
    for name, bounds in intervals.items():
        counts = count_open_intervals(orders, ["user_id"], *bounds).select(
            "user_id", "at", "open"
        )
        counts = counts.toDF("user_id", "created_at", name)
        result = lookup(result, counts, ["user_id", "created_at"])
    return result


def breach_effect_on_reorders(
    spark: SparkSession,
    data_dir: str,
    period: DayRange = REPORTING_PERIOD,
    follow_up: timedelta = timedelta(days=28),
) -> DataFrame:
    """Estimate the orders lost during the ``follow_up`` window for each breach type.

    Uses difference-in-differences. An order's outcome is the customer's order count in the window
    after it minus the count in the window before it, which removes their baseline order frequency.
    A regression compares this change between breached and non-breached orders, with fixed effects
    for restaurant, city-week, and customer segment by delivery mode. Only orders with both windows
    inside ``period`` are included.

    ``std_error`` is clustered by customer. ``contact_rate`` is the share of breached orders that
    reached an agent, giving an opportunity for service recovery.
    """
    chats, orders = read_tables(spark, data_dir, "chat_history", "order_history")
    valid_orders = orders.filter(is_known_user() & all_present("tab_id", "created_at"))
    control_cols = [
        "res_id",
        "city_name",
        "ps_segment",
        "new_user_flag",
        "logistics_partner_id",
    ]
    latest_orders = get_latest_order_rows(
        valid_orders, ["user_id", "tab_id"], "created_at", "breach", *control_cols
    )
    has_complete_windows = day_of("created_at").between(
        parse_day(period.start) + follow_up, parse_day(period.end) - follow_up
    )
    groups = {
        # Orders without a delivery partner can only breach the first SLA.
        "order_kind": xxhash64("ps_segment", "new_user_flag", has_delivery_partner()),
        "restaurant": xxhash64("res_id"),
        "city_week": xxhash64(normalize_text("city_name"), week_start("created_at")),
    }
    indicators = {
        label: col("breach").eqNullSafe(label).cast("double") for label in BREACHES
    }
    panel = (
        _with_surrounding_order_counts(
            materialize(latest_orders, "placed_orders"), follow_up
        )
        .filter(has_complete_windows)
        .withColumns(
            {**groups, **indicators, "change": expr("later_orders - recent_orders")}
        )
        .select(
            "user_id",
            "tab_id",
            "breach",
            "later_orders",
            "change",
            *groups,
            *indicators
        )
        .transform(materialize, "order_panel")
    )
    effects = regress_within_groups(panel, "change", BREACHES, list(groups), "user_id")

    contacted_orders = get_contacted_order_ids(chats).withColumn("contacted", lit(1))
    return (
        lookup(panel, contacted_orders, ["tab_id"])
        .groupBy("breach")
        .agg(
            count("*").alias("order_count"),
            avg(zeroifnull("contacted")).alias("contact_rate"),
            avg("later_orders").alias("mean_later_orders"),
        )
        .join(effects.withColumnRenamed("regressor", "breach"), "breach")
        .select(
            "breach",
            "order_count",
            "contact_rate",
            "mean_later_orders",
            (-col("effect")).alias("orders_lost_each"),
            "std_error",
            (-col("effect") * col("order_count")).alias("orders_lost_total"),
        )
    )
