"""Customer reports: active support users, repeat contacts, frequent complaints and reorders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from mealdesk.functions.columns import all_present, sum_if
from mealdesk.functions.milestones import REJECTED_STATUS
from mealdesk.functions.ratings import UNHAPPY_CSAT, csat_score
from mealdesk.functions.segments import is_known_user
from mealdesk.functions.times import day_of
from mealdesk.operators.asof import asof_join
from mealdesk.operators.intervals import earliest_peak, count_open_intervals
from mealdesk.operators.joins import lookup, union_all
from mealdesk.operators.sequences import (
    RunningAggregate,
    with_lag_lead,
    with_running_aggregates,
)
from mealdesk.plans.chats import agent_chats, filter_agent_chats
from mealdesk.plans.orders import with_order_times
from mealdesk.plans.tags import asof_latest_tag
from mealdesk.sources.days import REPORTING_PERIOD, DayRange, parse_day
from mealdesk.sources.tables import read_tables
from mealdesk.sources.workspace import materialize


def rolling_contacting_users(
    spark: SparkSession, data_dir: str, period: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day counts of support users, plus first-time users.

    Each activity record applies only until the user's next active day. Every user is therefore
    counted once per window, and the distinct counts reduce to sums.
    """
    window_days = [1, 7, 28]
    chats, events = read_tables(spark, data_dir, "chat_history", "bot_events")
    activity = union_all(
        df.select("user_id", day_of(time_col).alias("day"))
        for df, time_col in [(chats, "assigned_at"), (events, "created_at")]
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_to_next = date_diff(lead("day").over(user_window), "day")
    cohorts = (
        activity.filter(is_known_user() & col("day").isNotNull())
        .distinct()
        .select(
            "day",
            least(days_to_next, lit(max(window_days))).alias("lasts"),
            lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "lasts", "is_first")
        .count()
    )
    age = col("age")
    counts = (
        cohorts.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            *(
                sum_if(age < days, "count").alias(f"users_{days}d")
                for days in window_days
            ),
            sum_if((age == 0) & col("is_first"), "count").alias("first_time_users"),
        )
    )
    return period.calendar(spark).join(counts, "day", "left").fillna(0)


def _with_next_other_session(
    resolved_chats: DataFrame, chats: DataFrame, keys: list[str]
) -> DataFrame:
    """Add ``other_session_at``: the key's first assignment in another session after resolution.

    This is the next assignment, unless that belongs to the chat's own session, in which case it
    is the first session change that follows.
    """
    sole_session = when(F.min("session_id") == F.max("session_id"), F.min("session_id"))
    assignments = chats.groupBy(*keys, col("assigned_at").alias("at")).agg(
        sole_session.alias("sole")
    )
    session_change_at = when(col("sole") == col("next.sole"), None).otherwise(
        col("next.at")
    )
    assignments = with_lag_lead(
        assignments, keys, "at", {"next": 1}, ["at", "sole"]
    ).select(
        *keys,
        "at",
        struct("at", "sole").alias("start"),
        session_change_at.alias("change"),
    )
    timeline = with_running_aggregates(
        union_all([resolved_chats.withColumn("at", col("resolved_at")), assignments]),
        keys,
        "at",
        {name: RunningAggregate(F.min, col(name)) for name in ("start", "change")},
        ties=[asc_nulls_last("resolved_at")],
        backwards=True,
    )
    is_same_session = col("start.sole") == col("session_id")
    return timeline.filter(col("resolved_at").isNotNull()).select(
        *resolved_chats.columns,
        when(is_same_session, col("change"))
        .otherwise(col("start.at"))
        .alias("other_session_at"),
    )


def repeat_contact_rate(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Compute the repeat contact rate per issue.

    A repeat contact is another session by the same customer at most ``within`` after resolution.
    """
    history, *tag_tables = read_tables(
        spark, data_dir, "chat_history", "order_tags", "tag_labels"
    )
    eligible_chats = agent_chats(history).filter(
        is_known_user() & col("session_id").isNotNull()
    )
    tagged = asof_latest_tag(eligible_chats, *tag_tables).select(
        "user_id", "session_id", "tab_id", "assigned_at", "resolved_at", "tags"
    )
    # Evaluate each chat at two grains: per user (null order_id) and per user and order.
    order_ids = array_distinct(array(lit(None), "tab_id"))
    chats = materialize(tagged, "tagged_chats").withColumn(
        "order_id", explode(order_ids)
    )
    with_next_session = _with_next_other_session(
        chats.filter(col("resolved_at").isNotNull()),
        chats.filter(col("assigned_at").isNotNull()),
        ["user_id", "order_id"],
    )
    is_repeated = col("other_session_at") - col("resolved_at") <= within
    is_user_level = col("order_id").isNull()
    return (
        with_next_session.groupBy("tags")
        .agg(
            count_if(is_user_level).alias("chats"),
            count_if(is_user_level & is_repeated).alias("repeated"),
            count_if(~is_user_level & is_repeated).alias("repeated_same_order"),
        )
        .withColumn("repeat_rate", col("repeated") / col("chats"))
    )


def frequent_complainers(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = timedelta(days=30),
    min_complaints: int = 3,
) -> DataFrame:
    """Find customers who contact agents about at least ``min_complaints`` orders in a ``window``.

    Each complaint is an interval of length ``window`` starting at its first chat, so the peak
    window ends where the most intervals overlap. Orders placed in that window are also counted.
    """
    chats, orders = read_tables(spark, data_dir, "chat_history", "order_history")
    complaints = (
        filter_agent_chats(chats)
        .filter(is_known_user() & all_present("tab_id", "assigned_at"))
        .groupBy("user_id", "tab_id")
        .agg(F.min("assigned_at").alias("raised_at"))
    )
    peaks = (
        count_open_intervals(
            complaints, ["user_id"], "raised_at", col("raised_at") + window
        )
        .groupBy("user_id")
        .agg(
            F.sum("opened").alias("complaints"),
            F.max("open").alias("peak_complaints"),
            earliest_peak().alias("peak_at"),
        )
        .filter(col("peak_complaints") >= min_complaints)
        .transform(materialize, "complaint_peaks")
    )
    order_age = col("peak_at") - col("created_at")
    order_counts = (
        orders.select("user_id", "tab_id", "created_at")
        .distinct()
        .transform(lookup, peaks, ["user_id"], "inner")
        .filter((order_age >= timedelta(0)) & (order_age < window))
        .groupBy("user_id")
        .agg(count_distinct("tab_id").alias("orders_in_window"))
    )
    return peaks.join(order_counts, "user_id", "left").fillna({"orders_in_window": 0})


def reorder_after_support(
    spark: SparkSession,
    data_dir: str,
    last_day: str = REPORTING_PERIOD.end,
    follow_up: timedelta = timedelta(days=14),
) -> DataFrame:
    """Compute the reorder rate by order outcome and support satisfaction.

    Only orders whose ``follow_up`` period has elapsed by the end of ``last_day`` are included.
    """
    chats, orders = read_tables(spark, data_dir, "chat_history", "order_history")
    outcome = (
        when(bool_or(col("status") == REJECTED_STATUS), "rejected")
        .when(bool_or(col("delivered_at") >= col("est_del_time")), "late")
        .otherwise("other")
    )
    placed_orders = (
        with_order_times(
            orders.filter(is_known_user() & all_present("tab_id", "created_at"))
        )
        .groupBy("user_id", "tab_id")
        .agg(F.min("created_at").alias("placed_at"), outcome.alias("outcome"))
    )
    worst_rating = F.min(csat_score())
    satisfaction = (
        when(worst_rating.isNull(), "unrated")
        .when(worst_rating <= UNHAPPY_CSAT, "unhappy")
        .otherwise("content")
    )
    order_satisfaction = (
        filter_agent_chats(chats).groupBy("tab_id").agg(satisfaction.alias("mood"))
    )

    eligible_orders = placed_orders.filter(
        day_of(col("placed_at") + follow_up) <= parse_day(last_day)
    )
    order_times = placed_orders.select("user_id", col("placed_at").alias("at"))
    with_next_order = asof_join(
        eligible_orders,
        order_times,
        ["user_id"],
        "placed_at",
        "at",
        "next",
        forward=True,
        inclusive=False,
    )
    return (
        lookup(with_next_order, order_satisfaction, ["tab_id"])
        .groupBy("outcome", coalesce("mood", lit("none")).alias("support"))
        .agg(
            count("*").alias("order_count"),
            count_if(col("next.at") - col("placed_at") <= follow_up).alias("reordered"),
        )
        .withColumn("reorder_rate", col("reordered") / col("order_count"))
    )
