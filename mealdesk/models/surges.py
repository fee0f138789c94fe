"""Detect chat volume surges and attribute each one to a few dimension slices.

Slices are scored by the scan statistic of Kulldorff, "A spatial scan statistic" (1997), which
measures how much better the counts fit if the slice grew at a different rate than the rest.
"""

from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    hour,
    inline,
    lit,
    ln,
    row_number,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from mealdesk.functions.columns import normalize_text, sum_if
from mealdesk.functions.times import day_of, hour_start
from mealdesk.operators.intervals import with_session_start
from mealdesk.operators.joins import lookup, union_all
from mealdesk.plans.bot_steps import asof_latest_node, filter_issue_nodes
from mealdesk.plans.orders import get_latest_order_rows
from mealdesk.plans.tags import read_tagged_chats
from mealdesk.session import estimate_partitions
from mealdesk.sources.tables import Sources
from mealdesk.sources.workspace import materialize

DIMENSIONS = ["city", "restaurant", "partner", "issue", "breach"]

# Surge detection runs on the overall volume and on each value of these dimensions.
WATCHED_DIMENSIONS = ["city", "partner", "issue", "breach"]

# An hour is a surge if any series has at least MIN_CHATS, is at least MIN_FACTOR times its baseline
# and is MIN_DEVIATIONS standard deviations above it. The baseline is the mean for the same hour
# within +/- BASELINE_DAYS. Because many series are tested, a log-likelihood ratio of at least
# MIN_SURPRISE is also required to limit false positives.
BASELINE_DAYS = 14
MIN_CHATS = 10
MIN_FACTOR = 2
MIN_DEVIATIONS = 3
MIN_SURPRISE = 12

# An explanation filters on at most MAX_DIMENSIONS dimensions and must reach MIN_SCORE to be
# significant. Each dimension incurs a ranking penalty of SCORE_PER_DIMENSION.
MAX_DIMENSIONS = 3
MIN_SCORE = 10
SCORE_PER_DIMENSION = 4

_HOUR = timedelta(hours=1)

# Each cell expands to about a dozen slices of its restaurant, all aggregated in one task.
_CELLS_PER_TASK = 50_000


def _aggregate_hourly_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count agent chats by hour and all dimensions.

    The issue is the chat's tag. A missing tag is imputed with the one agents most often assign
    after the same chatbot step, so that one cause isn't split across two labels.
    """
    sources = Sources.read(spark, data_dir)
    order_cols = ["city_name", "res_id", "logistics_partner_id", "breach"]
    orders = get_latest_order_rows(sources.order_history, ["tab_id"], *order_cols)
    orders = orders.toDF("tab_id", "city", "restaurant", "partner", "breach")
    steps = filter_issue_nodes(sources.bot_events, sources.issue_nodes)
    cells = (
        read_tagged_chats(spark, data_dir)
        .filter(col("assigned_at").isNotNull())
        .select("tab_id", "assigned_at", "tags")
        .transform(
            asof_latest_node, steps.select("tab_id", "created_at", "node").distinct()
        )
        .transform(lookup, orders, ["tab_id"], spread_by=["assigned_at"])
        .withColumns(
            {"hour": hour_start("assigned_at"), "city": normalize_text("city")}
        )
        .groupBy("hour", "city", "restaurant", "partner", "breach", "tags", "node")
        .count()
        .transform(materialize, "chat_cells")
    )
    most_common_tags = (
        cells.dropna(subset=["node", "tags"])
        .groupBy("node", "tags")
        .agg(F.sum("count").alias("chats"))
        .groupBy("node")
        .agg(F.max(struct("chats", "tags"))["tags"].alias("usual_tag"))
    )
    dim_cols = [
        coalesce(col(d).cast("string"), lit("unknown")).alias(d) for d in DIMENSIONS
    ]
    return (
        lookup(cells, most_common_tags, ["node"], spread_by=["hour", "restaurant"])
        .withColumn("issue", coalesce("tags", "usual_tag", "node"))
        .groupBy("hour", *dim_cols)
        .agg(F.sum("count").alias("count"))
    )


def _detect_surge_hours(cells: DataFrame) -> DataFrame:
    """Return each surge hour with its surge's start and end and its ``baseline_days`` count.

    The baseline only includes days with chats. Window partitions hold at most one row per hour.
    """

    def sum_over_baseline(value: Column, *partition_cols: Column | str) -> Column:
        day_window = Window.partitionBy(*partition_cols).orderBy("day")
        baseline_window = day_window.rangeBetween(-BASELINE_DAYS, BASELINE_DAYS)
        return F.sum(value).over(baseline_window) - value

    def baseline_mean(value: Column) -> Column:
        return sum_over_baseline(value, *WATCHED_DIMENSIONS, hour("hour")) / col(
            "baseline_days"
        )

    dated = cells.withColumn("day", unix_date(day_of("hour")))
    days = (
        dated.select("day")
        .distinct()
        .withColumn("baseline_days", sum_over_baseline(lit(1)))
    )
    grouping_sets = [
        ["day", "hour"],
        *(["day", "hour", name] for name in WATCHED_DIMENSIONS),
    ]
    chats, mean = col("chats"), col("mean")
    # Floor the variance at the Poisson variance, which equals the mean.
    stddev = sqrt(greatest(col("mean_square") - mean * mean, mean))
    threshold = greatest(
        lit(MIN_CHATS), mean * MIN_FACTOR, mean + stddev * MIN_DEVIATIONS
    )
    pooled = (chats + mean * col("baseline_days")) / (1 + col("baseline_days"))
    llr = _log_likelihood_term(chats, pooled) + _log_likelihood_term(
        mean, pooled
    ) * col("baseline_days")
    surge_hours = (
        dated.groupingSets(grouping_sets, "day", "hour", *WATCHED_DIMENSIONS)
        .agg(F.sum("count").cast("double").alias("chats"))
        .join(broadcast(days.filter("baseline_days > 0")), "day")
        .withColumns(
            {"mean": baseline_mean(chats), "mean_square": baseline_mean(chats * chats)}
        )
        .filter((chats >= threshold) & (llr >= MIN_SURPRISE))
        .select("hour", "baseline_days")
        .distinct()
        .withColumns({"started_at": col("hour"), "ended_at": col("hour") + _HOUR})
    )
    return with_session_start(surge_hours, [], _HOUR).select(
        "hour",
        "baseline_days",
        col("session_start").alias("surge_start"),
        F.max("ended_at").over(Window.partitionBy("session_start")).alias("surge_end"),
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    """Return one count's contribution to a Poisson log-likelihood ratio."""
    return zeroifnull(observed * ln(observed / expected))


def _compare_to_baseline(cells: DataFrame) -> DataFrame:
    """Compute the observed ``chats`` and baseline ``expected`` count per surge and cell."""
    is_surge = col("shift") == 0
    comparison_hours = (
        _detect_surge_hours(cells)
        .withColumn("shift", explode(sequence(lit(-BASELINE_DAYS), lit(BASELINE_DAYS))))
        .withColumn("hour", col("hour") + col("shift") * lit(timedelta(days=1)))
    )
    rate = col("count") / col("baseline_days")
    return (
        cells.join(comparison_hours, "hour")
        .groupBy("surge_start", "surge_end", *DIMENSIONS)
        .agg(
            sum_if(is_surge, "count").alias("chats"),
            sum_if(~is_surge, rate).alias("expected"),
        )
    )


def _total_aggregates(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("chats", "expected")]


def _aggregate_candidate_slices(cells: DataFrame, partitions: int) -> DataFrame:
    """Aggregate totals per surge and candidate slice. A null dimension matches any value.

    Restaurant-level slices outnumber the cells, so cells are repartitioned by restaurant first and
    their slices are aggregated without another shuffle. The other slices come from a small rollup.
    """
    dims = [name for name in DIMENSIONS if name != "restaurant"]
    partition_cols = ["surge_start", "restaurant"]

    def sum_slices(df: DataFrame, sizes: range) -> DataFrame:
        subsets = [
            struct(*(when(lit(name in subset), col(name)).alias(name) for name in dims))
            for size in sizes
            for subset in combinations(dims, size)
        ]
        expanded = df.select(
            *partition_cols, "chats", "expected", inline(array(*subsets))
        )
        return expanded.groupBy("surge_start", *DIMENSIONS).agg(*_total_aggregates())

    # A slice with a single chat is never significant, so prune restaurants with at most one.
    by_restaurant = (
        cells.repartition(partitions, *partition_cols)
        .withColumn(
            "restaurant_chats", F.sum("chats").over(Window.partitionBy(*partition_cols))
        )
        .filter("restaurant_chats > 1")
    )
    rollup = cells.groupBy("surge_start", *dims).agg(*_total_aggregates())
    rollup = rollup.withColumn(
        "restaurant", lit(None).cast(cells.schema["restaurant"].dataType)
    )
    return union_all(
        [
            sum_slices(by_restaurant, range(MAX_DIMENSIONS)),
            sum_slices(rollup, range(1, MAX_DIMENSIONS + 1)),
        ]
    )


def _select_top_slices(cells: DataFrame, partitions: int) -> DataFrame:
    """Return the top-ranked significant slice for each surge, if there is one."""
    slices = _aggregate_candidate_slices(cells, partitions)
    surge_totals = cells.groupBy("surge_start").agg(*_total_aggregates("all_"))

    # Apply add-one smoothing to the slice and its complement, so unseen slices get a finite score.
    chats = col("chats")
    expected = col("expected") + 1
    all_chats = col("all_chats")
    all_expected = col("all_expected") + 2
    split_llr = _log_likelihood_term(chats, expected) + _log_likelihood_term(
        all_chats - chats, all_expected - expected
    )
    num_dims = sum(col(name).isNotNull().cast("int") for name in DIMENSIONS)
    penalized_score = col("score") - num_dims * SCORE_PER_DIMENSION
    rank_window = Window.partitionBy("surge_start").orderBy(
        penalized_score.desc(), *DIMENSIONS
    )
    return (
        lookup(slices.filter(chats > expected), surge_totals, ["surge_start"])
        .withColumn(
            "score",
            F.round(split_llr - _log_likelihood_term(all_chats, all_expected), 6),
        )
        .filter(
            (col("score") >= MIN_SCORE) & (chats / expected > all_chats / all_expected)
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") == 1)
        .select(*slices.columns)
    )


def _exclude_slice_cells(cells: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the cells that differ from their surge's slice in any of its non-null dimensions."""
    selected = slices.select("surge_start", struct(*DIMENSIONS).alias("slice"))
    is_outside_slice = greatest(
        *(col(name) != col("slice")[name] for name in DIMENSIONS)
    )
    return (
        lookup(cells, selected, ["surge_start"], "inner")
        .filter(is_outside_slice)
        .drop("slice")
    )


def explain_surges(hourly_cells: DataFrame, places: int = 3) -> DataFrame:
    """Detect and explain surges, given the chat ``count`` by ``hour`` and all ``DIMENSIONS``.

    Returns up to ``places`` ranked explanations per surge. Each excludes the chats covered by
    higher-ranked ones, so ``excess_share`` is additive. A surge with no significant slice is a
    service-wide increase and gets one row with a null ``place``. Every hour is evaluated, including
    those of the first days, as long as another day within ``BASELINE_DAYS`` has at least one chat.
    """
    cells = materialize(_compare_to_baseline(hourly_cells), "surge_cells")
    surges = cells.groupBy("surge_start", "surge_end").agg(*_total_aggregates("surge_"))
    partitions = estimate_partitions(cells.sparkSession, cells.count(), _CELLS_PER_TASK)
    explanations = []
    for rank in range(1, places + 1):
        top_slices = materialize(_select_top_slices(cells, partitions), "surge_slices")
        explanations.append(top_slices.select(lit(rank).alias("place"), "*"))
        cells = _exclude_slice_cells(cells, top_slices)

    excess = col("chats") - col("expected")
    surge_excess = col("surge_chats") - col("surge_expected")
    explained = surges.join(union_all(explanations), "surge_start", "left")
    return explained.withColumn("excess_share", excess / surge_excess)


def explain_contact_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each chat surge to combinations of city, restaurant, partner, issue and breach."""
    return explain_surges(
        materialize(_aggregate_hourly_cells(spark, data_dir), "hourly_cells")
    )
