"""Chat-level models that predict issue tags and low customer satisfaction (CSAT) ratings."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_set,
    get,
    least,
    lit,
    sort_array,
    try_divide,
    when,
)

from mealdesk.functions.columns import clamp, first_match, normalize_text
from mealdesk.functions.milestones import MILESTONE_SOURCES
from mealdesk.functions.ratings import UNHAPPY_CSAT, csat_score
from mealdesk.functions.times import exact_seconds
from mealdesk.models.learning import (
    PREDICTION_START_DAY,
    TRAINING_PARAMS,
    Features,
    columns,
    log_scaled,
    make_examples,
    predict_probability,
)
from mealdesk.operators.asof import asof_join
from mealdesk.operators.joins import lookup
from mealdesk.plans.bot_steps import filter_issue_nodes
from mealdesk.plans.chats import CHAT_IDS, agent_chats
from mealdesk.plans.orders import get_latest_order_rows, with_order_times
from mealdesk.plans.tags import read_tagged_chats
from mealdesk.sources.tables import Sources, read_tables
from mealdesk.sources.workspace import materialize


def predict_low_rating(
    spark: SparkSession, data_dir: str, predict_from: str = PREDICTION_START_DAY
) -> DataFrame:
    """Predict the low-CSAT probability of each chat from ``predict_from`` onward, rated or not."""
    chats, orders = read_tables(spark, data_dir, "chat_history", "order_history")
    outcome_cols = ["breach", "status", "est_del_time", "delivered_at"]
    order_outcomes = get_latest_order_rows(orders, ["tab_id"], *outcome_cols).select(
        "tab_id",
        "breach",
        col("status").alias("order_status"),
        (exact_seconds("est_del_time", "delivered_at") / 60).alias("minutes_late"),
    )
    numeric_cols = ["aht", "frt", "lrt", "total_irs", "minutes_late"]
    features = Features(
        categories={
            **columns("channel_id", "status", "reopen_flag", "breach", "order_status"),
            "resolution": normalize_text("resolution_tag"),
        },
        numbers={
            **{name: log_scaled(name) for name in numeric_cols},
            "timely_share": clamp(try_divide("good_irs", "total_irs"), 0, 1),
        },
        ids=["agent_id"],
    )
    chat_ratings = lookup(agent_chats(chats), order_outcomes, ["tab_id"]).withColumn(
        "low_rating", (csat_score() <= UNHAPPY_CSAT).cast("int")
    )
    is_unseen = col("dt") >= predict_from
    return predict_probability(
        make_examples(
            chat_ratings,
            features,
            col("low_rating"),
            is_unseen,
            [*CHAT_IDS, "low_rating"],
        )
    )


def _build_assignment_features(chats: DataFrame, sources: Sources) -> DataFrame:
    """Build point-in-time features as of each chat's assignment, ignoring later milestones."""
    milestones = [*MILESTONE_SOURCES, "rejected_at"]
    order_times = (
        with_order_times(sources.order_history)
        .groupBy("tab_id")
        .agg(*(F.min(name).alias(name) for name in [*milestones, "est_del_time"]))
    )
    issues = filter_issue_nodes(sources.bot_events, sources.issue_nodes)
    issues = issues.select("tab_id", "created_at", "node")

    as_of = col("assigned_at")
    last_milestone = first_match(
        (col(name) <= as_of, name) for name in reversed(milestones)
    )
    is_overdue = least("delivered_at", as_of) > col("est_del_time")
    is_recent = as_of - col("issue.created_at") <= timedelta(minutes=30)
    return (
        asof_join(chats, issues, ["tab_id"], "assigned_at", "created_at", into="issue")
        .transform(lookup, order_times, ["tab_id"])
        .select(
            *CHAT_IDS,
            "tags",
            "channel_id",
            when(is_recent, col("issue.node")).alias("recent_issue"),
            col("issue.node").alias("last_issue"),
            last_milestone.alias("last_milestone"),
            when(col("linked_at") <= as_of, is_overdue).alias("is_overdue"),
        )
    )


def suggest_issue_tag(
    spark: SparkSession, data_dir: str, predict_from: str = PREDICTION_START_DAY
) -> DataFrame:
    """Predict each chat's most likely tag at assignment time, along with its probability.

    Scores chats from ``predict_from`` onward. The suggestion is null if no training chat is tagged.
    """
    features_df = _build_assignment_features(
        read_tagged_chats(spark, data_dir), Sources.read(spark, data_dir)
    )
    features_df = materialize(features_df, "situations")
    is_unseen = col("dt") >= predict_from
    keep_cols = [*CHAT_IDS, "tags"]

    # Safe to collect: the number of labels is bounded by the size of the tag dictionary.
    training_tags = (
        features_df.filter(~is_unseen).agg(sort_array(collect_set("tags"))).first()[0]
    )
    if not training_tags:
        defaults = {"suggested_tag": lit(None).cast("string"), "confidence": lit(0.0)}
        return features_df.filter(is_unseen).select(*keep_cols).withColumns(defaults)

    labels = lit(training_tags)
    features = Features(columns(*features_df.drop(*keep_cols).columns))
    label = array_position(labels, col("tags")) - 1
    examples = make_examples(features_df, features, label, is_unseen, keep_cols)
    model = LogisticRegression(family="multinomial", **TRAINING_PARAMS).fit(
        examples.training
    )
    return model.transform(examples.unseen).select(
        *keep_cols,
        get(labels, col("prediction").cast("int")).alias("suggested_tag"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )
