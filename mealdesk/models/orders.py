"""Order-level predictions from features available at placement or acceptance."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, hour, lit, ln, struct, weekday

from mealdesk.functions.columns import clamp, normalize_text
from mealdesk.functions.milestones import milestone
from mealdesk.functions.times import day_of, exact_seconds
from mealdesk.models.learning import (
    PREDICTION_START_DAY,
    TRAINING_PARAMS,
    Features,
    columns,
    log_scaled,
    make_examples,
    predict_probability,
)
from mealdesk.plans.chats import get_contacted_order_ids
from mealdesk.sources.days import parse_day
from mealdesk.sources.schemas import ORDER_FLAGS
from mealdesk.sources.tables import read_table, read_tables

# Promised or actual delivery times above this limit are treated as data errors.
MAX_DELIVERY_MINUTES = 240


def predict_order_contact(
    spark: SparkSession, data_dir: str, predict_from: str = PREDICTION_START_DAY
) -> DataFrame:
    """Predict the probability of agent contact for each order from ``predict_from`` onward.

    Features come from the order's earliest row.
    """
    chats, orders = read_tables(spark, data_dir, "chat_history", "order_history")
    category_cols = [
        "platform",
        "payment_method_type",
        "ps_segment",
        "logistics_partner_id",
        *ORDER_FLAGS,
    ]
    text_cols = ["city_name", "user_karma_score"]
    numeric_cols = ["user_paid_amount", "edt", "kpt"]
    id_cols = ["user_id", "res_id"]
    features = Features(
        categories={
            **columns(*category_cols),
            **{name: normalize_text(name) for name in text_cols},
            "hour": hour("created_at"),
        },
        numbers={name: log_scaled(name) for name in numeric_cols},
        ids=id_cols,
    )
    placed_orders = (
        orders.dropna(subset=["tab_id", "created_at"])
        .groupBy("tab_id")
        .agg(
            F.min(
                struct(
                    "created_at", *category_cols, *text_cols, *numeric_cols, *id_cols
                )
            ).alias("placed")
        )
        .select("tab_id", "placed.*")
        .join(
            get_contacted_order_ids(chats).withColumn("contacted", lit(1)),
            "tab_id",
            "left",
        )
        .fillna({"contacted": 0})
    )
    is_unseen = day_of("created_at") >= parse_day(predict_from)
    return predict_probability(
        make_examples(
            placed_orders,
            features,
            col("contacted"),
            is_unseen,
            ["tab_id", "contacted"],
        )
    )


def predict_delivery_minutes(
    spark: SparkSession, data_dir: str, predict_from: str = PREDICTION_START_DAY
) -> DataFrame:
    """Predict minutes to delivery, as of acceptance, for each order from ``predict_from`` onward.

    The target is the log ratio of actual to promised (``edt``) delivery time. The log transform
    keeps rare, very late deliveries from inflating the typical estimate.
    """
    features = Features(
        categories={
            **columns("logistics_partner_id", *ORDER_FLAGS),
            "city": normalize_text("city_name"),
            "hour": hour("linked_at"),
            "weekday": weekday(day_of("linked_at")),
        },
        numbers={
            **{name: log_scaled(name) for name in ["edt", "kpt", "pickup_eta"]},
            "acceptance": log_scaled(exact_seconds("created_at", "linked_at")),
        },
        ids=["res_id"],
    )
    actual = col("actual_minutes")
    promised = col("edt")
    deliveries = (
        read_table(spark, data_dir, "order_history")
        .filter(col("tab_id").isNotNull() & promised.between(1, MAX_DELIVERY_MINUTES))
        .distinct()
        .withColumn(
            "actual_minutes", exact_seconds("linked_at", milestone("delivered_at")) / 60
        )
        .filter((actual > 0) & (actual <= MAX_DELIVERY_MINUTES))
    )
    keep_cols = ["tab_id", "linked_at", "edt", "actual_minutes"]
    is_unseen = day_of("linked_at") >= parse_day(predict_from)
    examples = make_examples(
        deliveries, features, ln(actual / promised), is_unseen, keep_cols
    )
    if examples.mean_label is None:
        return examples.unseen.select(*keep_cols, promised.alias("predicted_minutes"))

    model = LinearRegression(solver="l-bfgs", **TRAINING_PARAMS).fit(examples.training)
    predicted = clamp(promised * exp("prediction"), 1, MAX_DELIVERY_MINUTES)
    return model.transform(examples.unseen).select(
        *keep_cols, predicted.alias("predicted_minutes")
    )
