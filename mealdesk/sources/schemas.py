"""Declared schemas of the source tables and the fact table.

All timestamps are timezone-naive and in the same local time. ``dt`` is the day partition as a
``yyyyMMdd`` string, and ``tab_id`` is the order id in every table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *build_schema(**columns)])


def build_update_schema(schema: StructType) -> StructType:
    """Build a change feed schema: sequence number, arrival time and the full updated row."""
    return StructType([*build_schema(update_id=BIGINT, received_at=TIME), *schema])


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, cast and reorder the columns of ``df`` to fit ``schema``, matching by name."""
    # ``select`` fails on a missing column, which ``to`` alone would fill with nulls.
    has_all_columns = set(schema.names) <= set(df.columns)
    return (df if has_all_columns else df.select(*schema.names)).to(schema)


_CHAT_TYPES = {
    "user_id": BIGINT,
    "session_id": TEXT,
    "landed_at": TIME,
    "assigned_at": TIME,
    "resolved_at": TIME,
    "channel_id": INT,
    "aht": BIGINT,
    "agent_id": BIGINT,
    "agent_email": TEXT,
    "tl_name": TEXT,
    "tl_email": TEXT,
    "resolution_tag": TEXT,
    "lrt": BIGINT,
    "rt_lrt": BIGINT,
    "status": BIGINT,
    "reopen_flag": INT,
    "fr_given_by": BIGINT,
    "agent_frt": BIGINT,
    "frt": BIGINT,
    "frt_timestamp": BIGINT,
    "total_irs": BIGINT,
    "good_irs": BIGINT,
    "tab_id": BIGINT,
    "csat": TEXT,
    "rated_at": TIME,
}

CHAT_HISTORY = build_schema(**_CHAT_TYPES, dt=TEXT)

CHAT_UPDATES = build_update_schema(CHAT_HISTORY)

CHAT_ARRIVALS = extend_schema(CHAT_HISTORY, received_at=TIME)

# Chats with updates merged in; update_id is null for rows that were never updated.
MERGED_CHATS = extend_schema(CHAT_HISTORY, update_id=BIGINT)

ORDER_HISTORY = build_schema(
    tab_id=BIGINT,
    user_id=BIGINT,
    status=BIGINT,
    reject_message_name=TEXT,
    city_name=TEXT,
    country_name=TEXT,
    res_id=BIGINT,
    res_name=TEXT,
    platform=TEXT,
    clubbing_flag=INT,
    paytm_flag=INT,
    hybrid_flag=INT,
    otof_flag=INT,
    new_user_flag=INT,
    rpf_flag=INT,
    gold_order_flag=INT,
    single_serve_flag=INT,
    user_karma_score=TEXT,
    ps_segment=TEXT,
    payment_method_type=TEXT,
    logistics_partner_id=BIGINT,
    nps=TEXT,
    user_paid_amount=DOUBLE,
    pickup_eta=DOUBLE,
    kpt=DOUBLE,
    edt=DOUBLE,
    ddt=DOUBLE,
    created_at=TIME,
    linked_at=TIME,
    assigned_at=TIME,
    driver_assigned_at=TIME,
    reached_shop_at=TIME,
    arrived_at=TIME,
    picked_at=TIME,
    shipped_at=TIME,
    delivered_at=TIME,
    complete_at=TIME,
    rejected_at=TIME,
    dt=TEXT,
)

ORDER_TAGS = build_schema(
    tab_id=BIGINT, tag_list=ArrayType(build_schema(code=TEXT, added_on=TIME))
)

# The same snapshot as exported by the key-value store, with a map from tag code to record.
ORDER_TAG_MAPS = build_schema(
    tab_id=BIGINT, tag_list=MapType(TEXT, build_schema(added_on=TIME))
)

ORDER_UPDATES = build_update_schema(ORDER_HISTORY)

TAG_UPDATES = build_update_schema(ORDER_TAGS)

BOT_EVENTS = build_schema(
    tab_id=BIGINT,
    user_id=BIGINT,
    node=TEXT,
    user_selected_option=TEXT,
    created_at=TIME,
    dt=TEXT,
)

TAG_LABELS = build_schema(code=TEXT, label=TEXT)

ISSUE_NODES = build_schema(node=TEXT)

SOURCE_SCHEMAS = {
    "chat_history": CHAT_HISTORY,
    "chat_updates": CHAT_UPDATES,
    "chat_arrivals": CHAT_ARRIVALS,
    "order_history": ORDER_HISTORY,
    "order_updates": ORDER_UPDATES,
    "order_tags": ORDER_TAGS,
    "tag_updates": TAG_UPDATES,
    "bot_events": BOT_EVENTS,
    "tag_labels": TAG_LABELS,
    "issue_nodes": ISSUE_NODES,
}

# The published column order puts row_computed_at right after the chat's user_id.
CHAT_FACTS = build_schema(
    **{"user_id": BIGINT, "row_computed_at": TIME, **_CHAT_TYPES},
    tags=TEXT,
    node=TEXT,
    order_status=BIGINT,
    reject_message_name=TEXT,
    city_name=TEXT,
    country_name=TEXT,
    res_name=TEXT,
    res_id=BIGINT,
    platform=TEXT,
    clubbing_flag=INT,
    paytm_flag=INT,
    hybrid_flag=INT,
    otof_flag=INT,
    new_user_flag=INT,
    rpf_flag=INT,
    gold_order_flag=INT,
    karma_score=TEXT,
    ps_segment=TEXT,
    payment_method_type=TEXT,
    driver_partner=TEXT,
    single_serve_flag=INT,
    nps=TEXT,
    fe_assigned_flag=INT,
    order_acceptance_flag=INT,
    order_value_bucket=TEXT,
    user_paid_amount=DOUBLE,
    order_stage=TEXT,
    breach=TEXT,
    breach_time=TEXT,
    dt=TEXT,
)

CHAT_TIMES = [field.name for field in CHAT_HISTORY if field.dataType == TIME]
ORDER_TIMES = [field.name for field in ORDER_HISTORY if field.dataType == TIME]
ORDER_FLAGS = [name for name in ORDER_HISTORY.names if name.endswith("_flag")]
