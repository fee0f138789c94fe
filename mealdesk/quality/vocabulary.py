"""Find tag codes and chatbot nodes that are missing from their lookup tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    ltrim,
    replace,
    translate,
)

from mealdesk.operators.joins import union_all
from mealdesk.plans.tags import explode_tags
from mealdesk.sources.tables import Sources


def _normalize_value(column: str) -> Column:
    """Remove spaces and leading zeros, and uppercase ASCII letters."""
    unpadded = ltrim(replace(column, lit(" ")), lit("0"))
    return translate(unpadded, ascii_lowercase, ascii_uppercase).alias("normal_form")


def find_unknown_values(
    df: DataFrame, value_col: str, at: str, lookup_df: DataFrame
) -> DataFrame:
    """Summarize ``value_col`` values missing from ``lookup_df`` and suggest likely matches."""
    suggestions = lookup_df.groupBy(_normalize_value(value_col)).agg(
        F.min(value_col).alias("suggestion")
    )
    return (
        df.filter(col(value_col).isNotNull())
        .join(lookup_df, value_col, "left_anti")
        .groupBy(col(value_col).alias("value"))
        .agg(
            count("*").alias("occurrences"),
            count_distinct("tab_id").alias("order_ids"),
            F.min(at).alias("first_seen"),
            F.max(at).alias("last_seen"),
        )
        .select("*", _normalize_value("value"))
        .join(suggestions, "normal_form", "left")
        .drop("normal_form")
    )


def unknown_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown tag codes and chatbot nodes with usage counts and suggested matches."""
    sources = Sources.read(spark, data_dir)
    by_kind = {
        "tag": find_unknown_values(
            explode_tags(sources.order_tags), "code", "added_on", sources.tag_labels
        ),
        "node": find_unknown_values(
            sources.bot_events, "node", "created_at", sources.issue_nodes
        ),
    }
    return union_all(
        df.select(lit(kind).alias("kind"), "*") for kind, df in by_kind.items()
    )
