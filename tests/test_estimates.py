"""Test sketch-based estimates and sampling against exact results."""

import math

import pandas as pd
import pytest

from mealdesk.reports.agents import review_sample
from mealdesk.reports.estimates import (
    HEAVY_KEY_FIELDS,
    approx_delivery_quantiles,
    approx_distinct_bot_users,
    approx_heavy_keys,
    find_heavy_hitters,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.rows import at, make_chat, make_event, values


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


EXACT_USER_COUNTS_SQL = """
    SELECT node, grain, period_start, count(*) AS event_count, count(DISTINCT user_id) AS users
    FROM (
        SELECT
            *,
            unnest(['day', 'week', 'all']) AS grain,
            unnest([created_at::DATE, date_trunc('week', created_at)::DATE, NULL]) AS period_start
        FROM bot_events SEMI JOIN issue_nodes USING (node)
        WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    )
    GROUP BY ALL
"""


def test_distinct_user_count_is_exact_at_low_cardinality(spark, odd_dir):
    assert_matches_sql(
        approx_distinct_bot_users(spark, odd_dir), EXACT_USER_COUNTS_SQL, odd_dir
    )


def test_users_are_deduplicated_across_days_at_high_cardinality(spark, make_dir):
    events = [
        make_event("LATE", day * 86_400, user_id=user_id)
        for day in range(2)
        for user_id in range(day * 20_000, day * 20_000 + 40_000)
    ]
    estimates = values(
        approx_distinct_bot_users(spark, make_dir(bot_events=events)), "grain", "users"
    )
    exact = {"all": 60_000, "week": 60_000, "day": 40_000}
    assert all(
        users == pytest.approx(exact[grain], rel=0.03) for grain, users in estimates
    )


def test_delivery_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = run_sql(
        """
        SELECT
            city_name,
            date_trunc('week', created_at)::DATE AS week_start,
            list(date_sub('second', created_at, ifnull(delivered_at, complete_at))) AS durations
        FROM order_history
        WHERE ifnull(delivered_at, complete_at) >= created_at
        GROUP BY ALL
        """,
        data_dir,
    )
    groups = {
        (g["city_name"], g["week_start"]): sorted(g["durations"])
        for g in exact.to_pylist()
    }
    for row in approx_delivery_quantiles(spark, data_dir).collect():
        durations = groups.pop((row.city_name, row.week_start))
        assert row.order_rows == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[-3:]):
            ranks = [
                rank for rank, value in enumerate(durations, 1) if value == estimate
            ]
            rank_error = min(abs(rank - quantile * len(durations)) for rank in ranks)
            assert rank_error <= 0.005 * len(durations) + 1
    assert not groups


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    heavy_hitters = approx_heavy_keys(spark, data_dir).collect()
    for table, column in HEAVY_KEY_FIELDS:
        counts = pd.read_parquet(f"{data_dir}/{table}.parquet")[column].value_counts()
        rows = [row for row in heavy_hitters if row.field == f"{table}.{column}"]
        total = counts.sum()
        assert set(counts[counts >= 0.004 * total].index) <= {row.id for row in rows}
        for row in rows:
            assert row.total_rows == total
            assert counts[row.id] >= 0.002 * total
            assert abs(row.estimated_rows - counts[row.id]) <= max(1, 0.001 * total)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    keys_df = spark.range(0, 1_000_000, numPartitions=16).selectExpr(
        "if(id < 4000, -1, id) AS key"
    )
    (heavy_hitter,) = find_heavy_hitters(keys_df, "key", min_share=0.003).collect()
    assert heavy_hitter.id == -1
    assert heavy_hitter.estimated_rows == pytest.approx(4000, abs=1000)


def test_review_sample_is_unbiased_and_deterministic(spark, make_dir):
    agents = range(2, 302)
    chats = [
        make_chat(agent_id=agent, assigned_at=at(t))
        for agent in agents
        for t in range(10)
    ]
    early_duplicates = [row for row in chats if row["assigned_at"] < at(5)] * 3
    small_stratum = [make_chat(agent_id=999), make_chat(agent_id=999, session_id=None)]
    sample_df = review_sample(
        spark, make_dir(chat_history=[*chats, *early_duplicates, *small_stratum])
    )

    assert values(sample_df, "agent_id", "slot", "population", "weight") == sorted(
        [
            *((agent, slot, 10, 10 / 3) for agent in agents for slot in (1, 2, 3)),
            (999, 1, 1, 1.0),
        ],
        key=repr,
    )
    early_sample_count = sum(time < at(5) for time in values(sample_df, "assigned_at"))
    assert early_sample_count == pytest.approx(450, abs=4 * math.sqrt(900 / 4))
    reordered_dir = make_dir(chat_history=[*small_stratum, *reversed(chats)])
    assert_same_rows(review_sample(spark, reordered_dir), sample_df)
