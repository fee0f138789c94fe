"""Boundary tests for the four daily data quality checks."""

from datetime import datetime

import pytest

from mealdesk.plans.validation import NIGHTLY_RULES, QualityRules, quality_report
from mealdesk.quality.coverage import calendar_quality_report
from mealdesk.sources.days import DayRange
from mealdesk.sources.schemas import CHAT_FACTS
from tests.rows import make_chat, frame, make_order, values


def compute_quality_flag(spark, facts, column_name, rules=NIGHTLY_RULES):
    return values(
        quality_report(frame(spark, facts, CHAT_FACTS), rules=rules), column_name
    )


def parse_time_on_test_date(time):
    return time and datetime.fromisoformat(f"2024-03-30 {time}")


@pytest.mark.parametrize(
    ("user_id", "copies", "expected"),
    [(5, 501, 0), (5, 502, 1), (None, 500, 0), (None, 501, 1)],
)
def test_duplicate_threshold(spark, user_id, copies, expected):
    assert compute_quality_flag(
        spark, [make_chat(user_id=user_id)] * copies, "duplicates_flag"
    ) == [expected]


def test_composite_keys_do_not_collide(spark):
    facts = [
        make_chat(user_id=1, session_id="23"),
        make_chat(user_id=12, session_id="3"),
    ]
    assert compute_quality_flag(spark, facts, "distinct_chat_count") == [2]


@pytest.mark.parametrize(
    ("time", "expected"),
    [("22:59:47", 1), ("22:59:48", 0), ("23:59:48", 0), ("23:59:49", 1)],
)
def test_assignment_freshness(spark, time, expected):
    facts = [make_chat(), make_chat(assigned_at=parse_time_on_test_date(time))]
    assert compute_quality_flag(spark, facts, "chat_history_issue_flag") == [expected]


def test_allow_after_cutoff_disables_freshness_upper_bound(spark):
    facts = [make_chat(assigned_at=parse_time_on_test_date("23:59:59"))]
    rules = QualityRules(allow_after_cutoff=True)
    assert compute_quality_flag(spark, facts, "chat_history_issue_flag", rules) == [0]


@pytest.mark.parametrize(
    ("time", "expected"), [("21:59:47", 1), ("21:59:48", 0), (None, 1)]
)
def test_rating_freshness(spark, time, expected):
    assert compute_quality_flag(
        spark,
        [make_chat(rated_at=parse_time_on_test_date(time))],
        "bot_events_issue_flag",
    ) == [expected]


@pytest.mark.parametrize(("missing", "expected"), [(3, 0), (4, 1)])
def test_order_coverage(spark, missing, expected):
    facts = [make_chat()] * missing + [make_chat(clubbing_flag=0)] * (10 - missing)
    assert compute_quality_flag(spark, facts, "order_history_issue_flag") == [expected]


def test_calendar_report_flags_missing_day(spark, make_dir):
    end_of_day_chat = make_chat(
        assigned_at=parse_time_on_test_date("23:59:59"),
        rated_at=parse_time_on_test_date("23:59:59"),
    )
    data_dir = make_dir(chat_history=[end_of_day_chat], order_history=[make_order()])
    report_df = calendar_quality_report(
        spark, data_dir, DayRange("20240330", "20240331")
    )
    flag_columns = [name for name in report_df.columns if name.endswith("_flag")]
    assert values(report_df, "dt", *flag_columns) == [
        ("20240330", 0, 0, 0, 0),
        ("20240331", 0, 1, 1, 1),
    ]
