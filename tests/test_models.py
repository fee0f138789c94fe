"""Test the models for holdout accuracy, data leakage and recovery of known effects."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from mealdesk.models.chats import predict_low_rating, suggest_issue_tag
from mealdesk.models.fixed_effects import regress_within_groups
from mealdesk.models.handle_time import adjusted_agent_handle_time
from mealdesk.models.orders import predict_delivery_minutes, predict_order_contact
from mealdesk.models.reorders import breach_effect_on_reorders
from mealdesk.models.restaurants import cluster_restaurants
from mealdesk.models.staffing import forecast_hourly_chats
from mealdesk.models.surges import explain_contact_surges
from mealdesk.sources.days import shift_day
from mealdesk.statements import load_statement
from tests.comparison import assert_matches_sql, run_sql
from tests.odd_tables import generate_edge_case_tables
from tests.rows import at, make_chat, make_event, make_order, tags, values


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(labels, scores):
    positives = labels == 1
    u_statistic = (
        scores.rank()[positives].sum() - positives.sum() * (positives.sum() + 1) / 2
    )
    return u_statistic / (positives.sum() * (~positives).sum())


def test_contact_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    predictions = to_pandas(predict_order_contact(spark, medium_dir))
    assert compute_roc_auc(predictions.contacted, predictions.probability) >= 0.6
    assert predictions.probability.mean() == pytest.approx(
        predictions.contacted.mean(), abs=0.05
    )


def test_low_rating_model_meets_auc_threshold(spark, medium_dir):
    rated = to_pandas(predict_low_rating(spark, medium_dir)).dropna(subset="low_rating")
    assert compute_roc_auc(rated.low_rating, rated.probability) >= 0.7


def test_delivery_model_has_lower_mae_than_promised_time(spark, medium_dir):
    result = to_pandas(predict_delivery_minutes(spark, medium_dir))
    mae = (
        result[["predicted_minutes", "edt"]]
        .sub(result.actual_minutes, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_minutes <= 0.7 * mae.edt


def test_suggested_tags_beat_majority_class_baseline(spark, medium_dir):
    tagged = to_pandas(suggest_issue_tag(spark, medium_dir)).dropna(subset="tags")
    accuracy = (tagged.suggested_tag == tagged.tags).mean()
    assert accuracy >= 2 * tagged.tags.value_counts(normalize=True).max()
    assert tagged.confidence.mean() == pytest.approx(accuracy, abs=0.08)


@pytest.mark.parametrize("weeks", [1, 2, 12])
def test_forecast_beats_median_baseline(spark, medium_dir, make_dir, weeks):
    recent_chats_sql = (
        f"FROM chat_history WHERE dt >= '{shift_day('20240325', -7 * weeks)}'"
    )
    data_dir = make_dir(chat_history=run_sql(recent_chats_sql, medium_dir).to_pylist())
    result = to_pandas(forecast_hourly_chats(spark, data_dir))
    hourly = result.groupby("hour_start")[["actual", "forecast"]].sum()
    baseline_mae = (hourly.actual - hourly.actual.median()).abs().mean()
    assert (hourly.actual - hourly.forecast).abs().mean() <= 0.9 * baseline_mae


def test_forecast_includes_channel_without_recent_chats(spark, make_dir):
    times = {1: datetime(2024, 3, 20, 12), 2: datetime(2024, 1, 2, 12)}
    chats = [
        make_chat(channel_id=channel, assigned_at=time)
        for channel, time in times.items()
    ]
    forecast_df = forecast_hourly_chats(spark, make_dir(chat_history=chats)).where(
        "forecast > 0"
    )
    assert values(forecast_df, "channel_id") == [1] * 7 + [2] * 7


def test_restaurant_clusters_are_compact(spark, medium_dir):
    result = to_pandas(cluster_restaurants(spark, medium_dir))
    shares = result.filter(like="_share")
    features = ((shares - shares.mean()) / shares.std(ddof=0)).to_numpy()
    centroids = np.array(
        [features[result.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert squared_distances.min(axis=1).sum() <= 0.6 * (features**2).sum()


@pytest.mark.parametrize(
    ("model", "bounds"),
    [
        (predict_order_contact, {"probability": (0, 1)}),
        (predict_low_rating, {"probability": (0, 1)}),
        (predict_delivery_minutes, {"predicted_minutes": (1, 240)}),
        (
            suggest_issue_tag,
            {"suggested_tag": ("Café closed", "cold"), "confidence": (0, 1)},
        ),
        (forecast_hourly_chats, {"forecast": (0, 1000)}),
        (cluster_restaurants, {"cluster": (0, 3)}),
    ],
)
def test_every_edge_case_row_gets_prediction_within_bounds(
    spark, odd_dir, model, bounds
):
    result_df = model(spark, odd_dir)
    assert_matches_sql(
        result_df, load_statement(f"{model.__name__}_rows"), odd_dir, ignore=bounds
    )
    predictions = to_pandas(result_df)
    assert all(
        predictions[name].between(*limits).all() for name, limits in bounds.items()
    )


@pytest.mark.parametrize(
    ("model", "column", "fallback"),
    [
        (predict_order_contact, "probability", 0.5),
        (predict_low_rating, "probability", 0.5),
        (predict_delivery_minutes, "predicted_minutes", 30.0),
        (suggest_issue_tag, "suggested_tag", None),
    ],
)
def test_models_fall_back_without_training_rows(
    spark, make_dir, model, column, fallback
):
    order = make_order(
        created_at=at(0), linked_at=at(9), delivered_at=at(900), edt=30.0
    )
    data_dir = make_dir(chat_history=[make_chat()], order_history=[order])
    assert values(model(spark, data_dir), column) == [fallback]


def rated_worse(row):
    return {"csat": "1", "rated_at": None} if row["dt"] >= "20240301" else {}


def delivered_sooner(row):
    start, end = row["linked_at"], row["delivered_at"]
    if start and end and start >= datetime(2024, 3, 1):
        return {
            "delivered_at": end - (end - start) // 2,
            "picked_at": None,
            "status": 7,
        }
    return {}


def assigned_later(row):
    time = row["assigned_at"]
    return (
        {"assigned_at": at(7200, time)}
        if time and time >= datetime(2024, 3, 25)
        else {}
    )


@pytest.mark.parametrize(
    ("model", "column", "table", "change"),
    [
        (predict_low_rating, "probability", "chat_history", rated_worse),
        (predict_order_contact, "probability", "order_history", delivered_sooner),
        (
            predict_delivery_minutes,
            "predicted_minutes",
            "order_history",
            delivered_sooner,
        ),
        (forecast_hourly_chats, "forecast", "chat_history", assigned_later),
    ],
)
def test_holdout_outcomes_do_not_leak(
    spark, make_dir, odd_dir, model, column, table, change
):
    tables = generate_edge_case_tables(seed=1)
    tables[table] = [{**row, **change(row)} for row in tables[table]]
    before, after = (
        sorted(values(model(spark, data_dir), column))
        for data_dir in (odd_dir, make_dir(**tables))
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_adjusted_handle_times_match_closed_form_ridge_solution(spark, odd_dir):
    sql = f"SELECT agent_id, tags, ln(aht) AS y FROM ({load_statement('tagged_chats')}) WHERE aht > 0"
    chats = run_sql(sql, odd_dir).to_pandas()
    agent_dummies = pd.get_dummies(chats.agent_id)
    design = np.hstack(
        [agent_dummies, pd.get_dummies(chats.tags, dummy_na=True)]
    ).astype(float)
    centered_y = chats.y - chats.y.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ centered_y
    )

    result = to_pandas(adjusted_agent_handle_time(spark, odd_dir)).sort_values(
        "agent_id"
    )
    assert result.chats.tolist() == agent_dummies.sum().tolist()
    np.testing.assert_allclose(
        result.raw_factor, np.exp(centered_y.groupby(chats.agent_id).mean())
    )
    np.testing.assert_allclose(result.adjusted_factor, np.exp(effects[: len(result)]))


def test_fixed_effects_regression_matches_dummy_variable_regression(spark):
    rng = np.random.default_rng(2)
    data = pd.DataFrame(
        {name: rng.integers(8, size=400) for name in ("shop", "week", "user")}
    )
    data["x"] = rng.normal(size=400) + data.shop / 4
    data["fixed"] = data.shop * 1.0
    data["y"] = 2 * data.x + data.shop - data.week + rng.normal(size=400)
    design = np.hstack(
        [data[["x"]], pd.get_dummies(data.shop), pd.get_dummies(data.week)]
    )
    weights = np.linalg.pinv(design.astype(float))
    residuals = data.y - design @ weights @ data.y
    std_error = np.sqrt(((weights[0] * residuals).groupby(data.user).sum() ** 2).sum())

    result_df = regress_within_groups(
        spark.createDataFrame(data),
        "y",
        ["x", "fixed"],
        ["shop", "week"],
        cluster="user",
    )
    assert values(result_df, *result_df.columns) == [
        ("fixed", None, None),
        (
            "x",
            pytest.approx(weights[0] @ data.y, rel=1e-4),
            pytest.approx(std_error, rel=1e-2),
        ),
    ]


def test_reorder_model_recovers_simulated_breach_effect(spark, make_dir):
    """Slow acceptance costs one order and is more common at the restaurant with more reorders."""
    rng = random.Random(4)
    first_order_at = datetime(2024, 3, 1, 12)
    reorder_at = datetime(2024, 3, 20, 12)
    orders = []
    for user_id in range(1, 600):
        res_id = rng.randrange(2)
        is_slow = rng.random() < (0.7 if res_id else 0.2)
        times = [
            first_order_at,
            *[reorder_at] * (1 + 3 * res_id + rng.randrange(2) - is_slow),
        ]
        for time in times:
            ids = {"tab_id": len(orders), "user_id": user_id, "res_id": res_id}
            orders.append(
                make_order(
                    **ids, created_at=time, linked_at=at(200 if is_slow else 20, time)
                )
            )

    (effect,) = breach_effect_on_reorders(
        spark, make_dir(order_history=orders)
    ).collect()
    assert effect.breach == "acceptance_breach"
    assert effect.std_error < 0.1
    assert effect.orders_lost_each == pytest.approx(1, abs=3 * effect.std_error)


def test_reorder_model_is_not_confounded_by_order_frequency(spark, make_dir):
    """Slow acceptance has no effect, but is five times as common among infrequent customers."""
    rng, orders = random.Random(6), []
    for user_id in range(1, 6000):
        orders_per_day, slow_probability = (
            (12 / 122, 0.1) if user_id % 2 else (3 / 122, 0.5)
        )
        day = rng.expovariate(orders_per_day)
        while day < 122:
            time = datetime(2023, 12, 1) + timedelta(days=day)
            linked_at = at(200 if rng.random() < slow_probability else 20, time)
            ids = {
                "tab_id": len(orders),
                "user_id": user_id,
                "res_id": rng.randrange(9),
            }
            orders.append(make_order(**ids, created_at=time, linked_at=linked_at))
            day += rng.expovariate(orders_per_day)

    (effect,) = breach_effect_on_reorders(
        spark, make_dir(order_history=orders)
    ).collect()
    assert effect.std_error < 0.06
    assert effect.orders_lost_each == pytest.approx(0, abs=3 * effect.std_error)


def test_small_city_and_first_day_surges_each_have_single_root_cause(spark, make_dir):
    noons = [datetime(2024, 3, day, 12) for day in range(1, 21)]
    baseline = [
        (noon, "big" if n % 20 else "small", None) for noon in noons for n in range(200)
    ]
    city_surge = [(noons[12], "small", None)] * 90
    cold_food_surge = [
        (noons[0], "big" if n % 20 else "small", n % 2) for n in range(100)
    ]
    contacts = list(enumerate([*baseline, *city_surge, *cold_food_surge]))
    offset_secs = -90 * 86_400
    data_dir = make_dir(
        chat_history=[
            make_chat(tab_id=i, assigned_at=t, resolved_at=t) for i, (t, *_) in contacts
        ],
        order_history=[
            make_order(tab_id=i, city_name=city) for i, (_, city, _) in contacts
        ],
        # Every complaint about cold food went through the chatbot, but only half were tagged.
        bot_events=[
            make_event("COLD", offset_secs, tab_id=i)
            for i, c in contacts
            if c[2] is not None
        ],
        order_tags=[tags(("3", offset_secs), tab_id=i) for i, c in contacts if c[2]],
    )
    surges_df = explain_contact_surges(spark, data_dir)
    assert values(surges_df, "surge_start", "city", "issue", "chats") == [
        (noons[0], None, "cold", 100),
        (noons[12], "small", None, 100),
    ]


def test_simulated_surges_are_attributed_to_root_causes(spark, make_dir):
    noons = [datetime(2024, 3, day, 12) for day in range(1, 31)]
    baseline = [(noon, city, n) for noon in noons for city in "abcd" for n in range(15)]
    city_surge = [(noons[20] + timedelta(hours=n % 2), "b", n % 15) for n in range(240)]
    restaurant_surge = [(noons[20], "abcd"[n % 4], 99) for n in range(80)]
    contacts = list(enumerate([*baseline, *city_surge, *restaurant_surge]))
    data_dir = make_dir(
        chat_history=[
            make_chat(tab_id=i, assigned_at=time) for i, (time, _, _) in contacts
        ],
        order_history=[
            make_order(tab_id=i, city_name=c, res_id=res) for i, (_, c, res) in contacts
        ],
    )

    surges_df = explain_contact_surges(spark, data_dir)
    surge_window = (noons[20], noons[20] + timedelta(hours=2))
    assert values(
        surges_df, "surge_start", "surge_end", "place", "city", "restaurant"
    ) == [
        (*surge_window, 1, "b", None),
        (*surge_window, 2, None, "99"),
    ]
    assert sum(values(surges_df, "excess_share")) == pytest.approx(1)
