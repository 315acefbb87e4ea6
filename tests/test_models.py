"""Tests comparing the models with simple baselines on held-out data."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests.awkward import build_edge_case_source
from tests.compare import collect_sorted_rows, query_spec_rows
from tests.made_up import make_header_payment, opening, make_sale
from tillstream.plans.models import (
    hourly_orders_forecast,
    item_category_fill,
    payment_propensity,
)

DAY = 86400


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_dir) -> str:
    return str(data_dir / request.param)


def test_forecast_beats_hourly_mean_baseline(spark, sample):
    orders_by_hour = dict(
        query_spec_rows(sample, "hourly_sales_stream", "pay_hour, total_order_num")
    )
    training_days = {hour[:8] for hour in orders_by_hour if hour < "20240315"}
    forecast = collect_sorted_rows(hourly_orders_forecast(spark, sample))

    forecast_hours = [
        f"202403{day}{hour:02d}" for day in (15, 16, 17) for hour in range(24)
    ]
    assert [row[:2] for row in forecast] == [
        (hour, orders_by_hour.get(hour, 0)) for hour in forecast_hours
    ]
    baseline_error = sum(
        abs(
            actual
            - fmean(orders_by_hour.get(day + hour[8:], 0) for day in training_days)
        )
        for hour, actual, _ in forecast
    )
    assert (
        sum(abs(actual - predicted) for _, actual, predicted in forecast)
        < baseline_error
    )


def test_forecast_does_not_leak_held_out_days_into_training(spark, source):
    source.sales(make_sale("future_1", 7 * DAY))
    assert {
        predicted
        for _, _, predicted in collect_sorted_rows(
            hourly_orders_forecast(spark, source.path)
        )
    } == {0}
    source.sales(*[make_sale(f"{n}_1", n * 7000) for n in range(60)])
    original_forecast = collect_sorted_rows(
        hourly_orders_forecast(spark, source.path), "pay_hour", "forecast_orders"
    )
    source.sales(*[make_sale(f"future{n}_1", 7 * DAY + n) for n in range(50)])
    assert (
        collect_sorted_rows(
            hourly_orders_forecast(spark, source.path), "pay_hour", "forecast_orders"
        )
        == original_forecast
    )


def test_propensity_brier_score_is_comparable_to_segment_rate_baseline(spark, sample):
    first_payment_times = dict(
        query_spec_rows(sample, "header_payments", "order_id, min(t)", "GROUP BY 1")
    )
    order_inserts = query_spec_rows(
        sample,
        "changes",
        "order_id, t, modified_at < '2024-03-15', data ->> 'order_type', data ->> 'channel_id'",
        "WHERE topic = 'order_header_feed' AND tp = 'INSERT'"
        " QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY t, arrived_at, record_id) = 1",
    )
    training_labels, held_out = defaultdict(list), {}
    for order_id, created_at, is_training, *segment in order_inserts:
        paid = first_payment_times.get(order_id, created_at + DAY) <= created_at + 1800
        if is_training:
            training_labels[tuple(segment)].append(paid)
            training_labels["all"].append(paid)
        else:
            held_out[order_id] = (paid, tuple(segment))

    scores = collect_sorted_rows(payment_propensity(spark, sample))
    assert [row[:2] for row in scores] == sorted(
        (order_id, paid) for order_id, (paid, _) in held_out.items()
    )
    baseline_brier_score = fmean(
        (paid - fmean(training_labels[segment] or training_labels["all"])) ** 2
        for paid, segment in held_out.values()
    )
    assert (
        fmean((paid - score) ** 2 for _, paid, score in scores)
        <= 1.005 * baseline_brier_score
    )


def test_propensity_scores_null_and_unseen_values_without_label_leakage(spark, source):
    source.headers(
        opening("old", 0),
        make_header_payment("old", 5),
        opening("older", 0, order_type="STD"),
    )
    source.headers(opening("paid", 8 * DAY, order_type="new", pay_time="now"))
    source.headers(opening("unpaid", 8 * DAY, order_type="new"))
    (_, paid_label, paid_score), (_, unpaid_label, unpaid_score) = collect_sorted_rows(
        payment_propensity(spark, source.path)
    )
    assert (paid_label, unpaid_label) == (
        True,
        False,
    ) and 0 < paid_score == unpaid_score < 1


def test_category_accuracy_is_comparable_to_token_voting_baseline(spark, sample):
    entries = {
        key: value
        for key, value in query_spec_rows(sample, "entries", "lookup_key, lookup_value")
        if value
    }
    item_tokens = {
        key[15:]: set(name.lower().split())
        for key, name in entries.items()
        if key.startswith("item_name_cache")
    }
    labels = {item: entries.get(f"t_item_new{item}") for item in item_tokens}
    training_items = {
        item for item in item_tokens if labels[item] and item[-1] not in "05"
    }
    category_counts = defaultdict(Counter)
    for item in training_items:
        for token in item_tokens[item]:
            category_counts[token][labels[item]] += 1

    def predict_baseline(item: str) -> str:
        def score_category(category: str) -> float:
            return sum(
                category_counts[token][category] / (category_counts[token].total() or 1)
                for token in item_tokens[item]
            )

        return max(
            sorted({labels[training_item] for training_item in training_items}),
            key=score_category,
        )

    predictions = collect_sorted_rows(item_category_fill(spark, sample))
    assert [row[:2] for row in predictions] == sorted(
        (item, labels[item]) for item in item_tokens.keys() - training_items
    )
    assert {predicted for _, _, predicted in predictions} <= {
        labels[item] for item in training_items
    }
    held_out = [row for row in predictions if row[1]]
    accuracy = fmean(actual == predicted for _, actual, predicted in held_out)
    assert (
        accuracy
        >= fmean(actual == predict_baseline(item) for item, actual, _ in held_out)
        - 0.03
    )


def test_category_model_ignores_held_out_labels_and_is_case_insensitive(spark, source):
    names = {
        "1": "green tea",
        "2": "black tea",
        "3": "red wine",
        "5": "RED Wine",
        "10": "sofa",
        "7": "sofa",
    }
    categories = {
        "1": "drinks",
        "2": "drinks",
        "3": "wine",
        "5": "secret",
        "10": "secret",
    }
    source.lookups({f"item_name_cache{item}": name for item, name in names.items()})
    assert {
        row[2] for row in collect_sorted_rows(item_category_fill(spark, source.path))
    } == {None}
    source.lookups(
        {f"t_item_new{item}": category for item, category in categories.items()}
    )
    assert collect_sorted_rows(item_category_fill(spark, source.path)) == [
        ("10", "secret", "drinks"),
        ("5", "secret", "wine"),
        ("7", None, "drinks"),
    ]


@pytest.mark.parametrize(
    "model", [hourly_orders_forecast, payment_propensity, item_category_fill]
)
def test_models_are_deterministic_on_edge_case_data(spark, tmp_path, model):
    source_path = build_edge_case_source(tmp_path, seed=3).path
    kwargs = {} if model is item_category_fill else {"train_before": "2024-03-11"}
    assert collect_sorted_rows(
        model(spark, source_path, **kwargs)
    ) == collect_sorted_rows(model(spark, source_path, **kwargs))
