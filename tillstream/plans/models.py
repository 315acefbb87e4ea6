"""Small predictive models. Each is fitted from exact counts, so the output is deterministic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import make_hour_key, utc_date
from tillstream.operators.orders import (
    get_first_events,
    extract_order_events,
    is_paid_in_time,
)
from tillstream.plans.hourly_sales import (
    order_counts_by_hour,
    read_sales_in_scope,
    with_hourly_baseline,
)
from tillstream.settings import DEFAULTS, Settings
from tillstream.sources.lookups import pivot_dimensions, read_entries
from tillstream.sources.tables import HEADER_FEED, read_feed
from tillstream.storage import materialize

__all__ = ["hourly_orders_forecast", "payment_propensity", "item_category_fill"]

# Default train/test split: the models train on earlier dates and predict from this date on.
_TRAIN_CUTOFF_DATE = "2024-03-15"

# Hourly counts are clipped to within this many typical deviations of their median before averaging.
_OUTLIER_DEVIATIONS = 4

# Smoothing weight of each prior, as a pseudo-count.
_DAY_TYPE_PRIOR_ORDERS = 100
_FEATURE_PRIOR_ORDERS = 10
_SEGMENT_PRIOR_ORDERS = 100
_WORD_PRIOR_ITEMS = 1


def hourly_orders_forecast(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    train_before: str = _TRAIN_CUTOFF_DATE,
    days: int = 3,
) -> DataFrame:
    """Forecast hourly paid orders for ``days`` days starting at ``train_before``, alongside the actual counts.

    The forecast is the mean count for that hour of the day, with outliers such as outages and flash sales clipped,
    multiplied by a weekday or weekend factor.
    """
    hourly_counts = materialize(
        order_counts_by_hour(read_sales_in_scope(spark, source, settings))
    )
    cutoff_date = F.lit(train_before).cast("date")
    is_weekend = (F.weekday("pay_date") >= 5).alias("weekend")

    # Use Poisson noise (the square root of the count) as a lower bound, since a few days can understate the deviation.
    median_orders = F.col("typical_orders")
    margin = (
        F.greatest("typical_deviation", F.sqrt(median_orders + 1)) * _OUTLIER_DEVIATIONS
    )
    clipped = F.least(
        F.greatest("total_order_num", F.floor(median_orders - margin)),
        F.ceil(median_orders + margin),
    )
    training = with_hourly_baseline(
        hourly_counts.where(F.col("pay_date") < cutoff_date)
    )
    training = materialize(training.select("hour", is_weekend, clipped.alias("orders")))

    hourly_means = training.groupBy("hour").agg(
        (F.sum("orders") / F.count("*")).alias("usual")
    )
    overall_mean = training.select(F.try_divide(F.sum("orders"), F.count("*"))).scalar()
    day_type_totals = training.groupBy("weekend").agg(
        F.sum("orders").alias("orders"), F.count("*").alias("hours")
    )
    factor = (F.col("orders") + _DAY_TYPE_PRIOR_ORDERS) / (
        F.col("hours") * overall_mean + _DAY_TYPE_PRIOR_ORDERS
    )

    horizon = spark.range(days * 24, numPartitions=1).select(
        F.date_add(cutoff_date, F.expr("int(id div 24)")).alias("pay_date"),
        F.expr("int(id % 24) AS hour"),
    )
    return (
        horizon.select("*", is_weekend)
        .join(hourly_counts, ["pay_date", "hour"], "left")
        .join(hourly_means, "hour", "left")
        .join(day_type_totals, "weekend", "left")
        .select(
            make_hour_key("pay_date", "hour").alias("pay_hour"),
            F.zeroifnull("total_order_num").alias("actual_orders"),
            (F.zeroifnull("usual") * F.coalesce(factor, F.lit(1.0))).alias(
                "forecast_orders"
            ),
        )
    )


def payment_propensity(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    train_before: str = _TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Predict the probability that each order opened on or after ``train_before`` is paid within the timeout.

    The order type and the channel each shift the log-odds of the overall rate. That additive estimate is the prior
    for their segment, whose observed rate dominates as its sample grows. Unseen feature values have no effect.
    """
    features = ("order_type", "channel_id")
    events = extract_order_events(read_feed(spark, source, HEADER_FEED), *features)
    orders = materialize(
        get_first_events(events)
        .where("opening IS NOT NULL")
        .select(
            "order_id",
            is_paid_in_time(settings).alias("paid_in_time"),
            (utc_date("opening.modified_at") < F.lit(train_before).cast("date")).alias(
                "training"
            ),
            # Wrap each feature in an array to make it a null-safe join key.
            *[F.array(f"opening.{name}").alias(name) for name in features],
        )
    )
    count_aggregates = [
        F.count_if("paid_in_time").alias("paid"),
        F.count("*").alias("orders"),
    ]
    segments = materialize(
        orders.where("training").groupBy(*features).agg(*count_aggregates)
    )
    paid_count = F.sum("paid")
    order_count = F.sum("orders")
    base_rate = F.lit(
        segments.select(_smoothed_rate(paid_count, order_count, F.lit(0.5), 2)).first()[
            0
        ]
    )

    scored = orders.where("NOT training").join(segments, list(features), "left")
    log_odds = _logit(base_rate)
    for name in features:
        shift = _logit(
            _smoothed_rate(paid_count, order_count, base_rate, _FEATURE_PRIOR_ORDERS)
        ) - _logit(base_rate)
        scored = scored.join(
            segments.groupBy(name).agg(shift.alias(f"{name}_shift")), name, "left"
        )
        log_odds += F.zeroifnull(f"{name}_shift")
    probability = _smoothed_rate(
        F.col("paid"),
        F.col("orders"),
        1 / (1 + F.exp(-log_odds)),
        _SEGMENT_PRIOR_ORDERS,
    )
    return scored.select(
        "order_id", "paid_in_time", probability.alias("pay_probability")
    )


def item_category_fill(spark: SparkSession, source: str) -> DataFrame:
    """Predict a category for each item missing from the category lookup, using the words in its name.

    Labelled items whose id ends in 0 or 5 form a holdout set and are predicted too, so comparing
    ``predicted_cid1`` with ``known_cid1`` measures accuracy. Each word scores the categories by their share of
    the training items containing it, with smoothing to down-weight rare words. A name with no known words falls back
    to the most frequent category.
    """
    catalog = pivot_dimensions(
        read_entries(spark, source), "item_name", "category"
    ).selectExpr(
        "lookup_id AS item_id",
        "item_name_value AS name",
        "nullif(category_value, '') AS known_cid1",
    )
    items = materialize(
        catalog.where("name != ''").selectExpr(
            "item_id",
            "known_cid1",
            "array_remove(array_distinct(split(lower(name), ' ')), '') AS words",
            "known_cid1 IS NOT NULL AND right(item_id, 1) NOT IN ('0', '5') AS training",
        )
    )
    training = items.where("training").selectExpr("known_cid1 AS cid1", "words")
    to_predict = items.where("NOT training")

    word_counts = materialize(
        training.select("cid1", F.explode("words").alias("word"))
        .groupBy("word", "cid1")
        .count()
    )
    word_totals = word_counts.groupBy("word").agg(
        (F.sum("count") + _WORD_PRIOR_ITEMS).alias("total")
    )
    # Decimal addition is exact, so ties between categories do not depend on summation order.
    share = "cast(count / total AS decimal(18,12)) AS share"
    word_weights = materialize(
        word_counts.join(word_totals, "word").selectExpr("word", "cid1", share)
    )
    top_categories = (
        to_predict.select("item_id", F.explode("words").alias("word"))
        .join(word_weights, "word")
        .groupBy("item_id", "cid1")
        .agg(F.sum("share").alias("score"))
        .groupBy("item_id")
        .agg(_argmax("cid1", "score").alias("cid1"))
    )
    fallback_category = (
        training.groupBy("cid1").count().select(_argmax("cid1", "count")).scalar()
    )
    predicted = F.coalesce("cid1", fallback_category).alias("predicted_cid1")
    return to_predict.join(top_categories, "item_id", "left").select(
        "item_id", "known_cid1", predicted
    )


def _smoothed_rate(
    successes: Column, trials: Column, prior: Column, prior_trials: int
) -> Column:
    """Return the success rate smoothed towards ``prior``, or ``prior`` itself if there are no trials."""
    return (F.zeroifnull(successes) + prior * prior_trials) / (
        F.zeroifnull(trials) + prior_trials
    )


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _argmax(label: str, score: str) -> Column:
    """Return an aggregate that selects the highest-scoring label, breaking ties by the smallest label."""
    return F.min_by(label, F.struct(-F.col(score), label))
