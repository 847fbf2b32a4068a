"""Jobs that train daily volume and return risk models on historical orders."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    log,
    when,
)

from martsmith.operators.calendar import build_calendar, date_spine
from martsmith.operators.joins import lookup_join
from martsmith.plans.models import order_lines
from martsmith.plans.shop import Shop
from martsmith.scratch import written
from martsmith.sources.shop_schema import CHANNELS
from martsmith.sources.table import Table

# Prior weight, in order lines, for smoothing a category's return rate towards the overall rate.
_PRIOR_LINES = 200


def daily_volume_baseline(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2025, 12, 31),
    deviations: float = 3.0,
) -> DataFrame:
    """Regress daily order counts on trend, weekday and month to detect possibly faulty loads.

    A day is flagged as unusual if its absolute residual exceeds both one order and ``deviations``
    times the root mean square error.
    """
    order_date = col("order_date")
    orders = (
        Shop(spark, source_dir).orders().where(order_date.between(first_day, last_day))
    )
    counts = orders.groupBy(order_date.alias("date_day")).agg(
        count("*").alias("order_count")
    )
    daily_counts = build_calendar(date_spine(spark, first_day, last_day)).join(
        counts, "date_day", "left"
    )

    features = _feature_vector(
        datediff("date_day", lit(first_day)),
        *[col("day_of_week") == weekday for weekday in range(2, 8)],
        *[col("month") == month for month in range(2, 13)],
    )
    training_df = written(
        daily_counts.fillna({"order_count": 0}), "daily-orders"
    ).select("*", features)
    regression = LinearRegression(
        labelCol="order_count", predictionCol="expected_orders", solver="normal"
    )
    model = regression.fit(training_df)
    threshold = max(1.0, deviations * model.summary.rootMeanSquaredError)
    is_unusual = F.abs(col("order_count") - col("expected_orders")) > threshold
    return model.transform(training_df).select(
        "date_day", "order_count", "expected_orders", is_unusual.alias("is_unusual")
    )


def return_risk_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    score_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Train a return risk model on orders before ``score_from`` and score the remaining orders."""
    shop = Shop(spark, source_dir, warehouse_dir)
    status = col("order_status")
    was_returned = when(status == "returned", True).when(status == "delivered", False)
    orders = shop.orders().select(
        "order_id", "order_date", "channel", was_returned.alias("was_returned")
    )
    categories = shop.source("products").select("product_id", "category")
    lines = lookup_join(shop.order_items(), categories, "product_id")
    in_training_period = col("order_date") < lit(score_from)

    table = shop.table("models", "return_risk")
    ReturnRisk.train(
        orders.where(in_training_period & isnotnull("was_returned")), lines
    ).save(table)
    scored = ReturnRisk.load(table).score(orders.where(~in_training_period), lines)
    return scored.select("order_id", "was_returned", "return_probability")


@dataclass(frozen=True)
class ReturnRisk:
    """A logistic regression on an order's channel, discounts, size and product categories.

    Each category is target-encoded as ``lift``, the log ratio of its return rate to ``base_rate``,
    so the feature count is independent of category cardinality. If the training data lacks either
    class, ``regression`` is ``None`` and every order is scored at the base rate.
    """

    base_rate: float
    lifts: DataFrame
    regression: LogisticRegressionModel | None

    @classmethod
    def train(cls, orders: DataFrame, lines: DataFrame) -> ReturnRisk:
        """Train on ``orders`` labelled with ``was_returned`` and ``lines`` with a ``category``."""
        count_exprs = [
            count("*").alias("lines"),
            count_if("was_returned").alias("returns"),
        ]
        category_counts = written(
            order_lines(lines, orders).groupBy("category").agg(*count_exprs), "returns"
        )
        total_lines, total_returns = (
            category_counts.agg(F.sum("lines"), F.sum("returns")).fillna(0).collect()[0]
        )
        base_rate = (total_returns + 1) / (total_lines + 2)
        smoothed_rate = (col("returns") + _PRIOR_LINES * base_rate) / (
            col("lines") + _PRIOR_LINES
        )
        lifts = category_counts.select(
            "category", log(smoothed_rate / base_rate).alias("lift")
        )
        if total_returns in (0, total_lines):
            return cls(base_rate, lifts, None)

        features_df = _with_features(orders, lines, lifts)
        training_df = features_df.select(
            "features", col("was_returned").cast("double").alias("label")
        )
        estimator = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
        return cls(base_rate, lifts, estimator.fit(written(training_df, "examples")))

    def score(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        """Add ``return_probability`` to ``orders``, dropping orders that have no lines."""
        features_df = _with_features(orders, lines, self.lifts)
        probability = lit(self.base_rate)
        if self.regression is not None:
            features_df = self.regression.transform(features_df)
            probability = vector_to_array(col("probability"))[1]
        return features_df.select(
            *orders.columns, probability.alias("return_probability")
        )

    def save(self, table: Table) -> None:
        """Save the model, committing the regression's path with the lifts to keep them in sync."""
        model_dir = None
        if self.regression is not None:
            model_dir = f"regression-{uuid.uuid4().hex}"
            self.regression.save(f"{table.path}/{model_dir}")
        table.replace(
            self.lifts, {"base_rate": self.base_rate, "regression": model_dir}
        )

    @classmethod
    def load(cls, table: Table) -> ReturnRisk:
        """Load the model most recently saved to ``table``."""
        metadata = table.notes()
        model_dir = metadata["regression"]
        regression = (
            LogisticRegressionModel.load(f"{table.path}/{model_dir}")
            if model_dir
            else None
        )
        return cls(metadata["base_rate"], table.read(), regression)


def _with_features(orders: DataFrame, lines: DataFrame, lifts: DataFrame) -> DataFrame:
    # Lines at 100% off are free gifts, so treat their discount as zero.
    discount = when(col("discount_pct").between(0, 99), col("discount_pct")).otherwise(
        0
    )
    lift = coalesce("lift", lit(0.0))
    agg_exprs = {
        "top_discount": F.max(discount.cast("double")),
        "mean_discount": avg(discount.cast("double")),
        "top_lift": F.max(lift),
        "mean_lift": avg(lift),
        "size": log(count("*")),
    }
    lines_by_order = lookup_join(lines, lifts, "category").groupBy("order_id")
    order_features = lines_by_order.agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    channel_flags = [col("channel").eqNullSafe(channel) for channel in CHANNELS]
    return orders.join(order_features, "order_id").select(
        "*", _feature_vector(*map(col, agg_exprs), *channel_flags)
    )


def _feature_vector(*columns: Column) -> Column:
    return array_to_vector(array(*[column.cast("double") for column in columns])).alias(
        "features"
    )
