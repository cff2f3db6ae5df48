"""Predict ship dates for open sales order lines from work order progress.

The model trains on historical snapshots of open lines whose ship dates are now known. It is a robust linear
regression with separate coefficients for started and unstarted orders.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    datediff,
    explode,
    greatest,
    lit,
    max_by,
    sqrt,
    when,
)

from millrace.functions.numeric import null_to_zero
from millrace.functions.text import OUTSIDE_PREFIX, parse_integer
from millrace.operators.columns import with_columns_evaluated_once
from millrace.operators.filters import LOOKBACK_DAYS, filter_assigned, filter_not_null
from millrace.operators.skew import salted_join
from millrace.scratch import save, save_and_count

# Training snapshot offsets, in days before the cutoff. Nearly all lines open that long ago have since shipped.
TRAINING_DAYS_BACK = range(120, 721, 30)

# Iteratively reweighted least squares: weighting each row by 1 / |previous residual| approximates L1 regression.
REWEIGHTING_ITERATIONS = 4
MIN_ERROR_DAYS = 2.0

_ORDER_KEYS = ["material", "order_id"]


def ship_date_forecast(
    sales_orders: DataFrame,
    labor: DataFrame,
    routing: DataFrame,
    test_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return actual, promised and predicted days to ship for lines open ``test_days`` before the last shipment."""
    lines = filter_not_null(sales_orders, "order_date").filter(col("quantity") > 0)
    last_ship_date = lines.agg(F.max("ship_date")).first()[0] or date(1970, 1, 1)
    predictions = predict_ship_days(
        lines, labor, routing, last_ship_date - timedelta(test_days)
    )
    return filter_not_null(predictions, "ship_date").select(
        "row_seq",
        col("day").alias("cutoff_date"),
        datediff("ship_date", "day").alias("actual_days"),
        _promised_days().alias("baseline_days"),
        "predicted_days",
    )


def predict_ship_days(
    lines: DataFrame, labor: DataFrame, routing: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ``lines`` open on ``cutoff``, with ``predicted_days`` based on the data available by then.

    The ``day`` column holds the cutoff date. Falls back to the promised date if there is no training data.
    """
    days = [cutoff, *(cutoff - timedelta(offset) for offset in TRAINING_DAYS_BACK)]
    is_labeled = col("ship_date") <= cutoff
    snapshots, labeled_count = save_and_count(
        _open_line_features(lines, labor, routing, days), is_labeled
    )
    training = snapshots.filter(is_labeled).withColumn(
        "label", datediff("ship_date", "day").cast("double")
    )
    predicted, weight = _promised_days(), lit(1.0)
    for _ in range(REWEIGHTING_ITERATIONS if labeled_count else 0):
        weighted = training.withColumns(
            {"features": array_to_vector(col("signs")), "weight": weight}
        )
        model = LinearRegression(
            weightCol="weight", regParam=0.01, solver="normal"
        ).fit(weighted)
        predicted = (
            sum(
                col("signs")[i] * float(coef)
                for i, coef in enumerate(model.coefficients)
            )
            + model.intercept
        )
        weight = 1 / greatest(F.abs(col("label") - predicted), lit(MIN_ERROR_DAYS))
    return snapshots.filter(col("day") == cutoff).withColumn(
        "predicted_days", greatest(predicted, lit(1.0))
    )


def _promised_days() -> Column:
    return greatest(datediff("due_date", "day"), lit(1))


def _open_line_features(
    lines: DataFrame, labor: DataFrame, routing: DataFrame, days: list[date]
) -> DataFrame:
    """Return one row per line and snapshot ``day`` on which it was open, with its feature array in ``signs``."""
    day, ship_date = col("day"), col("ship_date")
    snapshots = lines.withColumn("day", explode(lit(days)))
    snapshots = save(
        snapshots.filter(
            (col("order_date") <= day) & (ship_date.isNull() | (ship_date > day))
        )
    )
    bookings = with_columns_evaluated_once(
        filter_assigned(labor, *_ORDER_KEYS), step=parse_integer("operation")
    )
    daily = bookings.groupBy(
        *_ORDER_KEYS, col("end_ts").cast("date").alias("worked")
    ).agg(F.max("step").alias("step"))
    history = daily.join(
        snapshots.select(*_ORDER_KEYS, "day").distinct(), _ORDER_KEYS
    ).filter(col("worked") <= day)
    progress = history.groupBy(*_ORDER_KEYS, "day").agg(
        max_by("step", "worked").alias("reached"),
        F.min("worked").alias("started"),
        F.max("worked").alias("last_worked"),
    )
    outside_operation = when(
        col("std_text_key").startswith(OUTSIDE_PREFIX), col("operation")
    )
    routes = routing.groupBy("material").agg(
        collect_set("operation").alias("steps"),
        collect_set(outside_operation).alias("outside"),
    )
    joined = salted_join(
        save(salted_join(snapshots, progress, [*_ORDER_KEYS, "day"], "left")),
        routes,
        ["material"],
        "left",
    )

    def count_remaining(steps_col: str) -> Column:
        return array_size(
            F.filter(steps_col, lambda step: step > coalesce("reached", lit(-1)))
        )

    started = col("started").isNotNull().cast("double")
    completed_steps = array_size("steps") - count_remaining("steps")
    projected_days = (
        count_remaining("steps") * datediff(day, "started") / (completed_steps + 1)
    )
    durations = (
        projected_days,
        datediff(day, "last_worked"),
        datediff(day, "order_date"),
        _promised_days(),
    )
    features = [
        lit(1),
        count_remaining("steps"),
        count_remaining("outside"),
        col("steps").isNull().cast("int"),
        *map(sqrt, durations),
    ]
    interactions = array(
        *(
            null_to_zero(feature) * flag
            for flag in (started, 1 - started)
            for feature in features
        )
    )
    return joined.select(*snapshots.columns, interactions.alias("signs"))
