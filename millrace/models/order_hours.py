"""Prediction of a new work order's labor hours from its material, quantity and routing.

The model is fitted in log space and stored as two tables. One holds the plant-wide regression of hours
on order size, where size is the routing's planned hours or, without a routing, the quantity. The other
holds each material's offset from the regression line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    regr_slope,
    when,
)

from millrace.functions.numeric import is_finite, null_to_zero
from millrace.operators.filters import LOOKBACK_DAYS, is_recent
from millrace.operators.quantiles import group_quantiles
from millrace.operators.skew import HotKeys, find_hot_keys, salted_join
from millrace.plans.bookings import productive_orders
from millrace.plans.variances import step_standards
from millrace.scratch import save
from millrace.sources.store import Store

LINES = "lines"
MATERIAL_OFFSETS = "material_offsets"

# Prior weight, in orders, used to shrink a material's estimate toward the plant-wide regression line.
PLANT_WEIGHT = 1.0


def train_order_hours(
    orders: DataFrame, routing: DataFrame, model_store: Store
) -> None:
    """Fit the model to ``orders`` (``material``, ``quantity``, ``hours``) and publish it to ``model_store``."""
    hot_keys = find_hot_keys(orders, ["material"])
    training = save(
        _with_size(orders, routing, hot_keys).select(
            "material", "has_routing", "size", "hours"
        )
    )
    slope = coalesce(regr_slope(log("hours"), "size"), lit(1.0))
    # Clamp to [0, 1]: hours neither fall with size nor grow faster than it, so other slopes are small-sample noise.
    slopes = save(
        training.groupBy("has_routing").agg(
            least(greatest(slope, lit(0.0)), lit(1.0)).alias("slope")
        )
    )

    # Medians minimize absolute error and are robust to orders truncated at the boundaries of the data.
    residual = log("hours") - col("slope") * col("size")
    slope_residuals = training.join(broadcast(slopes), "has_routing").withColumn(
        "rest", residual
    )
    intercepts = group_quantiles(
        slope_residuals, ["has_routing"], "rest", {"intercept": 0.5}
    )
    with model_store.fresh() as staging:
        coefficients = staging.table(LINES).replace(
            slopes.join(intercepts, "has_routing")
        )
        residuals = training.join(broadcast(coefficients), "has_routing").withColumn(
            "rest", residual - col("intercept")
        )
        median_residuals = group_quantiles(
            residuals, ["material"], "rest", {"usual": 0.5}, hot_keys
        )
        weights = training.groupBy("material").agg(
            (count("*") / (count("*") + PLANT_WEIGHT)).alias("trust")
        )
        offsets = median_residuals.join(weights, "material").select(
            "material", (col("usual") * col("trust")).alias("offset")
        )
        staging.table(MATERIAL_OFFSETS).replace(offsets)


def predict_order_hours(
    orders: DataFrame, routing: DataFrame, model_store: Store
) -> DataFrame:
    """Add ``predicted_hours`` to ``orders`` (``material``, positive ``quantity``) using the stored model."""
    hot_keys = find_hot_keys(orders, ["material"])
    with_coefficients = _with_size(orders, routing, hot_keys).join(
        broadcast(model_store.table(LINES).read()), "has_routing", "left"
    )
    with_offsets = salted_join(
        with_coefficients,
        model_store.table(MATERIAL_OFFSETS).read(),
        ["material"],
        "left",
        hot_keys,
    )
    base_log_hours = coalesce(col("intercept") + col("slope") * col("size"), "size")
    return with_offsets.select(
        *orders.columns,
        exp(base_log_hours + null_to_zero("offset")).alias("predicted_hours"),
    )


def order_hours_model(
    labor: DataFrame,
    routing: DataFrame,
    model_store: Store,
    test_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Train on the older orders, and predict those that started in the last ``test_days``."""
    orders = save(productive_orders(labor))
    is_test = is_recent(orders, "start_ts", test_days)
    train_order_hours(orders.filter(~is_test), routing, model_store)
    test_orders = orders.filter(is_test).select(
        "material", "order_id", "quantity", col("hours").alias("actual_hours")
    )
    return predict_order_hours(test_orders, routing, model_store)


def _with_size(orders: DataFrame, routing: DataFrame, hot_keys: HotKeys) -> DataFrame:
    material_standards = (
        step_standards(routing)
        .groupBy("material")
        .agg(
            F.sum("setup_hours").alias("setup_hours"),
            F.sum("run_hours_per_unit").alias("run_hours_per_unit"),
        )
    )
    log_planned_hours = log(
        col("setup_hours") + col("run_hours_per_unit") * col("quantity")
    )
    has_routing = coalesce(is_finite(log_planned_hours), lit(False))
    size = when(has_routing, log_planned_hours).otherwise(log("quantity"))
    return salted_join(
        orders, material_standards, ["material"], "left", hot_keys
    ).withColumns({"has_routing": has_routing, "size": size})
