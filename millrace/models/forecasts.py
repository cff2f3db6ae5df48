"""Forecasts of purchase prices and work-center load, returned alongside the holdout actuals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    greatest,
    lag,
    lit,
    log,
    month,
    months_between,
    sort_array,
    struct,
    transform,
    try_divide,
)

from millrace.functions.numeric import null_to_zero
from millrace.operators.quantiles import group_quantiles, quantile_of_sorted
from millrace.plans.prices import ranked_levels
from millrace.plans.work_centers import monthly_hours
from millrace.scratch import save

# Prior weight, in price changes, used to shrink a material's drift toward the market drift.
MARKET_WEIGHT = 3
# The minimum number of price levels for the median to be robust to one data entry error.
RECENT_LEVELS = 3

HOLDOUT_MONTHS = 3
HALF_LIFE_MONTHS = 12


def price_forecast(purchase_history: DataFrame) -> DataFrame:
    """Forecast each material's price in the latest period from the preceding periods."""
    periods, levels = ranked_levels(purchase_history)
    levels = save(levels)
    latest_rank = lit(periods.count())
    actuals = levels.filter(col("period_rank") == latest_rank).select(
        "material", col("level").alias("actual_price")
    )
    return project_prices(
        levels.filter(col("period_rank") < latest_rank), latest_rank
    ).join(actuals, "material", "left")


def project_prices(levels: DataFrame, target_rank: Column) -> DataFrame:
    """Compute each material's ``forecast_price`` at ``target_rank`` from its ``level`` per earlier ``period_rank``.

    A material's drift is its median log price change per period, shrunk toward the market drift. Each of its
    most recent price levels is extrapolated at that drift, and the forecast is the median of the results.
    """
    material_window = Window.partitionBy("material").orderBy("period_rank")
    rank = col("period_rank")
    log_level = log("level")
    change = (log_level - lag(log_level).over(material_window)) / (
        rank - lag(rank).over(material_window)
    )
    age = target_rank - rank
    points = save(
        levels.select(
            "material",
            age.alias("age"),
            log_level.alias("value"),
            change.alias("change"),
        )
    )
    # The collected lists are bounded to one entry per period, regardless of the number of purchases.
    materials = points.groupBy("material").agg(
        count("*").cast("int").alias("history_periods"),
        null_to_zero(_median(collect_list("change"))).alias("own_drift"),
        F.slice(
            sort_array(collect_list(struct("age", "value"))), 1, RECENT_LEVELS
        ).alias("recent"),
    )
    market_median = group_quantiles(
        points.withColumn("everything", lit(True)),
        ["everything"],
        "change",
        {"drift": 0.5},
    )
    market_drift = null_to_zero(market_median.select("drift").scalar())
    material_weight = col("history_periods") - 1
    drift = (col("own_drift") * material_weight + market_drift * MARKET_WEIGHT) / (
        material_weight + MARKET_WEIGHT
    )
    extrapolated = transform(
        "recent", lambda point: point["value"] + col("drift") * point["age"]
    )
    forecast = exp(_median(extrapolated)).alias("forecast_price")
    return materials.withColumn("drift", drift).select(
        "material", "history_periods", forecast
    )


def work_center_load_forecast(
    labor: DataFrame, months: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Hold out the last ``months`` and forecast each work center's hours for them from the preceding months."""
    monthly = save(monthly_hours(labor))
    first_month = lit(
        monthly.agg(add_months(F.max("month_start"), 1 - months)).first()[0]
    ).cast("date")
    forecasts = project_load(
        monthly.filter(col("month_start") < first_month), first_month, months
    )
    return forecasts.join(monthly, ["work_center", "month_start"], "left").select(
        "work_center",
        "month_start",
        null_to_zero("hours_worked").alias("actual_hours"),
        "baseline_hours",
        "forecast_hours",
    )


def project_load(history: DataFrame, first_month: Column, months: int) -> DataFrame:
    """Compute each center's ``forecast_hours`` for ``months`` from ``first_month``, with its monthly mean as baseline.

    A single center is too noisy to estimate seasonality, so the seasonal profile is the plant-wide mean for each
    calendar month. A center's forecast is its share of that mean, exponentially weighted toward recent months.
    """
    season = month("month_start")
    decay_weight = F.pow(
        0.5, months_between(first_month, "month_start") / HALF_LIFE_MONTHS
    )
    plant_totals = (
        history.groupBy("month_start")
        .agg(F.sum("hours_worked").alias("plant_hours"))
        .withColumn("season", season)
    )
    seasonal_means = plant_totals.groupBy("season").agg(
        avg("plant_hours").alias("usual_hours")
    )
    cumulative_seasonal_hours = plant_totals.join(seasonal_means, "season").select(
        col("month_start").alias("since"),
        F.sum(decay_weight * col("usual_hours"))
        .over(Window.orderBy(desc("month_start")))
        .alias("plant_worked"),
    )
    centers = history.groupBy("work_center").agg(
        F.min("month_start").alias("since"),
        avg("hours_worked").alias("baseline_hours"),
        F.sum(decay_weight * col("hours_worked")).alias("worked"),
    )
    target_months = explode(
        array(*(add_months(first_month, offset) for offset in range(months)))
    )
    future = (
        centers.join(cumulative_seasonal_hours, "since")
        .withColumn("month_start", target_months)
        .withColumn("season", season)
    )
    seasonal_forecast = try_divide("worked", "plant_worked") * col("usual_hours")
    forecast = greatest(coalesce(seasonal_forecast, "baseline_hours"), lit(0.0)).alias(
        "forecast_hours"
    )
    return future.join(seasonal_means, "season", "left").select(
        "work_center", "month_start", "baseline_hours", forecast
    )


def _median(values: Column) -> Column:
    return quantile_of_sorted(sort_array(values), 0.5)
