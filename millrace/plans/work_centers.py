"""Work center load reports: labor hours and costs by period, time class and material."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    col,
    count,
    desc,
    every,
    grouping_id,
    lit,
    row_number,
    when,
)

from millrace.functions.fiscal import month_label, parse_fiscal_strict
from millrace.functions.numeric import is_finite, round_scaled, total
from millrace.functions.temporal import month_start
from millrace.functions.text import is_assigned
from millrace.operators.aggregates import group_sum
from millrace.operators.columns import with_columns_evaluated_once
from millrace.operators.filters import drop_sentinel, filter_assigned, filter_not_null
from millrace.operators.ordered import (
    group_total,
    rank_in_group,
    running_sum,
    scan_table,
)
from millrace.operators.periods import fill_days
from millrace.plans.bookings import dated_bookings
from millrace.scratch import save

MOVING_AVERAGE_DAYS = 28
CLASS_A_SHARE, CLASS_B_SHARE = 0.80, 0.95
TIME_CLASSES = ("direct", "overhead", "unrated", "unassigned")


def order_bookings(labor: DataFrame) -> DataFrame:
    """Return the bookings that count toward work center load, excluding indirect time."""
    return drop_sentinel(labor, "material", "order_id", "std_text_key")


def work_center_load(labor: DataFrame, burden_rates: DataFrame) -> DataFrame:
    """Return hours per work center and fiscal month, along with the work center's monthly average.

    Each row is repeated once per distinct burden rate of its work center. Work centers without rates are dropped.
    """
    # Pre-aggregate by the raw period string to parse a few thousand values instead of one per booking.
    period_hours = group_sum(
        order_bookings(labor), ["work_center", "fiscal_period"], "hours_worked"
    )
    labeled = with_columns_evaluated_once(
        period_hours, month_label=month_label("fiscal_period")
    ).repartition("work_center")
    monthly = group_sum(labeled, ["work_center", "month_label"], "hours_worked").filter(
        is_finite("hours_worked")
    )
    avg_hours = avg("hours_worked").over(Window.partitionBy("work_center"))
    rates = burden_rates.select("work_center", "burden_rate").distinct()
    return (
        monthly.withColumn("average", avg_hours)
        .join(rates, "work_center")
        .select(
            "month_label",
            "work_center",
            round_scaled("hours_worked").alias("hours_worked"),
            round_scaled("average").alias("monthly_avg_hours"),
        )
    )


def labor_cost_rollup(labor: DataFrame) -> DataFrame:
    """Roll up booking counts, hours and costs by work center, with period and year subtotals and a grand total."""
    measures = ["hours_worked", "labor_cost", "overhead_cost"]
    sum_exprs = [total(name).alias(name) for name in measures]
    period_totals = labor.groupBy("fiscal_period", "work_center").agg(
        count("*").alias("bookings"), *sum_exprs
    )
    year, period = parse_fiscal_strict("fiscal_period")
    group_keys = ["fiscal_year", "period_no", "work_center"]
    level = lit(["work_center", "period", "year", "total"])[bit_count(grouping_id())]
    grouped = period_totals.withColumns(
        {"fiscal_year": year, "period_no": period}
    ).rollup(*group_keys)
    totals = grouped.agg(
        level.alias("level"), F.sum("bookings").alias("bookings"), *sum_exprs
    )
    return totals.select("level", *group_keys, "bookings", *measures)


def labor_hours_breakdown(labor: DataFrame, burden_rates: DataFrame) -> DataFrame:
    """Split hours per work center and calendar month into direct, overhead, unrated and unassigned time."""
    overhead_flags = burden_rates.groupBy("std_text_key").agg(
        every(col("burden_rate").eqNullSafe(0)).alias("is_overhead")
    )
    time_class = (
        when(~(is_assigned("material") & is_assigned("order_id")), "unassigned")
        .when(col("is_overhead").isNull(), "unrated")
        .when(col("is_overhead"), "overhead")
        .otherwise("direct")
    )
    bookings = filter_not_null(labor, "work_center", "end_ts").join(
        overhead_flags, "std_text_key", "left"
    )
    sum_exprs = (
        total(when(time_class == name, col("hours_worked"))).alias(f"{name}_hours")
        for name in TIME_CLASSES
    )
    return bookings.groupBy(
        "work_center", month_start("end_ts").alias("month_start")
    ).agg(*sum_exprs)


def work_center_daily_load(labor: DataFrame) -> DataFrame:
    """Return daily hours per work center, including idle days, with a moving average and a year-to-date total."""
    bookings = dated_bookings(labor, "work_center").withColumn(
        "work_date", col("end_ts").cast("date")
    )
    daily = fill_days(
        group_sum(bookings, ["work_center", "work_date"], "hours_worked"),
        ["work_center"],
        "work_date",
    )
    rolling_window = (
        Window.partitionBy("work_center")
        .orderBy("work_date")
        .rowsBetween(1 - MOVING_AVERAGE_DAYS, 0)
    )
    ytd_window = Window.partitionBy("work_center", F.year("work_date")).orderBy(
        "work_date"
    )
    return daily.withColumns(
        {
            "avg_28_days": avg("hours_worked").over(rolling_window),
            "year_to_date_hours": F.sum("hours_worked").over(ytd_window),
        }
    )


def monthly_hours(labor: DataFrame) -> DataFrame:
    """Sum ``hours_worked`` per work center and calendar month. Months without bookings are omitted."""
    bookings = dated_bookings(labor, "work_center").withColumn(
        "month_start", month_start("end_ts")
    )
    return group_sum(bookings, ["work_center", "month_start"], "hours_worked")


def work_center_overload_runs(labor: DataFrame) -> DataFrame:
    """Find runs of consecutive calendar months in which a work center's hours exceeded its monthly average."""
    center_window = Window.partitionBy("work_center")
    monthly = monthly_hours(labor).withColumn(
        "monthly_avg_hours", avg("hours_worked").over(center_window)
    )
    overloaded = monthly.filter(col("hours_worked") > col("monthly_avg_hours"))
    # Gaps and islands: month minus row number is constant across consecutive months, so it identifies the run.
    run_key = add_months(
        "month_start", -row_number().over(center_window.orderBy("month_start"))
    )
    runs = overloaded.withColumn("run", run_key).groupBy("work_center", "run")
    return runs.agg(
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        count("*").cast("int").alias("months"),
        F.sum("hours_worked").alias("hours_worked"),
        F.max("monthly_avg_hours").alias("monthly_avg_hours"),
    ).drop("run")


def work_center_top_materials(labor: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` materials by hours for each work center and year, with their share of its total hours."""
    keys = ["work_center", "work_year"]
    bookings = dated_bookings(labor, "work_center", "material").withColumn(
        "work_year", F.year("end_ts")
    )
    material_hours = group_sum(bookings, [*keys, "material"], "hours_worked").filter(
        col("hours_worked") > 0
    )
    totals = material_hours.groupBy(*keys).agg(F.sum("hours_worked").alias("all_hours"))
    # Join the totals instead of using a window sum, so Spark can apply the top-N limit before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("hours_worked"), "material")
    )
    top_materials = material_hours.withColumn("load_rank", rank).filter(
        col("load_rank") <= top_n
    )
    share = col("hours_worked") / col("all_hours")
    return top_materials.join(totals, keys).select(
        *keys, "load_rank", "material", "hours_worked", share.alias("hours_share")
    )


def material_hours_abc(labor: DataFrame) -> DataFrame:
    """Rank materials by labor hours and assign ABC classes by cumulative share: A up to 80%, B up to 95%, then C."""
    hours = col("hours_worked")
    materials = save(
        group_sum(
            filter_assigned(labor, "material"), ["material"], "hours_worked"
        ).filter(hours > 0)
    )
    ranked = scan_table(
        materials,
        [hours.desc(), "material"],
        hours_rank=rank_in_group(),
        so_far=running_sum(hours),
        all_hours=group_total(hours),
    )
    preceding_share = (col("so_far") - hours) / col("all_hours")
    abc_class = (
        when(preceding_share < CLASS_A_SHARE, "A")
        .when(preceding_share < CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    share = col("so_far") / col("all_hours")
    return ranked.select(
        "material",
        hours,
        "hours_rank",
        share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
