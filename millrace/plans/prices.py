"""Purchase price trends, derived material costs and per-period price levels."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    isnull,
    lag,
    lead,
    lit,
    log,
    sequence,
    when,
)

from millrace.functions.fiscal import is_period_key, period_sort_key
from millrace.functions.numeric import null_to_zero, relative_change, round_scaled
from millrace.functions.text import parse_currency
from millrace.operators.aggregates import keep_first
from millrace.operators.columns import with_columns_evaluated_once
from millrace.operators.filters import filter_assigned, filter_not_null
from millrace.operators.joins import exclude_listed, override_by_key
from millrace.operators.ordered import following, previous, scan_groups, scan_ranges
from millrace.operators.periods import Periods, list_periods, take_periods
from millrace.operators.quantiles import group_quantiles, group_robust_mean
from millrace.operators.skew import HotKeys, find_hot_keys, salted_join
from millrace.scratch import save
from millrace.session import get_shuffle_partitions

COST_PERIODS = 5
INDEX_BASE = 100


def priced_purchases(purchase_history: DataFrame) -> DataFrame:
    """Return purchases with a valid period key, a non-null material and a successfully parsed ``price``."""
    parsed = with_columns_evaluated_once(
        purchase_history.filter(is_period_key()), price=parse_currency("price_text")
    )
    return filter_not_null(parsed, "material", "price")


def hot_materials(purchase_history: DataFrame) -> HotKeys:
    return find_hot_keys(filter_not_null(purchase_history, "material"), ["material"])


def price_changes(
    purchase_history: DataFrame,
    frames: DataFrame,
    compare_to: Literal["next", "previous"],
    exclude_on: Literal["period_key", "material"],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return each distinct price per material and period, with its ``neighbor_cost`` and the change relative to it.

    Missing prices are kept as null; malformed prices are dropped. A change from 0 is infinite.
    """
    purchases = filter_not_null(purchase_history.filter(is_period_key()), "material")
    hot = hot_materials(purchase_history) if hot is None else hot
    exclusions = frames.toDF(exclude_on).distinct()
    keys = ["material"]
    order_by = ["period_order", "row_seq"]
    dedup_keys = ["material", "period_key", "price_text"]
    neighbor = {"next": following, "previous": previous}[compare_to]("price")

    def filter_and_parse(deduplicated: DataFrame, hot_keys: HotKeys) -> DataFrame:
        if exclude_on == "material":
            deduplicated = salted_join(
                deduplicated, exclusions, keys, "left_anti", hot_keys
            )
        else:
            # Only six-digit period keys can match, which bounds the broadcast size.
            deduplicated = deduplicated.join(
                broadcast(exclusions.filter(is_period_key())), "period_key", "left_anti"
            )
        parsed = with_columns_evaluated_once(
            deduplicated,
            price=parse_currency("price_text"),
            period_order=period_sort_key(),
        )
        return parsed.filter(
            col("price").isNotNull() | col("price_text").isNull()
        ).drop("price_text")

    def scan_regular_keys(df: DataFrame) -> DataFrame:
        # Deduplication, the frames anti-join and the ordered scan share one shuffle by material. Each task
        # sorts twice, so double the partition count to halve the rows per task.
        repartitioned = df.repartition(
            2 * get_shuffle_partitions(df.sparkSession), *keys
        )
        deduplicated = keep_first(
            repartitioned, dedup_keys, [isnull("row_seq"), "row_seq"]
        )
        return scan_groups(
            filter_and_parse(deduplicated, HotKeys(keys)),
            keys,
            order_by,
            HotKeys(keys),
            neighbor_cost=neighbor,
        )

    def scan_hot_keys(df: DataFrame) -> DataFrame:
        # Deduplicate with map-side aggregation to avoid shuffling all rows of a hot material to one task.
        deduplicated = df.groupBy(*dedup_keys).agg(F.min("row_seq").alias("row_seq"))
        return scan_ranges(
            filter_and_parse(deduplicated, hot), keys, order_by, neighbor_cost=neighbor
        )

    price_series = hot.route(
        purchases.select(*dedup_keys, "row_seq"), scan_regular_keys, scan_hot_keys
    )
    return price_series.select(
        "row_seq",
        "period_key",
        "material",
        round_scaled("price").alias("buy_cost"),
        "neighbor_cost",
        relative_change("price", "neighbor_cost").alias("delta_pct"),
    )


def purchase_price_trend(
    purchase_history: DataFrame,
    frames: DataFrame,
    compare_to: Literal["next", "previous"] = "next",
    exclude_on: Literal["period_key", "material"] = "period_key",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build the price table used by the purchasing charts.

    The defaults preserve two quirks that downstream consumers rely on: ``last_q_cost`` is the *next* price, and
    ``frames`` is anti-joined on the period key, so it excludes almost no rows.
    """
    changes = price_changes(purchase_history, frames, compare_to, exclude_on, hot)
    return changes.drop("row_seq").withColumnRenamed("neighbor_cost", "last_q_cost")


def purchase_price_change(purchase_history: DataFrame, frames: DataFrame) -> DataFrame:
    """Compare each price with the material's previous price, excluding frame materials."""
    changes = price_changes(purchase_history, frames, "previous", "material")
    return changes.withColumnRenamed("neighbor_cost", "previous_cost")


def material_actual_cost(
    purchase_history: DataFrame,
    frames: DataFrame,
    extra_exclusions: DataFrame,
    cost_overrides: DataFrame | None = None,
    periods: int = COST_PERIODS,
    listed_in: Periods | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute each material's mean price over the most recent periods, excluding outliers.

    Materials in ``frames`` or ``extra_exclusions`` are dropped. An override replaces a cost but never adds a material.
    Pass precomputed period keys as ``listed_in`` or `hot_materials` as ``hot`` to save one scan each.
    """
    recent_purchases = take_periods(purchase_history, periods, listed_in=listed_in)
    hot = hot_materials(recent_purchases) if hot is None else hot
    mean_prices = group_robust_mean(
        priced_purchases(recent_purchases), ["material"], "price", hot=hot
    )
    costs = exclude_listed(
        mean_prices.toDF("material", "actual_cost"),
        "material",
        frames,
        extra_exclusions,
        unique=True,
    )
    return (
        costs
        if cost_overrides is None
        else override_by_key(costs, cost_overrides, "material", "actual_cost")
    )


def price_levels(purchase_history: DataFrame) -> DataFrame:
    """Compute ``level``, the median positive price, per material and period."""
    keys = ["material", "period_key"]
    purchases = filter_not_null(purchase_history, *keys)
    positive_prices = priced_purchases(purchases).filter(col("price") > 0)
    return group_quantiles(
        positive_prices, keys, "price", {"level": 0.5}, find_hot_keys(purchases, keys)
    )


def ranked_levels(purchase_history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all periods and the `price_levels` of assigned materials, both with ``period_rank``."""
    periods = save(list_periods(purchase_history))
    return periods, price_levels(filter_assigned(purchase_history, "material")).join(
        broadcast(periods), "period_key"
    )


def price_carry_forward(purchase_history: DataFrame) -> DataFrame:
    """Forward-fill each material's price level across all periods since its first purchase."""
    periods, levels = ranked_levels(purchase_history)
    next_rank = lead("period_rank").over(
        Window.partitionBy("material").orderBy("period_rank")
    )
    fill_end_rank = coalesce(next_rank - 1, periods.agg(F.max("period_rank")).scalar())
    filled = levels.withColumn("span", fill_end_rank - col("period_rank")).select(
        "material",
        col("level").alias("price"),
        col("period_key").alias("source_period"),
        col("period_rank").alias("source_rank"),
        explode(sequence(lit(0), "span")).alias("periods_stale"),
    )
    with_period_rank = filled.withColumn(
        "period_rank", col("source_rank") + col("periods_stale")
    )
    with_period_key = with_period_rank.join(broadcast(periods), "period_rank")
    return with_period_key.select(
        "material", "period_key", "price", "source_period", "periods_stale"
    )


def purchase_price_index(purchase_history: DataFrame) -> DataFrame:
    """Compute a chained price index from the geometric mean price ratio of materials bought in consecutive periods."""
    periods, levels = ranked_levels(purchase_history)
    window = Window.partitionBy("material").orderBy("period_rank")
    is_consecutive = lag("period_rank").over(window) == col("period_rank") - 1
    changes = levels.withColumn(
        "change", when(is_consecutive, log(col("level") / lag("level").over(window)))
    )
    links = changes.groupBy("period_key").agg(
        count("change").alias("matched"), avg("change").alias("change")
    )
    log_change = null_to_zero("change")
    return periods.join(links, "period_key", "left").select(
        "period_key",
        null_to_zero("matched").alias("matched_materials"),
        exp(log_change).alias("link_ratio"),
        (INDEX_BASE * exp(F.sum(log_change).over(Window.orderBy("period_rank")))).alias(
            "price_index"
        ),
    )
