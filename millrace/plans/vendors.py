"""Vendors per material, vendor tenure history and vendor name standardization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    min_by,
    struct,
    translate,
)

from millrace.functions.fiscal import (
    is_period_key,
    sort_key_to_period_key,
    period_sort_key,
)
from millrace.functions.numeric import null_to_zero
from millrace.functions.text import ascii_lower
from millrace.operators.aggregates import keep_first
from millrace.operators.filters import filter_assigned, filter_not_null
from millrace.operators.graph import connected_components
from millrace.operators.joins import exclude_listed
from millrace.operators.periods import Periods, take_periods
from millrace.operators.similarity import one_edit_edges
from millrace.operators.skew import salted_join
from millrace.plans.prices import price_levels
from millrace.scratch import save

VENDOR_PERIODS = 10

# Characters ignored when matching vendor names. ASCII case is also ignored.
IGNORED_IN_NAMES = " .,"


def vendor_within_periods(
    vendor_history: DataFrame,
    purchase_history: Periods,
    frames: DataFrame,
    extra_exclusions: DataFrame,
    periods: int = VENDOR_PERIODS,
    newest: bool = True,
) -> DataFrame:
    """Return each material's first-listed vendor in its latest period within the newest or oldest purchase periods.

    The vendor may be null, and rows with a null material form one group. Materials in ``frames`` or
    ``extra_exclusions`` are dropped.
    """
    selected_history = take_periods(
        vendor_history, periods, newest, listed_in=purchase_history
    )
    latest_records = keep_first(selected_history, ["material"], _newest_period_first())
    vendors = latest_records.select(
        "material", "period_key", col("vendor").alias("last_vendor")
    )
    return exclude_listed(vendors, "material", frames, extra_exclusions, unique=True)


def last_vendor(
    vendor_history: DataFrame,
    purchase_history: Periods,
    frames: DataFrame,
    extra_exclusions: DataFrame,
    periods: int = VENDOR_PERIODS,
    newest: bool = False,
) -> DataFrame:
    """Build the published vendor list, using the *oldest* periods (legacy behavior) unless ``newest`` is set."""
    vendors = vendor_within_periods(
        vendor_history, purchase_history, frames, extra_exclusions, periods, newest
    )
    return vendors.drop("period_key")


def supply_rows(vendor_history: DataFrame) -> DataFrame:
    """Return rows with a valid period key, an assigned material and a non-null vendor."""
    return filter_not_null(
        filter_assigned(vendor_history, "material"), "vendor"
    ).filter(is_period_key())


def main_vendors(vendor_history: DataFrame) -> DataFrame:
    """Return the first-listed vendor per material and period."""
    return keep_first(
        supply_rows(vendor_history), ["material", "period_key"], ["row_seq"]
    )


def current_vendors(vendor_history: DataFrame) -> DataFrame:
    """Return each material's main ``vendor`` in its latest period, with an ``is_sole_source`` flag."""
    return (
        supply_rows(vendor_history)
        .groupBy("material")
        .agg(
            min_by("vendor", struct(*_newest_period_first())).alias("vendor"),
            (F.min("vendor") == F.max("vendor")).alias("is_sole_source"),
        )
    )


def vendor_tenures(main_vendor_history: DataFrame) -> DataFrame:
    """Collapse `main_vendors` into SCD Type 2 intervals per material. The current interval has a null ``valid_to``."""
    vendor_changed = ~col("vendor").eqNullSafe(lag("vendor").over(_period_window()))
    with_tenure_id = main_vendor_history.withColumn(
        "changed", vendor_changed
    ).withColumn("tenure", count_if("changed").over(_period_window()))
    tenures = with_tenure_id.groupBy("material", "tenure", "vendor").agg(
        sort_key_to_period_key(F.min(period_sort_key())).alias("valid_from"),
        count("*").cast("int").alias("periods"),
    )
    valid_to = lead("valid_from").over(Window.partitionBy("material").orderBy("tenure"))
    return tenures.select(
        "material", "valid_from", valid_to.alias("valid_to"), "vendor", "periods"
    )


def vendor_scorecard(vendor_history: DataFrame) -> DataFrame:
    """Count each vendor's total, current and sole-source materials."""
    all_time_stats = (
        supply_rows(vendor_history)
        .groupBy("vendor")
        .agg(
            count_distinct("material").alias("materials"),
            sort_key_to_period_key(F.min(period_sort_key())).alias("first_period"),
            sort_key_to_period_key(F.max(period_sort_key())).alias("last_period"),
        )
    )
    current_stats = (
        current_vendors(vendor_history)
        .groupBy("vendor")
        .agg(count("*").alias("current"), count_if("is_sole_source").alias("sole"))
    )
    return all_time_stats.join(current_stats, "vendor", "left").select(
        "vendor",
        "materials",
        null_to_zero("current").alias("current_materials"),
        null_to_zero("sole").alias("sole_source_materials"),
        "first_period",
        "last_period",
    )


def vendor_switch_price_effect(
    vendor_history: DataFrame, purchase_history: DataFrame
) -> DataFrame:
    """List each change of a material's main vendor, with the price level before and after."""
    vendor_prices = main_vendors(vendor_history).join(
        price_levels(purchase_history), ["material", "period_key"], "left"
    )
    with_previous = vendor_prices.select(
        "material",
        "period_key",
        lag("period_key").over(_period_window()).alias("previous_period"),
        lag("vendor").over(_period_window()).alias("old_vendor"),
        col("vendor").alias("new_vendor"),
        lag("level").over(_period_window()).alias("old_price"),
        col("level").alias("new_price"),
    )
    switches = with_previous.filter(col("old_vendor") != col("new_vendor"))
    return switches.withColumn("price_ratio", col("new_price") / col("old_price"))


def vendor_name_groups(vendor_history: DataFrame) -> DataFrame:
    """Cluster vendor name variants and use the most frequent variant as the canonical name.

    Clusters are the connected components of names within edit distance 1, ignoring ASCII case and `IGNORED_IN_NAMES`.
    """
    name_counts = (
        filter_not_null(vendor_history, "vendor")
        .groupBy("vendor")
        .agg(count("*").alias("row_count"))
    )
    names = save(
        name_counts.withColumn(
            "node", translate(ascii_lower("vendor"), IGNORED_IN_NAMES, "")
        )
    )
    components = connected_components(
        one_edit_edges(names.select(col("node").alias("text")).distinct())
    )
    labeled_names = save(
        names.join(components, "node", "left")
        .withColumn("label", coalesce("label", "node"))
        .drop("node")
    )
    clusters = labeled_names.groupBy("label").agg(
        min_by("vendor", struct(-col("row_count"), "vendor")).alias("standard_name"),
        count("*").alias("group_size"),
    )
    return salted_join(labeled_names, clusters, ["label"]).drop("label")


def _newest_period_first() -> list[Column]:
    return [-period_sort_key(), col("row_seq")]


def _period_window() -> WindowSpec:
    """Return a per-material window in period order, for tables with one row per material and period."""
    return Window.partitionBy("material").orderBy(period_sort_key())
