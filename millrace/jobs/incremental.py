"""Incremental jobs that update tables one batch at a time, recomputing only the affected data.

Each job is idempotent: it can be interrupted at any point and rerun with the same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from millrace.jobs.marts import MARTS
from millrace.operators.aggregates import keep_first
from millrace.operators.periods import period_names
from millrace.plans.labor_hours import (
    hours_from_partial_aggregates,
    order_partial_aggregates,
)
from millrace.plans.prices import COST_PERIODS, material_actual_cost
from millrace.plans.vendors import main_vendors, supply_rows, vendor_tenures
from millrace.scratch import save, save_and_count
from millrace.sources.extracts import Extracts, union_period_tables
from millrace.sources.schemas import PERIOD_PRICES, PURCHASE_HISTORY
from millrace.sources.store import APPEND, Store, Table, partition_by_id_range

BOOKINGS = "bookings"
ORDER_PARTS = "order_parts"
ORDER_HOURS = "order_hours"
MATERIAL_COSTS = MARTS["material_actual_cost"].table
COST_CHANGES = "material_cost_changes"
MAIN_VENDORS = "main_vendors"
VENDOR_TENURES = "vendor_tenures"

COST_TOLERANCE = 1e-7

_ARRIVAL_PARTITION_EXPR = "row_seq div 1000000000"
_BOOKING_COLUMNS = (
    "row_seq",
    "fiscal_period",
    "material",
    "order_id",
    "std_text_key",
    "operation_qty",
    "hours_worked",
)


def append_new_rows(df: DataFrame, table: Table) -> None:
    """Append rows whose ``row_seq`` is not already in ``table``. Only files in the incoming key range are read."""
    if table.exists():
        min_seq, max_seq = df.agg(F.min("row_seq"), F.max("row_seq")).first()
        existing_keys = (
            table.read(near=df)
            .filter(col("row_seq").between(min_seq, max_seq))
            .select("row_seq")
        )
        df = df.join(existing_keys, "row_seq", "left_anti")
    table.append(df, partition_by=_ARRIVAL_PARTITION_EXPR)


def merge_labor_batch(batch: DataFrame, burden_rates: DataFrame, store: Store) -> Table:
    """Merge a batch of bookings into the work-order hours table and return that table.

    New bookings are committed atomically to a write-ahead log and then applied. Any log entry left
    unapplied by an earlier run is replayed first. The tables are range-partitioned by order number,
    so the cost of a merge scales with the size of the partitions the batch touches.
    """
    _apply_log(burden_rates, store)
    append_new_rows(
        save(batch.select(*_BOOKING_COLUMNS).distinct()), store.table(BOOKINGS)
    )
    _apply_log(burden_rates, store)
    return store.table(ORDER_HOURS)


def _apply_log(burden_rates: DataFrame, store: Store) -> None:
    """Apply pending log commits to the partial aggregates and work-order hours.

    Partial aggregates are retained for dropped orders, since a later booking can restore such an order.
    """
    log, partials, hours = map(store.table, (BOOKINGS, ORDER_PARTS, ORDER_HOURS))
    partition_expr = partition_by_id_range("order_id")
    for commit in log.commits(after=int(hours.latest().label) if hours.exists() else 0):
        bookings = log.read_commit(commit)
        label = str(commit.number)
        if commit.kind == APPEND and not (hours.exists() and bookings.isEmpty()):
            partials.append(
                order_partial_aggregates(bookings, burden_rates), label, partition_expr
            )
            order_ids = bookings.select("order_id").distinct()
            hours.merge(
                hours_from_partial_aggregates(partials.read(matching=order_ids)),
                ["order_id"],
                label,
                order_ids,
                partition_expr,
            )


def merge_purchase_period(
    period_key: str,
    purchases: DataFrame,
    period_store: Store,
    extracts: Extracts,
    output_store: Store,
) -> DataFrame:
    """Write one period's prices to ``period_store``, then run `update_material_costs`."""
    if not period_names([period_key]):
        raise ValueError(f"{period_key!r} is not a period key (PPYYYY)")
    period_store.table(period_key).replace(PERIOD_PRICES.conform(purchases))
    return update_material_costs(period_store, extracts, output_store)


def update_material_costs(
    period_store: Store, extracts: Extracts, output_store: Store
) -> DataFrame:
    """Recompute costs from the latest periods, merge them into the cost table and return the change report.

    Only those periods are read. Each report is keyed by the latest period and is not overwritten by a
    no-op merge, so a retry preserves the record of that period's changes.
    """
    spark = period_store.spark
    cost_table = output_store.table(MATERIAL_COSTS)
    period_keys = period_names(period_store.names())[-COST_PERIODS:]
    history = union_period_tables(
        spark,
        {key: period_store.table(key).read() for key in period_keys},
        PURCHASE_HISTORY,
    )
    new_costs = material_actual_cost(
        history, *extracts.open("frames", "extra_exclusions", "cost_overrides")
    )
    old_costs = cost_table.read() if cost_table.exists() else new_costs.limit(0)
    action = col("action")
    changes, change_count = save_and_count(
        diff_costs(old_costs, new_costs), action != "keep"
    )
    report_table = output_store.table("_".join([COST_CHANGES, *period_keys[-1:]]))
    if change_count or not report_table.exists():
        report_table.replace(changes)
    if change_count or not cost_table.exists():
        upserts = (
            changes.filter(action.isin("insert", "update"))
            .select("material", "new_cost")
            .toDF(*new_costs.columns)
        )
        deletes = changes.filter(action == "delete")
        cost_table.merge(
            upserts,
            ["material"],
            deleted=deletes,
            partition_by=partition_by_id_range("material"),
        )
    return report_table.read()


def diff_costs(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two cost tables, returning each material's old cost, new cost and merge ``action``."""
    old_cost = col("old_cost")
    new_cost = col("new_cost")
    action = (
        when(old_cost.isNull(), "insert")
        .when(new_cost.isNull(), "delete")
        .when(F.abs(new_cost - old_cost) > COST_TOLERANCE, "update")
        .otherwise("keep")
    )
    joined = old_df.toDF("material", "old_cost").join(
        new_df.toDF("material", "new_cost"), "material", "full"
    )
    return joined.withColumn("action", action)


def merge_vendor_periods(vendor_rows: DataFrame, store: Store) -> Table:
    """Merge vendor rows into the tenure table and return that table. Periods may arrive in any order.

    For each material with a new main vendor record, tenures are recomputed across all of its periods.
    """
    vendor_table = store.table(MAIN_VENDORS)
    tenure_table = store.table(VENDOR_TENURES)
    if vendor_table.exists():
        existing = vendor_table.read(
            matching=vendor_rows.select("material")
        ).withColumn("is_new", lit(False))
        candidates = existing.unionByName(
            supply_rows(vendor_rows).withColumn("is_new", lit(True))
        )
        deduped = keep_first(
            candidates, ["material", "period_key"], ["row_seq", "is_new"]
        )
        merged, new_count = save_and_count(deduped, col("is_new"))
        if not new_count:
            return tenure_table
        updates = merged.join(
            merged.filter("is_new").select("material"), "material", "left_semi"
        ).drop("is_new")
    else:
        updates = save(main_vendors(vendor_rows))
    # Write the main vendors last: until they are committed, a retry detects the same changes and reruns both merges.
    for table, df in ((tenure_table, vendor_tenures(updates)), (vendor_table, updates)):
        table.merge(df, ["material"], partition_by=partition_by_id_range("material"))
    return tenure_table
