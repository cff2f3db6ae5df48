"""The nine published data marts and the job that rebuilds any subset of them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, lit, when

from millrace.functions.fiscal import is_period_key
from millrace.jobs.validation import rows_with_malformed_numbers
from millrace.operators.columns import union_all
from millrace.plans import (
    labor_hours,
    order_flow,
    outside_processing,
    prices,
    vendors,
    work_centers,
)
from millrace.scratch import save
from millrace.session import run_concurrently, memoize_action
from millrace.sources.extracts import Extracts
from millrace.sources.store import Store


@dataclass(frozen=True)
class Mart:
    """``plan`` turns the extracts ``inputs`` into ``table``, skipping rows of ``parses`` with malformed numbers."""

    table: str
    plan: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    parses: str | None = None


# Dropped from quarantined rows because they make up most of a booking's size. Use row_seq to find the source row.
_FREE_TEXT = ("material_text", "operation_text")

# Global aggregates that plans need before they can filter an extract: the latest booking time and the period keys.
_EXTRACT_STATS = {
    "labor": order_flow.newest_step_end,
    "purchase_history": lambda: collect_set(when(is_period_key(), col("period_key"))),
}

_OVS_INPUTS = ("ovs_orders", "routing", "quarter_calendar")
_PRICE_INPUTS = ("purchase_history", "frames", "extra_exclusions")

# Dashboards and the quoting sheet depend on these table names.
MARTS = {
    "ovs_cost_trend": Mart(
        "ovs_trend", outside_processing.ovs_cost_trend, _OVS_INPUTS, "ovs_orders"
    ),
    "ovs_current_cost": Mart(
        "ovs", outside_processing.ovs_current_cost, _OVS_INPUTS, "ovs_orders"
    ),
    "purchase_price_trend": Mart(
        "TREND",
        prices.purchase_price_trend,
        ("purchase_history", "frames"),
        "purchase_history",
    ),
    "material_actual_cost": Mart(
        "PH",
        prices.material_actual_cost,
        (*_PRICE_INPUTS, "cost_overrides"),
        "purchase_history",
    ),
    "last_vendor": Mart(
        "LST_VENDOR", vendors.last_vendor, ("vendor_history", *_PRICE_INPUTS)
    ),
    "process_wait_days": Mart(
        "lbr_process_dys", order_flow.process_wait_days, ("labor", "routing"), "labor"
    ),
    "work_center_load": Mart(
        "lbr_wc_load", work_centers.work_center_load, ("labor", "burden_rates")
    ),
    "work_order_hours": Mart(
        "WO_TRENDS", labor_hours.work_order_hours, ("labor", "burden_rates")
    ),
    "planned_hours": Mart(
        "PLN_HR", labor_hours.planned_hours, ("routing", "labor", "burden_rates")
    ),
}
OUTSIDE_PROCESSING = ("ovs_cost_trend", "ovs_current_cost")
PURCHASING = ("purchase_price_trend", "material_actual_cost", "last_vendor")
LABOR_HOURS = ("work_order_hours", "planned_hours")


def get_required_extracts(mart_names: Iterable[str]) -> list[str]:
    """Return the distinct names of the extracts that the given marts read."""
    return list(
        dict.fromkeys(table for name in mart_names for table in MARTS[name].inputs)
    )


def build_mart(extracts: Extracts, name: str) -> DataFrame:
    return MARTS[name].plan(*extracts.open(*MARTS[name].inputs))


def build_marts(extracts: Extracts, mart_names: Sequence[str]) -> dict[str, DataFrame]:
    """Build the DataFrames for the given marts, keyed by table name."""
    builders = _make_mart_builders(extracts, mart_names, _make_stat_loaders(extracts))
    return dict(zip(builders, run_concurrently(extracts.spark, *builders.values())))


def publish_marts(
    extracts: Extracts,
    mart_names: Sequence[str],
    results: Store,
    quarantine: Store | None = None,
    label: str = "",
    fewest_scans: bool = False,
) -> None:
    """Overwrite the given marts in ``results``, leaving its other tables unchanged.

    Rows rejected for a malformed number overwrite the ``quarantine`` table named after their extract.
    With ``fewest_scans``, the quarantine scan also collects the latest booking time or the period keys.
    The marts then block on that scan, so use it when other tasks can keep the cluster busy.
    """

    def publish(table: str, builder: Callable[[], DataFrame]) -> None:
        results.table(table).replace(builder(), label)

    def quarantine_rows(source: str, stat_expr: Column | None = None) -> object:
        df = getattr(extracts, source).drop(*_FREE_TEXT)
        observation = Observation()
        df = (
            df
            if stat_expr is None
            else df.observe(observation, stat_expr.alias("fact"))
        )
        quarantine.table(source).replace(rows_with_malformed_numbers(df, source), label)
        return None if stat_expr is None else observation.get["fact"]

    parsed_sources = {
        MARTS[name].parses for name in mart_names if quarantine and MARTS[name].parses
    }
    stat_exprs = {
        source: stat()
        for source, stat in _EXTRACT_STATS.items()
        if fewest_scans and source in parsed_sources
    }
    scans = {
        source: memoize_action(partial(quarantine_rows, source, stat_exprs.get(source)))
        for source in parsed_sources
    }
    stat_loaders = _make_stat_loaders(extracts) | {
        source: scans[source] for source in stat_exprs
    }
    writes = (
        partial(publish, *pair)
        for pair in _make_mart_builders(extracts, mart_names, stat_loaders).items()
    )
    run_concurrently(extracts.spark, *scans.values(), *writes)


def _make_stat_loaders(extracts: Extracts) -> dict[str, Callable[[], object]]:
    """Return a memoized loader for each entry in `_EXTRACT_STATS`. Each runs its own column-pruned scan."""

    def compute_stat(source: str) -> object:
        return getattr(extracts, source).agg(_EXTRACT_STATS[source]()).first()[0]

    return {
        source: memoize_action(partial(compute_stat, source))
        for source in _EXTRACT_STATS
    }


def _make_mart_builders(
    extracts: Extracts, mart_names: Sequence[str], stat_loaders: Mapping[str, Callable]
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each mart, keyed by table name. Shared dependencies are computed only once.

    The current outside-processing cost must be consistent with the trend, so requesting it builds both.
    """
    extracts.open(*get_required_extracts(mart_names))

    def build(name: str, **loaders: Callable) -> DataFrame:
        precomputed = dict(
            zip(loaders, run_concurrently(extracts.spark, *loaders.values()))
        )
        return MARTS[name].plan(
            **{table: getattr(extracts, table) for table in MARTS[name].inputs}
            | precomputed
        )

    get_periods = stat_loaders["purchase_history"]
    get_hot_keys = memoize_action(
        lambda: prices.hot_materials(extracts.purchase_history)
    )
    dependencies = {
        "purchase_price_trend": {"hot": get_hot_keys},
        "material_actual_cost": {"hot": get_hot_keys, "listed_in": get_periods},
        "last_vendor": {"purchase_history": get_periods},
        "process_wait_days": {"until": stat_loaders["labor"]},
    }
    builders = {
        name: partial(build, name, **dependencies.get(name, {})) for name in mart_names
    }
    if "ovs_current_cost" in mart_names:
        get_costs = memoize_action(
            lambda: save(
                outside_processing.quarterly_costs(*extracts.open(*_OVS_INPUTS))
            )
        )
        builders["ovs_cost_trend"] = lambda: outside_processing.cost_changes(
            get_costs()
        )
        builders["ovs_current_cost"] = lambda: outside_processing.current_costs(
            get_costs()
        )
    if set(LABOR_HOURS) <= set(mart_names):
        get_partials = memoize_action(
            lambda: save(
                labor_hours.order_partial_aggregates(
                    extracts.labor, extracts.burden_rates
                )
            )
        )
        steps = labor_hours.timed_steps(extracts.routing, extracts.burden_rates)
        builders["work_order_hours"] = (
            lambda: labor_hours.hours_from_partial_aggregates(get_partials())
        )
        builders["planned_hours"] = lambda: labor_hours.hours_for_lots(
            steps, labor_hours.usual_lot_sizes(get_partials())
        )
    return {MARTS[name].table: builder for name, builder in builders.items()}


def summarize_tables(
    tables: Mapping[str, DataFrame],
    name_column: str,
    extra_aggs: Callable[[str], list[Column]] = lambda name: [],
) -> DataFrame:
    """Return one row per table with its name, its ``row_count`` and the aggregates from ``extra_aggs(name)``."""
    return union_all(
        [
            df.agg(
                lit(name).alias(name_column),
                count("*").alias("row_count"),
                *extra_aggs(name),
            )
            for name, df in tables.items()
        ]
    )
