"""Grouped price rules applied per material: single-pass and iterative outlier removal."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from millrace.operators.grouped import GroupRule, grouped_map
from millrace.operators.periods import take_periods
from millrace.operators.quantiles import filter_iqr_outliers, group_converged_mean
from millrace.plans.prices import COST_PERIODS, priced_purchases


def _converged_cost(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    return group_converged_mean(prices, keys, "price").withColumnsRenamed(
        {"size": "prices", "mean": "actual_cost"}
    )


REMOVE_OUTLIERS = GroupRule(
    partial(filter_iqr_outliers, column="price"),
    "row_seq bigint, material string, price double, q1 double, q3 double",
)
CONVERGED_MEAN = GroupRule(
    _converged_cost,
    "material string, prices bigint, kept bigint, passes int, actual_cost double",
)


def apply_price_rule(
    purchase_history: DataFrame, rule: GroupRule = REMOVE_OUTLIERS
) -> DataFrame:
    """Apply ``rule`` per material to rows of ``row_seq``, ``period_key``, ``material`` and ``price``."""
    prices = priced_purchases(purchase_history).select(
        "row_seq", "period_key", "material", "price"
    )
    return grouped_map(prices, ["material"], rule)


def material_cost_converged(
    purchase_history: DataFrame, num_periods: int = COST_PERIODS
) -> DataFrame:
    """Compute a stricter material cost: the mean recent price after removing outliers until convergence."""
    return apply_price_rule(take_periods(purchase_history, num_periods), CONVERGED_MEAN)
