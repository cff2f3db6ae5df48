"""Check the marts' physical plans for column pruning, predicate pushdown and disallowed operators."""

import re

import pytest

from millrace.jobs.marts import MARTS, build_mart
from millrace.jobs.refresh import refresh_marts
from millrace.plans.bills import bom_edges
from millrace.plans.order_flow import step_days
from millrace.plans.price_rules import material_cost_converged
from millrace.plans.prices import purchase_price_change
from millrace.sources.extracts import Extracts
from millrace.sources.schemas import FRAMES, LABOR, NAN_SETTING, PURCHASE_HISTORY
from tests.support import (
    SMALL_GROUP_SPLIT_CONF,
    get_data_dir,
    extract,
    settings,
    watched,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(mart):
        build_mart(Extracts(spark, get_data_dir("sf0.001")), mart).explain("formatted")
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


@pytest.mark.parametrize("mart", MARTS)
def test_mart_plan_has_no_python_udf_cross_join_or_single_partition(plan_of, mart):
    plan = plan_of(mart)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert "operation_text" not in plan
    assert plan.count("labor.parquet") <= 1


@pytest.mark.parametrize("mart", sorted(MARTS.keys() - {"purchase_price_trend"}))
def test_unbounded_tables_have_no_broadcast_hint(plan_of, mart):
    assert "BroadcastExchange" not in plan_of(mart)


@pytest.mark.parametrize(
    "mart, pushed",
    [
        ("process_wait_days", "GreaterThan(end_ts"),
        ("material_actual_cost", "In(period_key"),
        ("last_vendor", "In(period_key"),
        ("ovs_cost_trend", "StringStartsWith(std_text_key"),
    ],
)
def test_selective_filter_is_pushed_down(spark, tmp_path, plan_of, mart, pushed):
    with watched(spark, tmp_path / "log") as activity:
        final_plan = plan_of(mart)
    plan_lines = "\n".join([*activity.plans, final_plan]).splitlines()
    assert any(
        pushed in line for line in plan_lines if line.startswith("PushedFilters")
    )


def test_numeric_filter_is_pushed_down_for_extracts_without_nan(spark, capsys):
    with settings(spark, {NAN_SETTING: "false"}):
        bom_edges(Extracts(spark, get_data_dir("sf0.001")).bom_lines).explain(
            "formatted"
        )
    assert "GreaterThan(qty_per" in capsys.readouterr().out


def test_daily_refresh_scans_each_large_table_at_most_four_times(
    spark, store, quarantine, tmp_path
):
    with watched(spark, tmp_path / "log") as activity:
        refresh_marts(Extracts(spark, get_data_dir("sf0.001")), store, quarantine)
    for table in ("labor", "purchase_history"):
        assert 1 <= sum(plan.count(f"/{table}.parquet") for plan in activity.plans) <= 4


def test_converged_cost_uses_no_python_udfs(spark, awkward_dir, tmp_path):
    with watched(spark, tmp_path / "log") as activity:
        material_cost_converged(Extracts(spark, awkward_dir).purchase_history).count()
    assert activity.plans and not re.search(
        "EvalPython|InArrow|InPandas", "".join(activity.plans)
    )


@pytest.mark.parametrize(
    "hot_rows, broadcast_bytes", [(0, "10m"), (0, "-1"), (100, "-1")]
)
def test_price_change_shuffles_non_skewed_rows_once(
    spark, tmp_path, hot_rows, broadcast_bytes
):
    num_rows = 2000
    purchases = [(f"M{n // 10}", f"${n}") for n in range(num_rows)] + [
        ("hot", f"${n}") for n in range(hot_rows)
    ]
    history_df = extract(spark, PURCHASE_HISTORY, "material price_text", purchases)
    frames_df = extract(spark, FRAMES, "part_number", [("M0",)])
    conf = {
        **SMALL_GROUP_SPLIT_CONF,
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
    }
    with settings(spark, conf), watched(spark, tmp_path / "log") as activity:
        assert (
            len(purchase_price_change(history_df, frames_df).toArrow())
            == num_rows - 10 + hot_rows
        )
    assert (
        sum(task.rows_shuffled for task in activity.tasks)
        < 1.5 * num_rows + 6 * hot_rows
    )
    assert activity.largest_share(num_rows // 2) < 0.2


def test_null_order_ids_do_not_trigger_skew_handling(spark, capsys):
    labor_df = extract(
        spark, LABOR, "order_id operation", [(None, str(step)) for step in range(100)]
    )
    with settings(spark, SMALL_GROUP_SPLIT_CONF):
        step_days(labor_df).explain()
    assert "Union" not in capsys.readouterr().out
