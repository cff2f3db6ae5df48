"""End-to-end tests for the CLI, from argument parsing to output tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.cli import main
from millrace.sources import schemas
from millrace.sources.delimited import write_export
from millrace.sources.extracts import RawStore
from tests.support import make_arrow_extract, assert_rows_equal


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write extracts for a single order and material, with copies under the planning system's table names."""
    raw_store = RawStore(spark, tmp_path_factory.mktemp("inputs"))
    tables = {
        "labor": (schemas.LABOR, "hours_worked", [(2,), (3,)]),
        "burden_rates BR": (schemas.BURDEN_RATES, "burden_rate", [(50,)]),
        "routing ROUT": (schemas.ROUTING, "setup labor_run", [(1, 3)]),
        "bom_lines": (schemas.BOM_LINES, "component", [("P",)]),
        "012023": (schemas.PERIOD_PRICES, "material price_text", [("P", "$7")]),
        "purchase_history": (
            schemas.PURCHASE_HISTORY,
            "material price_text",
            [("P", "$7")],
        ),
        "vendor_history": (schemas.VENDOR_HISTORY, "material vendor", [("P", "V")]),
        "sales_orders": (
            schemas.SALES_ORDERS,
            "customer ship_date unit_price",
            [("C", "2023-02-01", 300)],
        ),
        "ovs_orders": (schemas.OVS_ORDERS, "", []),
        "frames extra_exclusions": (schemas.FRAMES, "", []),
        "cost_overrides": (schemas.COST_OVERRIDES, "", []),
    }
    for names, extract_args in tables.items():
        for name in names.split():
            Path(raw_store.path(name)).mkdir()
            pq.write_table(
                make_arrow_extract(*extract_args),
                Path(raw_store.path(name), "rows.parquet"),
            )
    return raw_store


def run(*words, **options):
    main([*words, *(f"--{name}={value}" for name, value in options.items())])


def test_query_writes_named_table_and_show_prints_it(inputs, store, capsys):
    run("query", "material_hours_abc", input=inputs.root.path, output=store.root.path)
    assert_rows_equal(store.table("material_hours_abc").read(), [("M", 5, 1, 1, "A")])
    capsys.readouterr()
    run("show", store.root.path, "material_hours_abc")
    assert "abc_class" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, table, columns, expected",
    [
        (
            "stream monthly-load --input {raw}",
            "monthly_load",
            "month_label hours_worked",
            [("01 23", 5)],
        ),
        (
            "stream overruns --input {raw}",
            "running_hours",
            "hours alerted",
            [(5, False)],
        ),
        (
            "stream price-vendors --input {raw}",
            "prices_with_vendors",
            "price vendor",
            [(7, "V")],
        ),
        (
            "merge-labor --input {raw} --delivery {raw}/labor.parquet",
            "order_hours",
            "hours_per_unit",
            [(5,)],
        ),
        (
            "merge-vendors --delivery {raw}/vendor_history.parquet",
            "vendor_tenures",
            "vendor",
            [("V",)],
        ),
        (
            "merge-prices 012023 --input {raw} --delivery {raw}/012023.parquet --periods {spare}",
            "PH",
            "actual_cost",
            [(7,)],
        ),
        (
            "purchasing-store --input {raw} --raw {raw} --quarantine {spare}",
            "PH",
            "actual_cost",
            [(7,)],
        ),
        (
            "labor-store --raw {raw} --snapshot {raw}/labor.parquet",
            "PLN_HR",
            "planned_hours_per_unit",
            [(4,)],
        ),
        (
            "explode-bills --input {raw}",
            "bom_explosion",
            "material component",
            [("M", "P")],
        ),
        (
            "profit-and-loss --input {raw}",
            "profit_and_loss",
            "customer profit",
            [("C", 43)],
        ),
        (
            "train-hours --input {raw} --model {spare}",
            "predicted_hours",
            "predicted_hours",
            [(4,)],
        ),
        (
            "train-process --input {raw} --model {spare}",
            "predicted_process",
            "row_seq",
            [],
        ),
    ],
)
def test_command_writes_expected_table(
    inputs, store, tmp_path, line, table, columns, expected
):
    run(
        *(
            arg.format(raw=inputs.root.path, spare=tmp_path / "spare")
            for arg in line.split()
        ),
        output=store.root.path,
    )
    assert_rows_equal(store.table(table).read().select(*columns.split()), expected)


def test_clean_inputs_pass_strict_validation(inputs, quarantine, capsys):
    run(
        "validate",
        "--strict",
        "--unique-lookups",
        input=inputs.root.path,
        quarantine=quarantine.root.path,
    )
    assert "malformed_rows" in capsys.readouterr().out


def test_ingest_supports_semicolon_delimiter_and_crlf(
    inputs, store, quarantine, tmp_path
):
    write_export(
        schemas.LABOR.with_headers(inputs.read(schemas.LABOR)),
        tmp_path / "export",
        sep=";",
        lineSep="\r\n",
    )
    store_paths = {"output": store.root.path, "quarantine": quarantine.root.path}
    run("ingest-labor", "--crlf", sep=";", export=tmp_path / "export", **store_paths)
    assert_rows_equal(
        store.table("labor").read().select("row_seq", "hours_worked"),
        [(10, 2), (20, 3)],
    )


def test_superseded_lists_only_previous_versions(spark, store, capsys):
    table = store.table("costs")
    table.replace(spark.range(1))
    previous_dirs = table.folders()
    table.replace(spark.range(2))
    run("superseded", store.root.path)
    assert capsys.readouterr().out.split() == previous_dirs


def test_rejects_unknown_mart(capsys):
    with pytest.raises(SystemExit):
        run("mart", "nonsense", input="a", output="b", quarantine="c")
    assert "invalid choice" in capsys.readouterr().err
