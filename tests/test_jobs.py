"""Test the publishing jobs' output, preservation of unrelated tables, and failure handling."""

import shutil
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace import plain_sql
from millrace.cli import main
from millrace.jobs import reports, stores
from millrace.jobs.ingest import ingest_labor_export
from millrace.jobs.marts import LABOR_HOURS, MARTS
from millrace.jobs.refresh import TaskFailed, refresh_marts
from millrace.jobs.validation import MALFORMED_VALUES, validate_inputs
from millrace.plans.audits import DataQualityError, lookup_key_audit
from millrace.sources import schemas
from millrace.sources.delimited import write_export
from millrace.sources.extracts import Extracts, RawStore
from millrace.sources.schemas import LABOR, SchemaError
from millrace.sources.store import Table
from tests.support import (
    SMALL_GROUP_SPLIT_CONF,
    assert_matches_sql,
    assert_rows_equal,
    extract,
    settings,
    collect_tuples,
    watched,
)


def test_refresh_retries_skips_downstream_tasks_on_failure_and_resumes(
    spark, awkward_dir, store, quarantine, monkeypatch
):
    remaining_failures = Counter({"ovs": 1, "TREND": 2})
    original_replace = Table.replace

    def flaky_replace(table, df, label=""):
        name = Path(table.location.path).name
        if remaining_failures[name]:
            remaining_failures[name] -= 1
            raise OSError("disk unplugged")
        return original_replace(table, df, label)

    monkeypatch.setattr(Table, "replace", flaky_replace)
    with pytest.raises(TaskFailed, match="purchasing"):
        refresh_marts(Extracts(spark, awkward_dir), store, quarantine, "monday")
    assert store.names() == ["LST_VENDOR", "PH", "ovs", "ovs_trend"]
    committed_dirs = store.table("ovs").folders()

    report_df = refresh_marts(Extracts(spark, awkward_dir), store, quarantine, "monday")
    assert_matches_sql(
        report_df,
        plain_sql.expand(
            "SELECT *, if(mart ^@ 'ovs', 1, 2) AS attempt FROM @refresh_marts"
        ),
        awkward_dir,
    )
    assert store.table("ovs").folders() == committed_dirs
    assert quarantine.names() == ["labor", "ovs_orders", "purchase_history"]
    for name, mart in MARTS.items():
        assert_matches_sql(
            store.table(mart.table).read(), plain_sql.load(name), awkward_dir
        )


def test_refresh_writes_nothing_if_input_column_is_missing(
    spark, awkward_dir, store, tmp_path
):
    input_dir = shutil.copytree(awkward_dir, tmp_path / "inputs")
    pq.write_table(
        pq.read_table(input_dir / "labor.parquet").drop_columns("end_ts"),
        input_dir / "labor.parquet",
    )
    with pytest.raises(SchemaError, match="end_ts"):
        refresh_marts(Extracts(spark, input_dir), store)
    assert not store.root.exists()


def test_single_mart_runs_standalone_and_is_idempotent(awkward_dir, store, quarantine):
    for _ in range(2):
        main(
            [
                "mart",
                "ovs_current_cost",
                "--input",
                awkward_dir,
                "--output",
                store.root.path,
                "--quarantine",
                quarantine.root.path,
            ]
        )
    assert store.names() == ["ovs", "ovs_trend"]
    assert_matches_sql(
        store.table("ovs").read(), plain_sql.load("ovs_current_cost"), awkward_dir
    )
    quarantined_sql = """SELECT *, 'operation' AS reject_reason FROM ovs_orders
                   WHERE operation IN ('not assigned', '0020A', '1e1')"""
    assert_matches_sql(
        quarantine.table("ovs_orders").read(), quarantined_sql, awkward_dir
    )


def test_purchasing_store_rebuild_drops_existing_tables(
    spark, empty_dir, store, quarantine, tmp_path
):
    raw_store = RawStore(spark, tmp_path / "raw")
    extract(
        spark, schemas.PERIOD_PRICES, "price_text", [("$4",), ("*",)]
    ).write.parquet(raw_store.path("042022"))
    extract(spark, schemas.PERIOD_PRICES, "price_text", [("$5",)]).write.parquet(
        raw_store.path("012023")
    )
    extract(spark, schemas.PERIOD_VENDORS, "vendor", [("V",)]).write.parquet(
        raw_store.path("042022_VEN")
    )
    store.table("OLD").replace(spark.range(1))
    stores.rebuild_purchasing_store(
        raw_store, Extracts(spark, empty_dir), store, quarantine
    )
    assert store.names() == ["LST_VENDOR", "PH", "TREND"]
    assert_rows_equal(
        store.table("TREND").read(),
        [("042022", "M", 4, 5, -0.2), ("012023", "M", 5, None, 0)],
    )
    assert_rows_equal(store.table("PH").read(), [("M", 4.5)])
    assert_rows_equal(store.table("LST_VENDOR").read(), [("M", "V")])
    assert_rows_equal(
        quarantine.table("purchase_history").read(),
        [(20, "042022", "M", "*", "price_text")],
    )


def test_labor_store_update_preserves_unrelated_tables(
    spark, awkward_dir, store, tmp_path
):
    extracts = Extracts(spark, awkward_dir)
    raw_store = RawStore(spark, tmp_path / "raw")
    LABOR.with_headers(extracts.labor).write.parquet(str(tmp_path / "snapshot"))
    extracts.routing.toDF(
        *(f" {header} " for header in schemas.ROUTING.headers)
    ).write.parquet(raw_store.path("ROUT"))
    schemas.BURDEN_RATES.with_headers(extracts.burden_rates).write.parquet(
        raw_store.path("BR")
    )
    for name in ("KEEP", "PLN_HR"):
        store.table(name).replace(extracts.burden_rates)
    stores.update_labor_store(tmp_path / "snapshot", raw_store, store)
    assert_rows_equal(store.table("KEEP").read(), collect_tuples(extracts.burden_rates))
    for name in LABOR_HOURS:
        assert_matches_sql(
            store.table(MARTS[name].table).read(), plain_sql.load(name), awkward_dir
        )


def test_ingest_quarantines_invalid_rows_and_is_idempotent(
    spark, store, quarantine, tmp_path
):
    # Synthetic export with one corrupt record for each reject reason.
    lines = [
        ",".join(f" {header} " for header in LABOR.headers),
        '1,,M,"",007,#,,,"two\nlines",12.03.2023 02:30,,1.5,,,,',
        "2,,M,,7-R,0020A,,,,,,,,,,",
        "3,,M,,7,0020A,,,,,,,,,,",
        "4,,M,,7,20,,,,yesterday,,,,,,",
        "5,,M,,7,20,,,,,,lots,,,,",
        ",,M,,7,20,,,,,,,,,,",
        "6,cut off",
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    tables = store.table("labor"), quarantine.table("labor")
    for _ in range(2):
        ingested_df = ingest_labor_export(
            tmp_path / "export.csv", *tables, "dd.MM.yyyy HH:mm"
        )
    expected_reasons = [
        (1, None),
        (2, "order_id"),
        (3, "operation"),
        (4, "end_ts"),
        (5, "hours_worked"),
        (None, "row_seq"),
        (6, "broken_record"),
    ]
    assert_rows_equal(ingested_df.select("row_seq", "reject_reason"), expected_reasons)
    accepted_df = (
        tables[0]
        .read()
        .select(
            "fiscal_period",
            "material_text",
            "order_number",
            "operation_number",
            "operation_text",
            "end_ts",
        )
    )
    assert_rows_equal(
        accepted_df, [(None, "", 7, None, "two\nlines", datetime(2023, 3, 12, 2, 30))]
    )

    (tmp_path / "narrow.csv").write_text(",".join(LABOR.headers[:-1]))
    with pytest.raises(SchemaError, match="overhead_cost"):
        ingest_labor_export(tmp_path / "narrow.csv", *tables)


def test_ingest_reads_parsed_rows_once_and_splits_without_sort_or_shuffle(
    spark, store, quarantine, tmp_path
):
    num_rows = 1000
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    # Synthetic bookings; every tenth row has a corrupt order number.
    labor_df = extract(
        spark,
        LABOR,
        "order_id",
        [(str(n) if n % 10 else f"{n}-R",) for n in range(num_rows)],
    )
    write_export(labor_df, tmp_path / "export")
    tables = (store.table("labor"), quarantine.table("labor"))
    original_max_writers = spark.conf.get(max_writers_key)
    with watched(spark, tmp_path / "log") as metrics:
        ingest_labor_export(tmp_path / "export", *tables)
    assert [table.read().count() for table in tables] == [900, 100]
    assert sum(task.rows_read for task in metrics.tasks) < 2.1 * num_rows
    (csv_scan_plan,) = (plan for plan in metrics.plans if "Scan csv" in plan)
    assert "Sort" not in csv_scan_plan and "Exchange" not in csv_scan_plan
    assert spark.conf.get(max_writers_key) == original_max_writers


@pytest.mark.parametrize("good, bad", [(0, 0), (2, 0), (0, 2), (2, 2)])
def test_ingest_preserves_nulls_and_duplicates_even_with_empty_outputs(
    spark, store, quarantine, tmp_path, good, bad
):
    # The corrupt order number is synthetic test data.
    labor_df = extract(
        spark, LABOR, "row_seq order_id", [(1, None)] * good + [(2, "7-R")] * bad
    )
    write_export(labor_df, tmp_path / "export")
    accepted_table = store.table("labor")
    rejected_table = quarantine.table("labor")
    ingest_labor_export(tmp_path / "export", accepted_table, rejected_table)
    expected_columns = [*LABOR.columns, "order_number", "operation_number"]
    assert accepted_table.read().columns == expected_columns
    assert sorted(rejected_table.read().columns) == sorted(
        [*expected_columns, "reject_reason", "raw"]
    )
    assert_rows_equal(
        accepted_table.read().select("row_seq", "order_id"), [(1, None)] * good
    )
    assert_rows_equal(
        rejected_table.read().select("row_seq", "reject_reason"),
        [(2, "order_id")] * bad,
    )


def test_strict_validation_raises_after_quarantining_malformed_values(
    spark, awkward_dir, empty_dir, quarantine
):
    validate_inputs(Extracts(spark, empty_dir), quarantine, strict=True)
    with pytest.raises(DataQualityError, match="malformed numbers"):
        validate_inputs(Extracts(spark, awkward_dir), quarantine, strict=True)
    counts_df = (
        quarantine.table(MALFORMED_VALUES)
        .read()
        .groupBy("table_name", "column_name")
        .count()
    )
    expected_sql = "SELECT table_name, column_name, malformed_rows AS count FROM @input_validation_report"
    assert_matches_sql(counts_df, plain_sql.expand(expected_sql), awkward_dir)


def test_strict_key_audit_raises_only_on_duplicate_keys(spark, awkward_dir, empty_dir):
    lookup_key_audit(
        *Extracts(spark, empty_dir).open("burden_rates", "routing", "labor"),
        strict=True,
    )
    with pytest.raises(DataQualityError, match="Lookup keys repeat"):
        lookup_key_audit(
            *Extracts(spark, awkward_dir).open("burden_rates", "routing", "labor"),
            strict=True,
        )


def test_labor_listing_files_are_sorted_by_line_number(spark, awkward_dir, store):
    with settings(spark, SMALL_GROUP_SPLIT_CONF):
        listing_df = reports.publish_labor_listing(Extracts(spark, awkward_dir), store)
    files = sorted(
        Path(*store.table(reports.LABOR_LISTING).folders()).glob("*.parquet")
    )
    assert len(files) > 1
    line_numbers = [
        line_no
        for file in files
        for line_no in pq.ParquetFile(file).read()["line_no"].to_pylist()
    ]
    assert line_numbers == list(range(1, listing_df.count() + 1))


def test_assemblies_with_cycles_are_written_to_separate_table(spark, store):
    bom_df = extract(
        spark, schemas.BOM_LINES, "material component", ["TA", "AB", "BA", "BS", "SP"]
    )
    assert_rows_equal(
        reports.publish_bom_explosion(Extracts(spark, bom_lines=bom_df), store),
        [("S", "P", 1, 1, 1, True)],
    )
    assert_rows_equal(store.table(reports.LOOPING_ASSEMBLIES).read(), zip("TAB"))
