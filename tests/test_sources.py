"""Test readers against declared schemas, and lossless round trips through delimited text and a database."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col, count_distinct, lit

from millrace.operators.periods import take_periods
from millrace.sources import schemas
from millrace.sources.delimited import CORRUPT_RECORD_COLUMN, read_export, write_export
from millrace.sources.extracts import Extracts, RawStore, read_feed, read_snapshot
from millrace.sources.schemas import BURDEN_RATES, LABOR, VENDOR_HISTORY, SchemaError
from tests.support import assert_rows_equal, extract, frame, collect_tuples


def test_read_snapshot_accepts_padded_reordered_and_extra_headers(spark, tmp_path):
    source_df = frame(
        spark,
        "` BUR_RATE ` float, `NOTE NO.` int, WC string, `ST KEY ` string",
        [(math.nan, 1, "A", "K")],
    )
    source_df.write.parquet(str(tmp_path / "rates"))
    rates_df = read_snapshot(spark, tmp_path / "rates", BURDEN_RATES)
    assert rates_df.schema == BURDEN_RATES.schema
    assert collect_tuples(rates_df) == [("K", "A", None)]


@pytest.mark.parametrize("read", [read_snapshot, read_feed])
@pytest.mark.parametrize(
    "ddl, complaint",
    [
        ("std_text_key string, work_center string", "lacks column burden_rate"),
        (
            "std_text_key string, work_center string, WC string, burden_rate double",
            "repeats column work_center",
        ),
        (
            "std_text_key string, work_center string, burden_rate string",
            "burden_rate is string",
        ),
    ],
)
def test_readers_reject_schema_mismatch(spark, tmp_path, read, ddl, complaint):
    frame(spark, ddl, []).write.parquet(str(tmp_path / "rates"))
    with pytest.raises(SchemaError, match=complaint):
        read(spark, tmp_path / "rates", BURDEN_RATES)


def test_read_feed_accepts_empty_directory(spark, tmp_path):
    assert read_feed(spark, tmp_path, BURDEN_RATES).schema == BURDEN_RATES.schema


def test_period_tables_are_discovered_by_name_and_unioned_by_column_name(
    spark, tmp_path
):
    raw_store = RawStore(spark, tmp_path)
    assert raw_store.read_periods(
        schemas.PERIOD_PRICES, schemas.PURCHASE_HISTORY
    ).isEmpty()
    standard_df = frame(
        spark, "row_seq bigint, material string, price_text string", [(1, "P", "$1")]
    )
    for name in ("042022", "042022_OLD", "DRAFT"):
        standard_df.write.parquet(raw_store.path(name))
    drifted_df = frame(
        spark,
        "price_text string, extra int, material string, row_seq int",
        [("$2", 0, "Q", 2)],
    )
    drifted_df.write.parquet(raw_store.path("012023"))
    unioned_df = raw_store.read_periods(schemas.PERIOD_PRICES, schemas.PURCHASE_HISTORY)
    assert_rows_equal(unioned_df, [(1, "042022", "P", "$1"), (2, "012023", "Q", "$2")])


def test_period_partitions_keep_leading_zeros_and_are_pruned(spark, tmp_path, capsys):
    history_df = extract(
        spark,
        VENDOR_HISTORY,
        "period_key vendor",
        [("042022", "old"), ("012023", "new")],
    )
    history_df.write.partitionBy("period_key").parquet(str(tmp_path / "history"))
    latest_df = take_periods(
        read_snapshot(spark, tmp_path / "history", VENDOR_HISTORY), 1
    )
    assert_rows_equal(latest_df, [(20, "012023", "M", "new")])
    latest_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*012023", capsys.readouterr().out)


def test_extra_exclusions_are_read_by_column_position(spark, tmp_path):
    frame(spark, "`Part no.` string, why string", [("P", "x")]).write.parquet(
        str(tmp_path / "extra_exclusions.parquet")
    )
    assert Extracts(spark, tmp_path).extra_exclusions.toArrow().to_pylist() == [
        {"part_number": "P"}
    ]


def test_export_round_trips_special_characters(spark, tmp_path):
    # Generate random strings covering every character with special meaning in delimited text.
    rng = random.Random(2)
    values = [
        None,
        "",
        *(
            "".join(rng.choices('"\\,\n\r\t #a\0é🔧', k=rng.randint(1, 5)))
            for _ in range(1500)
        ),
    ]
    history_df = extract(
        spark,
        VENDOR_HISTORY,
        "period_key material vendor",
        zip(values, values[::-1], values),
    )
    write_export(history_df, tmp_path / "export")
    result_df = read_export(spark, tmp_path / "export", VENDOR_HISTORY)
    assert_rows_equal(
        result_df,
        collect_tuples(
            history_df.withColumns(
                {
                    "row_seq": col("row_seq").cast("string"),
                    CORRUPT_RECORD_COLUMN: lit(None),
                }
            )
        ),
    )


def test_export_splits_large_partition_into_multiple_files(spark, tmp_path):
    history_df = spark.range(150_000, numPartitions=1).toDF("row_seq")
    history_df = history_df.withColumns(
        {name: lit('a "b"\n') for name in ("period_key", "material", "vendor")}
    )
    write_export(history_df, tmp_path / "export", compression="gzip")
    assert len(list((tmp_path / "export").glob("*.csv.gz"))) == 2
    result_df = read_export(spark, tmp_path / "export", VENDOR_HISTORY)
    assert_rows_equal(
        result_df.groupBy("vendor").agg(count_distinct("row_seq")),
        [('a "b"\n', 150_000)],
    )
