"""Test joining search results to a skewed corpus in which a third of the rows are identical."""

import pytest
from pyspark.sql.functions import array, col, concat_ws, create_map, length, lit, when

from millrace.llm.rows import document_key, attach_search_results
from tests.support import SMALL_GROUP_SPLIT_CONF, assert_rows_equal, settings, watched

NUM_ROWS = 6000


@pytest.fixture
def docs(spark):
    doc_id = when(col("id") % 3 > 0, col("id"))
    return spark.range(NUM_ROWS, numPartitions=48).select(
        doc_id.alias("doc_id"),
        concat_ws(" ", lit("text"), doc_id).alias("text"),
        create_map(lit("key"), lit(0.5)).alias("origin"),
    )


def compute_text_lengths(docs_df):
    def search():
        return docs_df.select(
            *document_key(), array(length("text")).alias("lengths")
        ).distinct()

    return attach_search_results(docs_df, "lengths", search).select(
        "document.doc_id", "lengths"
    )


def expected_lengths():
    return [(n, [len(f"text {n}")]) if n % 3 else (None, [4]) for n in range(NUM_ROWS)]


def test_small_search_results_are_joined_without_a_shuffle(spark, docs, tmp_path):
    lengths_df = compute_text_lengths(docs)
    with watched(spark, tmp_path / "log") as activity:
        assert_rows_equal(lengths_df, expected_lengths())
    assert not any(task.rows_shuffled for task in activity.tasks)


def test_skewed_key_is_split_across_tasks_when_results_exceed_broadcast_limit(
    spark, docs, tmp_path, monkeypatch
):
    monkeypatch.setattr("millrace.llm.rows.MAX_BROADCAST_BYTES", 100)
    with settings(
        spark, {**SMALL_GROUP_SPLIT_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        lengths_df = compute_text_lengths(docs)
        with watched(spark, tmp_path / "log") as activity:
            assert_rows_equal(lengths_df, expected_lengths())
    assert activity.largest_share(least_rows=NUM_ROWS) < 1 / 5
