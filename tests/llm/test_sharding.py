"""Test k-d tree sharding against a sort-based reference, and check shard balance when keys are tied."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, octet_length

from millrace.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import (
    SMALL_GROUP_SPLIT_CONF,
    assert_rows_equal,
    settings,
    collect_tuples,
)


def compute_expected_leaves(points, num_leaves):
    """Split (id, weight, x, y) points into k-d tree leaves. Assumes x and y have the same overall range."""
    if num_leaves == 1:
        return [points]
    axis = max(
        (2, 3),
        key=lambda axis: max(p[axis] for p in points) - min(p[axis] for p in points),
    )
    sorted_points = sorted(points, key=lambda p: p[axis])
    target_weight = -(-sum(p[1] for p in points) * (num_leaves // 2) // num_leaves)
    split_index = min(
        range(len(sorted_points), -1, -1),
        key=lambda i: abs(sum(p[1] for p in sorted_points[:i]) - target_weight),
    )
    return compute_expected_leaves(
        sorted_points[:split_index], num_leaves // 2
    ) + compute_expected_leaves(
        sorted_points[split_index:], num_leaves - num_leaves // 2
    )


def test_shards_match_weighted_median_kd_tree_leaves(spark, tmp_path):
    rng = random.Random(0)
    xs, ys = ([0, 10**5, *rng.sample(range(1, 10**5), 298)] for _ in range(2))
    points = [(n, rng.randint(1, 99), x, y) for n, (x, y) in enumerate(zip(xs, ys))]
    docs_df = make_documents_df(
        spark, [(n, None, *rest) for n, *rest in points], "bytes int, x int, y int"
    )
    sharded_df = assign_shards(
        docs_df,
        ["x", "y"],
        "bytes",
        target_bytes=sum(point[1] for point in points) // 5 + 1,
    )
    assignments = collect_tuples(sharded_df.select("shard", "slot", "document.doc_id"))
    expected = [
        (shard, point[0])
        for shard, leaf in enumerate(compute_expected_leaves(points, 5))
        for point in leaf
    ]
    assert sorted((shard, doc_id) for shard, _, doc_id in assignments) == sorted(
        expected
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert written_ids == [doc_id for _, _, doc_id in sorted(assignments)]


def test_ties_and_hot_keys_are_split_evenly_while_small_groups_stay_in_one_shard(spark):
    rows = [
        (n, f"pair {n // 2:04d}", ["hot", "hot", None, "cold"][n % 4], float("nan"))
        for n in range(1200)
    ]
    rows += [(7, "crowd row", "hot", None)] * 600 + [
        (n, text and text[:9], None, 1.0) for n, text in make_edge_case_rows()
    ]
    docs_df = make_documents_df(spark, rows, "source string, score double")

    def get_shard_assignments(df):
        sharded_df = assign_shards(
            df, ["source", "score"], octet_length("text"), shards=3, group="text"
        )
        return sharded_df.select("document.doc_id", "document.text", "shard", "slot")

    with settings(spark, SMALL_GROUP_SPLIT_CONF):
        assignments = collect_tuples(get_shard_assignments(docs_df))
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for _, text, shard, slot in assignments:
        shard_sizes[shard] += len((text or "").encode())
        slots_by_shard[shard].append(slot)
        shards_by_text[text].add(shard)
    assert Counter(row[:2] for row in assignments) == Counter(row[:2] for row in rows)
    assert (
        shard_sizes.keys() == {0, 1, 2}
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 36
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "crowd row"
    ]
    assert_rows_equal(get_shard_assignments(docs_df.repartition(5)), assignments)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_input_with_zero_total_weight_is_assigned_to_first_shard(spark, rows):
    sharded_df = assign_shards(
        make_documents_df(spark, rows), ["text"], length("text"), shards=2
    )
    assert_rows_equal(sharded_df.drop("document"), [(0, 0)] * len(rows))
