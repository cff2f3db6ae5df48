"""Test operators against brute-force Python results, with skewed groups split across many ranges."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    create_map,
    desc_nulls_last,
    lit,
    parse_json,
    spark_partition_id,
    struct,
    when,
)

from millrace.operators import columns, joins, ordered, quantiles
from millrace.operators.grouped import GroupRule, grouped_map
from millrace.operators.skew import (
    DEFAULT_GROUP_ROWS,
    GROUP_ROWS_SETTING,
    fan_out_join,
    find_hot_keys,
    salted_join,
)
from millrace.scratch import save
from tests.support import (
    SMALL_GROUP_SPLIT_CONF,
    assert_rows_equal,
    frame,
    settings,
    collect_tuples,
)

KEYED_VALUES = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", None, None, "a", "b"]),
        st.none() | st.integers(-8, 8).map(lambda n: n / 4),
    ),
    min_size=70,
    max_size=150,
)


@pytest.fixture(scope="module", autouse=True)
def split_small_groups(spark):
    with settings(spark, SMALL_GROUP_SPLIT_CONF):
        yield


def make_numbered_df(spark, rows):
    df = frame(
        spark,
        "seq bigint, key string, value double",
        [(seq, *row) for seq, row in enumerate(rows)],
    )
    return df.repartition(3)


def group_by_key(rows):
    groups = defaultdict(list)
    for seq, (key, value) in enumerate(rows):
        groups[key].append((seq, value))
    return groups


def make_null_safe_combiner(combine):
    return lambda left, right: (
        right if left is None else left if right is None else combine((left, right))
    )


def make_skewed_df(spark, num_rows=6000):
    return spark.range(num_rows).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 900)
    )


def largest_share(df):
    partition_sizes = Counter(
        row[-1] for row in collect_tuples(df.withColumn("task", spark_partition_id()))
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


@examples(max_examples=5, deadline=None, derandomize=True, database=None)
@given(rows=KEYED_VALUES)
def test_scan_groups_matches_python_reference(spark, rows):
    expected = []
    for key, group in group_by_key(rows).items():
        seqs, values = zip(*group)
        running_sums, running_maxes = list(
            accumulate(values, make_null_safe_combiner(sum))
        ), accumulate(values, make_null_safe_combiner(max))
        scan_rows = zip(
            values, (None, *values), (*values[1:], None), running_sums, running_maxes
        )
        expected += [
            (seq, key, *row, rank, running_sums[-1])
            for rank, (seq, row) in enumerate(zip(seqs, scan_rows), start=1)
        ]
    result_df = ordered.scan_groups(
        make_numbered_df(spark, rows),
        ["key"],
        ["seq"],
        before=ordered.previous("value"),
        after=ordered.following("value"),
        so_far=ordered.running_sum("value"),
        highest=ordered.running_max("value"),
        rank=ordered.rank_in_group(),
        whole=ordered.group_total("value"),
    )
    assert_rows_equal(result_df, expected)


@examples(max_examples=5, deadline=None, derandomize=True, database=None)
@given(rows=KEYED_VALUES)
def test_group_quantiles_match_numpy(spark, rows):
    probs = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1.0}
    groups = {
        key: [value for _, value in group if value is not None]
        for key, group in group_by_key(rows).items()
    }
    expected = [
        (key, *np.quantile(values, list(probs.values())))
        for key, values in groups.items()
        if key and values
    ]
    assert_rows_equal(
        quantiles.group_quantiles(
            make_numbered_df(spark, rows), ["key"], "value", probs
        ),
        expected,
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_robust_mean_excludes_outliers_for_hot_and_regular_keys(spark, adaptive):
    rows = [("hot", 1.0), ("hot", 3.0)] * 20 + [
        ("hot", 99.0),
        *(("a", value) for value in (4.0, 5.0, 6.0, 99.0)),
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        assert_rows_equal(
            quantiles.group_robust_mean(
                make_numbered_df(spark, rows), ["key"], "value"
            ),
            [("hot", 2), ("a", 5)],
        )


def test_hot_keys_are_detected_by_sampling(spark):
    with settings(spark, {GROUP_ROWS_SETTING: "500"}):
        annotated_df = find_hot_keys(make_skewed_df(spark), ["key"]).with_pieces(
            make_skewed_df(spark)
        )
        assert_rows_equal(
            annotated_df.filter("_pieces > 1").select("key").distinct(), [(-1,)]
        )
        assert not find_hot_keys(make_skewed_df(spark), ["id"])


def test_hot_key_is_split_across_partitions(spark):
    fact_df = make_skewed_df(spark)
    lookup_df = spark.range(-1, 900).select(
        col("id").alias("key"), col("id").alias("found")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert largest_share(fact_df.join(lookup_df, "key")) > 1 / 3
        assert largest_share(salted_join(fact_df, lookup_df, ["key"])) < 1 / 5
        assert (
            largest_share(joins.exclude_listed(fact_df, "key", spark.range(50))) < 1 / 5
        )
        assert (
            largest_share(
                ordered.scan_groups(
                    fact_df, ["key"], ["id"], before=ordered.previous("id")
                )
            )
            < 1 / 5
        )
        assert (
            largest_share(
                ordered.with_position(
                    fact_df.select("key"), ["key"], "line_no", ties=True
                )
            )
            < 1 / 5
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = make_numbered_df(
        spark,
        [
            (key, 1.0)
            for key in ["hot"] * 90 + ["unlisted"] * 40 + [None] * 40 + ["a", "b"]
        ],
    )
    lookup_df = frame(
        spark,
        "key string, name string",
        [("hot", "x"), ("hot", "y"), ("a", "z"), (None, "n")],
    )
    assert_rows_equal(
        salted_join(fact_df, lookup_df, ["key"], how),
        collect_tuples(fact_df.join(lookup_df, "key", how)),
    )


def test_salted_join_supports_unhashable_columns(spark):
    unhashable_cols = {
        "tags": create_map(lit("a"), "id"),
        "extra": parse_json(lit("{}")),
    }
    fact_df = (
        make_skewed_df(spark)
        .withColumns(unhashable_cols)
        .withColumn("id", struct(col("id").alias("map")))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(
            fact_df, spark.range(-1, 900).toDF("key"), ["key"]
        ).drop("extra")
        assert joined_df.count() == fact_df.count() and largest_share(joined_df) < 1 / 5


def test_fan_out_join_distributes_large_output_across_partitions(spark):
    in_edges_df, out_edges_df = (
        spark.range(n, numPartitions=1).toDF(name)
        for name, n in (("start", 20), ("end", 2000))
    )
    in_edges_df, out_edges_df = (
        save(df.withColumn("node", lit("hub"))) for df in (in_edges_df, out_edges_df)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        joined_df = fan_out_join(
            in_edges_df, out_edges_df, ["node"], find_hot_keys(out_edges_df, ["node"])
        )
        assert joined_df.count() == joined_df.distinct().count() == 40_000
        assert largest_share(joined_df) < 1 / 3


def test_salted_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        salted_join(
            frame(spark, "key int", []), frame(spark, "key bigint", []), ["key"]
        )


def test_distinct_keys_are_broadcast_only_below_size_limit(spark, capsys):
    keys_df = spark.range(1000).select((col("id") % 100).alias("id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit, is_broadcast in ((10_000, True), (100, False)):
            matched_df = spark.range(500).join(
                joins.distinct_keys(keys_df, limit), "id", "left_semi"
            )
            matched_df.explain()
            assert ("Broadcast" in capsys.readouterr().out, matched_df.count()) == (
                is_broadcast,
                100,
            )


def test_with_position_numbers_tied_rows_consecutively(spark):
    values = [2] * 300 + list(range(100)) + [None] * 50
    numbered_df = ordered.with_position(
        frame(spark, "v int", zip(values)), [desc_nulls_last("v")], "n", ties=True
    )
    expected = [*sorted(values[:400], reverse=True), *[None] * 50]
    assert collect_tuples(numbered_df) == [
        (value, position) for position, value in enumerate(expected, start=1)
    ]


def test_python_group_rule_receives_large_group_unsplit(spark):
    def get_min_row(group):
        return group.sort_by("value").slice(0, 1).append_column("size", [[len(group)]])

    df = spark.range(260_002).select(
        (col("id") < 2).alias("small"), (-col("id")).alias("value")
    )
    with settings(spark, {GROUP_ROWS_SETTING: str(DEFAULT_GROUP_ROWS)}):
        result_df = grouped_map(
            df,
            ["small"],
            GroupRule.in_python(get_min_row, "small boolean, value bigint, size int"),
        )
        assert_rows_equal(result_df, [(True, -1, 2), (False, -260_001, 260_000)])


def test_dataframe_group_rule_returns_declared_schema(spark):
    count_rule = GroupRule(
        lambda df, keys: df.groupBy(*keys).count(), "count int, key string"
    )
    counts_df = grouped_map(
        make_numbered_df(spark, [("a", 2.0), (None, 5.0), ("a", 1.0)]),
        ["key"],
        count_rule,
    )
    assert counts_df.dtypes == [("count", "int"), ("key", "string")]
    assert_rows_equal(counts_df, [(2, "a"), (1, None)])


def test_grouped_map_handles_groups_spanning_arrow_batches(spark):
    rows = [
        (key, 1.0)
        for key, size in {None: 7, "": 1, "a": 12, "b": 3, "c": 1}.items()
        for _ in range(size)
    ]
    count_rule = GroupRule.in_python(
        lambda group: pa.table({"size": [len(group)], "key": group["key"][:1]}),
        "key string, size int",
    )
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        assert_rows_equal(
            grouped_map(make_numbered_df(spark, rows), ["key", "value"], count_rule),
            Counter(key for key, _ in rows).items(),
        )


def test_one_to_one_join_fails_on_duplicate_key_on_either_side(spark):
    unique_df = frame(spark, "k int, a int", [(1, 1), (2, 2)])
    duplicate_df = frame(spark, "k int, b int", [(1, 1), (1, 2)])
    assert_rows_equal(
        joins.join_one_to_one(unique_df, duplicate_df.filter("b = 2"), ["k"]),
        [(1, 1, 2), (2, 2, None)],
    )
    for left_df, right_df in ((unique_df, duplicate_df), (duplicate_df, unique_df)):
        with pytest.raises(Exception, match="Key is not unique"):
            joins.join_one_to_one(left_df, right_df, ["k"]).collect()


def test_natural_join_rejects_implicit_cross_join(spark):
    with pytest.raises(ValueError, match="No shared column"):
        joins.join_natural(frame(spark, "a int", []), frame(spark, "b int", []))


def test_narrow_types_downcasts_by_type_and_nulls_on_overflow(spark):
    rows = [
        (127, 0.5, "x"),
        (128, 0.5, "x"),
        (1, 2.0**24 + 1, None),
        (None, None, None),
    ]
    narrowed_df = columns.narrow_types(
        frame(spark, "`NO. OF PARTS` int, `AVG. HRS` double, note string", rows)
    )
    assert [dtype for _, dtype in narrowed_df.dtypes] == [
        "tinyint",
        "float",
        "string",
        "boolean",
    ]
    assert collect_tuples(narrowed_df) == [
        (127, 0.5, "x", False),
        (None, 0.5, "x", True),
        (1, 2.0**24, None, True),
        (None, None, None, False),
    ]
