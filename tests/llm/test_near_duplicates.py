"""Test SimHash grouping and the pigeonhole Hamming search against a brute-force all-pairs comparison."""

import random
import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from millrace.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    hamming_links,
)
from millrace.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import (
    SMALL_GROUP_SPLIT_CONF,
    assert_rows_equal,
    frame,
    settings,
    collect_tuples,
)

UINT64_MASK = (1 << 64) - 1


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in product(fingerprints, repeat=2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    }


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        simhash("  Two\tWÖrds ".encode(), 4)
        == spark.sql("SELECT xxhash64('two wÖrds')").first()[0]
    )


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.random.default_rng(0).exponential(size=(3, 50, 5)).cumsum(axis=2)
    valid_allocations = [
        thresholds
        for thresholds in product(range(-1, 5), repeat=3)
        if sum(thresholds) == 4 - 3 + 1
    ]
    for row, allocation in enumerate(allocate_thresholds(costs).T):
        total_costs = {
            option: sum(costs[part, row, t] for part, t in enumerate(option) if t >= 0)
            for option in valid_allocations
        }
        assert tuple(allocation) == min(valid_allocations, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(2000, 64))
    bits[:, ::4] = bits[:, :1]
    bit_partitions = group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(bit_partitions[0]) == list(range(0, 64, 4))
    assert sorted(bit for part in bit_partitions for bit in part) == list(range(64))


@pytest.mark.parametrize("distance, partitions", [(4, None), (3, 2), (0, 5)])
def test_hamming_links_preserve_components_without_enumerating_all_pairs(
    spark, distance, partitions
):
    rng = random.Random(distance)

    def flip_random_bits(center, num_flips, high_bits=64):
        return to_signed_int64(
            center
            ^ sum(1 << bit for bit in rng.sample(range(64 - high_bits, 64), num_flips))
        )

    centers = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        flip_random_bits(center, num_flips)
        for center in centers
        for num_flips in (0, distance, distance + 1)
    }
    fingerprints |= {
        flip_random_bits(0, rng.randrange(6), high_bits=12) for _ in range(400)
    }
    fingerprints_df = frame(spark, "fingerprint long", zip(fingerprints))
    edges = collect_tuples(
        hamming_links(fingerprints_df, distance, partitions, tile_entries=16)
    )
    expected = find_pairs_within_hamming_distance(fingerprints, distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )
    assert len(edges) <= 8 * len(fingerprints)


def test_near_duplicate_groups_match_brute_force(spark):
    original = generate_text(1, 900)
    rows = [
        *((n, original) for n in range(10, 60)),
        (3, original.upper()),
        (2, original + " more"),
        (4, generate_text(4, 900)),
    ]
    rows += [(5, "one"), (6, "one two three four five"), *make_edge_case_rows()]
    fingerprints = {text: compute_reference_simhash(text) for _, text in set(rows)}
    components = find_connected_components(
        fingerprints.values(),
        find_pairs_within_hamming_distance(fingerprints.values(), 4),
    )

    def get_min_doc_id(text):
        return min(
            (
                n
                for n, other_text in rows
                if n is not None
                and fingerprints[other_text] in components[fingerprints[text]]
            ),
            default=None,
        )

    assert get_min_doc_id(original) == 2
    with settings(spark, SMALL_GROUP_SPLIT_CONF):
        assert_rows_equal(
            find_near_duplicate_groups(make_documents_df(spark, rows)),
            [(n, fingerprints[text], get_min_doc_id(text)) for n, text in rows],
        )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    docs_df = make_documents_df(
        spark,
        [
            (None, text_a),
            (2, text_a),
            (2, text_a),
            (3, text_a),
            (2, text_b),
            (7, None),
            (6, ""),
            (None, "alone"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(2, text_a), (2, text_b), (6, ""), (None, "alone")],
    )


def test_empty_input_has_no_groups(spark):
    assert_rows_equal(find_near_duplicate_groups(make_documents_df(spark, [])), [])
