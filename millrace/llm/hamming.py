"""Hamming distance self-join of 64-bit fingerprints, based on the generalised pigeonhole principle.

The bits are split into m partitions, each with a threshold of at least -1. If the thresholds sum to
``distance - m + 1``, two fingerprints within the distance are within the threshold in at least one partition (Qin et
al., "GPH: Similarity Search in Hamming Space", 2018). Any such allocation finds every neighbor, so each fingerprint
uses the one with the lowest estimated cost and skips partitions where it falls into a hot bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from millrace.llm.batches import concat_ranges, slice_by_weight, align_batches_by_key
from millrace.llm.rows import aggregate_to_array, join_lookup_with_salting, stage
from millrace.session import get_shuffle_partitions

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 32

# Candidate counts are estimated from exact histograms over blocks of at most this many bits, assumed independent.
_BLOCK_BITS = 11

# From this count on, the false positives with three partitions cost more than the extra probes with two.
_FINGERPRINTS_FOR_TWO_PARTITIONS = 1 << 30

_PROBES_PER_ENTRY = 8
_BATCH_ROWS = 1 << 19

Bits = Sequence[int]


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    partitions: int | None = None,
    tile_entries: int = 1024,
) -> DataFrame:
    """Return ``source``-``target`` edges that connect ``fingerprint`` values within ``max_distance``.

    The edges form the same connected components as the full set of matching pairs. Each task keeps only a spanning
    forest of its verified pairs, so the edge count is linear in the size of a near-duplicate cluster. Buckets with
    more than ``tile_entries`` fingerprints are split into tiles and searched in parallel. Neither tiling nor the
    number of bit ``partitions`` affects the components.
    """
    if not 0 <= max_distance < 64 or partitions not in (None, *range(2, 65)):
        raise ValueError("max_distance must be 0 to 63, and partitions 2 to 64")
    distinct, count = stage(fingerprints.select("fingerprint").distinct())
    partitions = partitions or (3 if count < _FINGERPRINTS_FOR_TWO_PARTITIONS else 2)
    layout = group_correlated_bits(
        aggregate_to_array(distinct, _count_bit_pairs, (64, 64)), count, partitions
    )
    blocks = [block for bits in layout for block in _split_into_blocks(bits)]
    histograms = aggregate_to_array(
        distinct,
        partial(_count_block_values, blocks=blocks),
        (len(blocks), 1 << _BLOCK_BITS),
    )
    rings = {
        block: _count_by_distance(counts[: 1 << len(block)], max_distance)
        for block, counts in zip(blocks, histograms)
    }
    assign_buckets = partial(_generate_entries_and_probes, layout=layout, rings=rings)
    bucketed, count = stage(
        distinct.mapInArrow(
            assign_buckets, "bucket long, fingerprint long, probes boolean"
        )
    )
    tiled = _assign_tiles(bucketed, count, tile_entries).repartition(
        get_shuffle_partitions(bucketed.sparkSession), "tile"
    )
    verify = partial(_find_verified_edges, max_distance=max_distance)
    return tiled.sortWithinPartitions("tile").mapInArrow(
        verify, "source long, target long"
    )


def group_correlated_bits(
    both_set: np.ndarray, count: int, partitions: int
) -> list[Bits]:
    """Split the bits into partitions of similar width, greedily adding the most correlated remaining bit to each.

    ``both_set`` is the co-occurrence matrix of set bits over ``count`` fingerprints. Correlated bits have poor
    selectivity. Grouping them in one partition keeps the others selective, and a low threshold avoids probing them.
    """
    mean = np.diag(both_set) / max(count, 1)
    std = np.sqrt(mean * (1 - mean))
    covariance = both_set / max(count, 1) - np.outer(mean, mean)
    scale = np.outer(std, std)
    correlation = np.abs(
        np.divide(covariance, scale, out=np.ones_like(scale), where=scale > 0)
    )
    unassigned, layout = list(range(len(mean))), []
    for remaining in range(partitions, 0, -1):
        bits = []
        for _ in range(math.ceil(len(unassigned) / remaining)):
            bits.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, bits or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        layout.append(tuple(bits))
    return layout


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds that find every neighbor, by partition (rows) and fingerprint (columns).

    ``costs[partition, fingerprint, threshold]`` covers thresholds from 0 to the distance; -1 has zero cost.
    A threshold t uses t + 1 units, and exactly distance + 1 units must be allocated. The dynamic program tracks the
    minimum cost of allocating each number of units to the partitions processed so far.
    """
    _, count, units = costs.shape
    min_cost = np.full((count, units + 1), np.inf)
    min_cost[:, 0] = 0
    choices = []
    for cost in costs:
        options = np.full((count, units + 1, units + 1), np.inf)
        options[:, :, 0] = min_cost
        for used in range(1, units + 1):
            options[:, used:, used] = min_cost[:, :-used] + cost[:, used - 1, None]
        min_cost = options.min(axis=2)
        choices.append(options.argmin(axis=2))
    thresholds, remaining = [], np.full(count, units)
    for choice in reversed(choices):
        used = choice[np.arange(count), remaining]
        thresholds.append(used - 1)
        remaining = remaining - used
    return np.array(thresholds[::-1])


def flip_masks(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for flips in range(radius + 1)
        for bits in combinations(range(width), flips)
    ]


def build_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return np.array([nodes[non_roots], nodes[parent[non_roots]]])


def _unpack_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return np.unpackbits(
        batch["fingerprint"].to_numpy().view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _bucket_key(unpacked: np.ndarray, bits: Bits) -> np.ndarray:
    return unpacked[:, bits] @ (1 << np.arange(len(bits)))


def _split_into_blocks(bits: Bits) -> list[Bits]:
    return [
        bits[start : start + _BLOCK_BITS] for start in range(0, len(bits), _BLOCK_BITS)
    ]


def _count_bit_pairs(batch: pa.RecordBatch, both_set: np.ndarray) -> None:
    unpacked = _unpack_fingerprints(batch).astype(np.float64)
    both_set += unpacked.T @ unpacked


def _count_block_values(
    batch: pa.RecordBatch, counts: np.ndarray, blocks: Sequence[Bits]
) -> None:
    unpacked = _unpack_fingerprints(batch)
    counts += [
        np.bincount(_bucket_key(unpacked, block), minlength=1 << _BLOCK_BITS)
        for block in blocks
    ]


def _count_by_distance(counts: np.ndarray, max_distance: int) -> np.ndarray:
    """For each block value, count the fingerprints whose block is at Hamming distance 0, 1, ..., ``max_distance``."""
    values = np.arange(len(counts), dtype=np.uint16)
    distances = np.bitwise_count(values[:, None] ^ values)
    return np.array(
        [
            np.bincount(row, counts, max_distance + 1)[: max_distance + 1]
            for row in distances
        ]
    )


def _expected_cost(
    unpacked: np.ndarray, bits: Bits, rings: dict[Bits, np.ndarray]
) -> np.ndarray:
    """Estimate the combined candidate and probe cost in one partition, per fingerprint and threshold."""
    first_hist, *other_hists = (
        rings[block][_bucket_key(unpacked, block)] for block in _split_into_blocks(bits)
    )
    radii = range(first_hist.shape[1])
    total, hist = rings[_split_into_blocks(bits)[0]][:, 0].sum(), first_hist
    for block_hist in other_hists:
        hist = np.column_stack(
            [
                (hist[:, : radius + 1] * block_hist[:, radius::-1]).sum(axis=1)
                for radius in radii
            ]
        )
        hist /= total
    probe_counts = np.array([math.comb(len(bits), radius) for radius in radii], float)
    return np.cumsum(hist + _PROBE_COST * probe_counts, axis=1)


def _generate_entries_and_probes(
    batches: Iterable[pa.RecordBatch],
    layout: Sequence[Bits],
    rings: dict[Bits, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield an index entry per fingerprint and partition, plus a probe for each bucket within its threshold."""

    def build_batch(
        buckets: np.ndarray, fingerprints: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        columns = [
            buckets.ravel(),
            fingerprints.repeat(buckets.shape[1]),
            np.full(buckets.size, is_probe),
        ]
        return pa.record_batch(columns, ["bucket", "fingerprint", "probes"])

    for batch in batches:
        fingerprints, unpacked = batch["fingerprint"].to_numpy(), _unpack_fingerprints(
            batch
        )
        allocation = allocate_thresholds(
            np.array([_expected_cost(unpacked, bits, rings) for bits in layout])
        )
        for partition, (bits, thresholds) in enumerate(zip(layout, allocation)):
            buckets = (_bucket_key(unpacked, bits) | partition << 32)[:, None]
            yield build_batch(buckets, fingerprints, is_probe=False)
            for threshold in np.unique(thresholds[thresholds >= 0]):
                masks = np.array(flip_masks(len(bits), threshold))
                rows = np.flatnonzero(thresholds == threshold)
                for chunk in slice_by_weight(
                    np.full(len(rows), len(masks)), _BATCH_ROWS
                ):
                    yield build_batch(
                        buckets[rows[chunk]] ^ masks,
                        fingerprints[rows[chunk]],
                        is_probe=True,
                    )


def _assign_tiles(bucketed: DataFrame, count: int, tile_entries: int) -> DataFrame:
    """Split each bucket into a grid of tiles to mitigate skew.

    Entries are replicated across one row and probes across one column, so each entry-probe pair shares one ``tile``.
    """
    is_probe = col("probes")
    grids = bucketed.groupBy("bucket").agg(
        ceil(count_if(~is_probe) / tile_entries).alias("rows"),
        ceil(count_if(is_probe) / (tile_entries * _PROBES_PER_ENTRY)).alias("columns"),
    )
    hot_buckets, _ = stage(grids.filter(greatest("rows", "columns") > 1))

    def explode_axis(size_column: str, is_hashed: Column) -> Column:
        size = greatest(size_column, lit(1))
        hashed_index = array(pmod(xxhash64("fingerprint"), size))
        return explode(
            when(is_hashed, hashed_index).otherwise(sequence(lit(0), size - 1))
        )

    df = join_lookup_with_salting(bucketed, count, hot_buckets, ["bucket"], "left")
    df = df.withColumn("row", explode_axis("rows", ~is_probe)).withColumn(
        "column", explode_axis("columns", is_probe)
    )
    return df.select(
        xxhash64("bucket", "row", "column").alias("tile"), "fingerprint", "probes"
    )


def _find_verified_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    forests = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for batch in align_batches_by_key(batches, "tile"):
        for pairs in _find_close_pairs(batch, max_distance):
            forests.append(build_spanning_edges(pairs))
            num_buffered += forests[-1].shape[1]
        if num_buffered > _BATCH_ROWS:
            yield pa.record_batch(
                list(build_spanning_edges(np.hstack(forests))), ["source", "target"]
            )
            forests, num_buffered = forests[:1], 0
    yield pa.record_batch(
        list(build_spanning_edges(np.hstack(forests))), ["source", "target"]
    )


def _find_close_pairs(batch: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield the probe-entry pairs within ``max_distance`` in each tile.

    Every fingerprint's probes find all its neighbors, so only the larger fingerprint of a pair needs to emit it.
    """
    tiles, fingerprints, is_probe = (
        batch[name].to_numpy(False) for name in ("tile", "fingerprint", "probes")
    )
    probes = fingerprints[is_probe]
    entries = fingerprints[~is_probe]
    starts, stops = (
        np.searchsorted(tiles[~is_probe], tiles[is_probe], side)
        for side in ("left", "right")
    )
    counts = stops - starts
    for chunk in slice_by_weight(counts, _BATCH_ROWS):
        probe = probes[chunk].repeat(counts[chunk])
        entry = entries[concat_ranges(starts[chunk], counts[chunk])]
        is_match = (
            np.bitwise_count((probe ^ entry).view(np.uint64)) <= max_distance
        ) & (entry < probe)
        yield np.array([probe[is_match], entry[is_match]])
