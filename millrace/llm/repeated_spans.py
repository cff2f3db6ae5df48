"""Exact substring deduplication with sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one text. It is repeated if the same substring occurs at
any other position. Comparing all pairs of shards would be quadratic, so the data is partitioned by content:

1. A window's *anchor* is its minimizer (the minimum hash of its n-grams), so equal windows have equal anchors.
   Consecutive windows with the same anchor form a *segment*. If an anchor occurs only once in the corpus, its
   windows are unique and can be skipped. The remaining segments are deduplicated and counted.
2. Segments are sorted by anchor and split into shards of bounded size. Each shard's suffix array and longest
   common prefix (LCP) array group its windows into equivalence classes.
3. An anchor at a shard boundary may continue in other shards, and a widely duplicated passage spans many.
   Each shard emits the classes of its boundary anchors as a sorted run, and the runs are merged by binary search.

Segments, and windows in different shards, are compared by their 128-bit digests. Word-level passages are found
with the same algorithm, using each word's 64-bit hash in place of a byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    get,
    inline,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from millrace.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    run_start_mask,
    slice_by_weight,
    split_batches_by_bytes,
    split_words,
)
from millrace.llm.rows import (
    DOCUMENT_KEY,
    stage_and_clean_up,
    document_key,
    let,
    join_lookup_with_salting,
    stage,
    attach_search_results,
)
from millrace.llm.suffix_arrays import (
    MAX_SYMBOLS,
    SEPARATOR,
    build_lcp_array,
    find_duplicates_across_runs,
    suffix_array,
)
from millrace.session import get_shuffle_partitions

# Long texts are split into chunks of this many windows, which also bounds the segment length.
_WINDOWS_PER_CHUNK = 1 << 16
_WINDOWS_PER_MERGE = 1 << 20
_BATCH_BYTES = 4 << 20
# Short texts are hashed together, in blocks that fit in the CPU cache.
_BLOCK_UNITS = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SEGMENT_SCHEMA = "id_hash long, text_hash long, anchor long, recurs long, start long, length long, digest_high long, digest_low long"
_REPEAT_SCHEMA = (
    "digest_high long, digest_low long, first_window long, last_window long"
)
_SHARD_RESULT_SCHEMA = f"{_REPEAT_SCHEMA}, key_range long, run binary"
# One equivalence class of windows in a sorted run. "window" is -1 if its own shard already reported it as repeated.
_WINDOW_CLASS_DTYPE = np.dtype(
    [("key", "S16"), ("digest_high", "<i8"), ("digest_low", "<i8"), ("window", "<i4")]
)


class _Unit(NamedTuple):
    """The unit (bytes or words) in which window sizes and positions are measured.

    On Arrow batches, ``read`` returns the concatenated units and the text offsets, and ``number`` encodes units as
    suffix array symbols. On Spark columns, ``split`` splits a text into units, and ``excerpt`` slices them.
    """

    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    number: Callable[[np.ndarray], np.ndarray]
    split: Callable[[Column], Column]
    excerpt: Callable[[Column, Column, Column], Column]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(texts.cast(pa.string(), safe=False))
    encoded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[encoded.indices.to_numpy()], offsets


_BYTES = _Unit(
    flat_bytes, lambda content: content.astype(np.int16), lambda text: text, substring
)
_WORDS = _Unit(
    _word_hashes,
    lambda hashes: pa.array(hashes).dictionary_encode().indices.to_numpy()
    + (SEPARATOR + 1),
    lambda text: regexp_extract_all(text.cast("string"), lit(r"\S+"), 0),
    lambda words, start, length: array_join(F.slice(words, start, length), " ").cast(
        "binary"
    ),
)


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 19,
    min_words: int | None = None,
) -> DataFrame:
    """Find the byte ranges in each row of ``docs`` that are covered by a repeated substring of ``min_bytes`` bytes.

    Returns ``document``, a struct of all input columns; ``spans``, the maximal covered ranges of the UTF-8
    ``text`` as zero-based ``start`` and ``stop`` offsets; and ``kept``, the binary slices outside the spans.

    Setting ``min_words`` adds ``passages``: the maximal zero-based word ranges covered by a repeated sequence of
    ``min_words`` words, regardless of byte length. Words are delimited by ASCII whitespace, and differences in
    whitespace are ignored. Passages do not affect ``spans`` or ``kept``.

    Every occurrence is reported, including the first. Occurrences may overlap or be in the same document, but never
    cross document boundaries. Null or short texts have no spans. Duplicate rows match each other, and each produces
    an output row. ``doc_id`` may be null or duplicated. Empty input produces an empty result.
    """
    if not 1 <= min_bytes <= _WINDOWS_PER_CHUNK or not 1 <= shard_bytes <= MAX_SYMBOLS:
        raise ValueError(
            f"min_bytes must be 1 to {_WINDOWS_PER_CHUNK}, and shard_bytes 1 to {MAX_SYMBOLS}"
        )
    if min_words is None:
        annotated = attach_search_results(
            docs, "spans", partial(_find_spans, docs, _BYTES, min_bytes, shard_bytes)
        )
    elif 1 <= min_words <= _WINDOWS_PER_CHUNK:
        combined = attach_search_results(
            docs,
            "both",
            partial(_find_spans_and_passages, docs, min_bytes, min_words, shard_bytes),
        )
        spans, passages = (coalesce(get("both", i), array()) for i in range(2))
        annotated = combined.select(
            "document", spans.alias("spans"), passages.alias("passages")
        )
    else:
        raise ValueError(f"min_words must be 1 to {_WINDOWS_PER_CHUNK}")
    return annotated.withColumn(
        "kept", _slices_outside_spans(col("document.text"), col("spans"))
    )


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from ``text``, dropping rows that become empty.

    Characters split by a span boundary are removed too. Null and empty texts, and all other columns, are unchanged.
    """
    return _remove_spans(find_repeated_spans(docs, min_bytes, shard_bytes))


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, min_words: int = 51
) -> DataFrame:
    """Like `remove_repeated_spans`, but also remove spans under ``min_bytes`` with at least ``min_words`` words.

    The window size is capped at the minimum byte length of ``min_words`` words, so no passage is missed. Adjacent
    or overlapping repeats are merged, and spans below both thresholds are retained. Words are delimited by ASCII
    whitespace, and a partial word at either end of a span counts as a word.
    """

    def filter_passages(content: Column) -> Column:
        def is_passage(span: Column) -> Column:
            byte_count = span["stop"] - span["start"]
            word_count = regexp_count(
                substring(content, span["start"] + 1, byte_count).cast("string"),
                lit(r"\S+"),
            )
            return (byte_count >= min_bytes) | (word_count >= min_words)

        return F.filter("spans", is_passage)

    annotated = find_repeated_spans(docs, min(min_bytes, 2 * min_words - 1))
    return _remove_spans(
        annotated.withColumn(
            "spans", let(col("document.text").cast("binary"), filter_passages)
        )
    )


def _remove_spans(annotated: DataFrame) -> DataFrame:
    has_no_spans = F.size("spans") == 0
    remaining_text = array_join(
        transform(
            _slices_outside_spans(col("document.text"), col("spans")),
            _trim_partial_utf8,
        ),
        "",
    )
    text = when(has_no_spans, col("document.text")).otherwise(remaining_text)
    cleaned = annotated.select(
        col("document").withField("text", text).alias("document"),
        has_no_spans.alias("untouched"),
    )
    return cleaned.filter(col("untouched") | (col("document.text") != "")).select(
        "document.*"
    )


def _find_spans_and_passages(
    docs: DataFrame, min_bytes: int, min_words: int, shard_bytes: int
) -> DataFrame:
    """Return byte spans and word passages in one column, so they need only one join to the documents."""
    spans, _ = stage_and_clean_up(
        partial(_find_spans, docs, _BYTES, min_bytes, shard_bytes)
    )
    passages = _find_spans(docs, _WORDS, min_words, shard_bytes).withColumnRenamed(
        "spans", "passages"
    )
    return spans.join(passages, DOCUMENT_KEY, "full").select(
        *DOCUMENT_KEY, array("spans", "passages").alias("both")
    )


def _find_spans(docs: DataFrame, unit: _Unit, size: int, shard_bytes: int) -> DataFrame:
    texts = docs.select(*document_key(), col("text").cast("binary").alias("bytes"))
    texts = texts.filter(F.length("bytes") >= size)
    segments, segment_count = stage_and_clean_up(
        partial(_segments_with_shared_anchors, texts, unit, size)
    )
    repeats = _find_repeated_windows(texts, segments, unit, size, shard_bytes)
    span = struct(
        (col("start") + col("first_window")).alias("start"),
        (col("start") + col("last_window") + size).alias("stop"),
    )
    doc_spans = (
        join_lookup_with_salting(segments, segment_count, repeats, _DIGEST_COLUMNS)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(span).alias("spans"))
    )
    return _merge_spans(doc_spans)


def _segments_with_shared_anchors(
    texts: DataFrame, unit: _Unit, size: int
) -> DataFrame:
    segments, segment_count = stage(
        texts.mapInArrow(
            partial(_split_into_segments, unit=unit, size=size), _SEGMENT_SCHEMA
        )
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(col("recurs") + 1).alias("occurrences")
    )
    shared_anchors = anchor_counts.filter(col("occurrences") > 1).select("anchor")
    return join_lookup_with_salting(
        segments.drop("recurs"), segment_count, shared_anchors, ["anchor"], "left_semi"
    )


def _find_repeated_windows(
    texts: DataFrame, segments: DataFrame, unit: _Unit, size: int, shard_bytes: int
) -> DataFrame:
    """Return each distinct segment's ranges of repeated windows, from ``first_window`` to ``last_window``."""
    first_occurrence = F.min(struct(*DOCUMENT_KEY, "anchor", "start", "length")).alias(
        "place"
    )
    distinct_segments = (
        segments.groupBy(*_DIGEST_COLUMNS)
        .agg(first_occurrence, count("*").alias("copies"))
        .select(*_DIGEST_COLUMNS, "copies", "place.*")
    )
    distinct_segments, window_count = stage(distinct_segments, col("length") - size + 1)
    segment_list = collect_list(
        struct("anchor", *_DIGEST_COLUMNS, "copies", "start", "length")
    ).alias("wanted")
    sources = texts.dropDuplicates(DOCUMENT_KEY).join(
        distinct_segments.groupBy(*DOCUMENT_KEY).agg(segment_list), DOCUMENT_KEY
    )
    sources = sources.select(unit.split(col("bytes")).alias("units"), "wanted")
    content = unit.excerpt(col("units"), col("start") + 1, col("length")).alias("bytes")
    segment_texts = sources.select("units", inline("wanted")).select(
        "anchor", *_DIGEST_COLUMNS, "copies", content
    )
    partitioned = segment_texts.repartitionByRange(
        get_shuffle_partitions(texts.sparkSession), "anchor", *_DIGEST_COLUMNS
    )
    ranges = 1 + window_count // _WINDOWS_PER_MERGE
    search_fn = partial(
        _search_shards, unit=unit, size=size, shard_bytes=shard_bytes, ranges=ranges
    )
    results, _ = stage(
        partitioned.sortWithinPartitions("anchor", *_DIGEST_COLUMNS).mapInArrow(
            search_fn, _SHARD_RESULT_SCHEMA
        )
    )
    is_sorted_run = col("key_range").isNotNull()
    cross_shard_repeats = (
        results.filter(is_sorted_run)
        .select("key_range", "run")
        .groupBy("key_range")
        .applyInArrow(_merge_runs, _REPEAT_SCHEMA)
    )
    return (
        results.filter(~is_sorted_run)
        .select(*cross_shard_repeats.columns)
        .union(cross_shard_repeats)
    )


def _merge_spans(doc_spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans.

    With starts and stops sorted independently, ``stops[i] < starts[i + 1]`` holds only at a gap.
    """
    endpoints = doc_spans.select(
        *DOCUMENT_KEY,
        sort_array("spans.start").alias("starts"),
        sort_array("spans.stop").alias("stops"),
    )
    merged_starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("stops", i - 1), lit(True))
    )
    merged_stops = F.filter(
        "stops", lambda stop, i: coalesce(stop < get("starts", i + 1), lit(True))
    )
    spans = zip_with(
        merged_starts,
        merged_stops,
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    return endpoints.select(*DOCUMENT_KEY, spans.alias("spans"))


def _slices_outside_spans(text: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["stop"])

    def extract_slices(content: Column) -> Column:
        stops = concat(spans["start"], array(F.length(content)))
        return zip_with(
            starts,
            stops,
            lambda start, stop: substring(content, start + 1, stop - start),
        )

    return let(coalesce(text, lit("")).cast("binary"), extract_slices)


def _trim_partial_utf8(stretch: Column) -> Column:
    """Decode UTF-8 bytes to a string, dropping incomplete characters at either end."""
    head = F.hex(substring(stretch, 1, 3))
    tail = F.hex(substring(stretch, -3, 3))
    leading_bytes = F.length(regexp_extract(head, "^([89AB].)*", 0)) / 2
    trailing_bytes = (
        F.length(regexp_extract(tail, "([C-F].|[EF].[89AB].|F.[89AB].[89AB].)$", 0)) / 2
    )
    length = F.length(stretch) - leading_bytes - trailing_bytes
    return substring(stretch, (leading_bytes + 1).cast("int"), length.cast("int")).cast(
        "string"
    )


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], unit: _Unit, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "bytes", _BATCH_BYTES):
        content, offsets = unit.read(batch["bytes"])
        locations, chunks = [], []
        for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
            for chunk_start in range(start, stop - size + 1, _WINDOWS_PER_CHUNK):
                chunks.append(
                    content[
                        chunk_start : min(
                            stop, chunk_start + _WINDOWS_PER_CHUNK + size - 1
                        )
                    ]
                )
                locations.append((row, chunk_start - start))
        if not chunks:
            continue
        blocks = slice_by_weight(
            np.array([len(chunk) for chunk in chunks]), _BLOCK_UNITS
        )
        row_indices, *segment_columns = np.hstack(
            [
                _compute_segments(chunks[block], locations[block], size)
                for block in blocks
            ]
        )
        names = [*DOCUMENT_KEY, "anchor", "recurs", "start", "length", *_DIGEST_COLUMNS]
        yield pa.record_batch(
            [*batch.select(DOCUMENT_KEY).take(row_indices).columns, *segment_columns],
            names,
        )


def _compute_segments(
    chunks: list[np.ndarray], locations: list[tuple[int, int]], size: int
) -> np.ndarray:
    """Split ``chunks`` into segments, returned as an array of shape ``(7, num_segments)``.

    The rows are the text index, anchor, whether the anchor recurs in this block, start, length, and two digest halves.
    ``locations`` holds each chunk's text index and offset in that text. Windows that cross chunks are excluded.
    """
    units = np.concatenate(chunks)
    offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
    hashes, ngram_size = units.astype(np.uint64), 1
    while 4 * ngram_size <= size:
        mixed = hashes[:-ngram_size] * _HASH_MULTIPLIER
        hashes = (mixed ^ mixed >> np.uint64(29)) + hashes[ngram_size:] * np.uint64(
            2 * ngram_size + 1
        )
        ngram_size = 2 * ngram_size
    min_hashes = hashes
    ngrams_covered = 1
    ngrams_per_window = size - ngram_size + 1
    while ngrams_covered < ngrams_per_window:
        step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        ngrams_covered = ngrams_covered + step
    is_segment_start = run_start_mask(min_hashes)
    is_segment_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_segment_start)
    chunk_ids = offsets.searchsorted(starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(min_hashes)) + (size - 1), offsets[chunk_ids + 1]
    )
    starts, stops, chunk_ids = np.array([starts, stops, chunk_ids])[
        :, stops - starts >= size
    ]
    anchors = min_hashes[starts]
    candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
    duplicate_hashes = candidate_hashes[~run_start_mask(candidate_hashes)]
    recurs = duplicate_hashes.searchsorted(
        anchors, "right"
    ) > duplicate_hashes.searchsorted(anchors)
    digests = np.frombuffer(_digests(units, starts, stops), np.int64).reshape(-1, 2).T
    row_indices, chunk_starts = np.array(locations)[chunk_ids].T
    return np.array(
        [
            row_indices,
            anchors.view(np.int64),
            recurs,
            starts - offsets[chunk_ids] + chunk_starts,
            stops - starts,
            *digests,
        ]
    )


def _digests(units: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> bytes:
    content, starts, stops = (
        units.tobytes(),
        starts * units.itemsize,
        stops * units.itemsize,
    )
    return b"".join(
        [
            xxh3_128_digest(content[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch],
    unit: _Unit,
    size: int,
    shard_bytes: int,
    ranges: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_slice in slice_by_weight(
            pc.binary_length(batch["bytes"]).to_numpy() + 1, shard_bytes
        ):
            results = _search_shard(batch[shard_slice], unit, size, ranges)
            yield from pa.concat_tables(results, promote_options="default").to_batches()


def _search_shard(
    shard: pa.RecordBatch, unit: _Unit, size: int, ranges: int
) -> tuple[pa.Table, pa.Table]:
    """Return the shard's repeated window ranges and a range-partitioned sorted run for its boundary anchors."""
    content, offsets = unit.read(shard["bytes"])
    symbols = np.insert(unit.number(content), offsets[1:], SEPARATOR)
    segment_starts = offsets + np.arange(len(offsets))
    segment_by_position = np.repeat(
        np.arange(len(shard), dtype=np.int32), np.diff(segment_starts)
    )
    is_window_start = (
        np.arange(len(symbols)) + size < segment_starts[1:][segment_by_position]
    )

    sorted_suffixes = suffix_array(symbols)
    window_ranks = np.flatnonzero(is_window_start[sorted_suffixes])
    windows = sorted_suffixes[window_ranks]
    is_class_start = build_lcp_array(symbols, sorted_suffixes)[window_ranks] < size
    class_ids = np.cumsum(is_class_start) - 1
    segment_ids = segment_by_position[windows]
    is_repeated = (np.bincount(class_ids, shard["copies"].to_numpy()[segment_ids]) > 1)[
        class_ids
    ]

    repeat_mask = np.zeros(len(symbols) + 1, bool)
    repeat_mask[windows[is_repeated] + 1] = True
    starts, stops = np.flatnonzero(repeat_mask[1:] != repeat_mask[:-1]).reshape(-1, 2).T
    repeat_segment_ids = segment_by_position[starts]
    repeats = {name: shard[name].take(repeat_segment_ids) for name in _DIGEST_COLUMNS}
    repeats |= {
        "first_window": starts - segment_starts[repeat_segment_ids],
        "last_window": stops - 1 - segment_starts[repeat_segment_ids],
    }

    anchors = shard["anchor"].to_numpy()
    boundary_indices = np.flatnonzero(
        is_class_start & np.isin(anchors, anchors[[0, -1]])[segment_ids]
    )
    windows = windows[boundary_indices]
    segment_ids = segment_ids[boundary_indices]
    run = np.empty(len(boundary_indices), _WINDOW_CLASS_DTYPE)
    run["key"] = np.frombuffer(
        _digests(content, windows - segment_ids, windows - segment_ids + size), "S16"
    )
    run["window"] = np.where(
        is_repeated[boundary_indices], -1, windows - segment_starts[segment_ids]
    )
    for name in _DIGEST_COLUMNS:
        run[name] = shard[name].to_numpy()[segment_ids]
    return pa.table(repeats), _partition_run(run[np.argsort(run["key"])], ranges)


def _partition_run(run: np.ndarray, ranges: int) -> pa.Table:
    """Partition a sorted run into equal-width key ranges. Digests are uniform, so the partitions are balanced."""
    key_range = run["key"].astype("S4").view(">u4").astype(np.int64) * ranges >> 32
    range_starts = np.flatnonzero(run_start_mask(key_range))
    return pa.table(
        {
            "key_range": key_range[range_starts],
            "run": binary_array(run, np.append(range_starts, len(run))),
        }
    )


def _merge_runs(slices: pa.Table) -> pa.Table:
    """Return the windows in one key range that are unique within their shard but duplicated in another."""
    content, offsets = flat_bytes(slices["run"].combine_chunks())
    duplicates = find_duplicates_across_runs(
        content[start:stop].view(_WINDOW_CLASS_DTYPE)
        for start, stop in pairwise(offsets)
    )
    duplicates = duplicates[duplicates["window"] >= 0]
    window = duplicates["window"].astype(np.int64)
    return pa.table(
        {name: duplicates[name].copy() for name in _DIGEST_COLUMNS}
        | {"first_window": window, "last_window": window}
    )
