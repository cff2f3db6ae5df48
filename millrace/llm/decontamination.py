"""Benchmark contamination detection using only Spark built-in functions.

A SimHash is computed for every sliding window with the same word count as a benchmark item. Fingerprints are split
into blocks, and two that are within ``radius`` bits must be within ``radius // blocks`` bits in at least one block
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). An index of the items' blocks and
their bit-flip variants therefore yields all items within the radius of a window. These candidates are then verified
by exact shingle similarity.

A window that shares no shingle with any item of its size has similarity 0 to all of them, so such segments are pruned
before fingerprinting without affecting the results. The search does not shuffle the corpus text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_repeat,
    array_union,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    from_json,
    get,
    getbit,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm.hamming import flip_masks
from millrace.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    let,
    stage,
    attach_search_results,
)
from millrace.operators.columns import union_all
from millrace.operators.ordered import running_sum, scan_ranges
from millrace.session import get_shuffle_partitions


@dataclass(frozen=True)
class SearchConfig:
    """Match criteria and index settings for the contamination search.

    Words are lowercased runs of letters and digits. Each shingle of ``shingle_words`` words is weighted by its
    character length, which down-weights runs of short function words. Similarity is the weighted Jaccard
    similarity between the shingle sets of a window and an item.

    Fingerprints differ in about 10 bits at similarity 0.8 and are identical for an exact match. Broadcast data is
    split into parts of about ``part_rows`` shingles or index entries. The corpus is scanned once per part of the
    shingles, so a benchmark of about 50,000 items needs a single scan.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6
    part_rows: int = 2_000_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
            or not 2 <= self.blocks <= 64
        ):
            raise ValueError(f"Not a possible search: {self}")

    def fields(self) -> list[tuple[int, int]]:
        """Return the bit offset and width of each block."""
        return [
            (low, high - low)
            for low, high in pairwise(
                64 * n // self.blocks for n in range(self.blocks + 1)
            )
        ]

    def flips(self) -> list[list[int]]:
        """Return the XOR masks that generate each block's variants."""
        return [
            flip_masks(width, self.radius // self.blocks) for _, width in self.fields()
        ]


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row of ``docs`` as a ``document`` struct with the ``matches`` of its ``text`` in ``benchmark``.

    There is one match per ``item_id`` found, sorted by descending similarity. Each has the ``similarity`` of the best
    window, its zero-based ``first_word`` (the earliest on ties), and the Hamming ``distance`` of the fingerprints.

    A text shorter than an item is compared as a single window. Null texts and items without words never match, and
    an item shorter than a shingle is treated as one shingle. IDs may be null, and items sharing an ID are treated as
    versions of the same item. Duplicate rows are preserved. An empty benchmark flags nothing.
    """
    return attach_search_results(
        docs, "matches", partial(_find_matches, docs, benchmark, search)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` for which `flag_contaminated` finds no matches, with all columns unchanged."""
    return (
        flag_contaminated(docs, benchmark, search)
        .filter(F.size("matches") == 0)
        .select("document.*")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig
) -> DataFrame:
    items = _prepare_benchmark_items(benchmark, search)
    scans = items.groupBy("width", "reading").agg(collect_set("part")).collect()
    tokenized_docs = docs.select(*document_key(), _tokenize(col("text")).alias("words"))
    match_dfs = []
    for width, scan_id, parts in scans or [(search.shingle_words, 0, [0])]:
        scan_items = items.filter((col("width") == width) & (col("reading") == scan_id))
        segments, _ = stage(_find_candidate_segments(tokenized_docs, scan_items, width))
        for part_items in (scan_items.filter(col("part") == part) for part in parts):
            candidates = _find_candidate_pairs(
                _build_windows(segments, part_items, width), part_items, search
            )
            match_dfs.append(
                stage(_verify_candidates(candidates, part_items, width, search))[0]
            )
    sort_key = struct((-col("similarity")).alias("rank"), "first_word", "distance")
    best_matches = (
        union_all(match_dfs)
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(F.min(sort_key).alias("best"))
    )
    ordered = sort_array(
        collect_list(struct("best.rank", "item_id", "best.first_word", "best.distance"))
    )
    matches = transform(
        ordered,
        lambda match: match.withField("similarity", -match["rank"]).dropFields("rank"),
    )
    return best_matches.groupBy(*DOCUMENT_KEY).agg(matches.alias("matches"))


def _prepare_benchmark_items(benchmark: DataFrame, search: SearchConfig) -> DataFrame:
    """Deduplicate items and add their shingles and fingerprint, ordered by ``size`` within each shingle ``width``.

    ``reading`` groups items into corpus scans with a bounded number of shingles, and ``part`` groups them into
    batches with a bounded number of index entries.
    """
    items = benchmark.select(
        "item_id", _tokenize(col("text")).alias("words")
    ).distinct()
    size = F.size("words")
    keys = {
        "item": xxhash64("item_id", "words"),
        "size": size,
        "width": least(size, lit(search.shingle_words)),
    }
    broadcast_rows = col("size") + sum(map(len, search.flips()))
    running_totals = {
        "reading": running_sum("size"),
        "part": running_sum(broadcast_rows),
    }
    items = scan_ranges(
        items.filter(size > 0).withColumns(keys),
        ["width"],
        ["size", "item"],
        **running_totals,
    )
    shingles = _build_shingles(col("words"), col("width"))
    derived_columns = {
        **{name: floor(col(name) / search.part_rows) for name in running_totals},
        "shingles": array_distinct(shingles),
        "item_print": _rolling_simhash(shingles, col("size") - col("width") + 1)[0],
    }
    return stage(items.withColumns(derived_columns))[0]


def _find_candidate_segments(
    tokenized_docs: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Return text segments covering every window that shares a shingle with an item of the same ``size``.

    Window start positions are grouped into tiles from word 0, with the tile size equal to the number of shingles per
    window. Any window containing a given shingle therefore starts in that shingle's tile or the previous one.
    """

    def hash_shingles(df: DataFrame) -> DataFrame:
        exploded = df.select("*", posexplode_outer("words").alias("position", "word"))
        next_words = (
            get("words", col("position") + offset) for offset in range(1, width)
        )
        return exploded.withColumn("shingle", xxhash64("word", *next_words))

    item_shingles = (
        hash_shingles(items)
        .filter(col("position") + width <= col("size"))
        .select("shingle", "size")
    )
    hits = hash_shingles(tokenized_docs).join(
        broadcast(item_shingles.distinct()), "shingle"
    )
    tile_size = col("size") - width + 1
    tile_start = col("position") - col("position") % tile_size
    tiles = hits.withColumn(
        "origin", explode(array(greatest(tile_start - tile_size, lit(0)), tile_start))
    )
    segment = array_join(
        F.slice("words", col("origin") + 1, tile_size + col("size") - 1), " "
    )
    return tiles.select(
        *DOCUMENT_KEY, "size", "origin", segment.alias("stretch")
    ).distinct()


def _build_windows(segments: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Fingerprint the sliding windows that match the sizes of ``items``.

    Segments are small but expensive to process, so they are repartitioned across all tasks. A segment that starts
    at word 0 and is shorter than the window size is a complete text and forms a single window.
    """
    filtered = segments.join(broadcast(items.select("size").distinct()), "size")
    repartitioned = filtered.repartition(
        get_shuffle_partitions(items.sparkSession), *DOCUMENT_KEY, "origin"
    )
    shingles = _build_shingles(split("stretch", " "), lit(width))
    num_words = when(
        col("origin") == 0, least("size", F.size(split("stretch", " ")))
    ).otherwise(col("size"))
    fingerprints = posexplode(
        let(num_words - width + 1, partial(_rolling_simhash, shingles))
    )
    return repartitioned.select("*", fingerprints.alias("offset", "window_print"))


def _find_candidate_pairs(
    windows: DataFrame, items: DataFrame, search: SearchConfig
) -> DataFrame:
    """Join each window to every same-size ``item`` within the radius, deduplicating on the first matching block."""

    def split_blocks(fingerprint: Column) -> list[Column]:
        return [
            shiftrightunsigned(fingerprint, low).bitwiseAND((1 << bits) - 1)
            for low, bits in search.fields()
        ]

    masks = from_json(lit(str(search.flips())), "array<array<bigint>>")
    item_blocks = items.select(
        "*", posexplode(array(*split_blocks(col("item_print")))).alias("block", "value")
    )
    variants = explode(
        transform(masks[col("block")], lambda mask: mask.bitwiseXOR(col("value")))
    )
    index = item_blocks.select(
        "size", "block", variants.alias("value"), "item", "item_print"
    )
    probes = windows.select(
        "*",
        posexplode(array(*split_blocks(col("window_print")))).alias("block", "value"),
    )
    diff = col("window_print").bitwiseXOR(col("item_print"))
    is_match = array(
        *(
            bit_count(block) <= search.radius // search.blocks
            for block in split_blocks(diff)
        )
    )
    pairs = probes.join(broadcast(index), ["size", "block", "value"]).withColumn(
        "distance", bit_count(diff)
    )
    return pairs.filter(
        (col("distance") <= search.radius)
        & (array_position(is_match, True) == col("block") + 1)
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, width: int, search: SearchConfig
) -> DataFrame:
    def sum_weights(shingles: Column) -> Column:
        return aggregate(
            shingles,
            lit(0).cast("long"),
            lambda total, shingle: total + length(shingle),
        )

    def weighted_jaccard(window: Column) -> Column:
        return sum_weights(array_intersect(window, "shingles")) / sum_weights(
            array_union(window, "shingles")
        )

    words = F.slice(split("stretch", " "), col("offset") + 1, col("size"))
    scored = candidates.join(
        broadcast(items.select("item", "item_id", "shingles")), "item"
    ).select(
        *DOCUMENT_KEY,
        "item_id",
        (col("origin") + col("offset")).alias("first_word"),
        "distance",
        let(_build_shingles(words, lit(width)), weighted_jaccard).alias("similarity"),
    )
    return scored.filter(col("similarity") >= search.min_similarity)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _build_shingles(words: Column, width: Column) -> Column:
    def to_shingles(tokens: Column) -> Column:
        start_tokens = F.slice(tokens, 1, greatest(F.size(tokens) - width + 1, lit(0)))
        return transform(
            start_tokens, lambda _, i: array_join(F.slice(tokens, i + 1, width), " ")
        )

    return let(words, to_shingles)


def _rolling_simhash(shingles: Column, count: Column) -> Column:
    """Compute the weighted SimHash of each sliding window of ``count`` shingles.

    The 64 per-bit sums are updated incrementally: each step adds the incoming shingle and subtracts the outgoing one.
    """

    def to_feature(shingle: Column) -> Column:
        return struct(
            xxhash64(shingle).alias("hash"),
            length(shingle).cast("long").alias("weight"),
        )

    def bit_weight(feature: Column, bit: Column) -> Column:
        return coalesce(
            feature["weight"] * (2 * getbit(feature["hash"], bit) - 1), lit(0)
        )

    def emit_hash(state: Column) -> Column:
        def append_bit(bits: Column, total: Column) -> Column:
            return shiftleft(bits, 1).bitwiseOR((total > 0).cast("long"))

        simhash = aggregate(reverse(state["votes"]), lit(0).cast("long"), append_bit)
        return when(
            state["seen"] >= count, array_append(state["prints"], simhash)
        ).otherwise(state["prints"])

    def hash_windows(features: Column) -> Column:
        def step(state: Column, added: Column) -> Column:
            def update_sums(removed: Column) -> Column:
                return transform(
                    state["votes"],
                    lambda acc, i: acc + bit_weight(added, i) - bit_weight(removed, i),
                )

            return pack(
                state["seen"] + 1,
                let(get(features, state["seen"] - count), update_sums),
                emit_hash(state),
            )

        initial_state = pack(
            lit(0), array_repeat(lit(0).cast("long"), 64), array().cast("array<long>")
        )
        return aggregate(features, initial_state, step, emit_hash)

    def pack(num_seen: Column, bit_sums: Column, fingerprints: Column) -> Column:
        return struct(
            num_seen.alias("seen"),
            bit_sums.alias("votes"),
            fingerprints.alias("prints"),
        )

    return let(transform(shingles, to_feature), hash_windows)
