"""Similarity searches that avoid all-pairs comparisons within a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_min,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from millrace.operators.skew import find_hot_keys, salted_join
from millrace.scratch import LayeredScratchTable, save, save_and_count

# A bucket with at least this many sets is split further instead of being searched exhaustively.
MAX_BUCKET_SIZE = 48

# With two MinHashes per band, sets with Jaccard similarity 0.4 share at least one band about 99.6% of the time.
BANDS = 32


def one_edit_edges(texts_df: DataFrame) -> DataFrame:
    """Build edges that connect the distinct values of ``text`` at edit distance 1.

    Each text is split into a prefix and a suffix around every character and at every character boundary.
    Texts that share a split are all within one edit of each other, and any two within one edit share a split.
    Linking each text to one representative per split gives the same connected components as linking all pairs.
    """
    text, index = col("text"), col("index")
    prefix = substring(text, 1, shiftright(index, 1))
    suffix = substring(text, shiftright(index + 3, 1), length(text))
    digest = unhex(
        sha2(concat_ws(":", length(prefix).cast("string"), prefix, suffix), 256)
    )
    # Shuffle split digests and numeric IDs instead of strings, keeping the shuffle size linear in the text length.
    indexed_df = save(
        texts_df.select(monotonically_increasing_id().alias("id"), "text")
    )
    splits_df = indexed_df.withColumn(
        "index", explode(sequence(lit(0), 2 * length(text)))
    )
    splits_df, row_count = save_and_count(splits_df.select(digest.alias("cut"), "id"))
    shared_splits_df = (
        splits_df.groupBy("cut")
        .agg(F.min("id").alias("first_id"), count("*").alias("texts"))
        .filter("texts > 1")
    )
    edges_df = salted_join(
        splits_df,
        shared_splits_df,
        ["cut"],
        hot=find_hot_keys(splits_df, ["cut"], row_count),
    )
    edges_df, row_count = save_and_count(
        edges_df.filter(col("id") != col("first_id"))
        .select("id", "first_id")
        .distinct()
    )
    with_source_df = edges_df.join(indexed_df.toDF("id", "source"), "id")
    hot = find_hot_keys(edges_df, ["first_id"], row_count)
    return salted_join(
        with_source_df, indexed_df.toDF("first_id", "target"), ["first_id"], hot=hot
    ).select("source", "target")


def most_similar_sets(
    queries_df: DataFrame, candidates_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the best candidate ``match`` found, and its ``similarity``, for each distinct ``items`` in ``queries_df``.

    ``items`` are sorted arrays without duplicates, and ``similarity`` is the exact Jaccard similarity.
    Queries for which no match is found at or above ``threshold`` are omitted.

    Uses MinHash locality-sensitive hashing (LSH) with `BANDS` bands. A query is compared with all candidates
    in each of its buckets. An oversized bucket is split by extending the band with more hashes for all its
    members, so the work per set stays roughly constant as the number of sets grows. The more similar two
    sets are, the more likely they are to remain in the same bucket after each split.
    """
    bands = explode(sequence(lit(0), lit(BANDS - 1))).alias("bucket")
    query_buckets_df, candidate_buckets_df = (
        df.select("items").distinct().select("items", bands)
        for df in (queries_df, candidates_df)
    )
    pass_results = LayeredScratchTable(queries_df.sparkSession)
    band_length = 0
    while True:
        num_hashes = max(1, band_length // 3) if band_length else 2
        band_length += num_hashes
        query_buckets_df, row_count = save_and_count(
            _split_buckets(query_buckets_df, num_hashes)
        )
        hot = find_hot_keys(query_buckets_df, ["bucket"], row_count)
        active_buckets_df = query_buckets_df.select("bucket").distinct()
        candidate_buckets_df = save(
            salted_join(
                _split_buckets(candidate_buckets_df, num_hashes),
                active_buckets_df,
                ["bucket"],
                "left_semi",
            )
        )
        scored_df, _ = pass_results.add(
            _select_best_match(
                salted_join(
                    query_buckets_df,
                    _bucket_contents(candidate_buckets_df),
                    ["bucket"],
                    hot=hot,
                )
            )
        )
        query_buckets_df = scored_df.filter("crowded")
        if query_buckets_df.isEmpty():
            matches_df = pass_results.read().filter(col("best.similarity") >= threshold)
            best_matches_df = matches_df.groupBy("items").agg(
                F.max("best").alias("best")
            )
            return best_matches_df.select("items", "best.match", "best.similarity")


def _split_buckets(df: DataFrame, num_hashes: int) -> DataFrame:
    """Assign each set to a sub-bucket using ``num_hashes`` additional MinHashes seeded by its current bucket."""

    def compute_min_hash(hash_index: int) -> Column:
        return array_min(
            transform("items", lambda item: xxhash64("bucket", lit(hash_index), item))
        )

    return df.select(
        "items", xxhash64(*map(compute_min_hash, range(num_hashes))).alias("bucket")
    )


def _bucket_contents(candidates_df: DataFrame) -> DataFrame:
    """Collect each bucket's candidate ``sets``. Oversized buckets are flagged ``crowded`` and keep only the smallest."""
    # Spark applies the row number limit before the shuffle, so an oversized bucket is never collected in full.
    size_rank = row_number().over(
        Window.partitionBy("bucket").orderBy(size("items"), "items")
    )
    smallest_sets_df = candidates_df.withColumn("by_size", size_rank).filter(
        col("by_size") <= MAX_BUCKET_SIZE
    )
    is_oversized = count("*") == MAX_BUCKET_SIZE
    candidate_sets = when(is_oversized, array(min_by("items", "by_size"))).otherwise(
        collect_list("items")
    )
    return smallest_sets_df.groupBy("bucket").agg(
        candidate_sets.alias("sets"), is_oversized.alias("crowded")
    )


def _select_best_match(df: DataFrame) -> DataFrame:
    """Replace each query's candidate ``sets`` with the ``best`` match by Jaccard similarity."""

    def score_candidate(candidate: Column, overlap: Column) -> Column:
        return struct(
            (overlap / (size("items") + size(candidate) - overlap)).alias("similarity"),
            candidate.alias("match"),
        )

    overlaps = transform(
        "sets", lambda candidate: size(array_intersect("items", candidate))
    )
    return df.withColumn(
        "best", array_max(zip_with("sets", overlaps, score_candidate))
    ).drop("sets")
