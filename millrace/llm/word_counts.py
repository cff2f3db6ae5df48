"""A unigram model with add-one (Laplace) smoothing, used as a baseline for other language models.

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with one end token.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    when,
)

from millrace.llm.batches import split_batches_by_bytes, split_words
from millrace.llm.rows import join_lookup_with_salting, stage

# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = ""

_MAX_BATCH_BYTES = 5 << 20
_MAX_BUFFERED_WORDS = 1 << 20
_MAX_COMMON_WORD_BYTES = 64


@dataclass(frozen=True)
class WordCounts:
    """A frequency ``table`` (``word``, ``times``), with the total token, distinct token and text (end token) counts."""

    table: DataFrame
    tokens: int
    distinct: int
    texts: int


def count_words(docs: DataFrame) -> WordCounts:
    """Compute exact token counts over ``text``. Null text is treated as empty, and duplicate rows are each counted."""
    partial_counts = docs.select("text").mapInArrow(
        _count_words_in_batches, "word string, times long"
    )
    table, vocab_size = stage(
        partial_counts.groupBy("word").agg(F.sum("times").alias("times"))
    )
    token_count, text_count = table.agg(
        F.sum("times"), F.sum(when(col("word") == _END_TOKEN, col("times")))
    ).first()
    return WordCounts(table, token_count or 0, vocab_size, text_count or 0)


def score_by_word_counts(
    docs: DataFrame, counts: WordCounts, max_common_words: int = 1 << 18
) -> DataFrame:
    """Score each document with the unigram model.

    Returns ``document``, a struct of ``doc_id`` and all other columns except ``text``; ``n_tokens``; ``n_known``,
    the number of in-vocabulary tokens; and ``log10_probability``, the sum over the tokens of
    log10((times + 1) / (total tokens + distinct tokens + 1)). A null or blank text contains only the end token.
    Duplicate rows are preserved, and empty input produces an empty result.

    Up to ``max_common_words`` of the most frequent words are broadcast and scored map-side. Only the remaining rare
    words are joined to the frequency table, so words that would be hot keys are never shuffled.
    """
    common_words_broadcast = docs.sparkSession.sparkContext.broadcast(
        _most_common_words(counts.table, max_common_words)
    )

    @arrow_udf("words long, log_times double, rare array<string>")
    def score_common(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", 2 * _MAX_BATCH_BYTES
        )
        return pa.concat_arrays(
            [
                _score_common_words(batch["text"], common_words_broadcast.value)
                for batch in batches
            ]
        )

    document = struct("*").dropFields("text").alias("document")
    scored = docs.select(
        document, score_common.asNondeterministic()("text").alias("common")
    )
    staged, rare_word_count = stage(
        scored.select(
            "document", "common.*", monotonically_increasing_id().alias("row")
        ),
        size("rare"),
    )
    known_rare_words = join_lookup_with_salting(
        staged.select("row", explode("rare").alias("word")),
        rare_word_count,
        counts.table,
        ["word"],
    )
    rare_scores = known_rare_words.groupBy("row").agg(
        count("*").alias("rare_known"), F.sum(log10(col("times") + 1)).alias("rare_log")
    )
    combined_scores = (
        staged.withColumn("rare", size("rare"))
        .join(rare_scores, "row", "left")
        .fillna(0, ["rare_known", "rare_log"])
    )
    token_count = col("words") + 1
    log_count_sum = col("log_times") + col("rare_log") + math.log10(counts.texts + 1)
    return combined_scores.select(
        "document",
        token_count.alias("n_tokens"),
        (col("words") - col("rare") + col("rare_known") + int(counts.texts > 0)).alias(
            "n_known"
        ),
        (
            log_count_sum
            - token_count * math.log10(counts.tokens + counts.distinct + 1)
        ).alias("log10_probability"),
    )


def _most_common_words(table: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` of the most frequent short words. A histogram finds the cutoff without a full sort."""
    short_words = table.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    binned = short_words.withColumn("level", floor(4 * log2("times")))
    histogram = sorted(binned.groupBy("level").count().collect(), reverse=True)
    cutoff = int(
        np.searchsorted(
            np.cumsum([word_count for _, word_count in histogram]), max_words, "right"
        )
    )
    is_common = col("level").isin([level for level, _ in histogram[:cutoff]])
    return binned.filter(is_common).select("word", "times").toArrow().combine_chunks()


def _count_words_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts within a task, using a bounded buffer."""

    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("times", "sum")])
        )
        return totals.rename_columns({"times_sum": "times"}).to_batches(1 << 16)

    buffer = []
    for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_BYTES):
        words, _ = split_words(pc.ascii_lower(batch["text"].cast(pa.string())))
        buffer += [
            pa.table(words.value_counts().flatten(), ["word", "times"]),
            pa.table({"word": [_END_TOKEN], "times": [len(batch)]}),
        ]
        if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
            yield from merge_counts(buffer)
            buffer = []
    yield from merge_counts(buffer) if buffer else ()


def _score_common_words(texts: pa.Array, common_words: pa.Table) -> pa.StructArray:
    words, offsets = split_words(pc.ascii_lower(texts))
    lookup_indices = (
        pc.index_in(words, value_set=common_words["word"]).fill_null(-1).to_numpy()
    )
    log_counts = np.append(np.log10(common_words["times"].to_numpy() + 1.0), 0)[
        lookup_indices
    ]
    log_count_sums = np.bincount(
        np.repeat(np.arange(len(texts)), np.diff(offsets)), log_counts, len(texts)
    ).astype(float)
    rare_indices = np.flatnonzero(lookup_indices < 0)
    rare_words = pa.ListArray.from_arrays(
        np.searchsorted(rare_indices, offsets), words.take(rare_indices)
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), log_count_sums, rare_words], ["words", "log_times", "rare"]
    )
