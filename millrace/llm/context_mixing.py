"""A bit-level language model based on logistic context mixing.

Follows Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). One predictor per context
order (0 to 5 bytes) looks up next-bit counts in a hash table. A mixer sums their log odds with gated weights: each
weight is selected by the confidence of the predictor's own context, the confidence of the longest context, and
whether its context is deterministic (has only seen one outcome). An adaptive probability map (APM) then refines the
sum. The mixer weights and the APM are trained online from the prediction error.

A byte's eight predictions depend only on its n-gram: the byte itself and the five preceding bytes. The corpus is
therefore aggregated into n-gram counts, and each distinct n-gram is processed once regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    inline,
    pmod,
    struct,
    xxhash64,
)

from millrace.llm.batches import (
    ROW_BYTES,
    flat_bytes,
    run_start_mask,
    split_batches_by_bytes,
    split_words,
)
from millrace.llm.rows import aggregate_to_array, stage

_CONTEXT_BYTES = 5
_ORDERS = range(_CONTEXT_BYTES + 1)
_END_OF_TEXT = "\n"

# An n-gram and its row index are packed into one 64-bit sort key. The maximum row index marks padding.
_ROW_BITS = 64 - 8 * (_CONTEXT_BYTES + 1)
_PADDING = (1 << _ROW_BITS) - 1
_BATCH_BYTES = ROW_BYTES << _ROW_BITS - 3

_NGRAM_BATCH_SIZE = 1 << 11
_MAX_NGRAMS_IN_MEMORY = 1 << 20
_NGRAMS_PER_LEARNER = 1 << 17
_STEPS_PER_LEARNER = 512
_LEARNING_RATE = 0.05

_PRIOR_COUNT = np.float32(0.4)
_CONFIDENCE_LEVELS = 10
_GATES = 2 * _CONFIDENCE_LEVELS**2
_WEIGHTS = len(_ORDERS) * _GATES

# For each of a byte's 255 bit prefixes, the APM has an interpolation point at every integer log odds within this bound.
_MAX_LOG_ODDS = 12
_MAP_POINTS = 2 * _MAX_LOG_ODDS + 2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MixingModel:
    """A hash table of zero and one ``counts``, plus the ``parameters``: all mixer weights followed by the APM."""

    counts: Broadcast
    parameters: np.ndarray


def train_context_mixer(docs: DataFrame, max_table_bits: int = 22) -> MixingModel:
    """Train a model on every byte of the ``text`` column, normalized as in `score_by_context_mixing`.

    The hash table grows with the number of distinct n-grams, up to ``2 ** max_table_bits`` slots of 8 bytes, which
    bounds the broadcast size. N-grams are hash-partitioned across parallel learners, whose parameters are then
    averaged. Duplicate rows are counted each time. A model trained on empty input assigns 8 bits to every byte.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_ngrams, "gram long, times long"
    )
    ngrams, num_ngrams = stage(
        partial_counts.groupBy("gram").agg(F.sum("times").alias("times"))
    )
    num_slots = 1 << min(max_table_bits, max(16 * num_ngrams, 1 << 16).bit_length())
    counts = aggregate_to_array(ngrams, _count_bits, (num_slots, 2)).astype(np.float32)
    counts = docs.sparkSession.sparkContext.broadcast(counts)

    def train_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by("lot")
        shard_params = _learn_online(
            counts.value, ordered["gram"].to_numpy(), ordered["times"].to_numpy()
        )
        return pa.table({"index": np.arange(len(shard_params)), "value": shard_params})

    hashed = ngrams.withColumn("lot", xxhash64("gram"))
    shards = hashed.withColumn(
        "learner", pmod("lot", 1 + num_ngrams // _NGRAMS_PER_LEARNER)
    ).groupBy("learner")
    means = (
        shards.applyInArrow(train_shard, "index long, value double")
        .groupBy("index")
        .agg(avg("value"))
        .toArrow()
    )
    parameters = _initial_parameters()
    parameters[means[0].to_numpy()] = means[1].to_numpy()
    return MixingModel(counts, parameters.astype(np.float32))


def score_by_context_mixing(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Return each row of ``docs`` as a ``document`` struct with the code length of its full ``text``. Does not shuffle.

    Text is normalized by lowercasing ASCII letters, joining words with single spaces and appending an end-of-text
    byte. The output has the normalized length ``n_bytes``, total ``bits``, ``bits_per_byte`` and ``log10_probability``.
    Null or blank text is scored as just the end-of-text byte. Rows are scored independently, including duplicates,
    and empty input gives an empty result.
    """
    return docs.select(
        struct("*").alias("document"), inline(array(code_length(col("text"), model)))
    )


def code_length(text: Column, model: MixingModel) -> Column:
    """Return the `score_by_context_mixing` metrics as a struct. Shares a Python worker with adjacent UDF columns."""
    cost_cache = _NgramCostCache(model)

    @arrow_udf(
        "n_bytes long, bits double, bits_per_byte double, log10_probability double"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        n_bytes = np.zeros(len(texts), np.int64)
        bits = np.zeros(len(texts))
        offset = 0
        for batch in split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        ):
            batch_slice = slice(offset, offset + len(batch))
            offset = offset + len(batch)
            for ngrams, freqs, row_ids in _iter_sorted_ngrams(batch["text"]):
                n_bytes[batch_slice] += np.bincount(row_ids, minlength=len(batch))
                bits[batch_slice] += np.bincount(
                    row_ids, cost_cache.of(ngrams).repeat(freqs), len(batch)
                )
        metrics = [n_bytes, bits, bits / n_bytes, -bits * math.log10(2)]
        return pa.StructArray.from_arrays(
            metrics, ["n_bytes", "bits", "bits_per_byte", "log10_probability"]
        )

    return score_texts(text)


class _NgramCostCache:
    """A bounded per-task cache of the cost, in bits, of each n-gram's last byte."""

    def __init__(self, model: MixingModel):
        self._model = model
        self._grams = np.array([np.iinfo(np.int64).max])
        self._bits = np.zeros(1)

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        counts = self._model.counts.value
        positions = np.searchsorted(self._grams, ngrams)
        bits = self._bits[positions]
        misses = np.flatnonzero(self._grams[positions] != ngrams)
        for start in range(0, len(misses), _NGRAM_BATCH_SIZE):
            indices = misses[start : start + _NGRAM_BATCH_SIZE]
            slots, prefixes, outcomes = _bit_contexts(ngrams[indices], len(counts))
            log_odds = _Prediction(
                counts.take(slots, axis=0), prefixes, self._model.parameters
            ).refined
            bits[indices] = np.log2(
                1 + np.exp(np.where(outcomes, -log_odds, log_odds), dtype=np.float64)
            ).sum(axis=1)
        if len(self._grams) < _MAX_NGRAMS_IN_MEMORY:
            self._grams = np.insert(self._grams, positions[misses], ngrams[misses])
            self._bits = np.insert(self._bits, positions[misses], bits[misses])
        return bits


class _Prediction:
    """The log odds of a 1 bit given each predictor's ``counts``, before (``mixed``) and after (``refined``) the APM."""

    def __init__(
        self, counts: np.ndarray, prefixes: np.ndarray, parameters: np.ndarray
    ):
        zeros, ones = counts[..., 0], counts[..., 1]
        self.inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        confidence = np.minimum(
            np.log2(zeros + ones + 1), _CONFIDENCE_LEVELS - 1
        ).astype(np.uint8)
        # Every gate already includes the longest context, so its predictor is also gated on the next lower order.
        pairs = (
            _CONFIDENCE_LEVELS * confidence[-1]
            + confidence[np.minimum(_ORDERS, _CONTEXT_BYTES - 1)]
        )
        self.weights = (
            2 * pairs
            + (np.minimum(zeros, ones) == 0)
            + _GATES * np.array(_ORDERS)[:, None, None]
        )
        self.mixed = (
            (parameters[self.weights] * self.inputs)
            .sum(axis=0)
            .clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        )
        self.between, point = np.modf(self.mixed + _MAX_LOG_ODDS)
        self.point = _WEIGHTS + _MAP_POINTS * prefixes + point.astype(np.int64)
        self.refined = self.mixed + parameters[self.point] * (1 - self.between)
        self.refined += parameters[self.point + 1] * self.between

    def descent(self, outcomes: np.ndarray, freqs: np.ndarray, size: int) -> np.ndarray:
        """Return the descent direction for the code length. The mixer and the APM each use their own error."""
        mixer_error, map_error = (
            freqs * (outcomes - 1 / (1 + np.exp(-logit)))
            for logit in (self.mixed, self.refined)
        )
        updates = [
            (self.weights, mixer_error * self.inputs),
            (self.point, map_error * (1 - self.between)),
            (self.point + 1, map_error * self.between),
        ]
        return sum(
            np.bincount(indices.ravel(), update.ravel(), size)
            for indices, update in updates
        )


def _initial_parameters() -> np.ndarray:
    return np.concatenate(
        [np.full(_WEIGHTS, 1 / len(_ORDERS)), np.zeros(256 * _MAP_POINTS)]
    )


def _learn_online(
    counts: np.ndarray, ngrams: np.ndarray, freqs: np.ndarray
) -> np.ndarray:
    """Fit the parameters by mini-batch gradient descent with per-parameter step sizes (AdaGrad).

    Uses leave-one-out counts. Otherwise a context seen only once would appear to be a perfect predictor.
    """
    parameters = _initial_parameters()
    squared_grad_sum = np.ones_like(parameters)
    for indices in np.array_split(
        np.arange(len(ngrams)), min(_STEPS_PER_LEARNER, len(ngrams))
    ):
        slots, prefixes, outcomes = _bit_contexts(ngrams[indices], len(counts))
        loo_counts = counts.take(slots, axis=0) - np.eye(2, dtype=np.float32)[outcomes]
        step = _Prediction(loo_counts, prefixes, parameters).descent(
            outcomes, freqs[indices, None], len(parameters)
        )
        squared_grad_sum += step**2
        parameters += _LEARNING_RATE * step / np.sqrt(squared_grad_sum)
    return parameters


def _bit_contexts(
    ngrams: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the predictor slots, prefix (with a leading 1) and outcome for each bit of each n-gram's last byte."""
    partial_bytes = (ngrams[:, None] >> 8 * _CONTEXT_BYTES | 256) >> np.arange(
        7, -1, -1
    )
    prefixes = partial_bytes >> 1
    shift = np.uint64(65 - num_slots.bit_length())
    contexts = np.array(
        [
            ngrams >> 8 * (_CONTEXT_BYTES - order) & (1 << 8 * order) - 1
            for order in _ORDERS
        ]
    )
    hashes = (contexts << 3 | np.array(_ORDERS)[:, None]).view(
        np.uint64
    ) * _HASH_MULTIPLIER
    hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER >> shift
    return hashes.view(np.int64)[:, :, None] ^ prefixes, prefixes, partial_bytes & 1


def _count_bits(batch: pa.RecordBatch, counts: np.ndarray) -> None:
    slots, _, outcomes = _bit_contexts(batch["gram"].to_numpy(), len(counts))
    freqs = np.broadcast_to(
        batch["times"].to_numpy()[:, None].astype(float), slots.shape
    )
    np.add.at(counts.ravel(), (2 * slots + outcomes).ravel(), freqs.ravel())


def _iter_sorted_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's sorted distinct n-grams, their frequencies and the row index of every occurrence."""
    words, offsets = split_words(pc.ascii_lower(texts.cast(pa.string())))
    lines = pc.binary_join(pa.LargeListArray.from_arrays(offsets, words), " ")
    content, offsets = flat_bytes(
        pc.binary_join_element_wise(_END_OF_TEXT * 7, lines, _END_OF_TEXT, "")
    )
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint16), np.diff(offsets))
    row_ids[offsets[:-1, None] + np.arange(7)] = _PADDING
    windows = np.ndarray(len(content) - 7, "<u8", content, strides=1)
    for start in range(0, len(windows), _BATCH_BYTES):
        packed = windows[start : start + _BATCH_BYTES] & ~np.uint64(_PADDING)
        packed |= row_ids[start + 7 : start + 7 + _BATCH_BYTES]
        packed = packed[packed.astype(np.uint16) != _PADDING]
        packed.sort()
        ngram_row_ids = packed.astype(np.uint16)
        packed >>= np.uint64(_ROW_BITS)
        run_starts = np.flatnonzero(run_start_mask(packed))
        yield packed[run_starts].view(np.int64), np.diff(
            run_starts, append=len(packed)
        ), ngram_row_ids


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a task, flushing when the buffer exceeds its size limit."""
    buffer = []
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        for ngrams, freqs, _ in _iter_sorted_ngrams(batch["text"]):
            ngrams, freqs = np.hstack([*buffer, [ngrams, freqs]])
            order = np.argsort(ngrams, kind="stable")
            run_starts = np.flatnonzero(run_start_mask(ngrams[order]))
            buffer = [
                [ngrams[order[run_starts]], np.add.reduceat(freqs[order], run_starts)]
            ]
            if len(run_starts) > _MAX_NGRAMS_IN_MEMORY:
                yield pa.record_batch(buffer.pop(), ["gram", "times"])
    yield from (pa.record_batch(columns, ["gram", "times"]) for columns in buffer)
