"""Pack documents into training sequences that each mix the sources in fixed proportions.

Each source has a queue of its documents' tokens, scheduled by deficit round-robin. In each turn, a queue is credited
its quantum (its share of a window), emits as many whole tokens as the credit allows, and carries the remainder over
as its deficit. The emitted tokens form a single stream, which is split into windows.

The number of tokens a queue has emitted before a turn, and therefore its deficit, can be computed from the turn
number alone. Each task can thus locate its documents in the global schedule independently, and only the final
sequence needs padding.

The number of small sources is unbounded, so they are scheduled by a secondary round-robin computed as a DataFrame.
Each has its own quantum and deficit there, and their combined stream is queue 0 of the primary schedule.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from millrace.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    run_start_mask,
    concat_ranges,
    slice_by_weight,
    split_batches_by_bytes,
)
from millrace.llm.rows import join_lookup_with_salting, stage
from millrace.llm.tokens import Vocabulary
from millrace.operators.ordered import running_sum, scan_ranges
from millrace.session import get_shuffle_partitions

_TEXT_BATCH_BYTES = 10 << 20
_ID_BATCH_BYTES = 1 << 20
_ALLOCATION_BATCH_TOKENS = 1 << 18

_PIECE_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class RoundRobin:
    """Deficit round-robin schedule with ``tokens`` and a per-turn ``quantum`` for each queue. Skips empty queues."""

    tokens: np.ndarray
    quantum: np.ndarray

    def served(self, queue: np.ndarray | int, turn: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted before ``turn``: its total credit minus its deficit."""
        return np.minimum(
            np.floor(turn * self.quantum[queue]), self.tokens[queue]
        ).astype(np.int64)

    def turn_of(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the turn in which a queue emits the token at ``token_idx``, correcting for rounding error."""
        turn = np.ceil((token_idx + 1) / self.quantum[queue]).astype(np.int64) - 1
        return (
            turn
            - (self.served(queue, turn) > token_idx)
            + (self.served(queue, turn + 1) <= token_idx)
        )

    def position(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the token's offset in the output stream, which is ordered by turn and then by queue."""
        turn = self.turn_of(queue, token_idx)
        base_offset = sum(
            self.served(other, turn + (other < queue))
            for other in range(len(self.tokens))
        )
        return base_offset + token_idx - self.served(queue, turn)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    shares: Mapping[str, float] | None = None,
    max_queues: int = 128,
) -> DataFrame:
    """Tokenize each ``text`` and split the token ids into pieces that fill sequences of ``window`` tokens.

    ``shares`` maps sources to their fraction of each window. Unlisted sources split the remainder by token count,
    so by default each window matches the corpus distribution. When a queue is exhausted, the others fill the windows
    proportionally, so no tokens are dropped or repeated. Null is treated as a single source. It is scheduled by the
    secondary round-robin, along with unlisted sources holding less than ``1 / max_queues`` of the tokens, which bounds
    the size of the schedule sent to each task. Within a source, documents are ordered by a hash of id and text.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` within the document, ``length``, the document's
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian 32-bit integers.

    A null or empty text encodes to just the end token. Ids may be null, and duplicate rows are all packed.
    Other columns are ignored. Empty input returns no rows. The result is independent of input order and partitioning.
    """
    shares = dict(shares or {})
    if (
        window < 1
        or min(shares.values(), default=1) <= 0
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "The window and the shares must be positive, and the shares may add up to 1 at most"
        )
    id_type = vocabulary.id_type()
    token_count = (length("ids") / id_type.itemsize).cast("long")
    texts = docs.select(
        col("doc_id").cast("long"), col("source").cast("string"), "text"
    )
    encoded = texts.withColumn("lot", xxhash64("doc_id", "source", "text")).mapInArrow(
        partial(_encode, vocabulary=vocabulary, id_type=id_type),
        "doc_id long, source string, lot long, ids binary",
    )
    encoded, total_tokens = stage(
        encoded.withColumns(
            {"row": monotonically_increasing_id(), "tokens": token_count}
        ),
        token_count,
    )
    sources, schedule = _plan_queues(encoded, total_tokens, window, shares, max_queues)
    queue = coalesce(
        array_position(lit(sources).cast("array<string>"), col("source")), lit(0)
    )
    small_source = when(queue == 0, to_json(array("source"))).otherwise("")
    queued = encoded.select(
        "row", "lot", "tokens", queue.alias("queue"), small_source.alias("small_source")
    )
    queued = scan_ranges(
        queued, ["queue", "small_source"], ["lot", "row"], through=running_sum("tokens")
    )
    queue_spans = queued.filter(col("queue") > 0).select(
        "row", "queue", array(_token_span()).alias("stretches")
    )
    if schedule.tokens[0]:
        small_source_docs = queued.filter(col("queue") == 0).select(
            "row", "small_source", "tokens", "through"
        )
        queue_spans = queue_spans.unionByName(
            _interleave(
                small_source_docs, float(schedule.quantum[0]), int(schedule.tokens[0])
            )
        )
    docs_with_spans = encoded.select("row", "doc_id", "source", "ids").join(
        queue_spans, "row"
    )
    return docs_with_spans.mapInArrow(
        partial(_split_into_pieces, schedule=schedule, window=window, id_type=id_type),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``tokens`` (unpadded length), ``ids`` and ``pieces`` (piece offsets).

    A short sequence is padded to ``window`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("ordered")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces
    )
    pad_length = (
        when(bit_count("tokens") == 1, 0).otherwise(window - col("tokens")).cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate("ordered.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    offsets = col("ordered.offset").alias("pieces")
    return sequences.select(
        "sequence_id", "tokens", concat(ids, padding).alias("ids"), offsets
    )


def _encode(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    encode = None
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BATCH_BYTES):
        encode = encode or vocabulary.encoder(id_type)
        yield batch.drop_columns("text").append_column("ids", encode(batch["text"]))


def _plan_queues(
    encoded: DataFrame,
    total_tokens: int,
    window: int,
    shares: dict[str, float],
    max_queues: int,
) -> tuple[list[str], RoundRobin]:
    """Return the sources with dedicated queues (numbered from 1) and the schedule. All other sources share queue 0."""
    source_sizes = (
        encoded.filter(col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
    )
    dedicated_sizes = dict(
        sorted(
            source_sizes.filter(
                col("source").isin(*shares)
                | (col("tokens") * max_queues >= total_tokens)
            ).collect()
        )
    )
    queue_sizes = np.array(
        [total_tokens - sum(dedicated_sizes.values()), *dedicated_sizes.values()]
    )
    fixed_shares = np.array(
        [0.0, *(shares.get(source, 0.0) for source in dedicated_sizes)]
    )
    unlisted_sizes = np.where(fixed_shares > 0, 0, queue_sizes)
    remaining_share = 1 - fixed_shares.sum()
    if unlisted_sizes.any() and remaining_share < 1e-9:
        raise ValueError(
            "The shares add up to 1, which leaves no room for the sources that they do not name"
        )
    return list(dedicated_sizes), RoundRobin(
        queue_sizes,
        window
        * (
            fixed_shares
            + remaining_share * unlisted_sizes / max(unlisted_sizes.sum(), 1)
        ),
    )


def _token_span() -> Column:
    """Build a struct for a contiguous token span in a queue: its start offset (``before``) and length (``tokens``)."""
    return struct((col("through") - col("tokens")).alias("before"), "tokens")


def _interleave(
    small_source_docs: DataFrame, quantum: float, total_tokens: int
) -> DataFrame:
    """Return each document's spans (``stretches``) in queue 0, splitting ``quantum`` among sources by token count."""
    small_source_docs, row_count = stage(small_source_docs)
    source_sizes = small_source_docs.groupBy("small_source").agg(
        F.sum("tokens").alias("source_tokens")
    )
    docs_with_quantum = join_lookup_with_salting(
        small_source_docs, row_count, source_sizes, ["small_source"]
    )
    docs_with_quantum = docs_with_quantum.withColumn(
        "quantum", col("source_tokens") * quantum / total_tokens
    )
    allocations = docs_with_quantum.repartition(
        get_shuffle_partitions(small_source_docs.sparkSession), "row"
    ).mapInArrow(
        _allocate_batches,
        "row long, small_source string, turn long, first long, tokens long",
    )
    stream = stage(allocations)[0].withColumn("queue", lit(0))
    stream = scan_ranges(
        stream,
        ["queue"],
        ["turn", "small_source", "first"],
        through=running_sum("tokens"),
    )
    return stream.groupBy("row", "queue").agg(
        sort_array(collect_list(_token_span())).alias("stretches")
    )


def _allocate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for batch_slice in slice_by_weight(
            input_batch["tokens"].to_numpy(), _ALLOCATION_BATCH_TOKENS
        ):
            batch = input_batch[batch_slice]
            schedule = RoundRobin(
                batch["source_tokens"].to_numpy(), batch["quantum"].to_numpy()
            )
            span_lengths = batch["tokens"].to_numpy()
            span_ends = batch["through"].to_numpy()
            row_idx, *allocations = _compute_allocations(
                schedule, np.arange(len(batch)), span_ends - span_lengths, span_lengths
            )
            keys = batch.select(["row", "small_source"]).take(row_idx)
            yield pa.record_batch(
                [*keys.columns, *allocations],
                [*keys.column_names, "turn", "first", "tokens"],
            )


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch],
    schedule: RoundRobin,
    window: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "ids", _ID_BATCH_BYTES):
        id_bytes, doc_offsets = flat_bytes(batch["ids"])
        ids = id_bytes.view(id_type).astype("<u4")
        doc_offsets = doc_offsets // id_type.itemsize
        span_to_row = np.repeat(
            np.arange(len(batch)), batch["stretches"].value_lengths().to_numpy()
        )
        queues = batch["queue"].to_numpy()[span_to_row]
        span_starts, span_lengths = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        span_idx, _, starts, lengths = _compute_allocations(
            schedule, queues, span_starts, span_lengths
        )
        row_idx = span_to_row[span_idx]
        positions = schedule.position(queues[span_idx], starts)
        piece_counts = (positions + lengths - 1) // window - positions // window + 1
        sequence_ids = concat_ranges(positions // window, piece_counts)
        piece_starts = np.maximum(positions.repeat(piece_counts), sequence_ids * window)
        lengths = (
            np.minimum(
                (positions + lengths).repeat(piece_counts), (sequence_ids + 1) * window
            )
            - piece_starts
        )
        row_idx = row_idx.repeat(piece_counts)
        piece_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "source": batch["source"].take(row_idx),
                "start": piece_offsets[:-1] - doc_offsets[row_idx],
                "length": lengths,
                "doc_tokens": np.diff(doc_offsets)[row_idx],
                "sequence_id": sequence_ids,
                "offset": piece_starts % window,
                "ids": binary_array(ids, piece_offsets),
            }
        )


def _compute_allocations(
    schedule: RoundRobin,
    queues: np.ndarray,
    span_starts: np.ndarray,
    span_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split queue spans into per-turn allocations, returned in order as span index, turn, start offset and length.

    Non-empty turns emit at least a quantum (rounded down), so sampling tokens at most that far apart misses none.
    """
    stride = np.maximum(schedule.quantum.astype(np.int64) - 1, 1)[queues]
    sample_counts = (span_lengths - 1) // stride + 2
    span_idx = np.repeat(np.arange(len(span_lengths)), sample_counts)
    token_idx = span_starts[span_idx] + np.minimum(
        concat_ranges(np.zeros_like(sample_counts), sample_counts) * stride[span_idx],
        span_lengths[span_idx] - 1,
    )
    turns = schedule.turn_of(queues[span_idx], token_idx)
    is_new_allocation = run_start_mask(span_idx) | run_start_mask(turns)
    span_idx = span_idx[is_new_allocation]
    turns = turns[is_new_allocation]
    starts = np.maximum(schedule.served(queues[span_idx], turns), span_starts[span_idx])
    stops = np.minimum(
        schedule.served(queues[span_idx], turns + 1),
        (span_starts + span_lengths)[span_idx],
    )
    return span_idx, turns, starts, stops - starts
