"""Near-duplicate detection using SimHash over word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from xxhash import xxh64_intdigest

from millrace.llm.hamming import hamming_links
from millrace.llm.rows import (
    DOCUMENT_KEY,
    stage_and_clean_up,
    document_key,
    join_lookup_with_salting,
    stage,
)
from millrace.operators.graph import connected_components

# Matches the seed of Spark's xxhash64, so fingerprints can also be computed in SQL.
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: a bit is set if it is set in more than half of the shingle hashes.

    The text is split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle is counted.
    A text with fewer than ``shingle_words`` words forms a single shingle, and a text with no words returns 0.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    bounds = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")),
            [len(normalized)],
        ]
    )
    width = min(shingle_words, len(bounds) - 1)
    starts = bounds[:-width] + 1
    stops = bounds[width:]
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = zip(starts[batch_slice].tolist(), stops[batch_slice].tolist())
        hashes = np.array(
            [
                xxh64_intdigest(normalized[start:stop], _SEED)
                for start, stop in shingles
            ],
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(starts)).view(np.int64).item()


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the `simhash` of ``text``) and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the minimum id in the
    connected component. Null and blank texts have fingerprint 0, which is linked like any other. Duplicate rows are
    preserved. The component id is null only if all ids in the group are null. Empty input returns no rows.
    """
    fingerprints, row_count, representatives = _find_group_representatives(
        docs, shingle_words, max_distance
    )
    components = representatives.select(
        "fingerprint", col("leader.doc_id").alias("component_id")
    )
    return join_lookup_with_salting(
        fingerprints, row_count, components, ["fingerprint"]
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the minimum id in each group from `find_near_duplicate_groups`.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    _, _, representatives = _find_group_representatives(
        docs, shingle_words, max_distance
    )
    keys_to_keep = representatives.filter(
        col("fingerprint") == col("leader.fingerprint")
    ).select("leader.*")
    keyed_docs = docs.select(
        *document_key(), struct("*").alias("document")
    ).dropDuplicates(DOCUMENT_KEY)
    return keyed_docs.join(keys_to_keep, DOCUMENT_KEY, "left_semi").select("document.*")


def _find_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, int, DataFrame]:
    """Return per-row fingerprints, the row count, and each distinct fingerprint's group representative (``leader``)."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    texts = docs.select(
        "doc_id", *document_key(), col("text").cast("binary").alias("text")
    )
    schema = texts.drop("text").withColumn("fingerprint", lit(None).cast("long")).schema
    fingerprints, row_count = stage(
        texts.mapInArrow(
            partial(_fingerprint_batches, shingle_words=shingle_words), schema
        )
    )
    edges, _ = stage_and_clean_up(partial(hamming_links, fingerprints, max_distance))
    labels = connected_components(edges).toDF("fingerprint", "label")
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", *DOCUMENT_KEY, "fingerprint"
    )
    first_docs = fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    labelled = first_docs.join(labels, "fingerprint", "left").withColumn(
        "label", coalesce("label", "fingerprint")
    )
    labelled, distinct_count = stage(labelled)
    representatives = labelled.groupBy("label").agg(F.min("first").alias("leader"))
    representative_lookup, _ = stage(
        join_lookup_with_salting(
            labelled.drop("first"), distinct_count, representatives, ["label"]
        ).drop("label")
    )
    return fingerprints, row_count, representative_lookup


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            simhash(text.as_py() or b"", shingle_words) for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )
