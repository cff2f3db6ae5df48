"""Compression-based language identification.

Each language has a zstandard dictionary of raw sample text. A text compresses best with the dictionary of its
own language, because that dictionary contains the most matching words.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    from_json,
    greatest,
    length,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

UNDETERMINED = "und"

# The fast strategy with a target length leaves literals uncompressed. Entropy coding would shrink them equally for
# every dictionary and weaken the signal. Short matches are enabled, and optional frame fields are omitted.
_COMPRESSION = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 4,
    "hash_log": 17,
    "chain_log": 16,
    "window_log": 19,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
    "write_dict_id": False,
}

_ONLY_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

# Texts are compressed in frames of this size. In a longer frame a text would match itself instead of the dictionary.
_FRAME_BYTES = 4096


def build_dictionaries(
    labelled_df: DataFrame,
    samples: int = 1000,
    sample_chars: int = 256,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from the ``text`` of its rows.

    Each dictionary holds the middle ``sample_chars`` characters of up to ``samples`` texts. Excerpts are sampled by
    hash and deduplicated, so the result is independent of row order. Rows with a null language or no letters are not
    sampled. The three limits bound the data collected and broadcast; exceeding ``max_languages`` raises ValueError.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull())
    lang_counts = dict(valid_df.groupBy("lang").count().take(max_languages + 1))
    if len(lang_counts) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    start = greatest(shiftright(length("text") - sample_chars, 1), lit(0)) + 1
    excerpt = substring("text", start, lit(sample_chars))
    key = shiftrightunsigned(xxhash64(excerpt), 1) / 2.0**63
    num_rows = from_json(lit(json.dumps(lang_counts)), "map<string, bigint>")[
        col("lang")
    ]
    # Oversample about 2x with a map-side filter to avoid shuffling all rows of a language to one task.
    sampled = valid_df.filter(
        (key * num_rows <= 2 * samples) & _has_letter(col("text"))
    ).select("lang", key, excerpt)
    excerpts = defaultdict(list)
    for lang, _, text in sorted(
        sampled.distinct().take((3 * samples + 64) * len(lang_counts))
    ):
        excerpts[lang].append(text)
    return {
        lang: _normalize_text(" ".join(texts[:samples]))
        for lang, texts in excerpts.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Return each row of ``docs`` as a ``document`` struct with the language of its full ``text``. Does not shuffle.

    ``lang_pred`` is the language with the smallest compressed size, with ties broken by name.
    ``margin``, from 0 to 1, is the fraction of bytes saved relative to the next best language, or to no dictionary
    if there is only one language. ``rejected`` is true when the margin is below ``min_margin``.

    Text that is null or has no letters is labelled ``und`` with margin 0 and rejected, as is all text if there are
    no dictionaries. Rows are classified independently, including duplicates, and empty input gives an empty result.
    """
    text = col("text")
    prediction = _smallest_encoding(
        docs.sparkSession, dictionaries, when(_has_letter(text), text)
    )
    return docs.select(struct("*").alias("document"), prediction.alias("guess")).select(
        "document",
        coalesce("guess.lang", lit(UNDETERMINED)).alias("lang_pred"),
        "guess.margin",
        (col("guess.lang").isNull() | (col("guess.margin") < min_margin)).alias(
            "rejected"
        ),
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Return the rows of ``docs`` that `identify_languages` does not reject, with all columns unchanged."""
    return (
        identify_languages(docs, dictionaries, min_margin)
        .filter(~col("rejected"))
        .select("document.*")
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _smallest_encoding(
    spark: SparkSession, dictionaries: Mapping[str, bytes], content: Column
) -> Column:
    languages = sorted(dictionaries)
    dicts_bc = spark.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages] + [b""] * (len(languages) == 1)
    )

    @arrow_udf("lang string, margin double")
    def smallest_encoding(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_compressor(dictionary) for dictionary in dicts_bc.value]
        for texts in batches:
            predictions = [
                _predict_language(text.as_py(), languages, compressors)
                for text in texts
            ]
            yield pa.array(
                predictions, pa.struct({"lang": pa.string(), "margin": pa.float64()})
            )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter and evaluate it twice.
    return smallest_encoding.asNondeterministic()(content)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_text(text: str) -> bytes:
    """Return the distinct lowercase words, space-delimited. Duplicates, digits and punctuation carry little signal."""
    return b" ".join(
        [
            b"",
            *dict.fromkeys(text.lower().encode().translate(_ONLY_LETTERS).split()),
            b"",
        ]
    )


def _predict_language(
    text: str | None, languages: list[str], compressors: list
) -> tuple[str | None, float]:
    if text is None or not languages:
        return None, 0.0
    content = _normalize_text(text)
    frames = [
        content[start : start + _FRAME_BYTES]
        for start in range(0, len(content), _FRAME_BYTES)
    ]
    sizes = [
        sum(len(compressor.compress(frame)) for frame in frames)
        for compressor in compressors
    ]
    best_index = min(range(len(languages)), key=sizes.__getitem__)
    best_size = sizes.pop(best_index)
    return languages[best_index], max(0.0, 1 - best_size / min(sizes))
