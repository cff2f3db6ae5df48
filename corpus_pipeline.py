"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the document schema. See the operator each stage calls for its
handling of nulls, duplicates and empty input; every stage accepts an empty corpus.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from millrace.llm.decontamination import drop_contaminated
from millrace.llm.language import build_dictionaries, drop_unidentified
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.packing import assemble_sequences, pack_documents
from millrace.llm.queries import (
    MAX_DIFFERING_BITS,
    REPEAT_BYTES,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    read_table,
    word_vocabulary,
)
from millrace.llm.repeated_spans import remove_repeated_passages
from millrace.scratch import create_scratch_path, scratch_scope
from millrace.session import build_session


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no identifiable language, using dictionaries built from labelled documents."""
    return drop_unidentified(docs, build_dictionaries(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages (400+ bytes or over 50 words), drop emptied documents and recompute ``n_chars``."""
    deduped = remove_repeated_passages(docs, REPEAT_BYTES)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed sequence segments with their token ids. Each sequence preserves the source mixture."""
    return pack_documents(docs, word_vocabulary(), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = create_scratch_path(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("sequences", help="new folder to write the sequences to")
    options = parser.parse_args()
    with scratch_scope():
        segments = run(build_session("corpus-pipeline"), options.corpus)
        assemble_sequences(segments, SEQUENCE_TOKENS).write.parquet(options.sequences)


if __name__ == "__main__":
    main()
