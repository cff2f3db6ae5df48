"""Queries that run each operator with production settings on a corpus directory and return a verifiable report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_or,
    coalesce,
    col,
    crc32,
    get,
    greatest,
    length,
    lit,
    log,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from millrace.llm.context_mixing import code_length, train_context_mixer
from millrace.llm.decontamination import flag_contaminated
from millrace.llm.language import build_dictionaries, identify_languages
from millrace.llm.near_duplicates import find_near_duplicate_groups
from millrace.llm.neighbors import build_index, nearest_neighbors
from millrace.llm.packing import pack_documents
from millrace.llm.repeated_spans import find_repeated_spans
from millrace.llm.sharding import assign_shards
from millrace.llm.tokens import Vocabulary
from millrace.llm.urls import ALLOW, BLOCK, classify_urls, mine_rules
from millrace.llm.word_counts import count_words, score_by_word_counts

SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
REPEAT_BYTES = 400
PASSAGE_WORDS = 51
SEQUENCE_TOKENS = 4096
SHARDS = 24
NEIGHBORS = 10
QUERY_ID_INTERVAL = 100
LISTED_URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary for sequence packing. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary.from_file(path, end_id=2, by_word=True)


def embedding_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 approximate nearest neighbors of each id divisible by 100, with the measured index recall."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    index = build_index(embeddings, NEIGHBORS)
    neighbors = nearest_neighbors(
        index, embeddings.filter(col("vec_id") % QUERY_ID_INTERVAL == 0), NEIGHBORS
    )
    return neighbors.withColumn("index_recall", lit(index.recall))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and word-count models fit on 6/7 of the corpus."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", _in_fold(2, of=7).alias("held_out")
    )
    train_docs = docs.filter(~col("held_out"))
    word_counts = count_words(train_docs)
    scored_docs = docs.withColumn(
        "mixed", code_length(col("text"), train_context_mixer(train_docs))
    )
    return score_by_word_counts(scored_docs, word_counts).select(
        "document.doc_id",
        "document.held_out",
        "n_tokens",
        "n_known",
        lit(word_counts.tokens).cast("long").alias("train_tokens"),
        col("log10_probability").alias("base_score"),
        col("document.mixed.log10_probability").alias("score"),
        "document.mixed.bits_per_byte",
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 byte-balanced shards, stratified by language, source and length, grouping equal texts."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text_bytes) + 8).cast("long").alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    assigned = assign_shards(
        docs, ["lang", "source", log("size")], "size", SHARDS, group="text_hash"
    )
    return assigned.select(
        "document.doc_id",
        "document.size",
        "document.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL using the listed rules and rules mined from pages labelled toxic or low quality."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    is_low_quality = col("quality") == 0
    is_toxic = col("toxic") == 1
    labels = read_table(spark, sf_dir, "labels").groupBy(col("doc_id").alias("page_id"))
    labels = labels.agg(bool_or(greatest(is_low_quality, is_toxic)).alias("bad"))
    classified = classify_urls(
        pages, LISTED_URL_RULES, mine_rules(pages.join(labels, "page_id"))
    )
    return classified.select(
        "page.page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on 2/3 of the corpus. ``score`` is the prediction margin."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(1, of=3).alias("held_out")
    )
    predictions = identify_languages(
        docs, build_dictionaries(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "document.doc_id",
        "document.held_out",
        "lang_pred",
        col("margin").alias("score"),
        "rejected",
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_span_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is duplicated elsewhere, with a SHA-256 digest of the remaining bytes.

    The last two columns report repeated passages of over 50 words, including those below the removal byte threshold.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    repeated_spans = find_repeated_spans(docs, REPEAT_BYTES, min_words=PASSAGE_WORDS)
    repeated_words = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    num_bytes = coalesce(octet_length("document.text"), lit(0)).cast("long")
    # Cast to string so array_join can concatenate in one step. The cast does not validate or alter the bytes.
    retained_bytes = array_join(col("kept").cast("array<string>"), "").cast("binary")
    return repeated_spans.select(
        "document.doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length(retained_bytes)).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(retained_bytes, 256).alias("kept_sha256"),
        (size("passages") > 0).alias("has_repeated_passage"),
        repeated_words.alias("n_repeated_words"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items, and most similar item."""
    flagged = flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    best_match = get("matches", 0)
    return flagged.select(
        "document.doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents using the corpus's source distribution, and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, sf_dir, "documents"), word_vocabulary(), SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
