"""Test the pipeline stages on synthetic cases and the report queries on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from millrace.llm import queries
from millrace.scratch import save
from tests.llm.corpus import SYLLABLES, make_documents_df, generate_text
from tests.llm.test_near_duplicates import UINT64_MASK, compute_reference_simhash
from tests.llm.test_repeated_spans import (
    find_spans_brute_force,
    find_passages_brute_force,
)
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    frame,
    collect_tuples,
    watched,
)

METADATA_SCHEMA = "lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def sample(folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_each_stage_removes_only_its_targeted_content(spark, tmp_path):
    passage = generate_text(100, 90)
    benchmark_text = generate_text(101, 25)
    clean_docs = {
        n: (generate_text(n, 1500, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 4)
    }
    clean_docs |= {
        None: (generate_text(50, 100), None),
        51: (generate_text(51, 30_000), "en"),
    }
    dirty_texts = {
        20: None,
        21: "12 34",
        22: clean_docs[0][0],
        23: clean_docs[3][0] + " more",
        26: f"{generate_text(26, 80)} {benchmark_text}",
    }
    dirty_texts |= {
        24: f"{generate_text(24, 150)}({passage})",
        25: f"[{passage}]{generate_text(25, 150)}",
    }
    short_passage = " ".join(
        word[:5].ljust(5, "e") for word in generate_text(102, 52).split()
    )
    dirty_texts |= {
        27: f"{generate_text(27, 150)}({short_passage})",
        28: f"[{short_passage}]{generate_text(28, 150)}",
    }
    all_docs = clean_docs | {n: (text, "en") for n, text in dirty_texts.items()}
    rows = [
        (n, text, lang, lang, text and len(text))
        for n, (text, lang) in all_docs.items()
    ]
    frame(spark, "item_id long, text string", [(0, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs_df = make_documents_df(spark, [*rows, rows[1]], METADATA_SCHEMA)
    expected_ids = Counter([*all_docs, 1])
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[20, 21], [1, 22, 23], [], [26]]
    ):
        input_df = docs_df
        docs_df = save(stage(spark, docs_df, str(tmp_path)))
        expected_ids -= Counter(dropped_ids)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(docs_df.select("doc_id"), zip(expected_ids.elements()))
    expected_texts = {n: text for n, (text, _) in clean_docs.items()} | {
        24: f"{generate_text(24, 150)}()",
        25: f"[]{generate_text(25, 150)}",
    }
    expected_texts |= {
        27: f"{generate_text(27, 150)}()",
        28: f"[]{generate_text(28, 150)}",
    }
    assert_rows_equal(
        docs_df.select("doc_id", "text", "n_chars"),
        [(n, text, len(text)) for n, text in expected_texts.items()],
    )
    assert_rows_equal(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
        .select("doc_id")
        .distinct(),
        zip(expected_texts),
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    make_documents_df(spark, [], METADATA_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    frame(spark, "item_id long, text string", []).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])


def test_identifies_language_of_held_out_documents(spark, folder, sample):
    rows = queries.document_languages(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id, 3) == 1 for doc_id in sample
    }
    is_correct = [
        row.lang_pred == sample[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_language_model_counts_only_training_split_and_scores_in_one_arrow_pass(
    spark, folder, sample, tmp_path
):
    with watched(spark, tmp_path / "log") as activity:
        rows = queries.language_model_scores(spark, folder).collect()
    assert "".join(activity.plans).count(") ArrowEvalPython") == 1
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id, 7) == 2 for doc_id in sample
    }
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert all(
        row.score < 0 and (row.held_out or row.n_known == row.n_tokens) for row in rows
    )


def test_fingerprints_are_reported_in_hexadecimal(spark, folder, sample):
    expected = [
        (doc_id, f"{compute_reference_simhash(row['text']) & UINT64_MASK:016x}")
        for doc_id, row in sample.items()
    ]
    assert_rows_equal(
        queries.near_duplicate_components(spark, folder).drop("component_id"), expected
    )


def test_span_report_digest_matches_retained_bytes(spark, folder, sample):
    def build_report_row(doc_id, spans, retained_chunks):
        total_bytes = len(sample[doc_id]["text"].encode())
        retained = b"".join(retained_chunks)
        return (
            doc_id,
            total_bytes,
            total_bytes - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )

    rows = [(n, row["text"]) for n, row in sample.items()]
    repeated_word_counts = [
        sum(passage["stop"] - passage["start"] for passage in passages)
        for passages in find_passages_brute_force(rows, 51)
    ]
    expected = [
        (*build_report_row(*span_row), count > 0, count)
        for span_row, count in zip(
            find_spans_brute_force(rows, 400), repeated_word_counts
        )
    ]
    assert_rows_equal(queries.repeated_span_report(spark, folder), expected)


def test_flags_verbatim_benchmark_leaks(spark, folder, sample):
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    expected = [
        (doc_id, any(item in row["text"] for item in items))
        for doc_id, row in sample.items()
    ]
    assert_rows_equal(
        queries.benchmark_contamination(spark, folder).select("doc_id", "contaminated"),
        expected,
    )


def test_every_document_is_assigned_to_one_shard(spark, folder, sample):
    rows = collect_tuples(queries.document_shards(spark, folder))
    contents = {doc_id: row["text"].encode() for doc_id, row in sample.items()}
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 8, zlib.crc32(text)) for n, text in contents.items()
    )
    assert {row[4] for row in rows} == set(range(queries.SHARDS))
