"""Test suffix arrays and repeated span removal against brute-force implementations."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from millrace.llm.queries import repeated_span_report
from millrace.llm.repeated_spans import (
    find_repeated_spans,
    remove_repeated_passages,
    remove_repeated_spans,
)
from millrace.llm.suffix_arrays import (
    SEPARATOR,
    build_lcp_array,
    find_duplicates_across_runs,
    suffix_array,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import SMALL_GROUP_SPLIT_CONF, assert_rows_equal, settings


@examples(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 255, SEPARATOR]), min_size=1, max_size=90),
    st.integers(1, 4),
)
def test_suffix_and_lcp_arrays_match_brute_force(symbols, copies):
    symbols = symbols * copies
    suffix_offsets = suffix_array(np.array(symbols, np.int16))
    suffixes = [symbols[start:] for start in suffix_offsets]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert (
        build_lcp_array(np.array(symbols, np.int16), suffix_offsets).tolist()
        == expected_lcp
    )


@examples(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 30)), min_size=1, max_size=7))
def test_merge_finds_duplicate_keys_across_sorted_runs(key_sets):
    record_dtype = np.dtype([("key", "i8"), ("run", "i8")])
    runs = [
        np.array([(key, run_id) for key in sorted(run)], record_dtype)
        for run_id, run in enumerate(key_sets)
    ]
    expected = [
        (key, run_id)
        for run_id, run in enumerate(key_sets)
        for key in run
        if sum(key in key_set for key_set in key_sets) > 1
    ]
    assert sorted(find_duplicates_across_runs(runs).tolist()) == sorted(expected)


def find_spans_brute_force(rows, size):
    texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        text[start : start + size]
        for text in texts
        for start in range(len(text) - size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if ngram_counts[text[start : start + size]] > 1:
                repeat_mask[start : start + size] = b"x" * size
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(text),
        ]
        yield doc_id, spans, [
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]


def assert_spans_match_brute_force(spark, rows, size, **options):
    spans_df = find_repeated_spans(make_documents_df(spark, rows), size, **options)
    assert_rows_equal(
        spans_df.select("document.doc_id", "spans", "kept"),
        find_spans_brute_force(rows, size),
    )


def test_detects_repeats_of_400_bytes_but_not_399(spark):
    at_threshold = generate_text(1, 200)[:400]
    below_threshold = generate_text(2, 200)[:399]
    split_text = generate_text(3, 200)[:600]
    rows = [
        (1, f"<{at_threshold}>"),
        (2, f"({at_threshold})"),
        (3, f"<{below_threshold}>"),
        (4, f"({below_threshold})"),
        (5, "a" * 401),
        (6, "b" * 400),
    ]
    rows += [
        (7, split_text[:300]),
        (8, split_text[300:]),
        (9, split_text),
        (10, "again " * 30_000),
        (11, generate_text(11, 70) * 2),
    ]
    assert_spans_match_brute_force(
        spark,
        [
            *rows,
            (12, generate_text(903, 30_000)[65_300:66_000]),
            *make_edge_case_rows(),
        ],
        400,
    )


def test_frequent_passage_is_merged_across_many_shards(spark):
    rng = random.Random(0)
    passage = generate_text(0, 12)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(30)))

    rows = [
        (
            n,
            generate_noise()
            + (passage if n % 3 == 0 else generate_text(n, 9))
            + generate_noise(),
        )
        for n in range(240)
    ]
    with settings(spark, SMALL_GROUP_SPLIT_CONF):
        assert_spans_match_brute_force(spark, rows, 48, shard_bytes=300)


@pytest.mark.parametrize("size", [1, 12])
def test_spans_of_any_length_are_exact_with_one_segment_per_shard(spark, size):
    rng = random.Random(size)
    assert_spans_match_brute_force(
        spark,
        [(n, "".join(rng.choices("aé", k=40)) + chr(65 + n)) for n in range(12)],
        size,
        shard_bytes=1,
    )


def test_span_removal_drops_partial_utf8_characters_and_emptied_rows(spark):
    rows = [
        (1, "one éSHARED TEXT🔧 end"),
        (2, "two ũSHARED TEXT🔨 fin"),
        (3, "all of this"),
        (4, "all of this"),
    ]
    docs_df = make_documents_df(spark, [*rows, (5, None), (6, "")])
    deduplicated_df = remove_repeated_spans(docs_df, 10)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, "one  end"), (2, "two  fin"), (5, None), (6, "")],
    )


def test_removes_passages_of_at_least_51_words_or_400_bytes(spark):
    def make_passage(prefix, num_words):
        return " ".join(f"{prefix}{n:04}" for n in range(num_words))

    removed = [make_passage("a", 51), make_passage("b", 99).replace(" ", "")[:400]]
    retained = [make_passage("c", 50), "d" + "検" * 83]
    rows = [
        (n, template.format(text))
        for n, text in enumerate(removed + retained)
        for template in ("<{}>", "({})")
    ]
    rows += [
        (5, f"é{make_passage('e', 51)}🔧"),
        (6, f"ũ{make_passage('e', 51)}🔨"),
        *make_edge_case_rows(),
    ]
    expected = [
        (n, text[0] + text[-1] if n in (0, 1) else text)
        for n, text in rows
        if n not in (5, 6, 904)
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_removes_51_word_passages_regardless_of_word_length(spark):
    rng = random.Random(0)

    def make_passage(num_words, word_length):
        return " ".join(
            "".join(rng.choices("abcdefgh", k=word_length)) for _ in range(num_words)
        )

    passages = [
        make_passage(51, 1),
        make_passage(51, 3),
        make_passage(50, 1),
        make_passage(50, 3),
    ]
    rows = [
        (n, template.format(text))
        for n, text in enumerate(passages)
        for template in ("<{}>", "({})")
    ]
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(n, text[0] + text[-1] if n < 2 else text) for n, text in rows],
    )


@examples(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([SEPARATOR, 257, 511, 512, 70_000, 1 << 20]),
        min_size=1,
        max_size=60,
    )
)
def test_suffix_and_lcp_arrays_support_word_ids(symbols):
    symbols = symbols * 2
    suffix_offsets = suffix_array(np.array(symbols, np.int32))
    suffixes = [symbols[start:] for start in suffix_offsets]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert (
        build_lcp_array(np.array(symbols, np.int32), suffix_offsets).tolist()
        == expected_lcp
    )


def find_passages_brute_force(rows, size):
    tokenized_texts = [tuple((text or "").encode().split()) for _, text in rows]
    ngram_counts = Counter(
        words[start : start + size]
        for words in tokenized_texts
        for start in range(len(words) - size + 1)
    )
    for words in tokenized_texts:
        repeat_mask = bytearray(len(words))
        for start in range(len(words) - size + 1):
            if ngram_counts[words[start : start + size]] > 1:
                repeat_mask[start : start + size] = b"x" * size
        yield [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]


def assert_passages_match_brute_force(spark, rows, **options):
    spans_df = find_repeated_spans(
        make_documents_df(spark, rows), 400, min_words=51, **options
    )
    expected = [
        (*row, passages)
        for row, passages in zip(
            find_spans_brute_force(rows, 400), find_passages_brute_force(rows, 51)
        )
    ]
    assert_rows_equal(
        spans_df.select("document.doc_id", "spans", "kept", "passages"), expected
    )


def test_passages_are_exact_across_shards_and_in_very_long_texts(spark):
    passage = generate_text(0, 60).split()
    long_doc_words = generate_text(1, 66_000).split()
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text(n, n % 9),
                    *passage[n % 7 : 60 - n % 5],
                    generate_text(n + 99, n % 4),
                ]
            ),
        )
        for n in range(2, 60)
    ]
    rows += [
        (60, " ".join(long_doc_words)),
        (61, "\n" + "\t \x0b".join(long_doc_words[65_500:65_600])),
        (62, "a" * 401),
        (63, "a " * 52),
    ]
    assert_passages_match_brute_force(
        spark, [*rows, *make_edge_case_rows()], shard_bytes=1000
    )


def test_texts_below_min_words_have_no_passages(spark):
    assert_passages_match_brute_force(
        spark, [(1, " " * 500), (2, generate_text(2, 50)), (3, generate_text(2, 50))]
    )


def test_report_includes_passages_below_the_byte_threshold(spark, tmp_path):
    at_min_words, below_min_words = (
        " ".join(f"{prefix}{n}" for n in range(num_words))
        for prefix, num_words in (("a", 51), ("b", 50))
    )
    rows = [
        (1, f"one {at_min_words} end"),
        (2, f"two {at_min_words} fin"),
        (3, f"one {below_min_words} end"),
        (4, f"two {below_min_words} fin"),
    ]
    make_documents_df(spark, rows).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (n, len(text), 0, 0, sha256(text.encode()).hexdigest(), n < 3, 51 * (n < 3))
        for n, text in rows
    ]
    assert_rows_equal(repeated_span_report(spark, str(tmp_path)), expected)


def test_empty_input_has_no_repeated_spans(spark):
    assert_spans_match_brute_force(spark, [], 400)
    assert_rows_equal(remove_repeated_passages(make_documents_df(spark, [])), [])


def test_uses_shuffle_join_when_spans_exceed_broadcast_limit(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("millrace.llm.rows.MAX_BROADCAST_BYTES", 100)
    rows = [(1, "one same text"), (2, "the same text"), (3, None)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spans_df = find_repeated_spans(make_documents_df(spark, rows), 8)
        spans_df.explain()
        assert_rows_equal(
            spans_df.select("document.doc_id", "spans", "kept"),
            find_spans_brute_force(rows, 8),
        )
    assert "Broadcast" not in capsys.readouterr().out
