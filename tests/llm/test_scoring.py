"""Test word-count scoring against a brute-force reference, and the context-mixing model on held-out text."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from millrace.llm import context_mixing
from millrace.llm.context_mixing import score_by_context_mixing, train_context_mixer
from millrace.llm.word_counts import count_words, score_by_word_counts
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, collect_tuples

TRAINING_ROWS = [
    *((n, generate_text(n, 60)) for n in range(60)),
    (60, "CAPITALS Éclair " + "long" * 30),
    *make_edge_case_rows(),
]


def tokenize_text(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), "end"]


@pytest.fixture(scope="module")
def model(spark):
    return train_context_mixer(make_documents_df(spark, TRAINING_ROWS))


def compute_bits_per_byte(spark, model, texts):
    scored_df = score_by_context_mixing(
        make_documents_df(spark, enumerate(texts)), model
    )
    return [
        rate
        for _, rate in sorted(
            collect_tuples(scored_df.select("document.doc_id", "bits_per_byte"))
        )
    ]


@pytest.mark.parametrize(
    "training, common_words", [(TRAINING_ROWS, 50), (TRAINING_ROWS, 100_000), ([], 50)]
)
def test_word_scores_do_not_depend_on_which_words_are_broadcast(
    spark, training, common_words
):
    token_counts = Counter(
        token for _, text in training for token in tokenize_text(text)
    )
    rows = [
        (1, generate_text(500, 80)),
        (2, "capitals éclair never-seen " + "long" * 30),
        *make_edge_case_rows(),
    ]

    def compute_expected_scores(tokens):
        probabilities = (
            (token_counts[token] + 1) / (token_counts.total() + len(token_counts) + 1)
            for token in tokens
        )
        return (
            len(tokens),
            sum(token in token_counts for token in tokens),
            sum(map(math.log10, probabilities)),
        )

    scored_df = score_by_word_counts(
        make_documents_df(spark, rows),
        count_words(make_documents_df(spark, training)),
        common_words,
    )
    assert_rows_equal(
        scored_df.select("document.doc_id", "n_tokens", "n_known", "log10_probability"),
        [
            (doc_id, *compute_expected_scores(tokenize_text(text)))
            for doc_id, text in rows
        ],
    )


def test_held_out_text_has_fewer_bits_per_byte_than_shuffled_or_foreign_text(
    spark, model
):
    text = generate_text(500, 400)
    held_out_bpb, shuffled_bpb, foreign_bpb = compute_bits_per_byte(
        spark,
        model,
        [
            text,
            "".join(random.Random(0).sample(text, len(text))),
            generate_text(1, 400, "de"),
        ],
    )
    char_entropy = -sum(
        count * math.log2(count / len(text)) for count in Counter(text).values()
    ) / len(text)
    assert (
        held_out_bpb
        < 0.55 * char_entropy
        < char_entropy
        < min(shuffled_bpb, foreign_bpb)
    )


def test_learned_weights_outperform_uniform_weights(spark, model):
    texts = [generate_text(500, 2000)]
    baseline_model = replace(model, parameters=context_mixing._initial_parameters())
    assert compute_bits_per_byte(spark, model, texts) < compute_bits_per_byte(
        spark, baseline_model, texts
    )


@pytest.mark.parametrize("context", [b"thing", b"\n\n\n\n\n", b"\xff\x00abc"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    )
    bits = context_mixing._NgramCostCache(model).of(ngrams)
    assert (0.5**bits).sum() == pytest.approx(1)


def test_document_cost_is_sum_of_byte_costs_regardless_of_adjacent_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, "x " * 2_200_000), (2, " THING\n\ning ")]
    cost_cache = context_mixing._NgramCostCache(model)

    def compute_expected_scores(text):
        padded_text = b"\n" * 5 + b" ".join(tokenize_text(text)[:-1]) + b"\n"
        ngram_counts = Counter(
            padded_text[start : start + 6] for start in range(len(padded_text) - 5)
        )
        ngram_ids, counts = np.array(
            sorted(
                (int.from_bytes(ngram, "little"), count)
                for ngram, count in ngram_counts.items()
            )
        ).T
        bits = cost_cache.of(ngram_ids) @ counts
        return (
            ngram_counts.total(),
            bits,
            bits / ngram_counts.total(),
            -bits * math.log10(2),
        )

    scored_df = score_by_context_mixing(
        make_documents_df(spark, rows).coalesce(1), model
    )
    assert_rows_equal(
        scored_df.select("document.doc_id", *scored_df.columns[1:]),
        [(doc_id, *compute_expected_scores(text)) for doc_id, text in rows],
    )


def test_empty_model_gives_eight_bits_per_byte_and_empty_input_returns_no_rows(
    spark, model
):
    empty_df = make_documents_df(spark, [])
    assert compute_bits_per_byte(
        spark, train_context_mixer(empty_df), ["any text", None]
    ) == [8, 8]
    assert_rows_equal(score_by_context_mixing(empty_df, model), [])
    assert_rows_equal(score_by_word_counts(empty_df, count_words(empty_df)), [])
