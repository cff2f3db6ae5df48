"""Test token IDs against the tokenizer, and packing against a token-by-token round-robin simulation."""

from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm.packing import RoundRobin, assemble_sequences, pack_documents
from millrace.llm.queries import word_vocabulary
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, frame, collect_tuples

EDGE_CASE_FRAGMENTS = [
    *"aZéÉßÿΣİ'.,!-;<>|$7 \t\n\x0b\x1c\x85\u00a0\u0301\u2003検🔧",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "thing",
]


@pytest.fixture(scope="module")
def vocabulary():
    return word_vocabulary()


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


@pytest.fixture(scope="module", params=[True, False], ids=["by_word", "whole"])
def encode(request, vocabulary):
    return replace(vocabulary, by_word=request.param).encoder(np.dtype("<u4"))


@examples(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(encode, ids_of, texts):
    encoded = encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


@examples(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 80)), min_size=1, max_size=5)
)
def test_positions_match_deficit_round_robin(queues):
    stream = []
    deficits = [0] * len(queues)
    consumed = [0] * len(queues)
    while len(stream) < sum(num_tokens for num_tokens, _ in queues):
        for queue, (num_tokens, quantum_eighths) in enumerate(queues):
            deficits[queue] += Fraction(quantum_eighths, 8)
            while deficits[queue] >= 1 and consumed[queue] < num_tokens:
                stream.append((queue, consumed[queue]))
                deficits[queue] -= 1
                consumed[queue] += 1
    num_tokens, quantum_eighths = np.array(queues).T
    assert RoundRobin(num_tokens, quantum_eighths / 8).position(
        *np.array(stream).T
    ).tolist() == list(range(len(stream)))


def test_every_token_is_packed_once_and_only_the_last_sequence_is_short(
    spark, vocabulary, ids_of
):
    rows = [
        *(
            (n, generate_text(n, 20 * n), ["a", "a", "b", None, f"rare{n}"][n % 5])
            for n in range(40)
        )
    ]
    rows += [(*row, "a") for row in make_edge_case_rows()]
    docs_df = make_documents_df(spark, rows, "source string")
    packed_df = pack_documents(docs_df, vocabulary, 512)
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    end = 0
    token_counts = Counter()
    for chunk in chunks:
        assert (
            chunk.sequence_id * 512 + chunk.offset == end
            and chunk.offset + chunk.length <= 512
        )
        assert len(chunk.ids) == 4 * chunk.length > 0
        end += chunk.length
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        token_counts.update(
            (chunk.doc_id, chunk.doc_tokens, *token)
            for token in enumerate(ids, chunk.start)
        )
    encoded = [(doc_id, ids_of(text)) for doc_id, text, _ in rows]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert_rows_equal(
        pack_documents(docs_df.repartition(3), vocabulary, 512),
        collect_tuples(packed_df),
    )


def test_every_window_matches_target_mixture_until_a_source_is_exhausted(
    spark, vocabulary
):
    docs_df = make_documents_df(
        spark,
        [(n, generate_text(n, 50), "abc"[n % 3]) for n in range(60)],
        "source string",
    ).repartition(3)
    windows = defaultdict(Counter)
    for chunk in pack_documents(
        docs_df, vocabulary, 100, {"a": 0.605, "b": 0.3}
    ).collect():
        windows[chunk.sequence_id][chunk.source] += chunk.length
    last_seq_a, last_seq_b = (
        max(seq_id for seq_id, window in windows.items() if window[source])
        for source in "ab"
    )
    assert 20 < last_seq_a < last_seq_b - 5
    for seq_id in {*range(last_seq_b)} - {last_seq_a}:
        targets, tolerance = (
            ((60.5, 30, 9.5), 2) if seq_id < last_seq_a else ((0, 76, 24), 8)
        )
        assert all(
            abs(windows[seq_id][source] - target) <= tolerance
            for source, target in zip("abc", targets)
        )
    assert (
        abs(
            sum(windows[seq_id]["c"] for seq_id in range(last_seq_a)) - 9.5 * last_seq_a
        )
        <= 1
    )
    with pytest.raises(ValueError, match="no room"):
        pack_documents(docs_df, vocabulary, 100, {"a": 1.0})


def test_many_small_sources_get_proportional_share_of_every_window(
    spark, vocabulary, ids_of
):
    text = " ".join(["the"] * 39)
    sources = ["large"] * 150 + [None, "", *(f"small{n}" for n in range(298))]
    docs_df = make_documents_df(
        spark,
        [(n, text, source) for n, source in enumerate(sources * 2)],
        "source string",
    )
    windows = defaultdict(Counter)
    for chunk in pack_documents(docs_df, vocabulary, 2 * len(sources)).collect():
        windows[chunk.sequence_id][chunk.source] += chunk.length
    assert windows == {
        seq_id: Counter(sources * 2) for seq_id in range(len(ids_of(text)))
    }


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    def serialize_ids(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    chunks = [
        (0, 2, 1, serialize_ids(9)),
        (0, 0, 2, serialize_ids(70_000, 8)),
        (1, 0, 2, serialize_ids(5, 6)),
    ]
    sequences_df = assemble_sequences(
        frame(spark, "sequence_id long, offset long, length long, ids binary", chunks),
        4,
        1,
    )
    assert_rows_equal(
        sequences_df,
        [
            (0, 3, serialize_ids(70_000, 8, 9, 1), [0, 2]),
            (1, 2, serialize_ids(5, 6), [0]),
        ],
    )


def test_empty_input_produces_no_chunks(spark, vocabulary):
    assert_rows_equal(
        pack_documents(make_documents_df(spark, [], "source string"), vocabulary), []
    )
