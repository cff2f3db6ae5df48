"""Test benchmark contamination detection against a brute-force comparison of every window with every item."""

import random
import re

import pytest
from pyspark.sql.functions import inline
from xxhash import xxh64_intdigest

from millrace.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, watched


def make_benchmark_df(spark, items):
    return with_conflicting_columns(frame(spark, "item_id long, text string", items))


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_shingles(words, width):
    width = min(width, len(words))
    return [
        " ".join(words[start : start + width])
        for start in range(len(words) - width + 1)
    ]


def compute_reference_simhash(shingles):
    weighted_hashes = [
        (xxh64_intdigest(shingle.encode(), 42), len(shingle)) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if sum(
            weight * (2 * (digest >> bit & 1) - 1) for digest, weight in weighted_hashes
        )
        > 0
    )


def find_matches_brute_force(text, items, config):
    words, matches_by_item = tokenize_words(text), {}
    for item_id, item_words in (
        (item_id, tokenize_words(item_text))
        for item_id, item_text in items
        if tokenize_words(item_text)
    ):
        item_shingles = make_shingles(item_words, config.shingle_words)
        for start in range(max(len(words) - len(item_words), 0) + 1):
            window_shingles = make_shingles(
                words[start : start + len(item_words)], config.shingle_words
            )
            similarity = sum(map(len, {*window_shingles} & {*item_shingles})) / sum(
                map(len, {*window_shingles, *item_shingles})
            )
            if similarity >= config.min_similarity:
                if (
                    distance := (
                        compute_reference_simhash(window_shingles)
                        ^ compute_reference_simhash(item_shingles)
                    ).bit_count()
                ) <= config.radius:
                    matches_by_item.setdefault(item_id, []).append(
                        (-similarity, item_id, start, distance)
                    )
    return [
        {
            "item_id": item_id,
            "first_word": start,
            "distance": distance,
            "similarity": -neg_similarity,
        }
        for neg_similarity, item_id, start, distance in sorted(
            map(min, matches_by_item.values())
        )
    ]


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(2, 0.5, radius=11, blocks=4, part_rows=500)],
    ids=["usual", "loose"],
)
def test_contamination_search_matches_brute_force(spark, search):
    rng = random.Random(0)
    items = [
        *((n, generate_text(n, 12 + 9 * n)) for n in range(7)),
        (7, "A rare pair"),
        (8, None),
        (9, "?!"),
        (1, generate_text(1, 21)),
    ]

    def make_leaked_text(num_edits):
        words = rng.choice(items[:7])[1].split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = "changed"
        return " ".join(words)

    rows = [
        (
            n,
            f"{generate_text(100 + n, n % 40)} {make_leaked_text(n % 4)} {generate_text(200 + n, n % 3)}",
        )
        for n in range(60)
    ]
    rows += [
        (60, items[2][1].upper().replace(" ", ",\n")),
        (61, f"{items[0][1]} a rare pair {items[0][1]}"),
    ]
    rows += [
        (62, items[3][1][:-30]),
        rows[0],
        (None, items[4][1]),
        *(row for row in make_edge_case_rows() if row[0] != 903),
    ]
    expected = [
        (doc_id, find_matches_brute_force(text, items, search)) for doc_id, text in rows
    ]
    assert any(
        0 < match["similarity"] < 1 for _, matches in expected for match in matches
    )
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), search
    )
    assert_rows_equal(flagged_df.select("document.doc_id", "matches"), expected)


def test_truncated_and_edited_items_are_flagged_by_similarity_alone(spark):
    items = [(n, generate_text(n, 50 + n)) for n in range(40)]
    rows = []
    expected = []
    for item_id, item_text in items:
        words = item_text.split()
        edited = [*words[:item_id], "changed", *words[item_id + 1 :]]
        for variant in (
            words[:-1],
            words[3:],
            words[2:-2],
            words[:20],
            words[:3],
            edited,
        ):
            doc_shingles = {*make_shingles(variant, 5)}
            item_shingles = {*make_shingles(words, 5)}
            if (
                similarity := sum(map(len, doc_shingles & item_shingles))
                / sum(map(len, doc_shingles | item_shingles))
            ) >= 0.8:
                expected.append((len(rows), item_id, similarity))
            rows.append((len(rows), " ".join(variant)))
    assert len(expected) > 3 * len(items)
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    matches_df = flagged_df.select("document.doc_id", inline("matches"))
    assert_rows_equal(matches_df.select("doc_id", "item_id", "similarity"), expected)


def test_drops_long_document_with_trailing_leak_without_python_udfs(spark, tmp_path):
    item_text = generate_text(1, 30)
    docs_df = make_documents_df(
        spark, [(1, f"{generate_text(2, 30_000)} {item_text}"), *make_edge_case_rows()]
    )
    with watched(spark, tmp_path / "log") as activity:
        clean_df = drop_contaminated(
            docs_df, make_benchmark_df(spark, [(None, item_text)])
        )
        assert_rows_equal(clean_df.select("doc_id", "text"), make_edge_case_rows())
    assert clean_df.dtypes == docs_df.dtypes
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(activity.plans)
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "an item")]), ([(1, "a text")], [])])
def test_empty_corpus_or_benchmark_flags_nothing(spark, rows, items):
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows_equal(flagged_df.select("matches"), [([],)] * len(rows))
