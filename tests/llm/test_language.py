"""Test language identification accuracy on held-out texts."""

import pytest

from millrace.llm.language import (
    build_dictionaries,
    drop_unidentified,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, collect_tuples


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(40)
    ]
    return make_documents_df(
        spark,
        [*rows, *[rows[0]] * 60, (1, None, "xx"), (2, "123", "yy"), (3, "words", None)],
        "lang string",
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return build_dictionaries(labelled)


def test_identifies_held_out_texts_regardless_of_case_or_label(spark, dictionaries):
    rows = [
        (n, generate_text(n, n % 90 + 15, lang), lang)
        for lang in SYLLABLES
        for n in range(100, 160)
    ]
    rows += [
        (1, generate_text(7, 50).upper().replace(" ", "!! "), "en"),
        (2, generate_text(8, 60, "de") + " " + generate_text(9, 9000), "en"),
    ]
    predictions_df = identify_languages(
        make_documents_df(
            spark, [(*row, "fr") for row in rows], "truth string, lang string"
        ),
        dictionaries,
    )
    for true_lang, predicted_lang, margin, rejected in collect_tuples(
        predictions_df.select("document.truth", "lang_pred", "margin", "rejected")
    ):
        assert predicted_lang == true_lang and 0 < margin <= 1 and not rejected


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(
    spark, dictionaries
):
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, None), (2, ""), (3, "12 + 3"), (4, "検査")]),
        dictionaries,
    )
    assert_rows_equal(
        predictions_df.drop("document"), [*[("und", 0, True)] * 3, ("de", 0, True)]
    )


def test_drops_low_margin_documents_and_leaves_others_unchanged(spark, dictionaries):
    identifiable_rows = [
        row
        for row in make_edge_case_rows()
        if row[1] and row[1].isascii() and row[1].strip()
    ]
    docs_df = make_documents_df(spark, make_edge_case_rows())
    identified_df = drop_unidentified(docs_df, dictionaries)
    assert identified_df.dtypes == docs_df.dtypes
    assert_rows_equal(identified_df.select("doc_id", "text"), identifiable_rows)
    assert_rows_equal(
        drop_unidentified(docs_df, {**dictionaries, "twin": dictionaries["en"]}), []
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(labelled):
    small_dicts = build_dictionaries(labelled, samples=5, sample_chars=40)
    assert small_dicts == build_dictionaries(
        labelled.repartition(5), samples=5, sample_chars=40
    )
    assert small_dicts.keys() == SYLLABLES.keys() and all(
        len(content.decode()) <= 206 for content in small_dicts.values()
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        build_dictionaries(labelled, max_languages=2)


def test_handles_single_dictionary_no_dictionaries_and_empty_input(spark, dictionaries):
    docs_df = make_documents_df(spark, [(1, generate_text(500, 60))])
    empty_df = make_documents_df(spark, [], "lang string")
    assert_rows_equal(
        identify_languages(docs_df, {"en": dictionaries["en"]}).select(
            "lang_pred", "rejected"
        ),
        [("en", False)],
    )
    assert_rows_equal(
        identify_languages(docs_df, build_dictionaries(empty_df)).drop("document"),
        [("und", 0, True)],
    )
    assert_rows_equal(identify_languages(empty_df, dictionaries), [])
