import math
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from staffweave.llm.arrays import sizes_to_offsets
from staffweave.llm.corpus import read_documents
from staffweave.llm.language_id import (
    identify_languages,
    filter_known_languages,
    fit_language_models,
)
from staffweave.llm.suffix_automaton import Lanes, SuffixAutomaton
from tests.llm.corpora import (
    SYLLABLES,
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abcd", min_size=1, max_size=30), min_size=1),
)
def test_automaton_phrase_counts_match_substring_search_across_lanes(reference, texts):
    texts = [*texts, reference * 3 + "a", "a" * 50]
    lanes = Lanes.of(
        np.frombuffer("".join(texts).encode(), np.uint8),
        sizes_to_offsets(list(map(len, texts))),
        4,
        2,
    )
    phrase_counts = np.add.reduceat(
        SuffixAutomaton.of(reference.encode()).count_phrases(lanes),
        lanes.first_stretches(),
    )
    assert phrase_counts.tolist() == [
        count_greedy_phrases(text.encode(), reference.encode()) for text in texts
    ]


@pytest.fixture
def languages(spark, rng):
    labelled_rows = [
        (1, generate_text(rng, 80, lang), lang)
        for lang, size in zip(SYLLABLES, (60, 10, 3), strict=True)
        for _ in range(size)
    ]
    invalid_rows = [(2, None, "dd"), (3, "123", "ee"), (4, "without a label", None)]
    return fit_language_models(
        with_conflicting_columns(make_documents_df(spark, labelled_rows + invalid_rows))
    )


def test_classifies_held_out_texts_despite_class_imbalance(spark, rng, languages):
    rows = [
        (size, generate_text(rng, size, lang).upper(), lang)
        for lang in SYLLABLES
        for size in (6, 20, 400)
    ]
    predictions = identify_languages(
        make_documents_df(spark, rows), languages
    ).collect()
    assert [language.name for language in languages] == ["aa", "bb", "cc"]
    assert all(row.lang_pred == row.lang and 0.2 < row.score < 1 for row in predictions)


def test_prediction_uses_full_text(spark, rng, languages):
    text = generate_text(rng, 5000, "aa") + " " + generate_text(rng, 20_000, "bb")
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), languages)
        .first()
        .lang_pred
        == "bb"
    )


def test_entropy_and_score_match_formulas(spark, rng):
    samples = {"aa": generate_text(rng, 40, "aa"), "bb": generate_text(rng, 20, "bb")}
    text = generate_text(rng, 300).replace(" st", ", 42 ST") + f" {samples['aa']}" * 9
    normalized = re.sub("[^a-z]+", " ", f" {text.lower()} ").encode()
    best_entropy, second_entropy = (
        count_greedy_phrases(normalized, sample)
        * math.log2(len(sample) * 512)
        / len(normalized)
        for sample in (f" {sample_text} ".encode() for sample_text in samples.values())
    )
    languages = fit_language_models(
        make_documents_df(
            spark, [(1, sample, lang) for lang, sample in samples.items()] * 5
        )
    )
    row = identify_languages(make_documents_df(spark, [(1, text)]), languages).first()
    assert (row.bits_per_byte, row.score) == pytest.approx(
        (best_entropy, 1 - best_entropy / second_entropy)
    )


def test_handles_edge_case_rows(spark, rng, languages):
    rows = [*make_edge_case_rows(rng), (1, "12 + 34 = 46 € 😀")]
    predictions = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), languages
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


def test_breaks_ties_alphabetically(spark):
    docs = make_documents_df(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    assert collect_row_counts(
        identify_languages(docs, fit_language_models(docs)), "lang_pred", "score"
    ) == {("yy", 0.0): 2}


def test_sample_is_bounded_and_independent_of_ids_and_partitioning(spark, rng):
    texts = [
        (generate_text(rng, 200, lang), lang)
        for lang in ("aa", "cc")
        for _ in range(30)
    ]
    first_models, second_models = (
        fit_language_models(
            make_documents_df(
                spark, [(sign * n, *row) for n, row in enumerate(texts)], num_partitions
            ),
            8,
            10,
            100,
        )
        for sign, num_partitions in ((1, 1), (-1, 5))
    )
    assert [language.sample_bytes for language in first_models] == pytest.approx(
        [500, 500], abs=5
    )
    assert all(
        np.array_equal(a.automaton.edges, b.automaton.edges)
        for a, b in zip(first_models, second_models, strict=True)
    )


def test_filter_rejects_unknown_scripts_and_texts_without_letters(
    spark, rng, languages
):
    docs = make_documents_df(
        spark,
        [(1, generate_text(rng, 30)), (2, "未知の文字 " * 9), (3, "1 2 3"), (4, None)],
    )
    assert collect_row_counts(filter_known_languages(docs, languages), "doc_id") == {
        (1,): 1
    }
    assert collect_row_counts(
        filter_known_languages(docs, languages[:1]), "doc_id"
    ) == {(1,): 1}
    assert collect_row_counts(
        filter_known_languages(docs, []), "doc_id", "lang_pred"
    ) == {(1, "und"): 1, (2, "und"): 1}


def test_filter_keeps_line_shared_by_two_languages_regardless_of_repetition(spark, rng):
    notice = "All rights reserved by the authors of this work."
    samples = [
        (1, f"{generate_text(rng, 30, lang)}\n{notice}", lang) for lang in ("aa", "bb")
    ]
    languages = fit_language_models(make_documents_df(spark, samples))
    # The gibberish is synthetic test data.
    docs = make_documents_df(
        spark, [(1, notice), (2, f"{notice}\n" * 20), (3, "qxj wvzq jjxq zqxw")]
    )
    assert all(
        row.score < 0.1
        for row in identify_languages(docs.filter("doc_id < 3"), languages).collect()
    )
    assert collect_row_counts(filter_known_languages(docs, languages), "doc_id") == {
        (1,): 1,
        (2,): 1,
    }


@pytest.mark.parametrize("relabelled_one_in", [2, 50])
def test_filter_keeps_language_with_two_labels(
    spark, rng, small_dir, relabelled_one_in
):
    docs = read_documents(spark, small_dir)
    relabelled_lang = expr(
        f"if(lang = 'en' AND doc_id % {relabelled_one_in} = 0, 'en-GB', lang)"
    )
    languages = fit_language_models(docs.withColumn("lang", relabelled_lang))
    english_df = docs.filter("lang = 'en'")
    assert (
        filter_known_languages(english_df, languages).count()
        >= 0.99 * english_df.count()
    )
    # The gibberish is synthetic test data.
    alphabets = (
        "abcdefghijklmnopqrstuvwxyz    ",
        "eeettaaoinshrdlu   ",
        "αβγδεζηθικλμ  ",
    )
    gibberish = [
        (1, "".join(rng.choices(alphabet, k=size)))
        for alphabet in alphabets
        for size in (200, 300, 5000)
    ]
    assert filter_known_languages(
        make_documents_df(spark, gibberish), languages
    ).isEmpty()


def test_filter_rejects_language_missing_from_training_data(spark, small_dir):
    docs = read_documents(spark, small_dir)
    assert (
        filter_known_languages(
            docs.filter("lang = 'de'"), fit_language_models(docs.filter("lang != 'de'"))
        ).count()
        <= 1
    )


def test_fit_raises_when_label_count_exceeds_max_excerpts(spark):
    with pytest.raises(ValueError, match="max_excerpts"):
        fit_language_models(
            make_documents_df(spark, [(1, "text", lang) for lang in "abc"]),
            max_excerpts=2,
        )


def test_filter_keeps_bilingual_text_and_rejects_long_gibberish(spark, rng):
    languages = fit_language_models(
        make_documents_df(
            spark,
            [(1, generate_text(rng, 80, lang), lang) for lang in [*SYLLABLES] * 20],
        )
    )
    main_text = generate_text(rng, 400, "aa")[:1000]
    quoted_text = generate_text(rng, 900, "bb")
    rows = [
        (size, f"{main_text[:300]} {quoted_text[:size]} {main_text[300:]}")
        for size in range(200, 2500, 100)
    ]
    # The gibberish is synthetic test data.
    gibberish = [
        (-size, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=size)))
        for size in (1000, 9000)
    ]
    retained_rows = filter_known_languages(
        make_documents_df(spark, rows + gibberish), languages
    ).collect()
    assert sorted(row.doc_id for row in retained_rows) == [
        doc_id for doc_id, _text in rows
    ]
    assert (
        min(row.score for row in retained_rows) < 0.1
        and min(row.familiarity for row in retained_rows) > 0.8
    )


def test_empty_table(spark, languages):
    assert fit_language_models(make_documents_df(spark, [])) == []
    assert identify_languages(make_documents_df(spark, []), languages).collect() == []
