import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from staffweave.llm.ppm import compute_ppm_scores, build_ppm_table
from staffweave.llm.token_sums import sum_over_tokens
from staffweave.llm.unigram import build_unigram_table
from tests.llm.corpora import (
    make_documents_df,
    id_order,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)


class ReferencePpm:
    """Reference PPM (escape method C) that scores one symbol at a time using an explicit exclusion set."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for context, symbol in (step for text in texts for step in self.steps(text)):
            for start in range(order + 1):
                self.trie[context[start:]][symbol] += 1

    def steps(self, text):
        data = b"\xff" * self.order + lower_ascii(text).encode() + b"\xff"
        return [
            (data[pos - self.order : pos], data[pos])
            for pos in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        excluded, probability = set(), 1.0
        for counts in filter(
            None, (self.trie.get(context[start:]) for start in range(self.order + 1))
        ):
            denominator = len(counts) + sum(
                count
                for candidate, count in counts.items()
                if candidate not in excluded
            )
            if symbol in counts:
                return probability * counts[symbol] / denominator
            probability *= len(counts) / denominator
            excluded |= set(counts)
        return probability / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def assert_close(df, expected):
    def sort_by_doc_id(rows):
        return sorted((id_order(doc_id), *values) for doc_id, *values in rows)

    assert sort_by_doc_id(df.collect()) == [
        pytest.approx(row, rel=1e-9) for row in sort_by_doc_id(expected)
    ]


@pytest.fixture
def rows(rng):
    return [
        (doc_id, generate_text(rng, 20, "aa" if doc_id % 6 else "cc").title())
        for doc_id in range(30)
    ] + make_edge_case_rows(rng)


def get_training_texts(rows):
    return [text for doc_id, text in rows if doc_id is not None and doc_id % 3]


@pytest.mark.parametrize(
    ("order", "broadcast_bytes"), [(0, 1 << 20), (2, 0), (4, 3000), (6, 1 << 20)]
)
def test_ppm_matches_reference_regardless_of_broadcast_size(
    spark, rows, order, broadcast_bytes
):
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    model = ReferencePpm(get_training_texts(rows), order)
    scored_df = sum_over_tokens(
        docs,
        build_ppm_table(docs, col("doc_id") % 3 != 0, order),
        broadcast_bytes=broadcast_bytes,
    )
    assert_close(
        scored_df,
        [(doc_id, len(model.steps(text)), model.score(text)) for doc_id, text in rows],
    )
    assert sum(
        model.probability(b"ingthe"[6 - order :], symbol) for symbol in range(256)
    ) == pytest.approx(1)


def test_escapes_and_exclusions_match_hand_computed_score(spark):
    scored_df = compute_ppm_scores(
        make_documents_df(spark, [(1, "aab"), (2, "b")]), col("doc_id") == 1, order=1
    )
    p_escape_at_start = 1 / 2
    p_b_excluding_a = 1 / (4 + 3 - 2)
    p_end_after_b = 1 / 2
    assert scored_df.filter("doc_id = 2").first().score == pytest.approx(
        math.log10(p_escape_at_start * p_b_excluding_a * p_end_after_b)
    )


def test_held_out_text_has_lower_cross_entropy_than_noise(spark, rng):
    rows = [(doc_id, generate_text(rng, 200)) for doc_id in range(50)] + [
        (50, rng.randbytes(300).hex())
    ]
    scored_df = compute_ppm_scores(make_documents_df(spark, rows), col("doc_id") < 49)
    bits_per_symbol = {row.doc_id: row.bits_per_symbol for row in scored_df.collect()}
    assert bits_per_symbol[49] < 2 and bits_per_symbol[50] > 8


def test_untrained_model_scores_eight_bits_per_symbol(spark):
    scored_df = compute_ppm_scores(
        make_documents_df(spark, [(1, "é"), (2, None)]), lit(False), order=1
    )
    assert_close(scored_df.drop("score"), [(1, 3, 8.0), (2, 1, 8.0)])


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_unigram_baseline_matches_formula(spark, rows, broadcast_bytes):
    def tokenize(text):
        return [*words(lower_ascii(text)), None]

    counts = Counter(
        token for text in get_training_texts(rows) for token in tokenize(text)
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    docs = make_documents_df(spark, rows)
    unigram_table, total = build_unigram_table(docs, col("doc_id") % 3 != 0)
    counts_per_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.1) / denominator) for count in token_counts),
        )
        for doc_id, token_counts in counts_per_doc
    ]
    assert total == counts.total()
    assert_close(
        sum_over_tokens(docs, unigram_table, broadcast_bytes=broadcast_bytes), expected
    )


def test_empty_table(spark):
    docs = make_documents_df(spark, [])
    unigram_table, total = build_unigram_table(docs, lit(True))
    assert total == 0
    assert (
        sum_over_tokens(docs, unigram_table, build_ppm_table(docs, lit(True))).collect()
        == []
    )
