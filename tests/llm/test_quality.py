import re
import statistics
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staffweave.llm import jobs
from staffweave.llm.boosting import FALLING, FREE, RISING, BoostingParams
from staffweave.llm.quality import score_quality, fit_quality_model
from staffweave.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import get_executed_plan, table

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_distinct_words": len(set(tokens)),
        "n_top_word": max(Counter(tokens).values(), default=0),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_sentence_lines": sum(words(line)[-1][-1] in ".!?" for line in lines),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_punctuation": sum(char in string.punctuation for char in text),
    }


@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aA1é😀#.\0 \t\r\v\f\n\n", "a ", "b ", "a b a "])
        ).map("".join),
        min_size=1,
    )
)
@settings(deadline=None)
def test_statistics_match_reference(texts):
    stats = compute_text_statistics(pa.array(["skipped", *texts])[1:])
    assert tuple(stats) == STATISTICS
    assert [
        {name: counts[row] for name, counts in stats.items()}
        for row in range(len(texts))
    ] == [reference_statistics(text) for text in texts]


@pytest.fixture(scope="module")
def wavy() -> tuple[np.ndarray, np.ndarray]:
    """Return features and non-monotonic labels that trend up in feature 0, down in feature 1 and peak in feature 2."""
    features = np.random.default_rng(1).uniform(-2, 2, (6000, 3))
    oscillation = np.sin(5 * features[:, 0]) + np.sin(5 * features[:, 1])
    return (
        features,
        features[:, 0] - features[:, 1] - features[:, 2] ** 2 + 1 + 0.8 * oscillation
        > 0,
    )


def test_vectorized_scoring_matches_tree_traversal(wavy):
    features, labels = wavy
    model = BoostingParams(trees=7, depth=3).fit(
        features, labels, [RISING, FALLING, FREE]
    )

    def get_leaf_value(row, tree, node=0):
        index = 15 * tree + node
        if node >= 7:
            return model.value[index]
        return get_leaf_value(
            row,
            tree,
            2 * node + (2 if row[model.feature[index]] > model.threshold[index] else 1),
        )

    log_odds = np.array(
        [
            model.bias + sum(get_leaf_value(row, tree) for tree in range(7))
            for row in features[:200]
        ]
    )
    assert model.probabilities(features[:200]) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_stump_selects_highest_gain_split():
    rng = np.random.default_rng(2)
    features = rng.integers(0, 9, (300, 4)).astype(float)
    labels = rng.random(300) < features[:, 2] / 12 + features[:, 1] / 40
    model = BoostingParams(trees=1, depth=1).fit(features, labels, [FREE] * 4)
    prior = 1 / (1 + np.exp(-model.bias))

    def compute_gain(split):
        right_mask = features[:, split[0]] > split[1]
        sides = labels[right_mask], labels[~right_mask]
        return sum(
            (prior - side).sum() ** 2 / (prior * (1 - prior) * len(side) + 1)
            for side in sides
        )

    splits = [(feature, value + 0.5) for feature in range(4) for value in range(8)]
    assert (model.feature[0], model.threshold[0]) == max(splits, key=compute_gain)


def test_monotonic_constraints_hold_with_non_monotonic_labels(wavy):
    features, labels = wavy

    def compute_probability_deltas(model, feature):
        sweeps = np.repeat(features[:150, None], 80, axis=1)
        sweeps[:, :, feature] = np.linspace(-3, 3, 80)
        return np.diff(model.probabilities(sweeps.reshape(-1, 3)).reshape(150, 80))

    constrained = BoostingParams().fit(
        features[:5000], labels[:5000], [RISING, FALLING, FREE]
    )
    unconstrained = BoostingParams().fit(features[:5000], labels[:5000], [FREE] * 3)
    assert (
        compute_probability_deltas(constrained, 0).min() >= -1e-12
        and compute_probability_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_probability_deltas(unconstrained, 0).min()
        < -0.05
        < 0.05
        < compute_probability_deltas(unconstrained, 1).max()
    )
    accuracies = [
        np.mean((model.probabilities(features[5000:]) > 0.5) == labels[5000:])
        for model in (constrained, unconstrained)
    ]
    assert 0.87 < accuracies[0] < accuracies[1]


def test_model_learns_to_reject_low_quality_text_that_passes_base_rules(spark, rng):
    # The low-quality documents are synthetic.
    transforms = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace("e", "404"),
    ]
    rows = [
        (n, transforms[n % 6](generate_text(rng, rng.randint(60, 200))))
        for n in range(600)
    ]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(n, int((n % 6 < 3) != (n % 47 == 0))) for n in range(400)],
    )
    docs = make_documents_df(spark, rows)
    scored_rows = (
        score_quality(docs, fit_quality_model(docs, labels))
        .filter("doc_id >= 400")
        .collect()
    )
    assert not any(row.base_failed for row in scored_rows if row.doc_id % 6 != 4)
    assert (
        statistics.fmean(row.kept == (row.doc_id % 6 < 3) for row in scored_rows) > 0.98
    )


def test_held_out_labels_are_predicted(spark, small_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    }
    result = jobs.quality_verdicts(spark, small_dir)
    held_out_rows = [
        row
        for row in result.collect()
        if row.held_out and row.doc_id in labels and not row.base_failed
    ]
    assert {labels[row.doc_id] for row in held_out_rows} == {0, 1}
    assert (
        statistics.fmean(row.kept == labels[row.doc_id] for row in held_out_rows) > 0.97
    )
    assert "Exchange" not in get_executed_plan(result)


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, rng, monkeypatch
):
    def fake_fit(self, rows, labels, trends):
        samples.append((rows.tolist(), labels.tolist()))

    samples = []
    rows = [(n // 2, generate_text(rng, 30)) for n in range(200)]
    monkeypatch.setattr(BoostingParams, "fit", fake_fit)
    for partitions in (1, 5):
        fit_quality_model(
            make_documents_df(spark, rows, partitions),
            table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(100)]),
            31,
        )
    assert samples[0] == samples[1] and len(samples[0][0]) == 31


def test_edge_case_rows_and_labels(spark, rng):
    rows = make_edge_case_rows(rng)
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumnsRenamed(
        {"shard": "counts", "draw": "Kept"}
    )
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(1000, 0), (1001, None), (None, 0), (1010, 1), (1010, 1), (1005, 1), (77, 0)],
    )
    scored_rows = score_quality(docs, fit_quality_model(docs, labels)).collect()
    assert Counter(
        (row.doc_id, row.text, row.counts) for row in scored_rows
    ) == Counter((*row, "other") for row in rows)
    for row in scored_rows:
        assert {name: row[name] for name in STATISTICS} == reference_statistics(
            row.text or ""
        )
        assert row.kept == (not row.base_failed) == (row.n_words >= 50)


def test_only_base_rule_thresholds_apply_without_labels(spark):
    def make_text(n_words: int, n_repeated: int) -> str:
        return " ".join(
            ["x"] * n_repeated + [f"w{n}" for n in range(n_words - n_repeated)]
        )

    docs = make_documents_df(
        spark,
        [
            (1, make_text(49, 0)),
            (2, make_text(50, 0)),
            (3, make_text(50, 25)),
            (4, make_text(50, 26)),
        ],
    )
    scored_df = score_quality(
        docs, fit_quality_model(docs, table(spark, LABELS_SCHEMA, []))
    )
    assert set(collect_row_counts(scored_df, "doc_id", "kept", "quality")) == {
        (n, n in (2, 3), 0.5) for n in (1, 2, 3, 4)
    }


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, table(spark, LABELS_SCHEMA, [(1, 1)]))
        ).collect()
        == []
    )
