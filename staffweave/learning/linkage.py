"""Probabilistic record linkage: estimate whether two personnel records describe the same person.

Each pair is reduced to an agreement pattern: one agreement level per compared field. There are only a few thousand
possible patterns, so Spark counts them in one pass over any number of pairs, the models are fitted to these counts
on the driver, and the fitted weights are applied as a column expression.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, get, lit, lower

from staffweave.functions.dates import days_between
from staffweave.functions.similarity import similarity
from staffweave.functions.text import email_key, empty_to_null, squeezed
from staffweave.learning.evidence import holdout_split
from staffweave.plans.matching import with_both_records
from staffweave.storage import materialize

logger = logging.getLogger(__name__)

# Agreement levels per field, from strongest to weakest. Each field also has `different` and `missing` levels.
COMPARISONS = {
    "name": {
        "same": "name_score = 100",
        "nearly the same": "name_score >= 88",
        "similar": "name_score >= 75",
        "one part the same": "one.first_name = two.first_name OR one.last_name = two.last_name",
    },
    "email": {
        "same": "one.email = two.email",
        "same before the @": "substring_index(one.email, '@', 1) = substring_index(two.email, '@', 1)",
    },
    "hire_date": {
        "within a day": "days_apart <= 1",
        "within a week": "days_apart <= 7",
        "within a month": "days_apart <= 31",
        "within a year": "days_apart <= 366",
    },
    "role": {
        "same": "one.role = two.role",
        "one within the other": "contains(one.role, two.role) OR contains(two.role, one.role)",
    },
    "department": {"same": "one.department = two.department"},
    "country": {"same": "one.country = two.country"},
    "employment_type": {"same": "one.employment_type = two.employment_type"},
}
LEVELS = {
    field: (*tests, "different", "missing") for field, tests in COMPARISONS.items()
}

_FIELD_OFFSETS = np.cumsum([0, *map(len, LEVELS.values())])
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class MatchModel:
    """Linear model whose match log-odds are `bias` plus the weight of each field's agreement level."""

    bias: float
    weights: Mapping[str, Mapping[str, float]]

    def probability(self) -> Column:
        """Return the match probability as a column expression over the output of `agreement_patterns`."""
        terms = (
            get(lit(list(levels.values())), field)
            for field, levels in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.bias))))

    def log_odds(self, pattern: Row) -> float:
        return self.bias + sum(
            levels[LEVELS[field][pattern[field]]]
            for field, levels in self.weights.items()
        )


def agreement_patterns(
    pairs: DataFrame, parent: DataFrame, acquired: DataFrame
) -> DataFrame:
    """Add one column per compared field to `pairs`, holding the index of its agreement level in `LEVELS`."""

    def normalize(employees: DataFrame) -> DataFrame:
        text_cols = {
            "email": email_key(),
            "role": lower(squeezed("role")),
            "country": lower(squeezed("country")),
        }
        cleaned = employees.withColumns(
            {name: empty_to_null(column) for name, column in text_cols.items()}
        )
        return cleaned.select(
            "row_no",
            "first_name",
            "last_name",
            *(field for field in COMPARISONS if field != "name"),
        )

    def build_level_expr(field: str) -> str:
        conditions = COMPARISONS[field].values()
        when_clauses = " ".join(
            f"WHEN {condition} THEN {index}"
            for index, condition in enumerate(conditions)
        )
        null_clause = f"WHEN one.{field} IS NULL OR two.{field} IS NULL THEN {len(conditions) + 1}"
        return (
            f"CASE {null_clause} {when_clauses} ELSE {len(conditions)} END AS {field}"
        )

    features = with_both_records(
        pairs, normalize(parent), normalize(acquired)
    ).withColumns(
        {
            "name_score": similarity(lower("one.name"), lower("two.name")),
            "days_apart": F.abs(days_between("one.hire_date", "two.hire_date")),
        }
    )
    return features.selectExpr(*pairs.columns, *map(build_level_expr, COMPARISONS))


def classify_reviews(
    reviews: DataFrame, parent: DataFrame, acquired: DataFrame
) -> tuple[DataFrame, dict]:
    """Train on HR's decisions and return scores for all reviews, including pending ones, plus test metrics and weights.

    The split holds out 20% of the acquired records with all their pairs, so no test record leaks into training.
    """
    split = holdout_split(
        col("same_person").isNotNull(), "acquired_row_no", unanswered="pending"
    )
    patterns = materialize(
        agreement_patterns(reviews.withColumn("split", split), parent, acquired)
    )
    pattern_counts = _collect_pattern_counts(
        patterns.filter("split != 'pending'"), "split", "same_person"
    )
    model = fit_supervised([row for row in pattern_counts if row["split"] == "train"])
    test_counts = [row for row in pattern_counts if row["split"] == "test"]
    metrics = {
        "test_reviews": sum(row.pairs for row in test_counts),
        "test_auc": area_under_roc(model, test_counts),
    }
    logger.info("Match classifier: %s", metrics)
    scored = patterns.select(
        "review_id", "split", model.probability().alias("match_probability")
    )
    return scored, {**metrics, "weights": model.weights}


def score_unlabelled(
    pairs: DataFrame, parent: DataFrame, acquired: DataFrame
) -> tuple[DataFrame, MatchModel]:
    """Fit an unsupervised model and score each distinct pair of row numbers."""
    key_cols = ["hris_row_no", "acquired_row_no"]
    patterns = materialize(
        agreement_patterns(pairs.select(*key_cols).distinct(), parent, acquired)
    )
    model = fit_unsupervised(_collect_pattern_counts(patterns))
    logger.info("Learned match weights: %s", model.weights)
    return (
        patterns.select(*key_cols, model.probability().alias("match_probability")),
        model,
    )


def fit_supervised(pattern_counts: Sequence[Row], penalty: float = 1.0) -> MatchModel:
    """Fit a logistic regression by Newton's method. The L2 penalty keeps weights finite with few rows or one class."""
    indicators, pair_counts = _build_design_matrix(pattern_counts)
    design = np.hstack([np.ones((len(pattern_counts), 1)), indicators])
    is_match = np.array([row.same_person for row in pattern_counts], float)
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(design @ coefficients)
        gradient = (
            design.T @ (pair_counts * (probs - is_match)) + penalty * coefficients
        )
        hessian = (
            design.T * (pair_counts * probs * (1 - probs))
        ) @ design + penalty * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return _build_model(coefficients[0], coefficients[1:])


def fit_unsupervised(pattern_counts: Sequence[Row]) -> MatchModel:
    """Fit the Fellegi-Sunter (1969) model by expectation maximization.

    The initial weights treat agreement as evidence of a match, which determines which latent class is the match class.
    """
    indicators, pair_counts = _build_design_matrix(pattern_counts)
    bias = 0.0
    weights = np.concatenate(
        [[*np.linspace(1, -1, len(levels) - 1), 0] for levels in LEVELS.values()]
    )
    for _ in range(_MAX_ITERATIONS):
        matches = pair_counts * _sigmoid(bias + indicators @ weights)
        non_matches = pair_counts - matches
        prev_weights = weights
        weights = np.log(
            _level_probabilities(matches @ indicators)
            / _level_probabilities(non_matches @ indicators)
        )
        bias = np.log((matches.sum() + 1) / (non_matches.sum() + 1))
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return _build_model(bias, weights)


def area_under_roc(model: MatchModel, pattern_counts: Sequence[Row]) -> float | None:
    """Return the probability that a match outscores a non-match (ties count half), or None if a class is absent."""
    ranks = np.unique(
        [model.log_odds(row) for row in pattern_counts], return_inverse=True
    )[1]
    matches = np.bincount(
        ranks, [row.pairs * row.same_person for row in pattern_counts]
    )
    non_matches = np.bincount(
        ranks, [row.pairs * (not row.same_person) for row in pattern_counts]
    )
    if not matches.sum() or not non_matches.sum():
        return None
    return float(
        matches
        @ (non_matches.cumsum() - non_matches / 2)
        / matches.sum()
        / non_matches.sum()
    )


def _collect_pattern_counts(patterns: DataFrame, *label_cols: str) -> list[Row]:
    """Collect pair counts per combination of levels and labels, sorted so that fits are bitwise reproducible."""
    return sorted(
        patterns.groupBy(*LEVELS, *label_cols).agg(count("*").alias("pairs")).collect()
    )


def _build_design_matrix(
    pattern_counts: Sequence[Row],
) -> tuple[np.ndarray, np.ndarray]:
    """Return one-hot encoded levels and the pair count per row. Missing fields are zeroed so they add no evidence."""
    levels = np.array(
        [[row[field] for field in LEVELS] for row in pattern_counts], int
    ).reshape(-1, len(LEVELS))
    indicators = np.zeros((len(pattern_counts), _FIELD_OFFSETS[-1]))
    np.put_along_axis(indicators, levels + _FIELD_OFFSETS[:-1], 1, axis=1)
    indicators[:, _FIELD_OFFSETS[1:] - 1] = 0
    return indicators, np.array([row.pairs for row in pattern_counts], float)


def _level_probabilities(level_counts: np.ndarray) -> np.ndarray:
    """Return each level's smoothed probability among pairs where its field is present, and 1 for `missing`."""
    smoothed_counts = (
        counts[:-1] + 0.5 for counts in np.split(level_counts, _FIELD_OFFSETS[1:-1])
    )
    return np.concatenate([[*(counts / counts.sum()), 1] for counts in smoothed_counts])


def _build_model(bias: float, weights: np.ndarray) -> MatchModel:
    per_field = zip(
        LEVELS.items(), np.split(weights, _FIELD_OFFSETS[1:-1]), strict=True
    )
    field_weights = {
        field: dict(zip(levels, values.tolist(), strict=True))
        for (field, levels), values in per_field
    }
    return MatchModel(float(bias), field_weights)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
