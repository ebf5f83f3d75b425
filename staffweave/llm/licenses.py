"""Detect license statements with ordered signature rules, using only DataFrame operations.

Text is normalized to words: A-Z is lowercased, and every non-alphanumeric ASCII character is a separator. Each rule is
a regular expression over these words, evaluated only on texts that contain its keyword. Overlaps are resolved in order:

1. A detection contained in another is suppressed. For identical spans, the higher priority wins, then the earlier rule.
2. Among the remaining detections, any that overlaps one of higher priority is suppressed.
"""

import functools
import operator
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from staffweave.llm.corpus import text_or_empty
from staffweave.llm.words import bind, lower_ascii
from staffweave.storage import materialize

# Evidence kinds in ascending priority, mapped to the confidence that the license applies to the text.
CONFIDENCE = {
    "phrase": 0.3,
    "name": 0.5,
    "link": 0.7,
    "text": 0.8,
    "notice": 0.9,
    "tag": 1.0,
}

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Rule(NamedTuple):
    """A license signature. `pattern` matches whole, single-spaced words; every match must contain the word `keyword`."""

    label: str
    kind: str
    keyword: str
    pattern: str


def parse_rules(rules_text: str) -> list[Rule]:
    """Parse rules in the format of `license_rules.txt`."""
    rules, macros, label = [], {}, None
    for line in map(str.strip, rules_text.splitlines()):
        if line.startswith("["):
            label = line.strip("[]")
        elif line.startswith("<"):
            macro, _equals, expansion = line.split(maxsplit=2)
            macros[macro] = expansion
        elif line and not line.startswith("#"):
            kind, keyword, pattern = line.split(maxsplit=2)
            for macro, expansion in macros.items():
                pattern = pattern.replace(macro, expansion)
            rules.append(Rule(label, kind, keyword, pattern))
    return rules


def load_default_rules() -> list[Rule]:
    return parse_rules(
        resources.files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `detections`, and the sorted `labels` and top `score` of unsuppressed ones.

    Each detection has a half-open span of word indices (`start`, `end`), a `label`, a `kind` and a `suppressed` flag.
    Matches of the same rule never overlap. A text with no matches, including a null or empty one, has no labels and a
    score of 0. Duplicate rows are scanned independently.
    """
    rules = load_default_rules() if rules is None else rules
    if not rules or any(rule.kind not in CONFIDENCE for rule in rules):
        raise ValueError(f"A scan needs rules, each of a kind in {list(CONFIDENCE)}")
    spaced = rtrim(
        regexp_replace(concat(lit(" "), lower_ascii(text_or_empty())), _SEPARATORS, " ")
    )
    scanned = materialize(
        docs.select(col("doc_id").cast("long"), spaced.alias("spaced")).select(
            monotonically_increasing_id().alias("row_id"),
            "doc_id",
            _word_count(col("spaced")).cast("long").alias("n_words"),
            _match_rules(col("spaced"), rules).alias("matches"),
        )
    )
    detection = struct("start", "end", "label", "kind", "suppressed")
    is_unsuppressed = ~col("suppressed")
    detections_by_row = (
        _with_suppression(_explode_detections(scanned, rules))
        .groupBy("row_id")
        .agg(
            sort_array(collect_list(detection)).alias("detections"),
            sort_array(collect_set(when(is_unsuppressed, col("label")))).alias(
                "labels"
            ),
            F.max(
                when(is_unsuppressed, lit(list(CONFIDENCE.values()))[col("priority")])
            ).alias("score"),
        )
    )
    array_columns = (
        coalesce(name, array()).alias(name) for name in ("detections", "labels")
    )
    return scanned.join(detections_by_row, "row_id", "left").select(
        "doc_id", "n_words", *array_columns, zeroifnull("score").alias("score")
    )


def _match_rules(spaced: Column, rules: Sequence[Rule]) -> Column:
    """Return each matching rule's index and the word counts of the text segments split at its match boundaries."""
    keywords = lit([rule.keyword for rule in rules])
    patterns = lit([f" (?:{rule.pattern})(?![^ ])" for rule in rules])

    def apply_rule(index: Column) -> Column:
        segments = split(regexp_replace(spaced, patterns[index], lit(",$0,")), ",")
        return struct(
            index.alias("rule"), transform(segments, _word_count).alias("pieces")
        )

    rule_indices = sequence(lit(0), lit(len(rules) - 1))
    candidate_indices = bind(
        array_intersect(split(spaced, " "), array_distinct(keywords)),
        lambda found_keywords: F.filter(
            rule_indices, lambda index: array_contains(found_keywords, keywords[index])
        ),
    )
    return F.filter(
        transform(candidate_indices, apply_rule), lambda result: size(result.pieces) > 1
    )


def _word_count(spaced: Column) -> Column:
    """Count words by counting spaces, since each word is preceded by exactly one."""
    return octet_length(spaced) - octet_length(replace(spaced, lit(" ")))


def _explode_detections(scanned: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match. Using rows instead of arrays keeps the cost linear for texts with many matches."""
    spans = (
        scanned.selectExpr("row_id", "inline(matches)")
        .repartition("row_id")
        .selectExpr("row_id", "rule", "posexplode(pieces) AS (piece, size)")
        .withColumn(
            "end",
            F.sum("size").over(Window.partitionBy("row_id", "rule").orderBy("piece")),
        )
        .filter("piece % 2 = 1")
        .selectExpr("row_id", "rule", "end - size AS start", "end")
    )
    priority = lit([list(CONFIDENCE).index(rule.kind) for rule in rules])[col("rule")]
    label = lit([rule.label for rule in rules])[col("rule")]
    return spans.withColumns(
        {"label": label, "priority": priority, "kind": lit(list(CONFIDENCE))[priority]}
    )


def _with_suppression(detections: DataFrame) -> DataFrame:
    containment_window = Window.partitionBy("row_id").orderBy(
        "start", desc("end"), desc("priority"), "rule"
    )
    max_prior_end = F.max("end").over(
        containment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = detections.withColumn(
        "is_inside", coalesce(max_prior_end >= col("end"), lit(False))
    )

    asc_window, desc_window = (
        Window.partitionBy("row_id").orderBy(order)
        for order in (asc("start"), desc("start"))
    )

    def is_suppressed_by(priority: int) -> Column:
        is_candidate = ~col("is_inside") & (col("priority") == priority)
        ends_after_start = F.max(when(is_candidate, col("end"))).over(asc_window) > col(
            "start"
        )
        starts_before_end = F.min(when(is_candidate, col("start"))).over(
            desc_window
        ) < col("end")
        return (col("priority") < priority) & (ends_after_start | starts_before_end)

    overlaps_higher_priority = functools.reduce(
        operator.or_, map(is_suppressed_by, range(1, len(CONFIDENCE)))
    )
    return flagged.withColumn(
        "suppressed", coalesce(col("is_inside") | overlaps_higher_priority, lit(False))
    )
