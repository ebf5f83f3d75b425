import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from staffweave.llm.licenses import CONFIDENCE, Rule, scan_licenses, load_default_rules
from tests.llm.corpora import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_scan(text, rules):
    """Apply every rule without keyword prefiltering and resolve overlaps by pairwise comparison."""
    all_words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    normalized = "".join(f" {word}" for word in all_words)
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            list(CONFIDENCE).index(rule.kind),
            -rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?![^ ])", normalized)
    ]
    outermost = [
        a
        for a in detections
        if not any(
            b[0] <= a[0] and a[1] <= b[1] and (b[:2] != a[:2] or b > a)
            for b in detections
        )
    ]
    unsuppressed = [
        a
        for a in outermost
        if not any(b[0] < a[1] and a[0] < b[1] and b[2] > a[2] for b in outermost)
    ]
    return len(all_words), *sorted(
        (*detection[:2], *rules[-detection[3]][:2], detection not in unsuppressed)
        for detection in detections
    )


def assert_equals_brute_force(spark, rows, rules):
    scanned_rows = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows)), rules
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, *row.detections) for row in scanned_rows
    ) == Counter((doc_id, *brute_force_scan(text, rules)) for doc_id, text in rows)


@pytest.fixture(scope="module")
def generated_matches():
    found = set()
    for rule in load_default_rules():

        @settings(
            max_examples=8,
            phases=[Phase.generate],
            derandomize=True,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.just(rule), st.from_regex(rule.pattern, fullmatch=True))
        def collect(rule, match):
            found.add((rule, match))

        collect()
    return sorted(found)


def test_every_match_contains_rule_keyword(generated_matches):
    assert len({rule for rule, _match in generated_matches}) > 200
    assert [
        (rule, match)
        for rule, match in generated_matches
        if rule.keyword not in match.split()
    ] == []


def test_default_rules_match_brute_force(spark, rng, generated_matches):
    matches = [match for _rule, match in generated_matches]
    rng.shuffle(matches)
    rows = [
        (
            start,
            f"{generate_text(rng, 3)}: "
            + "; ".join(matches[start : start + 9]).title(),
        )
        for start in range(0, len(matches), 9)
    ]
    assert_equals_brute_force(
        spark, rows + make_edge_case_rows(rng, 10_000), load_default_rules()
    )


def test_overlap_resolution_matches_brute_force(spark, rng):
    patterns = {" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(15)}
    rules = [
        Rule(f"{pattern} {variant}", rng.choice(list(CONFIDENCE)), pattern[0], pattern)
        for pattern in sorted(patterns)
        for variant in "xy"
    ]
    assert_equals_brute_force(
        spark,
        [(doc_id, " ".join(rng.choices("abc", k=25))) for doc_id in range(40)],
        rules,
    )


def test_detects_common_license_statements(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc"], 0.9),
        "// SPDX-License-Identifier: MIT-0": (["mit-0"], 1.0),
        "see the GNU Lesser\n * General Public License": (["lgpl"], 0.5),
        "https://www.apache.org/licenses/LICENSE-2.0 or the MIT licence": (
            ["apache", "mit"],
            0.7,
        ),
        "Tous droits réservés": (["reserved"], 0.5),
        "Sie kam mit dem Zug; acc by the general public licenses; small rights reserved": (
            [],
            0.0,
        ),
        "All rights reserved. " * 20_000: (["reserved"], 0.3),
    }
    scanned_df = (
        scan_licenses(make_documents_df(spark, list(enumerate(expected))))
        .orderBy("doc_id")
        .select("labels", "score")
    )
    assert list(map(tuple, scanned_df.collect())) == list(expected.values())


def test_empty_table(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
