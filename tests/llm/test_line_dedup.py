import os
from collections import Counter

import pytest

from staffweave.llm.line_dedup import remove_repeated_lines
from staffweave.llm.suffix_array import SuffixArray
from staffweave.session import session_settings
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def common_prefix_length(left, right):
    return len(os.path.commonprefix([left, right]))


def brute_force_dedup(rows, min_lines, min_chars):
    seen_suffixes = []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [
            line_index for line_index, line in enumerate(lines) if line.strip()
        ]
        removed_indices = set()
        for start, line_index in enumerate(nonblank_indices):
            suffix = [lines[i].strip() for i in nonblank_indices[start:]]
            match_length = max(
                (common_prefix_length(suffix, other) for other in seen_suffixes),
                default=0,
            )
            if (
                match_length >= min_lines
                and sum(map(len, suffix[:match_length])) >= min_chars
            ):
                removed_indices.update(
                    range(line_index, nonblank_indices[start + match_length - 1] + 1)
                )
            seen_suffixes.append(suffix)
        yield doc_id, "\n".join(
            line
            for line_index, line in enumerate(lines)
            if line_index not in removed_indices
        ), len(removed_indices)


@pytest.mark.parametrize("slice_rows", [100_000, 7])
def test_suffix_array_matches_naive_suffix_sort(spark, rng, slice_rows):
    long_sequence = "".join(rng.choices("ab", k=70))
    sequences = [
        "a" * 64,
        long_sequence,
        "c",
        long_sequence[:50] + "c" + long_sequence,
        "banana",
        "ana",
        "banana",
        "ab" * 16,
    ]
    positions = [
        (sequence_id, offset)
        for sequence_id, text in enumerate(sequences)
        for offset in range(len(text))
    ]
    suffixes = [sequences[sequence_id][offset:] for sequence_id, offset in positions]
    first_chars = sorted(suffix[0] for suffix in suffixes)
    sorted_suffixes = sorted(suffixes)
    rows = [
        (
            *position,
            len(sequences[position[0]]),
            first_chars.index(suffix[0]),
            first_chars.count(suffix[0]),
        )
        for position, suffix in zip(positions, suffixes, strict=True)
    ]
    df = spark.createDataFrame(
        rows, "sequence int, offset int, length int, rank long, ties long"
    )
    suffix_array = SuffixArray.build(df, slice_rows)

    distinct_suffixes = sorted(set(suffixes))
    assert sorted(
        collect_row_counts(
            suffix_array.ranks(), "sequence", "offset", "rank"
        ).elements()
    ) == [
        (*position, sorted_suffixes.index(suffix))
        for position, suffix in zip(positions, suffixes, strict=True)
    ]
    assert sorted(
        collect_row_counts(suffix_array.common_prefixes(), "rank", "lcp").elements()
    ) == [
        (sorted_suffixes.index(suffix), common_prefix_length(previous, suffix))
        for previous, suffix in zip(
            ["", *distinct_suffixes], distinct_suffixes, strict=False
        )
    ]
    assert sorted(
        collect_row_counts(
            suffix_array.longest_earlier_matches(), "sequence", "offset", "match"
        ).elements()
    ) == [
        (
            *position,
            max(
                (common_prefix_length(suffixes[i], other) for other in suffixes[:i]),
                default=0,
            ),
        )
        for i, position in enumerate(positions)
    ]


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "slice_rows"),
    [(1, 50, 100_000), (3, 0, 5), (1, 0, 100_000)],
)
def test_matches_brute_force(spark, rng, min_lines, min_chars, slice_rows):
    line_pool = [generate_text(rng, size) for size in (1, 1, 2, 3, 4, 12)] + ["", "  "]
    doc_lines = [
        [
            rng.choice([*line_pool, generate_text(rng, 5)])
            for _ in range(rng.randint(2, 14))
        ]
        for _ in range(25)
    ]
    doc_lines += [
        doc_lines[0],
        [f" {line}\r" for line in doc_lines[1]],
        doc_lines[2] + doc_lines[3],
    ]
    rows = [
        (doc_id, "\n".join(lines))
        for doc_id, lines in zip(rng.sample(range(-50, 50), 28), doc_lines, strict=True)
    ]
    result = remove_repeated_lines(
        make_documents_df(spark, rows), min_lines, min_chars, slice_rows
    )
    assert collect_row_counts(result, "doc_id", "text", "n_removed") == Counter(
        brute_force_dedup(rows, min_lines, min_chars)
    )


def test_removes_later_duplicates_regardless_of_length_or_frequency(spark):
    # The pages are synthetic test data.
    line_counts = {"Share this page with a friend.": 40, "Back to top": 2, "*": 2}
    rows, expected = [], []
    for line, count in line_counts.items():
        for occurrence in range(count):
            doc_id = len(rows)
            rows.append((doc_id, f"above {doc_id}\n{line}\nbelow {doc_id}"))
            expected.append(
                (doc_id, f"above {doc_id}\nbelow {doc_id}", 1)
                if occurrence
                else (*rows[-1], 0)
            )
    assert collect_row_counts(
        remove_repeated_lines(make_documents_df(spark, rows)),
        "doc_id",
        "text",
        "n_removed",
    ) == Counter(expected)


def test_handles_edge_case_rows(spark, rng):
    footer = generate_text(rng, 15)
    long_text = "\n".join(f"line {number}" for number in range(50_000))
    rows = [
        (None, f"no id\n{footer}"),
        *[(1, f"{footer}\nok\nmiddle\n{footer}")] * 2,
        (2, f"ok\nown\n{footer}\n\nok\n"),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert Counter(
        (row.doc_id, row.text, row.n_lines, *row.removed) for row in result.collect()
    ) == {
        (None, "no id", 2, (1, 2)): 1,
        (1, f"{footer}\nok\nmiddle", 4, (3, 4)): 2,
        (2, "own\n", 6, (0, 1), (2, 5)): 1,
        (3, None, 0): 1,
        (4, "", 0): 1,
        (5, long_text, 50_000): 1,
    }
    assert collect_row_counts(result, "matches", "Rank") == {
        ("other", "other"): len(rows)
    }


def test_removes_long_duplicate_run_with_auto_broadcast_disabled(spark):
    log_lines = [f"entry {number % 30_011}" for number in range(40_000)]
    rows = [
        (1, "\n".join(log_lines)),
        (2, "\n".join([*log_lines[:25_000], "own line", *log_lines[5:]])),
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = collect_row_counts(
            remove_repeated_lines(make_documents_df(spark, rows), min_lines=9000),
            "doc_id",
            "text",
        )
    assert result == {(1, "\n".join(log_lines[:30_011])): 1, (2, "own line"): 1}


@pytest.mark.parametrize("rows", [[], [(1, "nothing\nrepeats")]])
def test_corpus_without_duplicates_is_unchanged(spark, rows):
    assert collect_row_counts(
        remove_repeated_lines(make_documents_df(spark, rows)), "doc_id", "text"
    ) == Counter(rows)
