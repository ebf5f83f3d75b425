"""Tests that the similarity join returns exactly the same pairs as a brute-force comparison."""

import io
import itertools
import random
import re
from contextlib import redirect_stdout

import pyarrow.parquet as pq
import pytest

from staffweave.operators.gram_prefixes import GramPrefixFilter
from staffweave.operators.name_join import (
    NameJoin,
    NameJoinTuning,
    find_similar_names,
    find_similar_records,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    reference_similarity,
    table,
)

SCHEMA = "block int, name string, record int"


def generate_people_with_typos(seed: int) -> list[tuple]:
    """Generate groups of synthetic names with progressively more typos, plus edge-case rows."""
    rng = random.Random(seed)
    people = (
        [(1, "ann lee")] * 9
        + [(1, "anne lee")] * 4
        + [(2, "ann lee"), (None, "ann lee"), (None, "ann lee")]
    )
    people += [
        (1, ""),
        (1, ""),
        (1, None),
        (1, None),
        (1, "a" * 40),
        (1, "a" * 33),
        (1, "ab" * 10),
        (1, "ba" * 10),
    ]
    for length in (1, 2, 4, 7, 9, 11, 12, 13, 14, 17, 21, 25, 33, 50, 90, 120):
        alphabet = rng.choice(
            ["aeinrst ", "abcdefghijklmnopqrstuvwxyz -'", "абвгде é𠚰"]
        )
        name = rng.choices(alphabet, k=length)
        for _ in range(7):
            people.append((rng.choice([1, 1, 1, 2]), "".join(name)))
            for _ in range(1 + length // 20):
                pos = rng.randrange(len(name) + 1)
                name[pos : pos + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
    return [(block, name, record_id) for record_id, (block, name) in enumerate(people)]


def matches(pairs, threshold: float) -> list[tuple]:
    comparable = (
        (a, b) for a, b in pairs if a[0] is not None and a[0] == b[0] and a[1] and b[1]
    )
    scored = ((a[2], b[2], reference_similarity(a[1], b[1])) for a, b in comparable)
    return [pair for pair in scored if pair[2] >= threshold]


def collect_unordered_pairs(pairs_df) -> list[tuple]:
    return [
        (min(left, right), max(left, right), score)
        for left, right, score in pairs_df.collect()
    ]


@pytest.mark.parametrize("threshold", [88, 100, 92.5, 60])
def test_self_join_equals_brute_force(spark, threshold):
    people = generate_people_with_typos(int(threshold))
    pairs_df = find_similar_records(table(spark, SCHEMA, people), threshold=threshold)
    assert_same_rows(
        collect_unordered_pairs(pairs_df),
        matches(itertools.combinations(people, 2), threshold),
    )


@pytest.mark.parametrize("crowded_block", [40, 2])
def test_large_blocks_and_hot_names_do_not_change_pairs(spark, crowded_block):
    people = generate_people_with_typos(crowded_block)
    tuning = NameJoinTuning(
        crowded_block, growth_per_class=5, records_per_tile=7, signatures_per_tile=7
    )
    pairs_df = find_similar_records(
        table(spark, SCHEMA, people), threshold=88, tuning=tuning
    )
    assert_same_rows(
        collect_unordered_pairs(pairs_df),
        matches(itertools.combinations(people, 2), 88),
    )


def test_join_of_two_tables_equals_brute_force(spark):
    people = generate_people_with_typos(5)
    left, right = people[::2], people[1::2]
    pairs_df = find_similar_records(
        table(spark, SCHEMA, left), table(spark, SCHEMA, right), threshold=88
    )
    assert_same_rows(pairs_df.collect(), matches(itertools.product(left, right), 88))


@pytest.mark.parametrize(
    "tuning",
    [NameJoinTuning(), NameJoinTuning(2, growth_per_class=5, names_per_task=20)],
)
def test_best_matches_equal_brute_force_with_and_without_tiling(spark, tuning):
    people = generate_people_with_typos(7) + [
        (1, f"annabel leeds {n:02d}", 1000 + n) for n in range(40)
    ]
    left, right = people[::2], people[1::2]
    key_by_record = {record: (block, name) for block, name, record in people}
    best_matches = {}
    for left_id, right_id, score in matches(itertools.product(left, right), 88):
        candidate = -score, key_by_record[right_id][1]
        best_matches[key_by_record[left_id]] = min(
            best_matches.get(key_by_record[left_id], candidate), candidate
        )
    input_dfs = (table(spark, SCHEMA, side) for side in (left, right))
    pairs_df = find_similar_names(
        *input_dfs, threshold=88, best_only=True, tuning=tuning
    )
    assert_same_rows(
        pairs_df.collect(),
        [(*key, name, -score) for key, (score, name) in best_matches.items()],
    )


def test_short_name_shuffle_volume_is_independent_of_block_size(spark):
    rng = random.Random(8)
    names = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=15)) for _ in range(200)
    ]
    joins = [
        make_name_join(spark, names, NameJoinTuning(limit, signatures_per_tile=20))
        for limit in (1000, 100, 4)
    ]
    key_counts = {join.class_keys(join.names).count() for join in joins}
    assert len(key_counts) == 1 and max(key_counts) < 10 * len(names)


def test_matches_names_at_max_edit_distance(spark):
    rng = random.Random(6)
    names = []
    for block in range(3_000):
        base_chars = rng.choices(
            "abcdefghijklmnopqrstuvwxyz é", k=rng.randrange(4, 110)
        )
        pair = base_chars, list(base_chars)
        for _ in range(len(base_chars) * 3 // 11):
            target = pair[rng.random() < block % 3 / 2]
            target.insert(
                rng.randrange(len(target) + 1),
                rng.choice("abcdefghijklmnopqrstuvwxyz é"),
            )
        names += [(block, "".join(name)) for name in pair]
    pairs_df = find_similar_names(
        table(spark, "block int, name string", names), threshold=88
    )
    assert collect_sorted_rows(pairs_df, "block") == [
        (block,) for block in range(3_000)
    ]


def generate_names_from_words(small_dir: str, length: int, count: int) -> list[str]:
    people = pq.read_table(
        f"{small_dir}/hris_rows.parquet", columns=["first_name", "last_name"]
    )
    words = (
        " ".join(name for column in people for name in column.drop_null().to_pylist())
        .lower()
        .split()
    )
    rng = random.Random(length)
    return [" ".join(rng.choices(words, k=40))[:length] for _ in range(count)]


def make_name_join(
    spark, names: list[str], tuning: NameJoinTuning | None = None
) -> NameJoin:
    return NameJoin(
        table(spark, "block int, name string", ((0, name) for name in names)),
        None,
        88,
        tuning or NameJoinTuning(),
    )


@pytest.mark.parametrize("threshold", [88, 95, 75, 40])
def test_long_names_match_regardless_of_edit_positions(spark, threshold):
    rng, names = random.Random(threshold), []
    for block in range(2000):
        alphabet = rng.choice(["abcdefghijklmnopqrstuvwxyz é", "ab ", "𠚰é"])
        base_chars = rng.choices(alphabet, k=rng.randrange(33, 120))
        max_edits = len(base_chars) * 2 * (100 - threshold) // threshold
        uniform = [
            edit * len(base_chars) // max_edits + rng.randrange(3)
            for edit in range(max_edits)
        ]
        clustered = [
            min(edit * rng.choice([1, 2, 3]), len(base_chars))
            for edit in range(max_edits)
        ]
        pair = list(base_chars), list(base_chars)
        for pos in sorted(
            rng.choice(
                [uniform, clustered, [len(base_chars) - pos for pos in clustered]]
            ),
            reverse=True,
        ):
            pair[rng.random() < block % 3 / 2].insert(pos, rng.choice("0123456789"))
        names += [(block, "".join(name)) for name in pair]
    pairs_df = find_similar_names(
        table(spark, "block int, name string", names), threshold=threshold
    )
    assert collect_sorted_rows(pairs_df, "block") == [(block,) for block in range(2000)]


@pytest.mark.parametrize("length", [40, 60, 100])
def test_dissimilar_long_names_rarely_become_candidates(spark, small_dir, length):
    assert (
        make_name_join(spark, generate_names_from_words(small_dir, length, 400))
        .candidates()
        .count()
        < 0.001 * 400 * 399 / 2
    )


@pytest.mark.parametrize(
    ("length", "keys_per_character"),
    [(15, 15), (30, 15), (40, 6), (60, 1), (100, 1), (1000, 1)],
)
def test_key_count_scales_with_name_length_not_block_size(
    spark, small_dir, length, keys_per_character
):
    # With this tuning, signatures for 200 names are generated as if the block held 10^14 names.
    join = make_name_join(
        spark,
        generate_names_from_words(small_dir, length, 200),
        NameJoinTuning(crowded_block=2, growth_per_class=2),
    )
    key_counts_df = (
        join.class_keys(join.names)
        .select("id")
        .union(join.gram_keys().select("id"))
        .groupBy("id")
        .count()
    )
    counts = [count for _, count in key_counts_df.collect()]
    assert (
        len(counts) == join.names.count() and max(counts) <= keys_per_character * length
    )


def test_prefix_filter_excludes_frequent_ngrams(spark):
    rng = random.Random(1)
    names = [
        (name_id, "".join(rng.choices("abcdefghijklmnop", k=92)) + " von der")
        for name_id in range(50)
    ]
    prefixes_df = GramPrefixFilter(88).of(table(spark, "id int, name string", names))
    assert (
        prefixes_df.filter("first >= 95").isEmpty()
        and prefixes_df.select("id").distinct().count() == 50
    )


def test_candidate_generation_shuffles_only_numeric_columns(spark):
    join = make_name_join(spark, [name for _, name, _ in generate_people_with_typos(1)])
    with redirect_stdout(io.StringIO()) as plan:
        join.candidates().explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    assert len(shuffle_inputs) >= 4 and not any(
        re.search(r"name|letters", columns) for columns in shuffle_inputs
    )


def test_threshold_is_inclusive(spark):
    names_df = table(
        spark, "block int, name string", [(0, "abcdefghijk"), (0, "abcxdefyghizjk")]
    )
    assert collect_sorted_rows(find_similar_names(names_df, threshold=88)) == [
        (0, "abcdefghijk", "abcxdefyghizjk", 88.0)
    ]


def test_empty_input_returns_no_pairs(spark):
    assert find_similar_records(table(spark, SCHEMA, []), threshold=88).collect() == []
