import itertools
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    spark_partition_id,
    split,
    struct,
    to_json,
    trim,
)

from staffweave.llm import mixing
from staffweave.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from staffweave.llm.mixing import apply_mix, plan_mix
from staffweave.session import session_settings
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)


def reference_apportionment(votes, seats):
    quotas = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        quotas[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * quotas[party] + 1),
            )
        ] += 1
    return quotas


def reference_capped_targets(weights, caps, total):
    targets = {}
    while unallocated := [name for name in weights if name not in targets]:
        rate = (total - sum(targets.values())) / sum(
            weights[name] for name in unallocated
        )
        capped = {
            name: caps[name]
            for name in unallocated
            if rate * weights[name] > caps[name]
        }
        targets |= capped or {name: rate * weights[name] for name in unallocated}
    return targets


def test_apportionment_matches_sequential_seat_allocation(spark, rng):
    cases = [
        ([53, 24, 23], 7),
        ([5, 5, 5], 4),
        ([0, 0], 3),
        ([1000, *[1] * 30], 500),
        ([3, 0], 0),
    ]
    cases += [
        (
            [rng.choice([0, 1, 3, 9, 500]) for _ in range(rng.randint(1, 12))],
            rng.randint(0, 80),
        )
        for _ in range(80)
    ]
    rows = [
        (case_id, party, party_votes, seats)
        for case_id, (votes, seats) in enumerate(cases)
        for party, party_votes in enumerate(votes)
    ]
    df = spark.createDataFrame(rows, "house int, name int, votes long, seats long")
    quotas = (
        allocate_sainte_lague(df, *map(col, ("votes", "seats", "name", "house")))
        .orderBy("house", "name")
        .collect()
    )
    assert [row.quota for row in quotas] == [
        quota for case in cases for quota in reference_apportionment(*case)
    ]
    assert [row.quota for row in quotas[:6]] == [3, 2, 2, 2, 1, 1]


@pytest.mark.parametrize(
    ("total", "targets"),
    [(8, [5, 2, 1, 0]), (60, [10, 30, 20, 0]), (500, [10, 30, 100, 0])],
)
def test_excess_over_cap_is_redistributed(spark, total, targets):
    df = spark.createDataFrame(
        [(5, 10), (2, 30), (1, 100), (0, 50)], "weight int, cap int"
    )
    shares_df = allocate_capped_shares(
        df, col("weight"), col("cap"), lit(total)
    ).orderBy(desc("weight"))
    assert [row.target for row in shares_df.collect()] == targets


@pytest.fixture
def rows(rng):
    sources = (
        ["Z"] * 3
        + ["a"] * 150
        + ["b"] * 40
        + ["é"] * 60
        + ["\uffff"] * 30
        + ["😀"] * 30
        + [None] * 20
    )
    regular_rows = [
        (doc_id, generate_text(rng, rng.randint(1, 400)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *regular_rows,
        *((*row, None, "a") for row in make_edge_case_rows(rng)),
        (999, "", None, "wordless"),
    ]


def test_source_totals_approximate_capped_targets(spark, rows):
    plan = plan_mix(
        with_conflicting_columns(make_documents_df(spark, rows)), (5, 2, 1)
    ).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights = {
        "Z": 5,
        "a": 2,
        "b": 1,
        "wordless": 5,
        "é": 2,
        "\uffff": 1,
        "😀": 5,
        None: 2,
    }
    targets = reference_capped_targets(
        weights,
        {source: 3 * size for source, size in source_sizes.items()},
        source_sizes.total(),
    )

    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    assert all(
        (row.source_size, row.target)
        == pytest.approx((source_sizes[row.source], targets[row.source]))
        for row in plan
    )
    assert all(0 <= row.taken <= 3 * row.size for row in plan)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.005)
    assert max(Counter((row.source, row.shard) for row in plan).values()) < 50
    assert (
        max(Counter((row.source, row.shard) for row in plan if row.part_size).values())
        <= 2
    )


def test_shard_sampling_matches_word_level_reference(spark, rows):
    hash_columns = {
        "draw": expr("xxhash64(3, doc_order, text_hash)"),
        "luck": expr("xxhash64(3, source, shard)"),
    }
    plan = (
        plan_mix(make_documents_df(spark, rows), (5, 2, 1), seed=3)
        .withColumns(hash_columns)
        .orderBy("source", "shard", "draw")
    )
    for _, shard_rows in itertools.groupby(
        plan.collect(), lambda row: (row.source, row.shard)
    ):
        first_row, *_ = shard_rows = list(shard_rows)
        word_to_row = [
            row_index
            for row_index, row in enumerate(shard_rows)
            for _ in range(row.size)
        ]
        full_passes, remainder = divmod(
            min(first_row.quota * first_row.block_size, 3 * len(word_to_row)),
            max(len(word_to_row), 1),
        )
        starts = range(0, len(word_to_row) - remainder + 1, first_row.block_size)
        sampled_sizes = Counter(
            word_to_row * full_passes
            + word_to_row[starts[first_row.luck % len(starts)] :][:remainder]
        )
        expected = Counter(
            (row.doc_id, sampled_sizes[row_index])
            for row_index, row in enumerate(shard_rows)
        )
        assert Counter((row.doc_id, row.taken) for row in shard_rows) == expected


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    def collect_sample(num_partitions, seed):
        return collect_row_counts(
            plan_mix(
                make_documents_df(spark, rows, num_partitions), (5, 2, 1), seed=seed
            ),
            "doc_id",
            "taken",
            "part_start",
        )

    assert collect_sample(1, 0) == collect_sample(5, 0) != collect_sample(5, 1)


def test_mix_contains_exactly_the_planned_words(spark, rows):
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    plan = plan_mix(docs, {"a": 1, "b": 0.5, None: 0.1}, budget=0.4)
    mixed_rows = apply_mix(docs, plan).collect()
    words_by_doc = {
        (row[0], len(words(row[1]))): words(row[1]) for row in rows if row[0] != 1010
    }
    expected = Counter()
    for row in plan.filter(~col("doc_id").eqNullSafe(1010)).collect():
        doc_words = words_by_doc[row.doc_id, row.size]
        expected[row.doc_id, *doc_words] += row.copies
        expected[
            row.doc_id, *doc_words[row.part_start : row.part_start + row.part_size]
        ] += (row.part_size > 0)
    assert (
        Counter(
            (row.doc_id, *words(row.text)) for row in mixed_rows if row.doc_id != 1010
        )
        == +expected
    )
    assert (
        sum(len(words(row.text)) for row in mixed_rows)
        == plan.agg(F.sum("taken")).first()[0]
    )
    assert {(row.source, row.copies) for row in mixed_rows} == {
        ("a", "other"),
        ("b", "other"),
        (None, "other"),
    }


def test_heavily_duplicated_rows_yield_planned_word_counts(spark):
    rows = [(None, "one two three four five six seven", None, "a")] * 40_000
    rows += [(doc_id, "eight nine ten", None, "b") for doc_id in range(30_001)]
    docs = make_documents_df(spark, rows)
    plan = plan_mix(docs, {"a": 1, "b": 1})
    allocations_df = (
        plan.filter("source = 'a'")
        .select("copies", "part_start", "part_size")
        .distinct()
    )
    word_counts_df = (
        apply_mix(docs, plan)
        .groupBy("source")
        .agg(F.sum(F.size(split(trim("text"), " "))))
    )
    assert 2 <= allocations_df.count() <= 4
    assert dict(word_counts_df.collect()) == dict(
        plan.groupBy("source").sum("taken").collect()
    )


def test_skew_handling_balances_partitions_without_changing_result(spark, monkeypatch):
    # Two synthetic rows with null IDs occur 200,000 and 50,000 times alongside 50,000 other rows. Their `note` values vary.
    docs = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 6 = 0, id, NULL) AS doc_id",
        "if(id % 6 < 2, 'one two three', 'four five six seven eight') AS text",
        "if(id % 12 = 0, 'a', NULL) AS source",
        "id % 5 AS note",
    )

    def compute_checksum_and_max_partition_share(df):
        hashed_df = df.select(
            spark_partition_id().alias("task"),
            F.hash(to_json(struct("*"))).alias("digest"),
        )
        _, sizes, checksums = zip(
            *hashed_df.groupBy("task").agg(count("*"), F.sum("digest")).collect(),
            strict=True,
        )
        return (sum(sizes), sum(checksums)), max(sizes) / sum(sizes)

    def measure_mix():
        with session_settings(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "16",
            },
        ):
            plan = plan_mix(docs, {"a": 1, None: 3}, budget=0.7)
            return zip(
                *map(
                    compute_checksum_and_max_partition_share,
                    (plan, apply_mix(docs, plan)),
                ),
                strict=True,
            )

    checksums, max_shares = measure_mix()
    for function_name in ("hot_keys", "largest_keys"):
        monkeypatch.setattr(mixing, function_name, lambda *_: {})
    skewed_checksums, skewed_max_shares = measure_mix()
    assert checksums == skewed_checksums
    assert max(max_shares) < 0.35 < min(skewed_max_shares)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words(spark, rows):
    plan = plan_mix(make_documents_df(spark, rows), (5, 2, 1))
    assert collect_row_counts(plan, "target", "taken") == Counter([(0, 0)] * len(rows))
    assert apply_mix(make_documents_df(spark, rows), plan).collect() == []
