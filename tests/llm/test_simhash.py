import itertools
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, xxhash64

from staffweave.llm.simhash import (
    _segment_popcounts,
    _explode_neighbour_cells,
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from staffweave.session import session_settings
from staffweave.storage import materialize
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    id_order,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import get_executed_plan


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in get_shingles(text, 3)],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def brute_force_groups(rows):
    fingerprints = [reference_simhash(text) for _id, text in rows]
    for (doc_id, _text), doc_fingerprint in zip(rows, fingerprints, strict=True):
        visited, frontier = set(), {doc_fingerprint}
        while frontier:
            visited |= frontier
            frontier = {
                candidate
                for candidate in fingerprints
                for current in frontier
                if hamming_distance(current, candidate) <= 2
            } - visited
        yield doc_id, doc_fingerprint, min(
            (
                row[0]
                for row, fingerprint in zip(rows, fingerprints, strict=True)
                if fingerprint in visited
            ),
            key=id_order,
        )


@pytest.fixture
def rows(rng):
    tokens = generate_text(rng, 600).split()
    versions = []
    for _ in range(40):
        tokens[rng.randrange(600)] = generate_text(rng, 1)
        versions.append(" ".join(tokens))
    texts = [
        *versions,
        versions[0].upper(),
        *(generate_text(rng, 40) for _ in range(20)),
        "two words",
        "TWO\nwords",
    ]
    return [
        *zip(rng.sample(range(500), len(texts)), texts, strict=True),
        *make_edge_case_rows(rng),
        (None, generate_text(rng, 9)),
    ]


def test_groups_match_brute_force(spark, rows):
    groups = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = Counter(brute_force_groups(rows))
    assert (
        collect_row_counts(groups, "doc_id", "fingerprint", "component_id") == expected
    )
    assert any(
        left[2] == right[2] and hamming_distance(left[1], right[1]) > 2
        for left in expected
        for right in expected
    )


def test_keeps_exactly_one_row_per_group(spark, rng, rows):
    rows += [(2000, generate_text(rng, 30))] * 3
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        {
            (component_id,)
            for _id, _fingerprint, component_id in brute_force_groups(rows)
        }
    )


@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(0, 2), (1, 2), (2, 2), (3, 4), (4, 16)]
)
def test_grid_finds_all_pairs_within_max_distance(
    spark, rng, max_distance, segment_bits
):
    centres = [
        0,
        2**64 - 1,
        0x5555555555555555,
        2**63,
        *(rng.getrandbits(64) for _ in range(4)),
    ]
    bits = [0, 1, 2, 3, 31, 32, 62, 63, 17]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4))) for _ in range(30)
    ]
    fingerprints = sorted(
        {to_signed_int64(centre ^ mask) for centre in centres for mask in flip_masks}
    )
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    expected = Counter(
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert (
        collect_row_counts(
            find_close_pairs(df, max_distance, segment_bits), "low", "high"
        )
        == expected
    )


def test_unrelated_fingerprints_share_no_cell(spark):
    fingerprints_df = spark.range(20_000).select(xxhash64("id").alias("fingerprint"))
    cells_df = _explode_neighbour_cells(
        fingerprints_df.withColumn("cell", _segment_popcounts(col("fingerprint"), 2)),
        1,
        2,
    )
    assert cells_df.groupBy("cell").count().filter("count > 1").isEmpty()


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_grid_of_small_materialized_table_is_not_broadcast(spark):
    fingerprints_df = materialize(
        spark.range(2_000).select(xxhash64("id").alias("fingerprint"))
    )
    assert "BroadcastExchange" not in get_executed_plan(
        find_close_pairs(fingerprints_df)
    )


def test_full_fingerprint_table_is_not_broadcast(spark, rows):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_executed_plan(
            find_near_duplicate_groups(make_documents_df(spark, rows))
        )
    assert (
        "SortMergeJoin [fingerprint" in plan
        and "BroadcastHashJoin [fingerprint" not in plan
    )
