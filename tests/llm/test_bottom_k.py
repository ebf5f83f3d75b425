from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from staffweave.llm.bottom_k import (
    sketch_to_hex,
    containment,
    distinct_count,
    merge_sketches,
    merge_sketches_by_key,
    jaccard_similarity,
    sketch,
    with_sketches,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)


def chained_digest(shingle):
    seed = 42
    for word in shingle.split(b" "):
        seed = xxhash.xxh64_intdigest(word, seed)
    return seed.to_bytes(8)


def reference_sketch(*texts, k=64):
    digests = {
        chained_digest(shingle) for text in texts for shingle in get_shingles(text, 5)
    }
    return sorted(int.from_bytes(digest, signed=True) for digest in digests)[:k]


def compute_estimates(spark, pairs, k):
    df = spark.createDataFrame(pairs, "one string, other string")
    sketches_df = df.select(*(sketch(col(name), k).alias(name) for name in df.columns))
    left, right = col("one"), col("other")
    return list(
        map(
            tuple,
            sketches_df.select(
                jaccard_similarity(left, right, k),
                containment(left, right, k),
                distinct_count(left, k),
            ).collect(),
        )
    )


def numbered(start, end):
    """Return a text containing exactly the shingles numbered `start` (inclusive) to `end` (exclusive)."""
    return " ".join(f"w{i}" for i in range(start, end + 4))


def test_sketches_match_brute_force(spark, rng):
    rows = [(1, "La la " * 40), *make_edge_case_rows(rng)]
    actual = with_sketches(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert Counter((row.doc_id, *row.sketch) for row in actual) == Counter(
        (doc_id, *reference_sketch(text)) for doc_id, text in rows
    )


def test_estimates_are_exact_for_small_texts(spark):
    pairs = [
        (numbered(0, 40), numbered(30, 80)),
        (None, ""),
        ("", "word"),
        ("word", None),
        ("A b", "a\nB"),
    ]
    assert compute_estimates(spark, pairs, 64) == [
        (10 / 80, 10 / 40, 40),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
    ]


def test_estimates_are_within_tolerance_for_large_texts(spark):
    pairs = [
        (numbered(0, 6000), numbered(3000, 12_000)),
        (numbered(0, 3000), numbered(0, 9000)),
    ]
    overlapping, contained = compute_estimates(spark, pairs, 1024)
    assert overlapping == pytest.approx((1 / 4, 1 / 2, 6000), rel=0.15)
    assert contained == pytest.approx((1 / 3, 1, 3000), rel=0.15)


def test_containment_is_null_without_comparable_hashes(spark):
    assert compute_estimates(spark, [(numbered(7, 8), numbered(0, 9000))], 4) == [
        (0, None, 1)
    ]


def test_merged_sketches_of_overlapping_parts_match_full_text_sketch(spark):
    parts = [sketch(lit(numbered(start, start + 100))) for start in (0, 100, 200)]
    (merged,) = spark.range(1).select(merge_sketches(*parts, lit(None))).first()
    assert merged == reference_sketch(numbered(0, 300))


def test_merge_by_key_matches_sketch_of_all_texts_in_group(spark, rng):
    rows = [
        (doc_id, generate_text(rng, 30), None, ["hot", "hot", None][doc_id % 3])
        for doc_id in range(60)
    ] + [(0, "", None, "blank")]
    groups = dict(
        merge_sketches_by_key(
            with_sketches(make_documents_df(spark, rows + rows)), "source"
        ).collect()
    )
    assert groups == {
        source: reference_sketch(*(row[1] for row in rows if row[3] == source))
        for source in ("hot", None, "blank")
    }


def test_sketch_to_hex(spark):
    assert (
        spark.range(1)
        .select(sketch_to_hex(lit([-1, 10]).cast("array<long>")))
        .first()[0]
        == "f" * 16 + "0" * 15 + "a"
    )


def test_empty_table(spark):
    assert (
        merge_sketches_by_key(
            with_sketches(make_documents_df(spark, [])), "source"
        ).collect()
        == []
    )
