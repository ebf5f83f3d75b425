import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from staffweave.llm.bottom_k import K
from staffweave.llm.neighbours import compare_with_revisions, with_next_row
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)
from tests.llm.test_bottom_k import chained_digest
from tests.support import get_executed_plan


def sampled_resemblance(left: str, right: str) -> float:
    """Return the exact Jaccard similarity of the shingle hashes up to the lower of the two texts' k-th smallest hashes."""
    digests = (map(chained_digest, get_shingles(text, 5)) for text in (left, right))
    hash_sets = [
        {int.from_bytes(digest, signed=True) for digest in text_digests}
        for text_digests in digests
    ]
    threshold = min(
        (sorted(hashes)[K - 1] for hashes in hash_sets if len(hashes) >= K),
        default=2**63,
    )
    left_sample, right_sample = (
        {value for value in hashes if value <= threshold} for hashes in hash_sets
    )
    return (
        len(left_sample & right_sample) / len(left_sample | right_sample)
        if left_sample | right_sample
        else 1.0
    )


def test_resemblance_matches_brute_force_without_python_udfs(spark, rng, tmp_path):
    regular_texts = [generate_text(rng, rng.choice([3, 30, 300])) for _ in range(300)]
    texts = [
        None,
        "",
        "same words",
        "Same words",
        generate_text(rng, 100_000),
        *regular_texts,
    ]
    with_conflicting_columns(make_documents_df(spark, enumerate(texts))).write.parquet(
        f"{tmp_path}/docs"
    )
    comparison_df = compare_with_revisions(
        spark.read.parquet(f"{tmp_path}/docs"),
        lambda text, next_text: concat(text, F.left(next_text, lit(400))),
    )
    for row in comparison_df.collect():
        text, next_text = (
            texts[row.doc_id] or "",
            texts[(row.doc_id + 1) % len(texts)] or "",
        )
        assert (row.text, row.revision) == (text, text + next_text[:400])
        assert row.near_revision == pytest.approx(
            sampled_resemblance(text, row.revision)
        )
        assert row.near_next == pytest.approx(sampled_resemblance(text, next_text))
    assert comparison_df.count() == len(texts) and not any(
        operator in get_executed_plan(comparison_df) for operator in ("Python", "Arrow")
    )


def test_preserves_rows_with_duplicate_or_null_ids(spark):
    docs = make_documents_df(spark, [(1, "a"), (1, "a"), (None, "c"), (2, "b")])
    pairs = sorted(
        (row.text, row.next_text) for row in with_next_row(docs, "text").collect()
    )
    assert pairs == [("a", "a"), ("a", "b"), ("b", "c"), ("c", "a")]


def test_empty_table(spark):
    assert compare_with_revisions(make_documents_df(spark, []), concat).collect() == []
