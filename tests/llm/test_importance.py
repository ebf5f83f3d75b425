import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from staffweave.llm import importance, jobs
from staffweave.llm.importance import (
    HashedNgrams,
    fit_importance_model,
    resample,
    with_draw,
    with_weights,
)
from staffweave.operators.sequences import numbered
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    id_order,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_buckets(
    text: str | None, max_n: int = 2, num_buckets: int = 10_000
) -> list[int]:
    words = reference_tokenize(text)
    ngrams = (
        words[start : start + size]
        for size in range(1, max_n + 1)
        for start in range(len(words) - size + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]


def reference_sample(rows: list[tuple], target: list[str | None]) -> Counter:
    corpus_counts = Counter(
        bucket for _, text in rows for bucket in reference_buckets(text)
    )
    target_counts = Counter(
        bucket for text in target for bucket in reference_buckets(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    scored = []
    for doc_id, text in rows:
        ratios = [
            (target_counts[bucket] + 1)
            * corpus_total
            / ((corpus_counts[bucket] + 1) * target_total)
            for bucket in reference_buckets(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 4294967296))
        )
        scored.append(
            (len(reference_tokenize(text)) >= 20, doc_id, len(ratios), weight, score)
        )
    sample_size = 25 * sum(row[0] for row in scored) // 100
    scored.sort(key=lambda row: (not row[0], -row[4], id_order(row[1])))
    return Counter(
        (*row[1:], rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, 1)
    )


@given(st.text("aZ9é😀 _-\0\n\x7f", max_size=40), st.integers(1, 4), st.integers(1, 50))
def test_ngram_hashes_match_reference_regardless_of_chunk_size(
    text, max_n, chunk_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(importance, "_BYTES_AT_ONCE", chunk_bytes)
        actual = Counter(
            bucket
            for _, buckets in HashedNgrams(max_n, 997).of(text.encode())
            for bucket in buckets
        )
    assert actual == Counter(reference_buckets(text, max_n, 997))


def test_separator_and_word_characters_match_reference():
    text = "x".join(map(chr, range(300)))
    assert [
        bucket for _, buckets in HashedNgrams().of(text.encode()) for bucket in buckets
    ] == reference_buckets(text)


def test_sample_matches_reference_on_edge_case_rows(spark, rng):
    rows = make_edge_case_rows(rng) + [
        (n, generate_text(rng, rng.randint(15, 40), rng.choice(["aa", "bb"])).title())
        for n in range(200)
    ]
    rows.append((999, generate_text(rng, 90_000, "bb")))
    target = [generate_text(rng, 300, "bb"), None, ""]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows)
    ).withColumnRenamed("shard", "place")
    model = fit_importance_model(
        docs_df, make_documents_df(spark, list(enumerate(target)))
    )
    assert collect_row_counts(
        with_draw(with_weights(docs_df, model)), *RESULT_COLUMNS
    ) == reference_sample(rows, target)


def test_job_matches_reference_sample(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    ]
    target = pq.read_table(f"{tiny_dir}/benchmark.parquet")["text"].to_pylist()
    result_df = jobs.importance_draw(spark, tiny_dir)
    assert result_df.dtypes[:5] == [(name, "bigint") for name in RESULT_COLUMNS]
    assert collect_row_counts(result_df, *RESULT_COLUMNS) == reference_sample(
        rows, target
    )


def test_breaks_ties_by_lowest_id_and_samples_duplicates_individually(spark):
    def sample(rows, percent):
        return with_draw(
            table(spark, "doc_id long, n_words long, weight long", rows), percent
        )

    noise = dict(
        sample([(doc_id, 20, 0) for doc_id in (3, 1, None, 2)], 0)
        .select("doc_id", "score")
        .collect()
    )
    tied = [(doc_id, 20, -noise[doc_id]) for doc_id in (3, 2, None, 2, 1)]
    assert collect_row_counts(sample(tied, 40), "doc_id", "rank") == Counter(
        [(1, 1), (2, 2), (2, None), (3, None), (None, None)]
    )
    assert collect_row_counts(
        sample(tied, 100).filter("rank > 3"), "doc_id", "rank"
    ) == Counter([(3, 4), (None, 5)])


def test_resample_favors_target_distribution_and_preserves_columns(spark, rng):
    rows = [
        (n, generate_text(rng, 60, lang), lang)
        for n, lang in enumerate(["aa", "aa", "bb", "cc"] * 100)
    ]
    sampled = resample(
        make_documents_df(spark, rows),
        make_documents_df(spark, [(0, generate_text(rng, 40_000, "cc"))]),
        percent=20,
    ).collect()
    assert len(sampled) == 80 and all(row[:3] == rows[row.doc_id] for row in sampled)
    # A uniform random sample would contain about 20 "cc" documents.
    assert sum(row.lang == "cc" for row in sampled) > 2 * 20


def test_empty_tables(spark, rng):
    empty_df = make_documents_df(spark, [])
    rows = [(n, generate_text(rng, 30)) for n in range(8)]
    assert resample(empty_df, make_documents_df(spark, rows)).collect() == []
    weighted_df = with_weights(
        make_documents_df(spark, rows),
        fit_importance_model(make_documents_df(spark, rows), empty_df),
    )
    assert collect_row_counts(
        with_draw(weighted_df), *RESULT_COLUMNS
    ) == reference_sample(rows, [])


@pytest.mark.parametrize("percent", [0, 1, 25, 100])
def test_sorted_row_count_is_close_to_sample_size(spark, monkeypatch, percent):
    def numbered_spy(df, *args):
        sorted_row_counts.append(df.count())
        return numbered(df, *args)

    sorted_row_counts = []
    monkeypatch.setattr(importance, "numbered", numbered_spy)
    weighted_df = spark.range(10_000).selectExpr(
        "id AS doc_id", "id % 100 AS n_words", "id % 7 * 300 - 2000 AS weight"
    )
    ranked = sorted(
        with_draw(weighted_df, percent).collect(),
        key=lambda row: (row.n_words < 20, -row.score, row.doc_id),
    )
    sample_size = 80 * percent
    assert [row.rank for row in ranked] == [
        *range(1, sample_size + 1),
        *[None] * (10_000 - sample_size),
    ]
    assert sample_size <= sum(sorted_row_counts) < sample_size + 80
