from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staffweave.llm.corpus import read_documents
from staffweave.llm.packing import assemble_sequences
from staffweave.llm.tokenizing import load_tokenizer
from staffweave.session import session_settings
from staffweave.storage import materialize
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import list_intermediate_tables, get_intermediate_inputs

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def usual_batch_limit(spark):
    with session_settings(spark, {MAX_BATCH_BYTES_CONF: "64m"}):
        yield


def collect_stage_results(spark, docs, data_dir="unused"):
    results, expected_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = results[name] = materialize(
            stage(spark, with_conflicting_columns(docs), data_dir)
        )
    return results


def test_every_stage_takes_effect_and_preserves_clean_documents(spark, rng):
    footer = generate_text(rng, 20)
    article = generate_text(rng, 3000)
    clean_rows = [
        (
            n,
            generate_text(rng, 200, ["aa", "bb"][n % 2]),
            ["aa", "bb"][n % 2],
            f"s{n % 3}",
        )
        for n in range(60)
    ]
    injected_texts = {
        100: "1 + 1 = 2",
        101: f"{article}\n{footer}",
        102: f"own words\n{footer}",
        103: f"{article} {footer} the",
    }
    rows = clean_rows + [
        (doc_id, text, None, "s0") for doc_id, text in injected_texts.items()
    ]
    results = collect_stage_results(spark, make_documents_df(spark, rows))
    after_language_id, after_line_dedup, after_near_dedup = (
        {row.doc_id: row for row in df.collect()} for df in [*results.values()][:3]
    )

    assert set(after_language_id) == {*range(60), 101, 102, 103}
    assert (
        after_line_dedup[101].text,
        after_line_dedup[102].text,
        after_line_dedup[102].n_chars,
    ) == (injected_texts[101], "own words", 9)
    assert set(after_near_dedup) == {*range(60), 101, 102}
    assert [tuple(after_near_dedup[doc_id][:4]) for doc_id in range(60)] == clean_rows

    mixed_rows = results["mix_sources"].collect()
    word_counts = Counter()
    token_counts = Counter()
    tokenizer = load_tokenizer()
    for row in mixed_rows:
        word_counts[row.source] += len(words(row.text))
        token_counts[row.doc_id] += (
            len(tokenizer.encode(row.text, add_special_tokens=False)) + 1
        )
    assert [
        8 * word_counts[source] / word_counts.total() for source in ("s0", "s1", "s2")
    ] == pytest.approx([5, 2, 1], rel=0.01)
    assert (
        dict(results["packing"].groupBy("doc_id").agg(F.sum("length")).collect())
        == token_counts
    )


@pytest.mark.parametrize(
    ("name", "ids_gone"),
    [
        ("language_id", {1000, 1001, 1002}),
        ("line_dedup", set()),
        ("simhash_near_dedup", {1001, 1002, 2**62 + 1, None}),
        ("mix_sources", {1000, 1001, 1002}),
        ("packing", set()),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, rng, name, ids_gone):
    rows = make_edge_case_rows(rng)
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(make_documents_df(spark, rows)), "unused"
    )
    assert {row.doc_id for row in result.collect()} == {
        doc_id for doc_id, _text in rows
    } - ids_gone


def test_empty_table(spark):
    assert all(
        df.isEmpty()
        for df in collect_stage_results(spark, make_documents_df(spark, [])).values()
    )


@pytest.mark.parametrize(
    "name", ["language_id", "line_dedup", "simhash_near_dedup", "packing"]
)
def test_large_partition_is_split_into_small_arrow_batches(spark, rng, name):
    def validate_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise ValueError(f"A batch of {batch.nbytes} bytes")
            yield batch

    text = generate_text(rng, 2000)
    rows = [(n, f"{text} {n}", None, "s0") for n in range((8 << 20) // len(text))]
    docs = materialize(make_documents_df(spark, rows)).coalesce(1)
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs.mapInArrow(validate_batch_sizes, docs.schema), "unused"
    )
    assert materialize(result).agg(F.min("doc_id")).first()[0] == 0


def test_stage_preserves_lower_batch_limit(spark):
    spark.conf.set(MAX_BATCH_BYTES_CONF, "512k")
    corpus_pipeline.pack_sequences(spark, make_documents_df(spark, []), "unused")
    assert spark.conf.get(MAX_BATCH_BYTES_CONF) == "512k"


def test_run_restores_batch_limit(spark, rng, tmp_path, monkeypatch):
    make_documents_df(spark, [(1, generate_text(rng, 50))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert spark.conf.get(MAX_BATCH_BYTES_CONF) == "64m"


def test_removes_near_duplicate_even_after_line_dedup_strips_shared_lines(
    spark, rng, tmp_path
):
    lines = [generate_text(rng, 60) for _ in range(100)]
    edited_lines = [*lines[:50], f"{lines[50]} the", *lines[51:]]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(edited_lines)),
        (3, generate_text(rng, 50)),
        (4, f"{generate_text(rng, 50)}\n{lines[0]}"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    line_deduped_df = materialize(
        corpus_pipeline.delete_repeated_lines(
            spark, make_documents_df(spark, rows), str(tmp_path)
        )
    )
    assert (
        dict(line_deduped_df.select("doc_id", "text").collect())[2] == edited_lines[50]
    )

    def get_retained_ids(docs) -> set[int]:
        return {
            row.doc_id
            for row in corpus_pipeline.keep_one_of_near_duplicates(
                spark, docs, str(tmp_path)
            ).collect()
        }

    assert get_retained_ids(line_deduped_df) == {1, 3, 4}
    assert get_retained_ids(line_deduped_df.filter("doc_id > 1")) == {2, 3, 4}
    assert get_retained_ids(
        make_documents_df(
            spark,
            [(1, generate_text(rng, 50)), (2, generate_text(rng, 50)), (None, None)]
            * 2,
        )
    ) == {1, 2, None}


def test_run_matches_sequential_stages_and_output_assembles_into_sequences(
    spark, tiny_dir
):
    stage_results = collect_stage_results(
        spark, read_documents(spark, tiny_dir), tiny_dir
    )
    tables_before = list_intermediate_tables(spark)
    packed_df = corpus_pipeline.run(spark, tiny_dir)
    assert collect_row_counts(packed_df, "*") == collect_row_counts(
        stage_results["packing"], "*"
    )
    assert list_intermediate_tables(spark) - tables_before == get_intermediate_inputs(
        packed_df
    )

    tokenizer = load_tokenizer()
    expected = Counter()
    actual = Counter()
    for row in stage_results["mix_sources"].collect():
        token_ids = (*tokenizer.encode(row.text, add_special_tokens=False).ids, 1)
        expected.update(
            (row.doc_id, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        )
    for sequence in assemble_sequences(packed_df).collect():
        pieces = np.split(
            np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens],
            sequence.offsets[1:],
        )
        actual.update(zip(sequence.doc_ids, map(tuple, pieces), strict=True))
    assert actual == expected
