"""End-to-end job tests on the provided tables, with a few synthetic edge-case rows appended."""

import math
import re
import statistics
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staffweave.llm import jobs
from staffweave.llm.sql import load_query
from staffweave.llm.tokenizing import load_tokenizer
from staffweave.storage import OutputFolder
from tests.llm.repairs import reference_report
from tests.llm.test_simhash import brute_force_groups
from tests.support import assert_same_rows, get_executed_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    "\n \n",
    "42",
    "CC-BY cc by; ALL RIGHTS\nRESERVED é <|endoftext|>",
]
EDGE_CASE_VECTORS = [None, [math.nan] * 64, [None] * 64, [0.0] * 64]


@pytest.fixture(scope="module")
def tables(small_dir) -> dict[str, pa.Table]:
    def read_and_append(name: str, rows: list[dict]) -> pa.Table:
        base_table = pq.read_table(f"{small_dir}/{name}.parquet")
        return pa.concat_tables(
            [base_table, pa.Table.from_pylist(rows, base_table.schema)]
        )

    documents = read_and_append(
        "documents",
        [{"doc_id": 10**6 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)],
    )
    vectors = [
        {"vec_id": 10**6 + 100 * n, "embedding": vector}
        for n, vector in enumerate(EDGE_CASE_VECTORS)
    ]
    held_out = [
        zlib.crc32(b"%d" % doc_id) % 10 == 0
        for doc_id in documents["doc_id"].to_pylist()
    ]
    return {
        "documents": documents.append_column("held_out", [held_out]),
        "embeddings": read_and_append("embeddings", vectors),
        "labels": read_and_append("labels", [{"doc_id": 10**6}]),
        "conversations": read_and_append("conversations", [{"conv_id": 10**6}]),
    }


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("job", "stated_in"),
    [
        (jobs.substring_dedup, "substring_dedup"),
        (jobs.language_model_scores, "word_baseline"),
        (jobs.nearest_vectors, "nearest_vectors"),
        (jobs.license_findings, "license_phrases"),
        (jobs.quality_verdicts, "quality_base_rules"),
    ],
)
def test_job_matches_reference_sql(spark, tables, data_dir, job, stated_in):
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        expected = conn.sql(load_query(stated_in))
        assert_same_rows(
            job(spark, data_dir).select(*expected.columns).collect(),
            expected.fetchall(),
        )


def test_simhash_hex_fingerprints_and_groups_match_brute_force(spark, tables, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in tables["documents"].to_pylist()]
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_groups(rows)
    ]
    assert_same_rows(jobs.simhash_groups(spark, data_dir).collect(), expected)


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, tables, data_dir
):
    labels = {row["doc_id"]: row["lang"] for row in tables["documents"].to_pylist()}
    rows = jobs.language_predictions(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    assert (
        statistics.fmean(
            row.lang_pred == labels[row.doc_id]
            for row in rows
            if row.held_out and labels[row.doc_id]
        )
        > 0.97
    )


def test_packed_pieces_match_token_ids_with_minimal_padding(spark, tables, data_dir):
    tokenizer = load_tokenizer()
    pieces = jobs.packed_pieces(spark, data_dir).collect()
    token_ids_by_doc = {
        row["doc_id"]: np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for row in tables["documents"].to_pylist()
    }
    for row in pieces:
        token_ids = token_ids_by_doc[row.doc_id]
        assert (row.doc_tokens, row.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[row.start : row.start + row.length]),
        )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert (
        sum(row.length for row in pieces)
        == total_tokens
        > 0.99 * 2048 * len({row.sequence_id for row in pieces})
    )


def test_line_dedup_empties_duplicate_documents_and_preserves_distinct_lines(
    spark, tables, data_dir
):
    texts = {
        row["doc_id"]: row["text"] or "" for row in tables["documents"].to_pylist()
    }
    deduped = {
        row.doc_id: row.text or "" for row in jobs.line_dedup(spark, data_dir).collect()
    }
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    duplicate_ids = [
        doc_id
        for doc_id, text in texts.items()
        if min_id_by_text[text] < doc_id and len(text) > 100
    ]
    assert duplicate_ids and not any(
        deduped[doc_id].strip() for doc_id in duplicate_ids
    )
    before, after = (
        {line.strip() for text in docs.values() for line in text.split("\n")}
        for docs in (texts, deduped)
    )
    assert before == after


def test_conversation_repairs_match_reference_reports(spark, tables, data_dir):
    turns_by_conv = {}
    for row in tables["conversations"].to_pylist():
        turns_by_conv.setdefault(row["conv_id"], []).append(
            (row["turn"], row["role"], row["text"])
        )
    expected = [
        reference_report(conv_id, turns) for conv_id, turns in turns_by_conv.items()
    ]
    assert_same_rows(jobs.conversation_repairs(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    "job", [jobs.document_fingerprints, jobs.source_mix, jobs.license_findings]
)
def test_native_jobs_run_no_python_in_tasks(spark, tables, data_dir, monkeypatch, job):
    def write_table_spy(
        self, name, df, *args, original_write=OutputFolder.write_table, **kwargs
    ):
        written_dfs.append(df)
        return original_write(self, name, df, *args, **kwargs)

    written_dfs = []
    monkeypatch.setattr(OutputFolder, "write_table", write_table_spy)
    result_df = job(spark, data_dir)
    assert result_df.count() == len(tables["documents"])
    assert not any(
        re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_executed_plan(df))
        for df in (*written_dfs, result_df)
    )
