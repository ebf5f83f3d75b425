"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": ["the", "ing", "er", "wh", "ou", "st", "nd", "ly"],
    "bb": ["sch", "ung", "keit", "ü", "ge", "pf", "ei", "ß"],
    "cc": ["при", "вет", "ст", "о", "на", "ий", "ка", "ль"],
}
# Names that collide with the operators' own columns, including some that differ only in case.
CONFLICTING_COLUMNS = (
    "_input_text",
    "Rank",
    "block",
    "doc_order",
    "text_hash",
    "words",
    "fingerprint",
    "Score",
    "size",
    "length",
    "matches",
    "sketch",
    "shard",
    "draw",
    "start",
    "offset",
    "row_id",
    "verdict",
    "removed",
    "copies",
    "a.b",
)


def make_documents_df(spark, rows, num_partitions=3):
    """Create a documents DataFrame from tuples of doc_id, text and optionally lang and source."""
    records = [
        dict(zip(SCHEMA.names, row, strict=False))
        | {"n_chars": row[1] and len(row[1]) or None}
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows(rng: random.Random, first_id: int = 1000) -> list[tuple]:
    """Return rows covering null, blank and very long texts, duplicate rows and ids, and null, negative and huge ids."""
    shared_text = generate_text(rng, 70)
    other_text = generate_text(rng, 70)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "NUL\0 and\u00a0NBSP 😀 İ",
        generate_text(rng, 30_000),
    ]
    return [
        *((first_id + i, text) for i, text in enumerate(texts)),
        *[(first_id + 10, shared_text)] * 2,
        (first_id + 10, other_text),
        (None, shared_text),
        (None, None),
        (-5, other_text),
        (2**62 + 1, other_text),
    ]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def get_shingles(text: str | None, length: int) -> list[bytes]:
    tokens = words(lower_ascii(text))
    return [
        " ".join(tokens[start : start + length]).encode()
        for start in range(max(len(tokens) - length + 1, bool(tokens)))
    ]


def id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def collect_row_counts(df, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
