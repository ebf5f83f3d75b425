from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staffweave.llm.packing import assemble_sequences, pack_pieces, shortest_pack_first
from staffweave.llm.tokenizing import (
    CachingEncoder,
    load_tokenizer,
    tokenize_into_chunks,
)
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x1c",
    "\0",
    "a",
    "It",
    "'s",
    "'",
    "é",
    "42",
    "—",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def forgetful_encoder(request):
    tokenizer = load_tokenizer(request.param)
    return tokenizer, CachingEncoder(tokenizer, remembered_bytes=2000)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_no_gaps(rows, max_tokens):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= max_tokens
    )
    return len(end_offsets)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_caching_encoder_matches_tokenizer_ids(forgetful_encoder, texts):
    tokenizer, encoder = forgetful_encoder
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_shortest_pack_is_filled_first():
    patterns = shortest_pack_first({7: 1, 5: 3, 3: 2, 2: 1}, max_tokens=10)
    assert sorted((pattern.runs, pattern.sequences) for pattern in patterns) == [
        (((5, 1), (3, 1), (2, 1)), 1),
        (((5, 2),), 1),
        (((7, 1), (3, 1)), 1),
    ]


def reference_packing(lengths: list[int], max_tokens: int) -> list[int]:
    """Return the token count of each sequence after worst-fit decreasing bin packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        if not sequence_lengths or min(sequence_lengths) + length > max_tokens:
            sequence_lengths.append(0)
        sequence_lengths[sequence_lengths.index(min(sequence_lengths))] += length
    return sequence_lengths


@given(st.lists(st.integers(1, 40), max_size=200))
def test_patterns_match_reference_packing(lengths):
    sequence_lengths = [
        pattern.tokens
        for pattern in shortest_pack_first(Counter(lengths), 40)
        for _ in range(pattern.sequences)
    ]
    assert sorted(sequence_lengths) == sorted(reference_packing(lengths, 40))


def test_pack_pieces_matches_reference_packing(spark, rng):
    lengths = [rng.choice([rng.randint(1, 64), 7]) for _ in range(2000)]
    packed_df = pack_pieces(
        spark.createDataFrame(list(enumerate(lengths)), "piece int, length int"),
        64,
        slice_rows=50,
    )
    sequence_lengths = [
        token_count
        for _, token_count in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert sorted(sequence_lengths) == sorted(reference_packing(lengths, 64))


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_patterns_preserve_histogram_with_bounded_pattern_count(histogram):
    patterns = shortest_pack_first(histogram, 40)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.tokens
            == sum(length * repeats for length, repeats in pattern.runs)
            <= 40
        )
        packed_counts.update(
            {length: repeats * pattern.sequences for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_documents_round_trip_through_packed_sequences(spark, rng, tokenizer):
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 90))) for doc_id in range(80)
    ] + make_edge_case_rows(rng)
    packed_df = pack_pieces(
        tokenize_into_chunks(
            with_conflicting_columns(make_documents_df(spark, rows)), tokenizer, 100
        ),
        100,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 100, pad_id=7).collect()
    }
    sequence_tokens = {
        sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for sequence_id, row in sequences.items()
    }

    tokenized_docs = [
        (doc_id, [*reference_token_ids(tokenizer, text), 1]) for doc_id, text in rows
    ]
    assert Counter(
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            *sequence_tokens[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in pieces
    ) == Counter(
        (doc_id, start, len(tokens), *tokens[start : start + 100])
        for doc_id, tokens in tokenized_docs
        for start in range(0, len(tokens), 100)
    )
    assert 100 * assert_no_gaps(pieces, 100) < 1.01 * sum(
        len(tokens) for _id, tokens in tokenized_docs
    )
    for sequence_id, row in sequences.items():
        assert sequence_tokens[sequence_id][row.n_tokens :] == [7] * (
            0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        )


def test_skewed_lengths_pack_efficiently_and_deterministically(spark):
    pieces_df = with_conflicting_columns(
        spark.range(3000).selectExpr("id", "if(id % 3 = 0, id % 64 + 1, 5) AS length")
    )
    first_result, second_result = (
        pack_pieces(pieces_df.repartition(num_partitions), 64, slice_rows=100).collect()
        for num_partitions in (1, 7)
    )
    assert sorted(first_result) == sorted(second_result)
    assert 64 * assert_no_gaps(first_result, 64) < 1.03 * sum(
        row.length for row in first_result
    )


def test_pieces_with_invalid_length_get_null_sequence_id(spark):
    pieces_df = spark.createDataFrame([(None,), (0,), (9,), (8,)], "length int")
    assert collect_row_counts(
        pack_pieces(pieces_df, 8), "length", "sequence_id"
    ) == Counter([(None, None), (0, None), (9, None), (8, 0)])


def test_empty_table(spark, tokenizer):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_into_chunks(make_documents_df(spark, []), tokenizer))
        ).collect()
        == []
    )
