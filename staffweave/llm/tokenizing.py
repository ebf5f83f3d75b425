"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

from staffweave.llm.arrays import (
    to_list_array,
    flat_bytes,
    list_offsets,
    sizes_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
)
from staffweave.llm.corpus import text_or_empty
from staffweave.session import broadcast_by_value, register_pickle_by_value

register_pickle_by_value(__name__)

SEQUENCE_TOKENS = 2048
END_ID = 1
ID_BYTES = 4

_TEXT_BYTES_PER_BATCH = 2 << 20
_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 256
# Bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def load_tokenizer(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> Tokenizer:
    """Load a `tokenizers` file from `folder` (default: TOKENIZER_DIR). The file is only needed on the driver."""
    return Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the ids into chunks of `max_tokens`. The last may be shorter.

    Returns one row per chunk: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`, and `ids`
    packed as little-endian uint32. A null or empty text yields only `end_id`. Duplicate rows are chunked separately.
    """
    broadcast_encoder = broadcast_by_value(docs.sparkSession, CachingEncoder(tokenizer))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(
                pc.binary_length(batch["text"]), _TEXT_BYTES_PER_BATCH
            ):
                ids, offsets = broadcast_encoder.value.encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    return texts.mapInArrow(tokenize_partition, _CHUNK_SCHEMA)


class CachingEncoder:
    """Tokenizer wrapper that encodes each distinct word once and keeps the ids in a size-bounded LFU cache.

    A byte-level pre-tokenizer always splits before a space followed by non-whitespace, so a text's ids are the
    concatenation of its words' ids. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, remembered_bytes: int = _CACHE_BYTES):
        self._tokenizer = tokenizer
        self._remembered_bytes = remembered_bytes
        self._token_bytes = (
            _token_bytes(tokenizer) if _splits_at_word_boundaries(tokenizer) else None
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        if self._token_bytes is None:
            encoded = [self._encode_one(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), sizes_to_offsets(
                [len(ids) for ids in encoded]
            )

        data, offsets = flat_bytes(texts)
        is_word_start = np.append(
            (data[:-1] == 0x20) & _IS_WORD_START[data[1:]], [False, False]
        )[: len(data) + 1]
        is_word_start[offsets[1:] - 1] = False
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        cache_indices = self._places(
            pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        )
        ids = self._ids.take(cache_indices)
        self._forget_rare_words()
        # Each call allocates larger arrays than the last, so the pool would otherwise retain the old buffers.
        pa.default_memory_pool().release_unused()
        return (
            ids.flatten().to_numpy(),
            list_offsets(ids)[np.searchsorted(word_offsets, offsets)],
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding cache misses first. The hash table is built from `words` only."""
        dict_encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += np.bincount(dict_encoded.indices)
        return cache_indices[dict_encoded.indices]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated runs of words for speed, then split the ids by word using each token's byte length."""
        data, offsets = flat_bytes(words)
        starts, text = offsets[:-1], data.tobytes()
        second_bytes = data.take(starts + 1, mode="clip")
        continues_run = (
            (np.diff(offsets) > 1)
            & (data[starts] == 0x20)
            & _IS_WORD_START[second_bytes]
        )
        continues_run[::_WORDS_PER_CALL] = False
        runs = itertools.pairwise([*starts[~continues_run].tolist(), len(text)])
        encoded = (self._encode_one(text[start:end].decode()) for start, end in runs)
        ids = np.concatenate([np.zeros(0, np.uint32), *encoded])
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _forget_rare_words(self) -> None:
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._remembered_bytes
        ):
            most_used = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) * 4 // 5
            ]
            self._words, self._ids, self._uses = (
                arr.take(most_used) for arr in (self._words, self._ids, self._uses)
            )


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits on the byte-level regex without adding, dropping or merging bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    unsupported = (
        *(tokenizer.normalizer, tokenizer.truncation, tokenizer.padding),
        *(
            getattr(tokenizer.model, attr, None)
            for attr in ("continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        ),
        *(
            tokenizer.token_to_id(byte) is None
            for byte in pre_tokenizers.ByteLevel.alphabet()
        ),
    )
    is_byte_level = isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
    return (
        is_byte_level
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(unsupported)
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary uses one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_tokens // max_tokens)
    doc_indices = parent_indices(sizes_to_offsets(n_chunks))
    starts = max_tokens * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    lengths = np.minimum(doc_tokens[doc_indices] - starts, max_tokens)
    byte_offsets = (ID_BYTES * sizes_to_offsets(lengths)).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(doc_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    columns = {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": packed,
    }
    return pa.record_batch({"doc_id": doc_ids.take(doc_indices), **columns})
