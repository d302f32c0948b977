"""Tokenize text columns into packed token ids.

Ids are packed into a single binary value of little-endian unsigned 32-bit integers. Training jobs
read this layout directly, and Spark can shuffle and hash it without processing individual ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8, octet_length
from tokenizers import Tokenizer, pre_tokenizers

from airshed.functions import ColumnOrName
from airshed.llm.batches import (
    to_bytes_list,
    from_buffers,
    to_buffers,
    map_bytes,
    cache_per_worker,
    release_memory,
)
from airshed.llm.corpus import text_or_empty
from airshed.sources.folders import Folder

# Maps an array of texts to an array of packed token ids.
Encoder = Callable[[pa.Array], pa.Array]

ID_BYTES = 4
ID_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Larger slices have a higher share of duplicate words, which only need to be encoded once.
ENCODING_SLICE_BYTES = 4 * 2**20
MAX_CACHE_BYTES = 20 * 2**20
WORDS_PER_CALL = 128

# Lookup tables for bytes that never start, or never end, a UTF-8 whitespace character.
_WHITESPACE_BYTES = [
    chr(code).encode() for code in range(0x3001) if chr(code).isspace()
]
_IS_NON_SPACE_FIRST_BYTE = ~np.isin(
    np.arange(256), [space[0] for space in _WHITESPACE_BYTES]
)
_IS_NON_SPACE_LAST_BYTE = ~np.isin(
    np.arange(256), [space[-1] for space in _WHITESPACE_BYTES]
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return f"{folder or os.environ[TOKENIZER_DIR_ENV_VAR]}/{name}"


def read_vocabulary(spark: SparkSession, path: str | os.PathLike) -> str:
    """Read a vocabulary file as text. A path without a URI scheme is treated as local."""
    path = os.fspath(path)
    if ":/" not in path:
        path = f"file:{os.path.abspath(path)}"
    folder, _, name = path.rpartition("/")
    return Folder(spark, folder).read_text(name)


def token_count(ids: ColumnOrName) -> Column:
    return (octet_length(ids) / ID_BYTES).cast("long")


def unpack_token_ids(ids: ColumnOrName) -> Column:
    """Unpack token ids into an `array<bigint>`. Null input yields an empty array."""

    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = to_buffers(packed)
        list_offsets = (offsets // ID_BYTES).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, data.view(ID_DTYPE).astype(np.int64)
        )

    return map_bytes(ids, unpack, "array<bigint>")


def map_texts(text: ColumnOrName, encoder: Encoder, result_type: str) -> Column:
    """Apply an encoder to a text column, treating null as empty and invalid UTF-8 as U+FFFD."""
    valid_text = make_valid_utf8(text_or_empty(text))
    return map_bytes(valid_text, encoder, result_type, ENCODING_SLICE_BYTES)


def make_text_encoder(encode: Callable[[str], bytes]) -> Encoder:
    return lambda texts: pa.array(
        [encode(text.decode()) for text in to_bytes_list(texts)], pa.binary()
    )


class CachingWordEncoder:
    """Encode texts for a byte-level tokenizer, passing each distinct word to `encode` once.

    A byte-level tokenizer always starts a new pre-token at a space with non-whitespace on at least
    one side, so a text can be split there and the ids of its parts concatenated. Words are cached
    across batches up to `MAX_CACHE_BYTES`. There is no eviction, as frequent words appear early.
    """

    def __init__(
        self, encode: Callable[[str], bytes], token_byte_lengths: Mapping[int, int]
    ):
        self._encode = encode
        self._token_bytes = np.zeros(max(token_byte_lengths) + 1, np.int64)
        self._token_bytes[list(token_byte_lengths)] = list(token_byte_lengths.values())
        self._words = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.LargeBinaryArray) -> pa.BinaryArray:
        data, offsets = to_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        release_memory()
        words = from_buffers(data, boundaries).dictionary_encode()
        ids, word_offsets = to_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        release_memory()
        return from_buffers(
            ids, word_offsets[np.searchsorted(boundaries, offsets)]
        ).cast(pa.binary())

    def _look_up(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        # Build the hash table on the few batch words and probe it with the many cached words, so
        # that the table fits in the CPU cache.
        batch_idx = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[batch_idx] = np.arange(len(batch_idx))
        cache_idx, ids = cache_idx[:-1], self._ids
        if len(new_words := words.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(ids) + np.arange(len(new_words))
            ids = pa.concat_arrays([ids, self._encode_in_rows(new_words)])
            if self._words.nbytes + new_words.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
                self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_idx)

    def _encode_in_rows(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode words in concatenated chunks to amortize the per-call overhead.

        A word is appended to a chunk only if it starts a new pre-token in any context.
        """
        data, offsets = to_buffers(words)
        first_byte = data[offsets[:-1]]
        second_byte = data.take(offsets[:-1] + 1, mode="clip")
        can_append = (
            (np.diff(offsets) > 1)
            & (first_byte == ord(" "))
            & _IS_NON_SPACE_FIRST_BYTE[second_byte]
        )
        can_append[::WORDS_PER_CALL] = False
        chunks = from_buffers(data, offsets[np.append(~can_append, True)])
        ids = np.frombuffer(
            b"".join(self._encode(chunk.decode()) for chunk in to_bytes_list(chunks)),
            ID_DTYPE,
        )
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, "right"
        )
        return from_buffers(ids.view(np.uint8), id_offsets * ID_BYTES)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces guaranteed to start a pre-token."""
    space_idx = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    precedes_word = (
        _IS_NON_SPACE_FIRST_BYTE[data[space_idx + 1]] & ~is_boundary[space_idx + 1]
    )
    is_boundary[
        space_idx[precedes_word | _IS_NON_SPACE_LAST_BYTE[data[space_idx - 1]]]
    ] = True
    return np.flatnonzero(is_boundary)


def tokenize(
    spark: SparkSession, text: ColumnOrName, path: str | os.PathLike
) -> Column:
    """Tokenize the full text into packed ids using a Hugging Face `tokenizers` file.

    Null is treated as empty. No special tokens are added, and any truncation or padding configured
    in the file is disabled.
    """
    get_encoder = cache_per_worker(
        spark, _build_tokenizers_encoder, read_vocabulary(spark, path)
    )
    return map_texts(text, lambda texts: get_encoder()(texts), "binary")


def _build_tokenizers_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism because Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_DTYPE).tobytes()

    if not _splits_before_spaces(tokenizer):
        return make_text_encoder(encode)
    # A byte-level vocabulary represents each byte as one character, except in added tokens.
    token_byte_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_byte_lengths[token_id] = len(token.content.encode())
    return CachingWordEncoder(encode, token_byte_lengths)


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and set(pre_tokenizer.alphabet()) <= tokenizer.get_vocab().keys()
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )
