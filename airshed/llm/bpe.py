"""Byte-level BPE encoding and decoding of text columns."""

from __future__ import annotations

import base64
import functools
import os
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from tokenizers import Regex, normalizers

from airshed.functions import ColumnOrName
from airshed.llm.batches import to_bytes_list, to_buffers, map_bytes, cache_per_worker
from airshed.llm.tokens import (
    ID_DTYPE,
    Encoder,
    CachingWordEncoder,
    map_texts,
    read_vocabulary,
    make_text_encoder,
)
from airshed.llm.transducer import (
    Merges,
    Transducer,
    IncrementalUtf8Decoder,
    derive_merges,
)

# The pre-tokenization pattern commonly used by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

IDS_PER_BLOCK = 4096

_LETTERS_OR_DIGITS = r"[\p{L}\p{N}]+"
# Unicode guarantees that this code point will never be assigned.
_NONCHARACTER = "\uffff"


class BytePairCodec:
    """BPE column functions for a vocabulary that is compiled once and broadcast.

    `ranks` maps each token's bytes to its id; lower ids are merged first. Each match of `pattern`
    is encoded separately. The functions need no shuffle and leave other columns unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        ranks = dict(ranks)
        encoder_args = ranks, derive_merges(ranks), pattern, recent_characters()
        self._encoder = cache_per_worker(spark, _encoder, *encoder_args)
        self._decoder = cache_per_worker(spark, StreamDecoder, ranks)

    @classmethod
    def from_rank_file(
        cls, spark: SparkSession, path: str | os.PathLike, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        return cls(spark, parse_ranks(read_vocabulary(spark, path)), pattern)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text of any length as packed token ids. Null or empty text produces no ids.

        There are no special tokens. Invalid UTF-8 bytes are treated as U+FFFD.
        """
        get_encoder = self._encoder
        return map_texts(text, lambda texts: get_encoder()(texts), "binary")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode packed token ids to text. Null or empty input produces an empty string.

        Unknown ids and invalid UTF-8 bytes become U+FFFD.
        """
        get_decoder = self._decoder
        return map_bytes(
            ids, lambda packed_ids: get_decoder().decode_all(packed_ids), "string"
        )

    def round_trip(
        self,
        text: ColumnOrName,
        report_fn: Callable[[pa.Array, pa.Array], pa.Array],
        result_type: str,
    ) -> Column:
        """Encode and decode texts, then apply `report_fn` to the arrays of ids and decoded texts.

        Unlike chaining `encode` and `decode`, this uses a single Python worker per task and sends
        neither ids nor texts back to the JVM.
        """
        get_encoder = self._encoder
        get_decoder = self._decoder

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = get_encoder()(texts)
            return report_fn(ids, get_decoder().decode_all(ids))

        return map_texts(text, round_trip_batch, result_type)


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse a rank file, which has one Base64-encoded token and its id per line."""
    entries = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


@functools.cache
def recent_characters() -> str:
    """Return letters and digits known to `regex` but not to the Unicode version of `tokenizers`."""
    code_points = "".join(map(chr, range(sys.maxunicode + 1)))
    alphanumerics = "".join(regex.findall(_LETTERS_OR_DIGITS, code_points))
    return normalizers.Replace(Regex(_LETTERS_OR_DIGITS), "").normalize_str(
        alphanumerics
    )


def build_pretokenizer(pattern: str, unassigned: str) -> Callable[[str], list[str]]:
    """Build a pre-tokenizer that matches `pattern`, treating `unassigned` characters as symbols."""
    find_matches = regex.compile(pattern).finditer
    masked_chars = frozenset(unassigned)

    def pretokenize(text: str) -> list[str]:
        if masked_chars.isdisjoint(text):
            return [match[0] for match in find_matches(text)]
        masked_text = "".join(
            _NONCHARACTER if char in masked_chars else char for char in text
        )
        return [
            text[match.start() : match.end()] for match in find_matches(masked_text)
        ]

    return pretokenize


class StreamDecoder:
    """Incremental decoder for blocks of token ids streamed from a model or a reader."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = ["�".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())

    def stream(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the characters completed by each block of ids, then flush any buffered bytes."""
        utf8_decoder = IncrementalUtf8Decoder()
        unknown_id = len(self._tokens) - 1
        for ids in blocks:
            data, _ = to_buffers(self._tokens.take(np.minimum(ids, unknown_id)))
            yield utf8_decoder.feed(data.tobytes())
        yield utf8_decoder.finish()

    def decode(self, packed_ids: bytes) -> str:
        ids = np.frombuffer(packed_ids, ID_DTYPE)
        block_starts = range(0, len(ids), IDS_PER_BLOCK)
        return "".join(
            self.stream(ids[start : start + IDS_PER_BLOCK] for start in block_starts)
        )

    def decode_all(self, packed_ids: pa.Array) -> pa.StringArray:
        return pa.array(map(self.decode, to_bytes_list(packed_ids)), pa.string())


def _encoder(
    ranks: Mapping[bytes, int], merges: Merges, pattern: str, unassigned: str
) -> Encoder:
    encode_piece = Transducer(ranks, merges).encode
    pretokenize = build_pretokenizer(pattern, unassigned)

    def encode(text: str) -> bytes:
        return b"".join([encode_piece(piece.encode()) for piece in pretokenize(text)])

    if pattern != SPLIT_PATTERN:
        # A custom pattern may match across word boundaries, so per-word caching is unsafe.
        return make_text_encoder(encode)
    return CachingWordEncoder(
        encode, {rank: len(token) for token, rank in ranks.items()}
    )
