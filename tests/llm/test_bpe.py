"""Tests for the BPE transducer and streaming decoder against tiktoken and Python's UTF-8 codec."""

from __future__ import annotations

import hashlib
import itertools
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import jobs
from airshed.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    StreamDecoder,
    parse_ranks,
    recent_characters,
    build_pretokenizer,
)
from airshed.llm.tokens import (
    CachingWordEncoder,
    unpack_token_ids,
    resolve_tokenizer_path,
)
from airshed.llm.transducer import Transducer, IncrementalUtf8Decoder, derive_merges
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.made_up import EDGE_CASE_ROWS, create_documents_df, generate_text

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\u00a0\u2003\u3000'sst1.é漢🙂", max_size=12)


def read_ranks(name: str) -> dict[bytes, int]:
    with open(resolve_tokenizer_path(name)) as rank_file:
        return parse_ranks(rank_file.read())


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(jobs.RANK_FILE)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_reference_encoder(ranks)


def test_job_matches_tiktoken_ids_and_round_trips_text(
    spark, sample_documents, odd_documents, no_documents, expected_ids
):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text or "")
        content = (text or "").encode()
        return (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(data).hexdigest() for data in (ids, content)),
        )

    documents_df = odd_documents.unionByName(sample_documents, allowMissingColumns=True)
    rows = [*EDGE_CASE_ROWS, *collect_rows(sample_documents.select("doc_id", "text"))]
    result_df = jobs.bpe_round_trip(spark, {"documents": documents_df})
    assert_same_rows(
        collect_rows(result_df), itertools.starmap(build_expected_row, rows)
    )
    assert jobs.bpe_round_trip(spark, {"documents": no_documents}).isEmpty()


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(pattern):
    text = "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    matched_bytes = np.frombuffer(
        make_reference_encoder(BYTE_RANKS, pattern)(text), "<u4"
    ).astype(np.uint8)
    actual = build_pretokenizer(pattern, recent_characters())(text)
    assert not set(actual) ^ set(matched_bytes.tobytes().decode())


def test_characters_unknown_to_tiktoken_are_split_as_symbols(
    spark, ranks, expected_ids
):
    # A Unicode 17 letter and digit. An apostrophe after a symbol does not start a contraction.
    text = "it\U000323b0's 1\U00011de0'll do"
    ids_df = create_documents_df(spark, [(1, text)]).select(
        BytePairCodec(spark, ranks).encode("text")
    )
    assert ids_df.first()[0] == expected_ids(text)


def test_custom_vocabulary_and_split_pattern(spark):
    codec = BytePairCodec(
        spark, BYTE_RANKS | {b"a ": 256, b"a b": 257, b"xyz": 258}, "[^,]+|,"
    )
    ids_df = create_documents_df(spark, [(1, "a b a,xyz,xyzx")]).select(
        codec.encode("text").alias("ids")
    )
    ids, text = ids_df.select(unpack_token_ids("ids"), codec.decode("ids")).first()
    assert (ids, text) == ([257, 32, 97, 44, 258, 44, *b"xyzx"], "a b a,xyz,xyzx")


@pytest.mark.parametrize("name", [jobs.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_lookahead_and_state_count_are_bounded_for_unsplit_text(name):
    ranks = read_ranks(name)
    transducer = Transducer(ranks, derive_merges(ranks), 500)
    reference_encoder = make_reference_encoder(ranks, "(?s).+")
    runs = [
        unit * count
        for unit in ("a", "-", "0", " ", "ab", "é")
        for count in (3, 64, 65, 3001)
    ]
    for text in [
        *runs,
        generate_text(1, 2000).replace(" ", ""),
        "Привет, мир! 你好，世界 🙂" * 20,
    ]:
        assert transducer.encode(text.encode()) == reference_encoder(text)
        assert len(transducer.states) <= 500
        assert max(map(len, transducer.states)) <= 2 * max(map(len, ranks))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0), st.integers(0)), max_size=12),
    st.text("ab", max_size=40),
)
def test_transducer_matches_tiktoken_for_arbitrary_merges(index_pairs, text):
    ranks, tokens = dict(BYTE_RANKS), [b"a", b"b"]
    for left, right in index_pairs:
        token = tokens[left % len(tokens)] + tokens[right % len(tokens)]
        if len(make_reference_encoder(ranks, ".+")(token.decode())) == 2 * 4:
            ranks[token] = len(ranks)
            tokens.append(token)
    transducer = Transducer(ranks, derive_merges(ranks))
    assert transducer.encode(text.encode()) == make_reference_encoder(ranks, ".+")(text)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_word_splitting_preserves_token_ids(ranks, expected_ids, texts):
    encoder = CachingWordEncoder(
        expected_ids, {rank: len(token) for token, rank in ranks.items()}
    )
    actual = encoder(pa.array([text.encode() for text in texts], pa.large_binary()))
    assert actual.to_pylist() == list(map(expected_ids, texts))


@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4")).map(
            bytes
        )
    )
)
def test_incremental_utf8_decoding_matches_one_shot_decoding(chunks):
    decoder = IncrementalUtf8Decoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == b"".join(chunks).decode(errors="replace")


def test_stream_decoder_emits_character_on_its_last_token():
    blocks = (np.array([token], "<u4") for token in [*"a🙂".encode(), 999, 0xC3])
    assert list(StreamDecoder(BYTE_RANKS).stream(blocks)) == [
        "a",
        "",
        "",
        "",
        "🙂",
        "�",
        "",
        "�",
    ]
