"""Content and style features (terms) for text quality classification."""

from __future__ import annotations

import string
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa

from airshed.llm.batches import to_bytes_list, from_buffers, to_buffers, split_words

# Each byte maps to one of eight character classes. Class 0 covers symbols and control characters.
_CHAR_CLASS_MEMBERS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    bytes(range(128, 256)),
)
_BYTE_TO_CLASS = sum(
    class_id * np.isin(np.arange(256), list(members))
    for class_id, members in enumerate(_CHAR_CLASS_MEMBERS, 1)
).astype(np.int32)
_WORD_LENGTH_BINS = (2, 3, 4, 6, 9, 14, 24)

# Number of terms in each feature family: hashed words, character class trigrams, word shapes
# (length bin crossed with the class of the first byte) and repetition levels.
TERMS_PER_FAMILY = (1024, 8**3, 8 * 8, 4)
NUM_TERMS = sum(TERMS_PER_FAMILY)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_terms(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Return a term count matrix with one row per full text and `NUM_TERMS` columns."""
    words = split_words(texts)
    word_text_idx = np.repeat(np.arange(len(texts)), np.diff(words.before))
    lowercased = np.frombuffer(words.data.tobytes().lower(), np.uint8)
    dict_encoded = from_buffers(lowercased, words.starts).dictionary_encode()
    hashes = np.array(
        list(map(zlib.crc32, to_bytes_list(dict_encoded.dictionary))), np.int64
    )
    hashes = hashes[dict_encoded.indices.to_numpy()]

    length_bins = np.searchsorted(_WORD_LENGTH_BINS, np.diff(words.starts) - 1, "right")
    first_byte_classes = _BYTE_TO_CLASS[words.data[words.starts[:-1]]]
    families = (
        (word_text_idx, hashes % TERMS_PER_FAMILY[0]),
        _char_class_trigrams(texts),
        (word_text_idx, length_bins * 8 + first_byte_classes),
        (word_text_idx, _classify_repetition(hashes, word_text_idx)),
    )
    return np.hstack(
        [
            np.bincount(
                text_idx * size + term_idx, minlength=len(texts) * size
            ).reshape(-1, size)
            for (text_idx, term_idx), size in zip(families, TERMS_PER_FAMILY)
        ]
    )


def has_words(counts: np.ndarray) -> np.ndarray:
    return counts[:, : TERMS_PER_FAMILY[0]].any(axis=1)


def compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root TF, normalizing each feature family to equal weight."""
    tfidf = np.sqrt(counts, dtype=idf.dtype) * idf
    for family in np.split(tfidf, np.cumsum(TERMS_PER_FAMILY)[:-1], axis=1):
        l2_normalize(family)
    return tfidf


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in place. All-zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    vectors /= np.where(norms > 0, norms, 1)[:, None]
    return vectors


def _char_class_trigrams(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_buffers(texts)
    text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    classes = _BYTE_TO_CLASS[data]
    in_same_text = text_idx[:-2] == text_idx[2:]
    return (
        text_idx[2:][in_same_text],
        (classes[:-2] * 64 + classes[1:-1] * 8 + classes[2:])[in_same_text],
    )


def _classify_repetition(hashes: np.ndarray, word_text_idx: np.ndarray) -> np.ndarray:
    """Return the repetition level of each word within its text.

    The level is 3 if the word repeats the previous word, 2 if it repeats the word before that,
    1 if it ends a previously seen trigram, and 0 otherwise.
    """
    keys = (word_text_idx << 32 | hashes).view(np.uint64)
    levels = np.zeros(len(keys), np.int64)
    levels[2:] = pd.Index(
        (keys[:-2] * _HASH_MULTIPLIER + keys[1:-1]) * _HASH_MULTIPLIER + keys[2:]
    ).duplicated()
    levels[2:][keys[2:] == keys[:-2]] = 2
    levels[1:][keys[1:] == keys[:-1]] = 3
    return levels
