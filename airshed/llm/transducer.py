"""Byte-pair encoding (BPE) as a finite-state transducer, and an incremental UTF-8 decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A
nondeterministic machine that guesses token boundaries and checks each token against the previous
one can therefore encode in one pass. `Transducer` is its deterministic form: each state represents
all candidate segmentations that are still viable.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

# Maps each merged token to its (left, right) pair. A token's id is the rank of its merge.
Merges = dict[int, tuple[int, int]]

MAX_STATES = 150_000

# The input alphabet is the 256 byte values plus an end-of-input symbol.
_START, _END, _SYMBOLS = 0, 256, 257


def derive_merges(ranks: Mapping[bytes, int]) -> Merges:
    """Recover the merges of a ranked vocabulary. Tokens that no merge produces are omitted."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    rules = _MergeRules({})
    reachable = {token: rank for token, rank in ranks.items() if len(token) == 1}
    for token in sorted(ranks, key=ranks.get):
        for split in range(1, len(token)):
            left = reachable.get(token[:split])
            right = reachable.get(token[split:])
            if left is not None and right is not None and rules.stay_apart(left, right):
                rules.add(reachable.setdefault(token, ranks[token]), left, right)
                break
    return rules.parts


class _MergeRules:
    def __init__(self, merges: Merges):
        self.parts = merges
        self._merged = {pair: token for token, pair in merges.items()}

    def add(self, token: int, left: int, right: int) -> None:
        self.parts[token] = (left, right)
        self._merged[left, right] = token

    def stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary while the two tokens are being built."""
        prefixes = self._border_parts(right, 0)
        for suffix, suffix_merge_rank in self._border_parts(left, 1):
            for prefix, prefix_merge_rank in prefixes:
                cross_rank = self._merged.get((suffix, prefix))
                # Merges of equal rank are applied left to right.
                if (
                    cross_rank is not None
                    and cross_rank < suffix_merge_rank
                    and cross_rank <= prefix_merge_rank
                ):
                    return False
        return True

    def _border_parts(self, token: int, side: int) -> list[tuple[int, float]]:
        """List the tokens on one edge of the merge tree, each with the merge that consumes it."""
        edge_tokens = [(token, math.inf)]
        while token in self.parts:
            edge_tokens.append((self.parts[token][side], token))
            token = edge_tokens[-1][0]
        return edge_tokens


class Transducer:
    """Streaming BPE encoder that emits each token as soon as no later byte can change it.

    A state is identified by its lookahead: the bytes read but not yet emitted, whose length is
    bounded by the vocabulary rather than the input. States and arcs are built lazily and cached.
    The cache is cleared on reaching `max_states`, which costs time but does not affect results.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], merges: Merges, max_states: int = MAX_STATES
    ):
        self._rules = _MergeRules(merges)
        self._ids = {
            t: rank for t, rank in ranks.items() if len(t) == 1 or rank in merges
        }
        # No merge produces these tokens, so they are used only when they match a whole piece.
        self._unmerged = {
            t: rank for t, rank in ranks.items() if t and t not in self._ids
        }
        self._lengths = {rank: len(token) for token, rank in self._ids.items()}
        self._unfinished = {
            token[:end] for token in self._ids for end in range(len(token))
        }
        self._max_states = max_states
        # State ids are multiples of `_SYMBOLS`, so state + symbol is a unique arc key.
        self.states: dict[bytes, int] = {}
        # Each state's lookahead and, for each of its bytes, the token that would end there.
        self._pending: list[tuple[bytes, tuple[int, ...]]] = []
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece of text into token ids, packed as little-endian 32-bit integers."""
        if piece in self._unmerged:
            return self._unmerged[piece].to_bytes(4, "little")
        state = _START
        ids = bytearray()
        get_arc = self._arcs.get
        for byte in piece:
            state, emitted = get_arc(state + byte) or self._determinise(state, byte)
            ids += emitted
        return ids + (get_arc(state + _END) or self._determinise(state, _END))[1]

    def _determinise(self, state: int, symbol: int) -> tuple[int, bytes]:
        """Compute and cache an arc, returning its target state and the ids it emits."""
        lookahead, last_tokens = self._pending[state // _SYMBOLS]
        if len(self.states) >= self._max_states:
            self._forget()
            state = self._state(lookahead, last_tokens)
        emit_end = len(lookahead)
        if symbol != _END:
            lookahead += bytes([symbol])
            last_tokens = (*last_tokens, self._last_token(lookahead, last_tokens))
            emit_end = self._settled(lookahead, last_tokens)
        target = self._state(lookahead[emit_end:], last_tokens[emit_end:])
        arc = self._arcs[state + symbol] = target, self._ids_up_to(
            last_tokens, emit_end
        )
        return arc

    def _state(self, lookahead: bytes, last_tokens: tuple[int, ...]) -> int:
        if lookahead not in self.states:
            self.states[lookahead] = len(self._pending) * _SYMBOLS
            self._pending.append((lookahead, last_tokens))
        return self.states[lookahead]

    def _last_token(self, lookahead: bytes, last_tokens: tuple[int, ...]) -> int:
        for start in range(len(lookahead) - 1):
            token = self._ids.get(lookahead[start:])
            if token is not None and (
                start == 0 or self._rules.stay_apart(last_tokens[start - 1], token)
            ):
                return token
        return self._ids[lookahead[-1:]]

    def _settled(self, lookahead: bytes, last_tokens: tuple[int, ...]) -> int:
        """Return the last token boundary shared by all viable segmentations."""
        boundaries = {
            start
            for start in range(len(lookahead) + 1)
            if lookahead[start:] in self._unfinished
        }
        while len(boundaries) > 1:
            boundaries.remove(boundary := max(boundaries))
            boundaries.add(boundary - self._lengths[last_tokens[boundary - 1]])
        return boundaries.pop()

    def _ids_up_to(self, last_tokens: tuple[int, ...], boundary: int) -> bytes:
        ids = b""
        while boundary:
            token = last_tokens[boundary - 1]
            ids = token.to_bytes(4, "little") + ids
            boundary -= self._lengths[token]
        return ids

    def _forget(self) -> None:
        for cache in (self.states, self._pending, self._arcs):
            cache.clear()
        self._state(b"", ())


# Byte ranges of well-formed UTF-8 sequences, from table 3-7 of the Unicode standard.
_CONTINUATION_RANGE = (0x80, 0xBF)
_UTF8_BYTE_RANGES = (
    ((0xC2, 0xDF), _CONTINUATION_RANGE),
    ((0xE0, 0xE0), (0xA0, 0xBF), _CONTINUATION_RANGE),
    ((0xE1, 0xEC), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xED, 0xED), (0x80, 0x9F), _CONTINUATION_RANGE),
    ((0xEE, 0xEF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF0, 0xF0), (0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF1, 0xF3), _CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF4, 0xF4), (0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
)
_EXPECTED_RANGES_BY_LEAD = {
    lead: ranges[1:]
    for ranges in _UTF8_BYTE_RANGES
    for lead in range(ranges[0][0], ranges[0][1] + 1)
}


class IncrementalUtf8Decoder:
    """Decodes a byte stream incrementally, since tokens may end in the middle of a character.

    The state is the expected ranges of the next bytes. Malformed bytes are replaced with U+FFFD.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Return the newly completed characters and buffer any trailing partial sequence."""
        data = self._held + data
        expected_ranges, char_start = (), 0
        # A lead byte resets the state machine, so the last three bytes determine its state.
        for position in range(max(len(data) - 3, 0), len(data)):
            if (
                expected_ranges
                and expected_ranges[0][0] <= data[position] <= expected_ranges[0][1]
            ):
                expected_ranges = expected_ranges[1:]
            else:
                expected_ranges = _EXPECTED_RANGES_BY_LEAD.get(data[position], ())
                char_start = position
        complete_end = char_start if expected_ranges else len(data)
        self._held = data[complete_end:]
        return data[:complete_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the stream, replacing a truncated character with U+FFFD."""
        buffered, self._held = self._held, b""
        return "�" if buffered else ""
