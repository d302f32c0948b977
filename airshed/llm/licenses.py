"""Detect license notices using prioritized regex rules."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from airshed.functions import ColumnOrName
from airshed.llm.batches import to_bytes_list, map_bytes, cache_per_worker
from airshed.llm.license_rules import RULES, LicenseRule

_DETECTION_TYPE = pa.struct(
    {
        "rule": pa.int32(),
        "label": pa.string(),
        "confidence": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)

# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def scan_licenses(
    spark: SparkSession,
    text: ColumnOrName = "text",
    rules: Sequence[LicenseRule] = RULES,
) -> Column:
    """Scan the full text and return a struct of `n_words` and `detections`, ordered by position.

    Words are runs of digits, letters and non-ASCII characters. Each detection has `rule` (its index
    in `rules`), the rule's `label` and `confidence`, a zero-based word span from `start` to `end`
    (exclusive), and a `suppressed` flag. A detection is suppressed if it overlaps an unsuppressed
    detection of higher priority or is contained in one of equal priority. For identical spans of
    equal priority, the earlier rule wins.

    Null or empty text has no words and no detections. The result depends only on the text.
    """
    get_scanner = cache_per_worker(
        spark, LicenseScanner, [tuple(rule) for rule in rules]
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_scanner().scan(text) for text in to_bytes_list(texts)],
            _SCAN_RESULT_TYPE,
        )

    return map_bytes(
        text, scan_batch, from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
    )


class LicenseScanner:
    """Indexes rules by keyword and runs only the regexes whose keyword is a word in the text."""

    def __init__(self, rules: Sequence[tuple]):
        self._rules = [LicenseRule(*rule) for rule in rules]
        self._by_keyword: dict[bytes, list[tuple[int, re.Pattern]]] = {}
        for rule_index, rule in enumerate(self._rules):
            whole_word_pattern = re.compile(f" (?:{rule.pattern})(?= )".encode())
            self._by_keyword.setdefault(rule.keyword.encode(), []).append(
                (rule_index, whole_word_pattern)
            )
        self._keywords = frozenset(self._by_keyword)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        matches = list(self._matches(words))
        detections = [
            (
                rule_index,
                self._rules[rule_index].label,
                self._rules[rule_index].confidence,
                start,
                end,
                suppressed,
            )
            for start, end, rule_index, suppressed in sorted(
                self._resolve(matches, len(words))
            )
        ]
        return len(words), detections

    def _matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the word span and rule index of every match, including overlapping matches."""
        if not (matched_keywords := self._keywords.intersection(words)):
            return
        normalized_text = b" %s " % b" ".join(words)
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized_text, np.uint8) == ord(" ")
        )
        for keyword in matched_keywords:
            for rule_index, pattern in self._by_keyword[keyword]:
                position = 0
                while match := pattern.search(normalized_text, position):
                    yield *np.searchsorted(
                        space_offsets, match.span()
                    ).tolist(), rule_index
                    position = match.start() + 1

    def _resolve(
        self, matches: list[tuple[int, int, int]], n_words: int
    ) -> Iterator[tuple[int, int, int, bool]]:
        def get_priority(match: tuple[int, int, int]) -> int:
            return self._rules[match[2]].priority

        # Within a priority level, each span sorts after every span that contains it.
        matches.sort(
            key=lambda match: (-get_priority(match), match[0], -match[1], match[2])
        )
        covered_mask = bytearray(n_words)
        for _, priority_group in itertools.groupby(matches, get_priority):
            accepted_spans, max_end = [], 0
            for start, end, rule_index in priority_group:
                suppressed = end <= max_end or 1 in covered_mask[start:end]
                yield start, end, rule_index, suppressed
                if not suppressed:
                    accepted_spans.append((start, max_end := end))
            for start, end in accepted_spans:
                covered_mask[start:end] = b"\1" * (end - start)
