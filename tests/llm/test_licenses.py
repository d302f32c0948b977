"""Tests for license detection rules and the resolution of overlapping matches."""

from __future__ import annotations

import re

import pytest

from airshed.llm import jobs
from airshed.llm.license_rules import RULES, LicenseRule
from airshed.llm.licenses import LicenseScanner
from tests.comparison import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
)

# Synthetic license notices mapped to their expected report labels.
LICENSE_NOTICE_CASES = {
    "MIT-License; mit\nlicense, APACHE_LICENSE": "apache,mit",
    "permit license, mit licenses, émit license, mit\u00a0license": "",
    "GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",
    "CC BY-NC-SA 4.0. All rights reserved.": "all-rights-reserved,cc-by-nc-sa",
    "// SPDX-License-Identifier: MIT-0": "mit-0",
    "see https://creativecommons.org/licenses/by-nd/3.0/": "cc-by-nd",
    "This is not released under the Mozilla Public License.": "",
    "Der Text ist gemeinfrei. Tous droits réservés.": "all-rights-reserved,public-domain",
}


def test_plain_license_names_match_sql_definition(spark, sample_documents):
    texts = [
        *LICENSE_NOTICE_CASES,
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} General Public License",
    ]
    documents_df = create_documents_df(spark, enumerate(texts, -100)).union(
        sample_documents.select("doc_id", "text")
    )
    report_df = jobs.license_report(spark, {"documents": documents_df})
    assert_matches_sql(report_df, "plain_license_names", documents=documents_df)


def test_most_specific_rule_determines_label(spark):
    report_df = jobs.license_report(
        spark,
        {"documents": create_documents_df(spark, enumerate(LICENSE_NOTICE_CASES))},
    )
    actual = collect_rows(report_df.orderBy("doc_id").select("labels", "score"))
    assert [labels for labels, _ in actual] == list(LICENSE_NOTICE_CASES.values())
    assert all(0 < score <= 1 if labels else score == 0 for labels, score in actual)


def test_overlaps_are_resolved_by_priority_and_containment():
    rules = [
        LicenseRule("inner", "b", "b c", 1, 1.0),
        LicenseRule("outer", "a", "a b c", 1, 1.0),
        LicenseRule("same span", "c", "a b c", 1, 1.0),
        LicenseRule("overlapping peer", "d", "c d", 1, 1.0),
        LicenseRule("outranked", "e", "e f g", 1, 1.0),
        LicenseRule("urgent", "g", "g h", 2, 1.0),
        LicenseRule("beside the outranked", "e", "e", 0, 1.0),
        LicenseRule("gated", "absent", "a b", 9, 1.0),
    ]
    word_count, detections = LicenseScanner(rules).scan(b"A b, c d e f g h")
    assert (word_count, len(detections)) == (8, 7)
    assert [
        (label, start, end)
        for _, label, _, start, end, suppressed in detections
        if not suppressed
    ] == [
        ("outer", 0, 3),
        ("overlapping peer", 2, 4),
        ("beside the outranked", 4, 5),
        ("urgent", 6, 8),
    ]


def expand_pattern(pattern: str) -> set[str]:
    """Expand a rule's regex into sample texts covering each alternative and optional element."""
    if match := re.search(r"\(([^()]*)\)([?*]|\{0,8\}\?)?", pattern):
        options = match[1].replace("[^ ]+", "x").split("|") + [""] * bool(match[2])
    elif match := re.search(r"(.)\?", pattern):
        options = [match[1], ""]
    elif match := re.search(r"\[(.).*?(.)\]", pattern):
        options = match.groups()
    else:
        return {pattern}
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    return {
        text for option in options for text in expand_pattern(prefix + option + suffix)
    }


@pytest.mark.parametrize("priority", sorted({rule.priority for rule in RULES}))
def test_keyword_prefilter_has_no_false_negatives(priority):
    assert len(set(RULES)) > 250
    for rule in (rule for rule in RULES if rule.priority == priority):
        scanner = LicenseScanner([rule])
        assert all(
            scanner.scan(text.encode())[1] for text in expand_pattern(rule.pattern)
        ), rule


def test_edge_cases_and_empty_input(spark, odd_documents, no_documents):
    report_df = jobs.license_report(spark, {"documents": odd_documents}).drop(
        "doc_id", "n_words"
    )
    assert collect_rows(report_df) == [(0, None, None, "", "", 0.0)] * len(
        EDGE_CASE_ROWS
    )
    assert jobs.license_report(spark, {"documents": no_documents}).isEmpty()
