"""Toxicity scoring with a weighted lexicon, matched in one pass by an Aho-Corasick automaton."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    log,
    struct,
    substring,
    when,
)

from airshed.functions import ColumnOrName
from airshed.llm.batches import to_bytes_list, map_bytes, cache_per_worker
from airshed.llm.corpus import average_labels
from airshed.llm.folding import fold_text, strip_accents
from airshed.llm.toxic_terms import ALLOWED_PHRASES, SEED_WEIGHTS
from airshed.operators.joins import broadcast_if_small
from airshed.sources.scratch import materialize

# A match of weight w contributes -ln(1 - w) of evidence. A text scores 0.5 when its evidence is
# sqrt(word count / WORDS_PER_UNIT), with the word count clamped to at least MIN_WORDS.
WORDS_PER_UNIT = 12
MIN_WORDS = 50

STEM_LENGTHS = range(4, 9)
MIN_PRECISION = 0.6
MAX_LEARNED_TERMS = 100_000
# Pseudo-count given to a term's prior weight during smoothing.
PRIOR_STRENGTH = 1

# Allowed phrases are matched as entries that outweigh all others, then excluded from the score.
_ALLOWED_PHRASE_WEIGHT = math.inf
_RESULT_SCHEMA = (
    "struct<score: double, n_words: long, n_matches: long, terms: array<string>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, plus the allowed phrases (`exceptions`) that suppress them.

    An entry ending in `*` is a stem. A weight, below 1, is the probability that an occurrence is
    abusive. Entries are normalised with `fold_text`, like the input text. Matching is
    accent-insensitive except for `learned` entries, where accents may distinguish two words.
    """

    weights: Mapping[str, float] = field(default_factory=SEED_WEIGHTS.copy)
    exceptions: Sequence[str] = ALLOWED_PHRASES
    learned: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self):
        if not all(
            0 <= weight < 1
            for weight in [*self.weights.values(), *self.learned.values()]
        ):
            raise ValueError("a weight must be from 0 to below 1")

    def score(self, spark: SparkSession, text: ColumnOrName = "text") -> Column:
        """Return a struct of `score` (0 to 1), `n_words`, `n_matches` and matched `terms` per text.

        Matches inside an allowed phrase or a longer match are ignored. A text that is null, empty
        or has no match scores 0. The score depends only on the text.
        """
        get_matcher = cache_per_worker(
            spark, LexiconMatcher, self.weights, self.exceptions, self.learned
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            results = [
                get_matcher().judge(text.decode(errors="replace"))
                for text in to_bytes_list(texts)
            ]
            field_types = pa.float64(), pa.int64(), pa.int64(), pa.list_(pa.string())
            field_names = "score", "n_words", "n_matches", "terms"
            return pa.array(results, pa.struct(list(zip(field_names, field_types))))

        return map_bytes(text, score_batch, _RESULT_SCHEMA)

    def learn(
        self,
        documents: DataFrame,
        labels: DataFrame,
        max_terms: int = MAX_LEARNED_TERMS,
    ) -> Lexicon:
        """Return a lexicon reweighted and extended from `labels` (`doc_id`, `label` 1 for toxic).

        Words and stems are counted over all labelled documents, and each term's weight moves
        towards the fraction of its occurrences that are in toxic ones. Up to `max_terms` new terms
        that are significantly associated with toxic documents are added. Rare benign words in a
        heavily duplicated toxic text show that association too, so a term must also be the
        top-ranked candidate in some toxic document, or be a stem that stays significant when each
        of its distinct word forms is counted once.

        Null labels, null ids and other columns are ignored. The lexicon is returned unchanged
        unless both classes are present.
        """
        doc_labels = materialize(average_labels(labels), "labels")
        toxic_words = _words(documents, doc_labels.filter("label > 0.5"), doc_labels)
        by_word = _words(documents, doc_labels, doc_labels).groupBy("word")
        vocabulary = materialize(
            by_word.agg(F.count("*").alias("uses"), F.sum("label").alias("toxic")),
            "vocabulary",
        )
        vocab_size, toxic_rate = vocabulary.selectExpr(
            "count(*)", "sum(toxic) / sum(uses)"
        ).first()
        if not vocab_size or toxic_rate in (0, 1):
            return self

        known_terms = {_fold_entry(entry): entry for entry in self.weights}
        term_stats = _compute_term_statistics(
            vocabulary, toxic_rate, math.log(vocab_size)
        )
        term_stats = materialize(
            term_stats.filter(col("suspect") | col("term").isin(*known_terms)), "terms"
        )
        selected_terms = _explanations(term_stats.filter("suspect"), toxic_words)
        top_terms = selected_terms.orderBy(desc("evidence"), "term").limit(max_terms)
        weights = dict(self.weights)
        for row in term_stats.filter(col("term").isin(*known_terms)).collect():
            weights[known_terms[row.term]] = _smoothed_weight(
                row, weights[known_terms[row.term]]
            )
        new_weights = {
            row.term: _smoothed_weight(row, 0)
            for row in _drop_overlapping_terms(top_terms.collect())
        }
        learned = {
            term: weight
            for term, weight in new_weights.items()
            if term not in known_terms
        }
        return replace(self, weights=weights, learned={**self.learned, **learned})


class LexiconMatcher:
    """Aho-Corasick matcher for a lexicon. Keys are space-padded to match at word boundaries."""

    def __init__(
        self,
        weights: Mapping[str, float],
        exceptions: Sequence[str],
        learned: Mapping[str, float],
    ):
        entries_by_key = defaultdict(list)
        for entries in (
            weights,
            dict.fromkeys(exceptions, _ALLOWED_PHRASE_WEIGHT),
            learned,
        ):
            for entry, weight in entries.items():
                folded = _fold_entry(entry)
                key = f" {folded[:-1]}" if folded.endswith("*") else f" {folded} "
                exact_spelling = key if entries is learned else ""
                entries_by_key[strip_accents(key)].append(
                    (len(key), exact_spelling, entry, weight)
                )
        self._automaton = ahocorasick.Automaton()
        for key in filter(str.strip, entries_by_key):
            self._automaton.add_word(key, entries_by_key[key])
        self._automaton.make_automaton()

    def judge(self, text: str) -> tuple[float, int, int, list[str]]:
        folded = fold_text(text)
        num_words = folded.count(" ") + bool(folded)
        matches = self._matches(f" {folded} ") if len(self._automaton) else []
        evidence = sum(-math.log(1 - weight) for _, weight in matches)
        score = 1 - 0.5 ** (
            evidence / math.sqrt(max(num_words, MIN_WORDS) / WORDS_PER_UNIT)
        )
        return score, num_words, len(matches), sorted({entry for entry, _ in matches})

    def _matches(self, padded_text: str) -> list[tuple[str, float]]:
        # Sort enclosing spans before those they contain, and equal spans by descending weight.
        spans = sorted(
            (last_idx + 1 - length, -padded_text.index(" ", last_idx), -weight, entry)
            for last_idx, entries in self._automaton.iter(strip_accents(padded_text))
            for length, exact_spelling, entry, weight in entries
            if padded_text.startswith(exact_spelling, last_idx + 1 - length)
        )
        matches, max_end = [], 0
        for _, neg_end, neg_weight, entry in spans:
            if -neg_end > max_end and -neg_weight != _ALLOWED_PHRASE_WEIGHT:
                matches.append((entry, -neg_weight))
            max_end = max(max_end, -neg_end)
        return matches


def _smoothed_weight(stats: Row, prior: float) -> float:
    return (stats.toxic + PRIOR_STRENGTH * prior) / (stats.uses + PRIOR_STRENGTH)


def _drop_overlapping_terms(terms: list[Row]) -> list[Row]:
    """Among overlapping terms, keep the one with the most evidence, then the most specific."""
    selected, covering_stems = {}, set()
    for row in sorted(
        terms, key=lambda r: (-r.evidence, "*" in r.term, -len(r.term), r.term)
    ):
        base = row.term.removesuffix("*")
        stems = {f"{base[:length]}*" for length in range(1, len(base) + 1)}
        if row.term not in covering_stems and selected.keys().isdisjoint(stems):
            selected[row.term] = row
            covering_stems |= stems
    return list(selected.values())


def _fold_entry(entry: str) -> str:
    return fold_text(entry) + "*" * entry.endswith("*")


def _words(
    documents: DataFrame, labels: DataFrame, size_reference: DataFrame
) -> DataFrame:
    """Return `doc_id`, `label` and `word` for each distinct folded word of a labelled document."""

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        word_sets = (
            set(fold_text(text.decode(errors="replace")).split())
            for text in to_bytes_list(texts)
        )
        return pa.array(map(sorted, word_sets), pa.list_(pa.string()))

    labelled_df = documents.select("doc_id", "text").join(
        broadcast_if_small(labels, size_reference), "doc_id"
    )
    words = map_bytes("text", extract_distinct_words, "array<string>").alias("words")
    return labelled_df.select("doc_id", "label", words).selectExpr(
        "doc_id", "label", "explode(words) as word"
    )


def _explode_word_terms() -> Column:
    word = col("word")
    stems = (
        when(F.length(word) >= length, concat(substring(word, 1, length), lit("*")))
        for length in STEM_LENGTHS
    )
    return explode(array(word, *stems)).alias("term")


def _compute_term_statistics(
    vocabulary: DataFrame, toxic_rate: float, llr_threshold: float
) -> DataFrame:
    """Compute each term's counts and the log-likelihood ratio of its association with toxicity."""

    def log_likelihood_ratio(toxic_count: Column, total_count: Column) -> Column:
        classes = (
            (toxic_count, toxic_rate),
            (total_count - toxic_count, 1 - toxic_rate),
        )
        return sum(
            coalesce(count * log(count / total_count / rate), lit(0))
            for count, rate in classes
        )

    term_stats = (
        vocabulary.select(_explode_word_terms(), "uses", "toxic")
        .filter("term is not null")
        .groupBy("term")
        .agg(
            F.sum("uses").alias("uses"),
            F.sum("toxic").alias("toxic"),
            F.count("*").alias("forms"),
            F.sum(col("toxic") / col("uses")).alias("toxic_forms"),
        )
        .withColumn("evidence", log_likelihood_ratio(col("toxic"), col("uses")))
    )
    meets_precision = col("toxic") / col("uses") >= max(MIN_PRECISION, toxic_rate)
    return term_stats.withColumns(
        {
            "suspect": meets_precision & (col("evidence") > llr_threshold),
            "productive": log_likelihood_ratio(col("toxic_forms"), col("forms"))
            > llr_threshold,
        }
    )


def _explanations(candidates: DataFrame, toxic_words: DataFrame) -> DataFrame:
    # Among terms with the same occurrences, the most specific risks the fewest false positives.
    specificity = ~col("term").endswith("*"), F.length("term")
    ranked = candidates.select(
        "term", struct("evidence", *specificity, "term").alias("rank")
    )
    top_term_per_doc = (
        toxic_words.select("doc_id", _explode_word_terms())
        .join(broadcast_if_small(ranked, candidates), "term")
        .groupBy("doc_id")
        .agg(F.max("rank")["term"].alias("term"))
    )
    accepted = (
        top_term_per_doc.select("term")
        .union(candidates.filter("productive").select("term"))
        .distinct()
    )
    return candidates.join(accepted, "term")
