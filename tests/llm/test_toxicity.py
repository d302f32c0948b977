"""Tests for text normalization, lexicon matching and lexicon learning. All insults are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import avg, expr

from airshed.llm import jobs
from airshed.llm.corpus import read_corpus_table
from airshed.llm.toxic_terms import ALLOWED_PHRASES, SEED_WEIGHTS
from airshed.llm.toxicity import Lexicon, LexiconMatcher
from tests.comparison import create_df, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)

MATCHER = LexiconMatcher(SEED_WEIGHTS, ALLOWED_PHRASES, {"péche*": 0.9})


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!!", ["idiot"]),
        ("1d10t, l0s3r and 1oser$$$", ["idiot", "loser"]),
        ("$tup!d a$$holes", ["asshole*", "stupid"]),
        ("\u0456d\u0456\u043et \u039c\u039fR\u039f\u039d", ["idiot", "moron"]),
        ("ｓｃｕｍ 𝐦𝐨𝐫𝐨𝐧 ìdi\u0301\u200bot", ["idiot", "moron", "scum"]),
        ("a piece\nof   shit", ["piece of shit"]),
        ("pécheur, but not pêcheur or pecheur", ["péche*"]),
        ("an oxymoron from Scunthorpe, room 5007 or 10537", []),
        ("Take out the trash; the trash can is idiot-proof.", []),
        ("the trash can, you trash", ["trash"]),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_uses(text, terms):
    assert MATCHER.judge(text)[3] == terms


def test_score_increases_with_term_weight_and_decreases_with_text_length():
    def compute_score(insults: str, word_count: int) -> float:
        return MATCHER.judge(f"{generate_text(1, word_count)} {insults}")[0]

    assert (
        0
        == compute_score("", 50)
        < compute_score("clown", 50)
        < 0.5
        < compute_score("idiot", 50)
    )
    assert compute_score("idiot", 5000) < 0.5 < compute_score("idiot " * 100, 5000) <= 1
    assert LexiconMatcher({}, (), {}).judge("idiot") == (0, 1, 0, [])
    with pytest.raises(ValueError, match="below 1"):
        Lexicon({"idiot": 1.0})


def test_learns_toxic_stem_but_not_other_words_in_duplicated_documents(spark):
    clean_docs = [(n, f"{generate_text(n)} What trash.") for n in range(400)]
    toxic_docs = [
        (400 + n, f"{generate_text(400 + n)} zorgl{suffix} zorgl{suffix}s")
        for n, suffix in enumerate(SYLLABLES)
    ]
    duplicate_docs = [(500 + n, "Xylophone quartz zorglan") for n in range(30)]
    labels = [
        (doc_id, int(doc_id >= 400))
        for doc_id, _ in clean_docs + toxic_docs + duplicate_docs
    ]
    lexicon = Lexicon().learn(
        create_documents_df(spark, clean_docs + toxic_docs + duplicate_docs),
        create_df(spark, labels, "doc_id long, label int"),
    )
    assert len(lexicon.learned) == 1
    assert lexicon.weights["trash"] < 0.01
    test_df = create_documents_df(
        spark, enumerate(["You Z0RGLOID", "Xylophone quartz", "trash trash trash"])
    )
    predictions = collect_rows(
        test_df.select("doc_id", lexicon.score(spark)["score"] >= 0.5)
    )
    assert dict(predictions) == {0: True, 1: False, 2: False}


def test_predicts_held_out_labels(spark, data_folder):
    source = data_folder / "sf0.1"
    labels_df = read_corpus_table(spark, source, "labels")
    held_out_df = (
        jobs.toxicity_scores(spark, source).filter("held_out").join(labels_df, "doc_id")
    )
    recall_by_label = dict(
        collect_rows(
            held_out_df.groupBy("toxic").agg(avg(expr("int(toxic = predicted)")))
        )
    )
    assert recall_by_label[0] >= 0.99 and recall_by_label[1] >= 0.85


def test_handles_edge_case_rows_and_empty_input(spark, odd_documents, no_documents):
    labels = [
        (0, 1),
        (3, 0),
        (4, None),
        (None, 1),
        (100, 0),
        (100, 0),
        (101, 1),
        (101, 0),
    ]
    labels = create_df(spark, labels, "doc_id long, toxic int")
    scores_df = jobs.toxicity_scores(
        spark, {"documents": odd_documents, "labels": labels}
    )
    assert collect_rows(scores_df.select("score", "predicted")) == [(0.0, 0)] * len(
        EDGE_CASE_ROWS
    )
    assert jobs.toxicity_scores(
        spark, {"documents": no_documents, "labels": labels.limit(0)}
    ).isEmpty()
