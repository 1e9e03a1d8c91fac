"""Learned operators on held-out rows, and token counts against a library."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer, models

from ordertide.llm import token_counts
from ordertide.llm.language_id import detect_languages, fit_languages
from ordertide.llm.queries import document_languages, document_toxicity
from ordertide.llm.token_counts import SPACE, count_tokens, default_model, piece_scores
from ordertide.llm.toxicity import learn_toxicity, score_toxicity
from ordertide.sources.tables import read_table


@pytest.fixture(scope="module")
def corpus(data_root):
    return f"{data_root}/sf0.1"


def test_languages_of_held_out_documents(spark, corpus):
    labels = read_table(spark, corpus, "documents").select("doc_id", "lang").where("lang is not null")
    rows = document_languages(spark, corpus).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_rows(spark, odd, empty):
    labelled = spark.createDataFrame([(i, "the cat and the dog", "en") for i in range(9)] + [(9, None, "de"), (10, "x", None)], "doc_id long, text string, lang string")
    model = fit_languages(labelled)
    found = {r.doc_id: r.lang_pred for r in detect_languages(odd, model).collect()}
    assert [found[i] for i in range(11)] == ["und"] * 3 + ["en"] * 2 + ["und"] + ["en"] * 3 + ["und"] * 2
    assert detect_languages(empty, model).collect() == []
    assert {r.lang_pred for r in detect_languages(odd, fit_languages(labelled.limit(0))).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, corpus):
    labels = read_table(spark, corpus, "labels").select("doc_id", "toxic")
    rows = document_toxicity(spark, corpus).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == label] for label in (1, 0))
    assert sum(toxic) > 0.85 * len(toxic)
    assert sum(clean) < 0.02 * len(clean)


def test_toxic_sentence_is_found(spark, odd, empty):
    # Made-up chatter; "grumbold" stands for an insult.
    rng = random.Random(1)
    rows = []
    for i in range(300):
        said = [" ".join(rng.choices(["we", "like", "rain", "and", "tea"], k=6)) for _ in range(5)]
        said[i % 5] += " grumbold" if i % 2 else ""
        rows.append((i, ". ".join(said), i % 2))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(labelled, labelled)
    for r in score_toxicity(labelled, model).collect():
        assert (r.score >= 0.7) == (r.doc_id % 2 == 1)
        assert r.doc_id % 2 == 0 or r.worst_sentence == r.doc_id % 5
    assert {r.score >= 0.7 for r in score_toxicity(odd, model).collect()} == {False}
    assert score_toxicity(empty, model).collect() == []
    assert {r.score >= 0.7 for r in score_toxicity(odd, learn_toxicity(empty, labelled)).collect()} == {False}
    assert {r.score >= 0.7 for r in score_toxicity(odd, learn_toxicity(labelled, labelled.where("toxic = 0"))).collect()} == {False}


def test_token_counts_equal_the_library(spark, corpus, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_NODES", 3000)
    scores = piece_scores(default_model())
    docs = read_table(spark, corpus, "documents").where("doc_id < 300")
    unknown = min(scores.values())
    library = Tokenizer(models.Unigram([("<unk>", unknown), *scores.items()], unk_id=0, byte_fallback=False))
    for row in count_tokens(docs, scores).join(docs, "doc_id").collect():
        words = [SPACE + word for word in row.text.split()]
        known = [word for word in words if all(c in scores for c in word)]
        if len(known) == len(words):
            assert row.n_tokens == sum(len(library.encode(word).tokens) for word in words)
        assert row.n_words == len(words)


def test_token_counts_of_odd_rows(odd, empty):
    scores = {SPACE: -1.0, "a": -2.0, SPACE + "a": -2.5, "x": -2.0, "xx": -3.0}
    found = {r.doc_id: r.n_tokens for r in count_tokens(odd, scores).collect()}
    assert [found[i] for i in range(7)] == [0, 0, 0, 1, 3, 4, 35_001]
    assert found[9] == 10
    assert count_tokens(empty, scores).collect() == []
