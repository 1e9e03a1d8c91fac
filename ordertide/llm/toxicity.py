"""Toxic documents and their toxic sentences, learned from labels of whole documents.

Labels say only that something in a document is toxic, not what. Each sentence gets the probability
of a logistic model over its words; a document is toxic unless none of its sentences is, so its
probability is the noisy-or of theirs. Fitting that to the labels teaches the sentence model, which
then points at the sentences to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import broadcast_if_small, checkpointed, schema_with_id
from ordertide.llm.words import ALPHANUMERIC, pieces, word_hashes

#: Besides whole words, their first bytes count, so that all forms of a word teach the same.
BEGINNINGS = (4, 5, 6)
SENTENCE_END = r"[.!?\n]+"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words by hash, and the score that a sentence has without any."""

    weights: np.ndarray
    bias: float


def sentences(texts: pa.Array, features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word features, where each sentence's words begin, and where each text's sentences begin."""
    split = pc.split_pattern_regex(texts.cast(pa.large_string()).fill_null(""), SENTENCE_END)
    words, bounds = word_hashes(split.flatten(), ALPHANUMERIC, BEGINNINGS)
    rows = np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())].astype(np.int64)
    places = np.arange(words.shape[1], dtype=np.uint64)
    return ((words + places) % np.uint64(features)).astype(np.int32), bounds, rows


def _all_sentences(texts: pa.Array, features: int, at_once: int = 250) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``sentences`` of many texts, a few at a time, as the hashes that these come from take far more room."""
    words, bounds, rows = [np.zeros((0, len(BEGINNINGS) + 1), np.int32)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    for begin in range(0, len(texts), at_once):
        some = sentences(texts[begin : begin + at_once], features)
        words.append(some[0])
        bounds.append(some[1][1:] + bounds[-1][-1])
        rows.append(some[2][1:] + rows[-1][-1])
    return np.concatenate(words), np.concatenate(bounds), np.concatenate(rows)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive bounds."""
    return np.diff(np.r_[0.0, np.cumsum(values)][bounds])


def sentence_scores(words: np.ndarray, bounds: np.ndarray, model: ToxicityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(sums(model.weights[words].sum(axis=1), bounds) + model.bias, -30, 30)))


def noisy_or(scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The probability that at least one sentence of each text is toxic."""
    return np.clip(-np.expm1(sums(np.log1p(-np.minimum(scores, 1 - 1e-12)), rows)), 0.0, 1.0)


def fit(
    texts: pa.Array, toxic: np.ndarray, features: int = 1 << 18, rounds: int = 300, least_texts: int = 5, penalty: float = 0.001
) -> ToxicityModel:
    """Maximise the likelihood of the document labels by adaptive gradient steps.

    Words only ever speak for toxicity. Those that fewer than ``least_texts`` toxic texts have, or
    texts of both labels about as often, get no weight; ``penalty`` pulls weights to zero. So a few
    words that toxic documents share explain them.
    """
    words, bounds, rows = _all_sentences(texts, features)
    text_of_sentence = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    holding = np.zeros((2, features))
    for label, begin, end in zip(toxic, bounds[rows[:-1]], bounds[rows[1:]]):
        holding[label, np.unique(words[begin:end])] += 1
    count = np.maximum(1, np.bincount(toxic, minlength=2))
    telling = (holding[1] >= least_texts) & (holding[1] / count[1] > 2 * holding[0] / count[0])
    place, column = np.nonzero(telling[words])
    words, sentence = words[place, column], np.searchsorted(bounds, place, "right") - 1
    weights, bias, seen, seen_bias = np.zeros(features), -8.0, np.full(features, 1e-8), 1e-8
    for _ in range(rounds):
        evidence = np.bincount(sentence, weights[words], len(text_of_sentence))
        scores = 1 / (1 + np.exp(-np.clip(evidence + bias, -30, 30)))
        whole = np.maximum(noisy_or(scores, rows), 1e-9)
        slope = scores * (np.where(toxic == 1, (1 - whole) / whole, -1.0) / count[toxic])[text_of_sentence]
        step = np.bincount(words, slope[sentence], features) - penalty * telling
        seen += step**2
        seen_bias += slope.sum() ** 2
        weights = np.maximum(0, weights + 0.3 * step / np.sqrt(seen))
        bias += 0.1 * slope.sum() / np.sqrt(seen_bias)
    return ToxicityModel(weights, float(bias))


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", most_texts: int = 4000) -> ToxicityModel:
    """Fit to ``docs(key, text)`` and ``labels(key, toxic)``, using at most about ``most_texts`` texts.

    Both labels get half of them, chosen by a hash of ``key`` before any text is read; rows with a
    null key or label are left out. Without labels of both kinds the model calls nothing toxic.
    """
    rows = labels.where(F.col(key).isNotNull() & F.col("toxic").isin(0, 1)).select(key, "toxic")
    counts = dict(rows.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return ToxicityModel(np.zeros(1), -30.0)
    place = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    wanted = F.when(F.col("toxic") == 1, most_texts / 2 / counts[1]).otherwise(most_texts / 2 / counts[0])
    chosen = broadcast_if_small(checkpointed(rows.where(place < wanted)))
    chosen = docs.select(key, "text").join(chosen, key).orderBy(F.xxhash64(key)).select("text", "toxic").toArrow()
    if not chosen.num_rows:
        return ToxicityModel(np.zeros(1), -30.0)
    return fit(chosen.column("text").combine_chunks(), chosen.column("toxic").to_numpy())


def _apply(batches: Iterator[pa.RecordBatch], model: ToxicityModel, keep_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words, bounds, rows = sentences(batch.column(1), len(model.weights))
        scores = sentence_scores(words, bounds, model)
        worst = [int(scores[a:b].argmax()) for a, b in zip(rows[:-1], rows[1:])]
        columns = [batch.column(0), pa.array(noisy_or(scores, rows)), pa.array(worst, pa.int32()),
                   pa.array(scores[rows[:-1] + np.array(worst, np.int64)])]
        names = ["id", "score", "worst_sentence", "worst_score"]
        if keep_text:
            columns, names = [*columns, batch.column(1)], [*names, "text"]
        yield pa.RecordBatch.from_arrays(columns, names)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text", keep_text: bool = False
) -> DataFrame:
    """``(id, score, worst_sentence, worst_score)`` for each row, from its whole text alone.

    ``score`` is the probability that the text is toxic; the worst sentence, counted from 0, is the one
    to blame. Sentences end at line breaks and at ``.``, ``!`` and ``?``. A null text counts as empty.
    With ``keep_text`` the text follows as ``text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = "score double, worst_sentence int, worst_score double" + ", text string" * keep_text
    scored = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        lambda batches: _apply(batches, shared.value, keep_text), schema_with_id(docs, id, columns)
    )
    return scored.withColumnRenamed("id", id)
