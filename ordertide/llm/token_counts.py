"""Token counts under a unigram language model over subword pieces.

A text is cut at white space into pre-tokens, each of which begins with a mark for the space before
it. The model cuts a pre-token into the pieces with the highest summed score. Pre-tokens share
beginnings, so the best score and its token count are kept for every beginning seen, as nodes of a
trie: a new pre-token is only worked out from where it leaves the trie, and a repeated one is looked
up at its last node. Each task has its own trie, emptied when it holds ``MOST_NODES`` nodes.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ordertide.llm.storage import schema_with_id

SPACE = "▁"
MOST_NODES = 1_000_000
#: Longer pre-tokens are worked out on their own, since their beginnings take room and don't recur.
LONGEST_SHARED = 64
#: How much worse than the worst piece a character without a piece scores; it becomes its bytes.
UNKNOWN_PENALTY = 10.0


def piece_scores(model_file: str) -> dict[str, float]:
    """Scores of the pieces of a sentencepiece vocabulary: log-probabilities by Zipf's law of their ranks."""
    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    pieces = [i for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
    pieces.sort(key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(rank) for rank, i in enumerate(pieces, 2)}


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class TokenTrie(dict[str, int]):
    """Token counts of pre-tokens, worked out when first asked for."""

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.nodes: dict[str, tuple[float, int]] = {"": (0.0, 0)}

    def __missing__(self, word: str) -> int:
        if len(word) > LONGEST_SHARED:
            return self.count_alone(SPACE + word)
        if len(self.nodes) > MOST_NODES:
            self.clear()
            self.nodes = {"": (0.0, 0)}
        text, nodes = SPACE + word, self.nodes
        known = len(text)
        while text[:known] not in nodes:
            known -= 1
        path = [nodes[text[:i]] for i in range(max(0, known + 1 - self.longest), known + 1)]
        for end in range(known + 1, len(text) + 1):
            path.append(self.step(text, end, path))
            nodes[text[:end]] = path[-1]
        self[word] = path[-1][1]
        return path[-1][1]

    def step(self, text: str, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        """The best ``(score, tokens)`` of ``text[:end]``, from those of the shorter beginnings."""
        best, tokens = -math.inf, 0
        for back in range(min(self.longest, end, len(path)), 0, -1):
            score = self.scores.get(text[end - back : end])
            before, count = path[-back]
            if score is None:
                if back > 1:
                    continue
                score, count = self.unknown, count + len(text[end - 1].encode("utf-8", "replace")) - 1
            if before + score > best:
                best, tokens = before + score, count + 1
        return best, tokens

    def count_alone(self, text: str) -> int:
        path = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            path.append(self.step(text, end, path))
            if len(path) > 2 * self.longest:
                del path[: -self.longest]
        return path[-1][1]


def _count(batches: Iterator[pa.RecordBatch], scores: dict[str, float]) -> Iterator[pa.RecordBatch]:
    trie = TokenTrie(scores)
    for batch in batches:
        words = [(text.as_py() or "").split() for text in batch.column(1)]
        tokens = [sum(map(trie.__getitem__, x)) for x in words]
        columns = [batch.column(0), pa.array(list(map(len, words)), pa.int64()), pa.array(tokens, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_tokens"])


def count_tokens(docs: DataFrame, scores: dict[str, float], id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_words, n_tokens)`` for each row; a null or blank text has none. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)
    counted = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        lambda batches: _count(batches, shared.value), schema_with_id(docs, id, "n_words long, n_tokens long")
    )
    return counted.withColumnRenamed("id", id)
