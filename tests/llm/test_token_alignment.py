from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordertide.llm.token_alignment import Vocabularies, align_tokens, byte_alphabet, token_overlaps

TEXTS = [
    "The theory of everything, twice: the theory of everything.", "naïve café 東京 \U0001f600!", "a  b \n\n  c\t", " x", "<|endoftext|> <s> </s>",
    "▁ stands for a space", None, "", "it's 12345 o'clock" * 40, "The theory of everything, twice: the theory of everything.",
]


@pytest.fixture(scope="module")
def files():
    return Vocabularies.read()


def tokens(texts):
    """``(id, bytes)`` of every token, by the libraries that the vocabularies were made for."""
    folder, alphabet = os.environ["TOKENIZER_DIR"], byte_alphabet()
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False) if text else None
        a = [(i, bytes(alphabet[c] for c in token)) for i, token in zip(a.ids, a.tokens)] if a else []
        b = [(i, second.id_to_piece(i)) for i in second.encode(text)] if text else []
        b = [(i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()) for i, piece in b]
        whole = f" {text}".encode() if text else b""
        yield (a, b) if b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole else ([], [])


def spans(side):
    at = 0
    for id, data in side:
        yield id, at, at + len(data)
        at += len(data)


def plain(texts):
    """Groups and links by comparing every token with every other."""
    described, counts = [], Counter()
    for a, b in tokens(texts):
        a, b = list(spans(a)), list(spans(b))
        links = [(x[0], y[0]) for x in a for y in b if x[2] == y[2]]
        counts.update(links)
        groups, begin = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(i) for i, start, stop in side if begin <= start and stop <= end) for side in (a, b)))
            begin = end
        described.append((len(a), len(b), len(groups), links, ";".join(groups)))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for number, (n_a, n_b, n_groups, links, groups) in enumerate(described):
        best = sum(counts[x] == most[x[1]] for x in links)
        digest = sha256(groups.encode()).hexdigest() if groups else ""
        yield number, n_a, n_b, n_groups, len(links), best, sum(counts[x] for x in links), digest


def test_alignment_equals_a_plain_comparison(spark, files):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").selectExpr("*", "1 as row", "2 as links")
    assert sorted(map(tuple, align_tokens(docs, files).collect())) == list(plain(TEXTS))


def test_overlaps_are_all_pairs_that_share_bytes(spark, files):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    expected = []
    for number, sides in enumerate(tokens(TEXTS)):
        a, b = (list(spans(side)) for side in sides)
        expected += [
            (number, i, j, x[0], y[0], x[2] == y[2])
            for i, x in enumerate(a) for j, y in enumerate(b) if x[1] < y[2] and y[1] < x[2]
        ]
    assert sorted(map(tuple, token_overlaps(docs, files).collect())) == expected


def test_odd_and_empty_tables(odd, empty, files):
    rows = align_tokens(odd, files).collect()
    assert len(rows) == odd.count()
    assert all(row.n_groups == 0 and row.groups_sha256 == "" for row in rows if row.doc_id in (0, 1))
    assert align_tokens(empty, files).collect() == []
