from __future__ import annotations

import random

from ordertide.llm.repeated_passages import remove_repeated_passages


def plain(rows, length):
    """Every window looked up in every text."""
    texts = [(i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, words in texts:
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            first[window] = min(first.get(window, float("inf")), float("inf") if i is None else i)
    out = []
    for i, words in texts:
        gone = set()
        for at in range(len(words) - length + 1):
            if first[tuple(words[at : at + length])] < (float("inf") if i is None else i):
                gone.update(range(at, at + length))
        kept = b" ".join(word for at, word in enumerate(words) if at not in gone).decode()
        out.append((i, len(words), len(gone), kept))
    return sorted(out, key=repr)


def test_removes_what_a_plain_search_finds(spark):
    chance = random.Random(3)
    passages = [[chance.choice("a b c D d é".split()) for _ in range(n)] for n in (9, 10, 11, 40)]
    rows = []
    for i in range(150):
        words = [chance.choice(["x", "y", "Z", "z", str(chance.randrange(40))]) for _ in range(chance.randrange(30))]
        for _ in range(chance.randrange(3)):
            at = chance.randrange(len(words) + 1)
            words[at:at] = chance.choice(passages)
        rows.append((i, chance.choice([" ", "\n", " \t"]).join(words)))
    # Repeated ids with equal and with different texts, missing ids, and a text that repeats itself.
    rows += [rows[7], (7, " ".join(passages[3])), (None, " ".join(passages[3])), (None, rows[8][1]), (200, "p q " * 30), (200, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as place", "3 as hash")
    for length in (10, 7):
        found = sorted(map(tuple, remove_repeated_passages(docs, length).collect()), key=repr)
        assert found == plain(rows, length)
        assert any(row[2] for row in found)


def test_odd_and_empty_tables(odd, empty):
    rows = [(row.doc_id, row.text) for row in odd.collect()]
    assert sorted(map(tuple, remove_repeated_passages(odd).collect()), key=repr) == plain(rows, 50)
    assert remove_repeated_passages(empty).collect() == []
