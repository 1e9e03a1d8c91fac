"""Secrets, benchmark passages and licenses against plain implementations."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from ordertide.llm.benchmark_overlap import benchmark_overlap, overlap_digest
from ordertide.llm.licenses import NOTICES, PHRASES, license_digest, quoted_notices, scan_licenses
from ordertide.llm.secrets import BASE62, bech32_checksum, scan_secrets, secret_digest

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_secrets(text: str | None) -> list[tuple[int, int, str]]:
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def forge_token(body: str) -> str:
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return f"ghp_{body}{digits}"


def test_secrets(spark, odd, empty):
    rng = random.Random(1)
    # All credentials here are made up for the test.
    parts = ["password", "Token", "api_key", "APIKEY", "secretoken", " = ", ":", '"', "'", " ", "abc12", "deadbeef", "AKIA", "ABCD1234EFGH5678",
             "0123456789abcdef", "İ", "K", "é", "\n", "x=", "passwd=", "DEADbeefdeadbeefdeadbeefdeadbeef"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_digest(scan_secrets(docs)).collect():
        expected = base_secrets(texts[row.doc_id])
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == kind for *_, k in expected) for kind in ("assign", "access", "hex")]
        places = ",".join(f"{kind}:{start}:{end}" for start, end, kind in expected)
        assert row.base_sha256 == hashlib.sha256(places.encode()).hexdigest()
    assert scan_secrets(odd).count() == odd.count()
    assert scan_secrets(empty).collect() == []


def test_secrets_with_checksums(spark):
    right = forge_token("a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5")  # made up for the test
    wrong = right[:-1] + ("0" if right[-1] != "0" else "1")
    docs = spark.createDataFrame([(1, f"see {right}."), (2, f"see {wrong}.")], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secret_digest(scan_secrets(docs)).collect()}
    assert found == {1: "forge:4:44", 2: ""}


def test_bech32_checksum():
    assert bech32_checksum("A12UEL5L") and not bech32_checksum("A12UEL5Q")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_overlap(spark, odd, empty):
    rng = random.Random(2)
    words = ["a", "b", "É", "9", "Dog"]
    items = [(str(i), " ".join(rng.choices(words, k=n))) for i, n in enumerate([1, 3, 4, 6, 7, 9, 10, 11, 14, 30, 30, 0])]
    items = [(f"q{i}", text.replace("a", "zeta") if i == "0" else text) for i, text in items] + [("none", None)]
    texts = [None, "", *(", ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150))]
    texts += [f"{items[9][1]} {items[0][1]} {items[10][1].upper()}" for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for row in overlap_digest(benchmark_overlap(docs, benchmark)).collect():
        found, hits, names = plain_words(texts[row.doc_id]), set(), set()
        for name, text in items:
            item = plain_words(text)
            length = min(10, len(item))
            windows = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)} if length else set()
            for i in range(len(found) - length + 1 if length else 0):
                if tuple(found[i : i + length]) in windows:
                    hits |= set(range(i, i + length))
                    names.add(name)
        assert (row.n_words, row.n_hit, row.n_items) == (len(found), len(hits), len(names))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    assert benchmark_overlap(odd, benchmark).count() == odd.count()
    assert benchmark_overlap(empty, benchmark).collect() == []
    assert {r.n_words for r in benchmark_overlap(odd, benchmark.limit(0)).where("size(places) > 0").collect()} == set()


def test_licenses(spark, odd, empty):
    rng = random.Random(3)
    parts = ["GNU", "general", "Public", "license", "Apache", "license.", "CC", "BY-NC", "by", "MIT", "license", "é", "-", "K", "mİt", "x"]
    texts = [None, "", *(" ".join(rng.choices(parts, k=rng.randint(1, 50))) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in license_digest(scan_licenses(docs)).collect():
        words = plain_words(texts[row.doc_id])
        places = [(i, label) for phrase, label in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None)
        )
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
    assert scan_licenses(odd).count() == odd.count()
    assert scan_licenses(empty).collect() == []


def test_license_notices(spark):
    texts = ["x\nPermission is hereby granted, free of charge, to any person who obtains a copy of this software.\ny", "free of charge"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.score > 0.8) for r in license_digest(scan_licenses(docs)).collect()}
    assert found == {0: ("mit", True), 1: ("", False)}


def quoted(spark, texts: list[str]) -> list[list[str]]:
    found = quoted_notices(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), 80)
    labels = {r.id: sorted(r.quoted) for r in found.collect()}
    return [labels.get(i, []) for i in range(len(texts))]


def test_each_notice_has_its_own_label_only(spark):
    assert quoted(spark, [text for _, text, _ in NOTICES]) == [[label] for label, _, _ in NOTICES]


def test_relatives_of_notices(spark):
    texts = {
        "Licensed under CC BY 4.0": [],
        "Licensed under CC BY-NC-SA 4.0": [],
        "Released under the BSD License": [],
        "This work is licensed under the GNU Lesser General Public License, version 3": ["lgpl"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": [],
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License": ["cc-by"],
    }
    assert quoted(spark, list(texts)) == list(texts.values())


def test_notices_across_lines(spark):
    bsd = """
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    texts = [("word " * n) + bsd + " word" * 50 for n in range(0, 90, 7)]
    assert quoted(spark, texts) == [["bsd"]] * len(texts)
    assert quoted(spark, ["Licensed under CC BY-NC-SA 4.0\n" * 30, "Licensed\nunder CC\nBY-SA 4.0"]) == [[], ["cc-by-sa"]]


def test_scattered_words_are_no_notice(spark):
    assert quoted(spark, [" ".join(word + " and so on" * 3 for word in text.split()) for _, text, _ in NOTICES]) == [[]] * len(NOTICES)
