from __future__ import annotations

from collections import Counter, defaultdict

from ordertide.llm.site_lines import drop_boilerplate
from ordertide.sources.tables import read_table

STORY = " ".join(f"word{i}" for i in range(40))


def without(text: str, lines: set[str]) -> str:
    return "\n".join(x for x in text.split("\n") if x.strip(" ") not in lines)


def common_lines(pages: dict[str, object], most_share: float, several: int) -> set[str]:
    """Lines of many pages; texts with the same value in ``pages`` are one page."""
    having = Counter(line for line, _ in {(x.strip(" "), page) for text, page in pages.items() for x in text.split("\n")})
    total = len(set(pages.values()))
    return {x for x, n in having.items() if x and n > 1 and n > most_share * total and (n >= several or 2 * n > total)}


def near_copies(texts: list[str]) -> dict[str, int]:
    """A number for each text, the same for those connected by a Jaccard similarity of 0.8 of their five-word runs."""
    words = [x.lower().split() for x in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in words]
    group = list(range(len(texts)))
    order = sorted(range(len(texts)), key=lambda i: len(sets[i]))
    for at, i in enumerate(order):
        for j in order[at + 1 :]:
            if 0.8 * len(sets[j]) > len(sets[i]):
                break
            if group[i] != group[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    return dict(zip(texts, group))


def plain(rows, most_share: float, several: int) -> dict[int, str | None]:
    sites = defaultdict(dict)
    for r in rows:
        if r.text is not None:
            sites[r.source][r.text] = r.text
    common = {site: common_lines(pages, most_share, several) for site, pages in sites.items()}
    merged = near_copies(sorted({x for site, pages in sites.items() for x in pages if without(x, common[site]) != x}))
    common = {site: common_lines({x: merged.get(x, x) for x in pages}, most_share, several) for site, pages in sites.items()}
    return {r.doc_id: None if r.text is None else without(r.text, common[r.source]) for r in rows}


def test_boilerplate_equals_a_plain_count(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.1", "documents")
    rows = docs.collect()
    expected = plain(rows, 0.05, 5)
    assert {r.doc_id: r.text for r in drop_boilerplate(docs).collect()} == expected
    assert sum(expected[r.doc_id] != r.text for r in rows) > 100


def test_menus_go_from_pages_that_are_mostly_menu(spark):
    menu = "Home | News | Sports | Weather | Traffic | Imprint | Contact | Privacy | Terms"
    rows = [(i, f"{menu}\n{i} is all that page {i} says", "a") for i in range(100)]
    rows += [(200 + i, f"page {i} is about {i}" + "\nReferences" * (i < 2), "b") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    assert all(found[i] == f"{i} is all that page {i} says" for i in range(100))
    assert all(found[i] == text for i, text, _ in rows[100:])


def test_menus_go_and_copies_stay(spark):
    rows = [(i, f"Home | News\n\nstory {i} about something else\n  Home | News ", "a") for i in range(20)]
    rows += [(100 + i, f"one long story that many pages have {STORY}\nedit {i}", "b") for i in range(20)]
    rows += [(200 + i, "the same text\nHome | News", None) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as site", "2 as _lines")
    found = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    assert found[3] == "\nstory 3 about something else"
    assert all(found[i] == text for i, text, _ in rows[20:])


def test_menus_go_from_short_pages_and_near_copies(spark):
    menu = "Home | News | Sports | Weather"
    rows = [(i, f"{menu}\nstory {i} is about something else than all others", "a") for i in range(30)]
    rows += [(100, f"{menu}\nshort\n{menu}", "a")]
    rows += [(200 + i, f"{menu}\none long story that many pages of this site have in common {STORY}\nedit {i}", "a") for i in range(10)]
    rows += [(300 + i, f"{menu}\nthe only news of page {i} on a small site", "b") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    assert found == {i: "\n".join(x for x in text.split("\n") if x != menu) for i, text, _ in rows}


def test_odd_rows(odd, empty):
    found = drop_boilerplate(odd, several=1)
    assert found.columns == odd.columns and found.count() == odd.count()
    assert drop_boilerplate(empty).collect() == []
