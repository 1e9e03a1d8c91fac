"""Boilerplate lines: those that a large share of one site's pages have.

Pages are grouped by site, and a line's frequency is the number of the site's pages that have it by
the number of its pages. What is common on one site only, such as its menus, is found even if it is
rare in the whole corpus. Pages with the same text count once, and so does each group of near copies, so
that a page that was crawled many times doesn't look like a menu. On a small site chance lines pass any
ratio, so there a line must be on several pages or on most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.near_duplicates import near_duplicates
from ordertide.llm.storage import stored


def line_key(line: Column) -> Column:
    """A hash of a line without the white space around it."""
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, most_share: float, several: int) -> DataFrame:
    """``(_site, _lines)``: the hashes of each site's boilerplate lines; sites without any are left out.

    Rows of ``pages(site, text, page)`` with the same ``page`` count as one. There are at most as many
    lines per site as a page has, divided by ``most_share``.
    """
    totals = pages.groupBy("site").agg(F.countDistinct("page").alias("pages"))
    filled = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    lines = pages.select("site", "page", F.explode(F.array_distinct(F.transform(filled, line_key))).alias("line"))
    counted = lines.groupBy("site", "line").agg(F.countDistinct("page").alias("having")).where("having > 1")
    having, total = F.col("having"), F.col("pages")
    frequent = (
        counted.alias("c").join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
        .where((having > most_share * total) & ((having >= several) | (2 * having > total)))
    )
    return stored(frequent.groupBy("c.site").agg(F.collect_list("line").alias("_lines")).withColumnRenamed("site", "_site"))


def without_lines(docs: DataFrame, found: DataFrame, site: str, text: str) -> DataFrame:
    """``docs`` with ``text`` less its site's lines in ``found``."""
    columns = [F.col(f"docs.`{c}`") for c in docs.columns]
    body, lines = F.col(f"docs.`{text}`"), F.col("found._lines")
    kept = F.array_join(F.filter(F.split(body, "\n"), lambda x: ~F.array_contains(lines, line_key(x))), "\n")
    shown = F.when(lines.isNotNull(), kept).otherwise(body).alias(text)
    joined = docs.alias("docs").join(found.alias("found"), F.col(f"docs.`{site}`").eqNullSafe(F.col("found._site")), "left")
    return joined.select(*[shown if c == text else column for c, column in zip(docs.columns, columns)])


def drop_boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", most_share: float = 0.05, several: int = 5
) -> DataFrame:
    """``docs`` without lines that more than ``most_share`` of their site's pages have.

    All rows and columns stay; only ``text`` changes. Lines are compared without the spaces around them. Blank
    lines stay, and so do lines on fewer than ``several`` pages, unless more than half of the site's pages have
    them. Near copies (``near_duplicates``) count as one page, so what only they have stays, but they lose the
    lines that other pages have too. A null site is a site of its own; a null text stays null; repeated rows
    count once.
    """
    pages = docs.where(F.col(text).isNotNull()).select(F.col(site).alias("site"), F.col(text).alias("text"))
    pages = pages.withColumn("page", F.xxhash64("text"))
    # Only near copies that have lines in common with much of their site can distort its counts.
    common = boilerplate_lines(pages, most_share, several)
    less = without_lines(pages.withColumn("whole", F.col("text")), common, "site", "text")
    suspects = stored(less.where("text <> whole").select("page", F.col("whole").alias("text")).dropDuplicates(["page"]))
    groups = near_duplicates(suspects, id="page").where("component_id <> page").select("page", "component_id")
    merged = pages.join(stored(groups), "page", "left").withColumn("page", F.coalesce("component_id", "page"))
    return without_lines(docs, boilerplate_lines(merged.drop("component_id"), most_share, several), site, text)
