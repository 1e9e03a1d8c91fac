"""The raw-zone reader: every file and line, fields kept exactly, the file's key recorded."""

from __future__ import annotations

import csv
import os

from ordertide.schema import RAW_HEADERS
from ordertide.sources.raw_zone import read_raw_zone, first_header

# Made-up raw lines: commas, doubled quotes, a line break, padding, decomposed accents, empties.
LINES = {
    "raw/2024/01/a.csv": [
        ["1", "Korea, South", "Tea", "Online", "H", "1/5/2020", "Asia", "1/9/2020", "10", "2.50", "1.00", "25.00", "10.00",
         "15.00", 'he said "hi"\nand left'],
        [" 2 ", "Café", "Tea", "Offline", "L", "", "Asia", "", "abc", "$5", "1", "", "", "", ""],
    ],
    "raw/2024/01/b (copy).csv": [["3", "Peru", "Fruit", "Online", "C", "3/1/2020", "Americas", "3/2/2020", "1", "9", "4", "9",
                                  "4", "5", "x"]],
    "raw/2024/02/notes.txt": [["uuid", "Country", "ItemType", "SalesChannel", "OrderPriority", "OrderDate", "Region",
                               "ShipDate", "UnitsSold", "UnitPrice", "UnitCost", "TotalRevenue", "TotalCost",
                               "TotalProfit", "Comment"]],
    "raw/2024/03/empty.csv": [],
}


def test_reads_every_line_of_every_file_exactly(spark, workdir):
    zone = f"{workdir}/zone"
    for key, lines in LINES.items():
        os.makedirs(os.path.dirname(f"{zone}/{key}"), exist_ok=True)
        with open(f"{zone}/{key}", "w", newline="", encoding="utf-8") as fh:
            out = csv.writer(fh, lineterminator="\n")
            out.writerow(RAW_HEADERS)
            out.writerows(lines)
    got = sorted(tuple(r) for r in read_raw_zone(spark, zone).collect())
    want = sorted(
        (key, *[None if v == "" else v for v in line]) for key, lines in LINES.items() for line in lines
    )
    assert got == want


def test_header_of_the_first_file_with_contents(spark, workdir):
    """One file is enough to name the columns; empty ones have no header."""
    assert first_header(spark, workdir) is None
    for name, text in (("a.csv", ""), ("b.csv", "uuid,Country\n1,Peru\n")):
        with open(f"{workdir}/{name}", "w") as fh:
            fh.write(text)
    assert first_header(spark, workdir).names == ["uuid", "Country"]
    assert read_raw_zone(spark, workdir).select("uuid", "Country").collect() == [("1", "Peru")]
