"""From raw documents to packed training sequences.

Each stage works on what the one before it kept: toxic documents go, boilerplate lines go, one
document of each group of near duplicates stays, documents with benchmark passages go, and the rest
is packed. Results pass from stage to stage as Parquet in the session's checkpoint folder.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.benchmark_overlap import benchmark_overlap
from ordertide.llm.near_duplicates import near_duplicates
from ordertide.llm.queries import TOXIC, in_sequences, toxicity_model
from ordertide.llm.site_lines import drop_boilerplate
from ordertide.llm.storage import broadcast_if_small, checkpointed, shared_folder
from ordertide.llm.toxicity import score_toxicity
from ordertide.sources.tables import read_table


def beside_text(docs: DataFrame) -> DataFrame:
    """``(row, text)``: all other columns as one, so that operators carry them along and each text once."""
    return docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the limit."""
    scored = score_toxicity(beside_text(docs), toxicity_model(spark, tables_dir), id="row", keep_text=True)
    return scored.where(F.col("score") < TOXIC).select("row.*", "text").select(*[f"`{c}`" for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that much of their source repeats."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and all without any.

    Rows are told apart by id and text, as ids may be missing or repeated. Of rows with the same id and
    text, one stays.
    """
    columns = [f"`{c}`" for c in docs.columns]
    docs = docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key")))
    copies = checkpointed(near_duplicates(docs, id="_row").where("component_id <> _row").select("_row"))
    kept = docs.join(broadcast_if_small(copies), "_row", "left_anti")
    # Only texts of repeated rows are moved.
    repeated = broadcast_if_small(checkpointed(docs.groupBy("_row").count().where("count > 1").select("_row")))
    once = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return kept.join(repeated, "_row", "left_anti").select(*columns).union(once.select(*columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any ten words in a row from a benchmark."""
    found = benchmark_overlap(beside_text(docs), read_table(spark, tables_dir, "benchmark"), id="row")
    return found.where(F.size("places") == 0).select("row.*", "text").select(*[f"`{c}`" for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document goes in the training sequences."""
    return in_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the documents in ``tables_dir``; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
