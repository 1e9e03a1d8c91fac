"""Intermediate results on storage that all executors share, and schemas that keep a row's id."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of a few numbers each that may be sent to every executor.
BROADCAST_ROWS = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Only a session without one on a single machine, as in tests, gets a new temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoint-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, which outlives executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet beside the checkpoints: compressed, and of known size to Spark."""
    path = f"{shared_folder(df.sparkSession)}/stored-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(stored: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``most_rows`` rows.

    Beyond that the join moves both sides by key, as Spark decides.
    """
    return F.broadcast(stored) if stored.limit(most_rows + 1).count() <= most_rows else stored


def schema_with_id(docs: DataFrame, id: str, columns: str) -> T.StructType:
    """``id`` with the type that it has in ``docs``, then ``columns``. The id may be a struct of a whole row."""
    return T.StructType([T.StructField("id", docs.schema[id].dataType), *T.StructType.fromDDL(columns).fields])
