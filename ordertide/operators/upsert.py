"""Delete-then-insert upserts by key, as set operations.

``upsert(target, stage, keys)`` is every target row whose key equals no stage key, plus every
stage row. It is not a ``MERGE``: duplicate stage keys all come in, there is no latest-wins, keys
compare with plain ``=`` so a NULL key never matches (NULL-key rows are kept and added again on
every run), and target keys absent from the stage stay.

The delete is a left anti join against the stage's non-NULL keys only. Spark picks the strategy:
a broadcast hash anti join when the key side is under the broadcast threshold (a size Spark
measures at runtime with adaptive execution), otherwise a sort-merge anti join. No side is forced
into a broadcast, because a batch's key set grows with the batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delete_matching(target: DataFrame, stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows, repeats kept and in target column order, whose key equals no stage key."""
    renamed = {k: f"__stage_{k}" for k in keys}
    stage_keys = stage.select(*[F.col(k).alias(renamed[k]) for k in keys]).where(
        reduce(lambda a, b: a & b, [F.col(renamed[k]).isNotNull() for k in keys])
    )
    t = target.alias("__target")
    condition = reduce(lambda a, b: a & b, [F.col(f"__target.{k}") == F.col(renamed[k]) for k in keys])
    return t.join(stage_keys, condition, "left_anti").select(*[F.col(f"__target.{c}") for c in target.columns])


def append_rows(target: DataFrame, stage: DataFrame) -> DataFrame:
    """``UNION ALL`` by position, in the target's column names and types; nothing is de-duplicated."""
    if len(stage.columns) != len(target.columns):
        raise ValueError(f"stage has {len(stage.columns)} columns, target {len(target.columns)}")
    aligned = stage.select(
        *[F.col(s).cast(t.dataType).alias(t.name) for s, t in zip(stage.columns, target.schema.fields)]
    )
    return target.union(aligned)


def upsert(target: DataFrame, stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows matching a stage key, then insert all stage rows."""
    return append_rows(delete_matching(target, stage, keys), stage)
