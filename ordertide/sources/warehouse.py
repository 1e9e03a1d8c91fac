"""Warehouse tables as Spark catalog tables ``USING parquet``, replaced by a location swap.

Plain Parquet tables support neither ``MERGE`` nor ``DELETE``, and overwriting a table (or a path)
that the same query reads is refused or can leave it empty. So every replacement writes the new
contents to a fresh directory ``<root>/<table>/<version>`` and then repoints the table with
``ALTER TABLE ... SET LOCATION``. Until the repoint the table still shows its old contents, so a
job that fails mid-write leaves every table as it was; after it readers see only the new rows.

Versions are chosen by the caller. A streaming batch derives its version from the stream and the
batch id, so a replayed batch rewrites the same directory and a table that already points there
is recognised as done. Old version directories are left in place for readers that still hold
them; removing them is a retention decision for the operator, not for the job.

Declared widths are read from the table's own schema (``VARCHAR(n)`` columns) and enforced on
every write through this class, since a path write skips the catalog's own length check.
"""

from __future__ import annotations

import time
import uuid as _uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.checks import check_widths, declared_widths_of


def new_version(prefix: str = "run") -> str:
    """A fresh, sortable version name for one run's writes."""
    return f"{prefix}-{time.time_ns():020d}-{_uuid.uuid4().hex[:8]}"


class Warehouse:
    """A catalog database whose tables live under ``root`` and are replaced by location swaps."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table, self.database)

    def create(self, table: str, columns_ddl: str) -> bool:
        """Create ``table`` with the declared column types if absent; an existing one is kept."""
        if self.exists(table):
            return False
        # Spark leaves it to the first write to make the folder, but an empty version must be readable too.
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.version_path(table, "initial"))
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({columns_ddl}) USING parquet "
            f"LOCATION '{self.root}/{table}/initial'"
        )
        return True

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def schema(self, table: str) -> T.StructType:
        return self.table(table).schema

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").where(
            F.col("col_name") == "Location"
        )
        return rows.first()["data_type"].rstrip("/")

    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/{version}"

    def points_to(self, table: str, version: str) -> bool:
        """Whether ``table`` already shows the contents written under ``version``."""
        return self.location(table).endswith(f"/{table}/{version}")

    def record(self, table: str, writer: str, version: str) -> None:
        """Note in the table's properties that ``writer`` has finished ``version`` there."""
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES ('finished.{writer}' = '{version}')")

    def finished(self, table: str, writer: str, version: str) -> bool:
        """Whether ``writer``, whose versions begin with its name and sort by age, has finished ``version`` or a later one.

        The contents in place count too, in case the run was lost before it could make its note.
        """
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").where(F.col("key") == f"finished.{writer}")
        shown = self.location(table).rsplit("/", 1)[-1]
        known = [row["value"] for row in properties.collect()] + [shown] * shown.startswith(writer)
        return any(version <= other for other in known)

    def conform_to_table(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` by position in the table's column names and types, with its width checks."""
        schema = self.schema(table)
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"{table} has {len(schema.fields)} columns, rows have {len(df.columns)}")
        aligned = df.select(
            *[F.col("`" + c + "`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)]
        )
        return check_widths(aligned, declared_widths_of(schema))

    def replace(self, table: str, df: DataFrame, version: str) -> str:
        """Make ``df`` the whole contents of ``table``: write a new version, then repoint."""
        path = self.write_version(table, df, version)
        self.show(table, path)
        return path

    def write_version(self, table: str, df: DataFrame, version: str) -> str:
        """Write ``df`` as contents for ``table`` without showing them yet; returns their location."""
        path = self.version_path(table, version)
        self.conform_to_table(table, df).write.mode("overwrite").parquet(path)
        return path

    def read_version(self, table: str, path: str) -> DataFrame:
        """Contents written for ``table`` at ``path``, shown or not."""
        return self.spark.read.schema(self.schema(table)).parquet(path)

    def show(self, table: str, path: str) -> None:
        """Repoint ``table`` to contents that are already written."""
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{path}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")

    def append(self, table: str, df: DataFrame) -> None:
        """Insert ``df`` into ``table`` in place; a failed insert commits no file."""
        self.conform_to_table(table, df).write.insertInto(self.qualified(table))
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")

    # -- partitioned tables --------------------------------------------------------------------

    def create_partitioned(self, table: str, columns_ddl: str, partition_column: str) -> bool:
        """Create a table partitioned by ``partition_column`` (declared last in ``columns_ddl``)."""
        if self.exists(table):
            return False
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({columns_ddl}) USING parquet "
            f"PARTITIONED BY (`{partition_column}`) LOCATION '{self.root}/{table}/initial'"
        )
        return True

    def partition_values(self, table: str) -> set[str]:
        """The partition values the catalog lists for ``table``, as text."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        return {r[0].split("=", 1)[1] for r in rows}

    def write_partitions(self, table: str, df: DataFrame, version: str, column: str) -> str:
        """Write ``df`` as partitions for ``table`` without showing them yet; returns their location.

        Rows are first brought together by partition, so each becomes about one file; Spark splits large ones.
        """
        path = self.version_path(table, version)
        schema = self.schema(table)
        aligned = df.select(*[F.col("`" + f.name + "`").cast(f.dataType).alias(f.name) for f in schema.fields])
        checked = check_widths(aligned, declared_widths_of(schema))
        checked.hint("rebalance", F.col(column)).write.mode("overwrite").partitionBy(column).parquet(path)
        return path

    def show_partitions(self, table: str, path: str, column: str, values) -> None:
        """Point the listed partitions to their contents at ``path``; other partitions are untouched."""
        existing = self.partition_values(table)
        added = []
        for value in values:
            partition = f"PARTITION (`{column}` = {value})"
            location = f"'{path}/{column}={value}'"
            if str(value) in existing:
                self.spark.sql(f"ALTER TABLE {self.qualified(table)} {partition} SET LOCATION {location}")
            else:
                added.append(f"{partition} LOCATION {location}")
        if added:
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS " + " ".join(added))
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")

    def has_version(self, table: str, version: str) -> bool:
        """Whether any directory of ``version`` (or a retry of it) exists under the table's root."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.version_path(table, version)}*")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(pattern)
        return found is not None and len(found) > 0

    def partition_location(self, table: str, column: str, value) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)} PARTITION (`{column}` = {value})")
        return rows.where(F.col("col_name") == "Location").first()["data_type"]
