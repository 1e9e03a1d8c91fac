"""The raw zone: a directory tree of headered CSV files, read with every column as text.

Fields may hold commas, doubled quotes and line breaks inside quotes, so files are parsed in
multi-line mode with ``"`` as both quote and escape character (RFC 4180). A multi-line CSV file
is not splittable; each file is one task, and the zone's parallelism comes from its many files.
Type inference is off and the header names the columns. Every line records the file it came from
as ``source_file``: the file's path relative to the zone root, as the object key in the zone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.schema import RAW_SOURCE_COLUMN, RAW_TEXT_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
}
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def qualified_root(spark: SparkSession, path: str) -> str:
    """The fully qualified path of a directory, in the form Spark reports file paths under it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def _decoded(path: Column) -> Column:
    """Spark reports paths URL-encoded; a literal '+' must survive the form-style decoder."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def with_source_file(df: DataFrame, root_uri: str) -> DataFrame:
    """Prepend ``source_file`` from the scan's file metadata, keyed relative to ``root_uri``."""
    decoded = _decoded(F.col("_metadata.file_path"))
    root = root_uri
    key = F.when(decoded.startswith(F.lit(root + "/")), F.substring(decoded, len(root) + 2, 1 << 30)).otherwise(decoded)
    return df.select(key.alias(RAW_SOURCE_COLUMN), *[F.col("`" + c + "`") for c in df.columns])


def literal_path(path: str) -> str:
    """``path`` with the characters escaped that Spark and Hadoop would take for a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def hidden_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Files with contents under ``path`` that Spark's readers skip, as a part of their path begins with ``_`` or ``.``.

    Each level of folders is searched with a pattern, so that only hidden names are looked at one by one.
    """
    jvm = spark.sparkContext._jvm
    root = qualified_root(spark, path)
    fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, level = set(), literal_path(root)
    while True:
        for entry in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{level}/[_.]*")) or []:
            files = fs.listFiles(entry.getPath(), True)
            while files.hasNext():
                file = files.next()
                name = file.getPath().toString()[len(root) + 1 :]
                if file.getLen() and name.endswith(suffix):
                    found.add(name)
        level += "/*"
        if not fs.globStatus(jvm.org.apache.hadoop.fs.Path(level)):
            return sorted(found)


def refuse_hidden_files(spark: SparkSession, path: str, suffix: str = "") -> None:
    """Fail and name the files that Spark cannot read, rather than lose their lines."""
    if hidden := hidden_files(spark, path, suffix):
        raise ValueError(f"{len(hidden)} raw files have names that begin with '_' or '.', such as {hidden[:5]}; rename them")


def _in_store(path: Column) -> Column:
    """A path without its scheme and host, which Spark writes in more than one way."""
    return F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session look up files that are named one by one in a few tasks a core.

    Spark's default is up to 10,000 tasks, so nearly every file would cost a task. A lower setting is kept.
    """
    most = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > most:
        spark.conf.set(LISTING_TASKS, str(most))


def read_raw_files(spark: SparkSession, paths: Sequence[str], place: str) -> DataFrame:
    """The data lines of files of one store, all text, with the place of each line's file in ``paths``, from 1.

    Every file's header is checked against the declared columns.
    """
    list_in_few_tasks(spark)
    reader = spark.read.options(**CSV_OPTIONS).schema(RAW_TEXT_SCHEMA).option("enforceSchema", "false")
    lines = reader.csv([literal_path(path) for path in paths])
    lines = lines.select(_in_store(_decoded(F.col("_metadata.file_path"))).alias("__path"), "*")
    places = spark.createDataFrame([(path, number) for number, path in enumerate(paths, 1)], f"__path string, `{place}` int")
    unknown = F.raise_error(F.concat(F.lit("no place for lines of "), F.col("__path"))).cast("int")
    # The driver holds the list of files anyway; sent to all executors, it spares moving the lines.
    found = lines.join(F.broadcast(places.withColumn("__path", _in_store(F.col("__path")))), "__path", "left")
    return found.withColumn(place, F.coalesce(F.col(place), unknown)).drop("__path")


def first_header(spark: SparkSession, path: str) -> T.StructType | None:
    """The columns that the first file with contents under ``path`` names, if there is one.

    Left to itself, Spark plans a scan of all files to read one header.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    while files.hasNext():
        file = files.next()
        if file.getLen():
            return spark.read.options(**CSV_OPTIONS).csv(literal_path(file.getPath().toString())).schema or None
    return None


def read_raw_zone(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every data line of every file under ``path`` (whatever its name), all fields text.

    Without ``schema`` the first file's header names the columns and other files bind by
    position. With ``schema`` each file's header is checked against it instead. Spark cannot read
    files with hidden names; rather than lose their lines, the read fails and names them.
    """
    refuse_hidden_files(spark, path)
    reader = spark.read.options(**CSV_OPTIONS).option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    elif header := first_header(spark, path):
        reader = reader.schema(header)
    df = reader.csv(path)
    return with_source_file(df, qualified_root(spark, path))
