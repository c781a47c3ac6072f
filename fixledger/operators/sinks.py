"""Catalog sinks for the message and quarantine tables.

Tables are plain Spark catalog tables (Parquet by default; the format is a parameter).
Appends never overwrite; a merge adds only rows with new keys; an append may add
columns; a compaction rewrites a table into fewer, larger files.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixledger.operators.catalog import catalog_name, ensure_namespace, table_exists
from fixledger.operators.changes import Change, change_tables, finish_changes
from fixledger.session import checkpointed

MESSAGE_COLUMNS = ("fixMessage", "jsonData", "fixVariant", "fileName", "rowNumber", "exchange", "parsedAt")
QUARANTINE_COLUMNS = ("fixMessage", "fileName", "rowNumber", "exchange", "quarantinedAt", "reason")
MERGE_KEY = ("exchange", "fileName", "rowNumber")
DEFAULT_FORMAT = "parquet"
DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def message_rows(routed: DataFrame) -> DataFrame:
    """Message-table shape: adds the VARIANT payload parsed from the JSON text."""
    return routed.select("fixMessage", "jsonData", F.parse_json("jsonData").alias("fixVariant"),
                         "fileName", "rowNumber", "exchange", "parsedAt")


def _append(df: DataFrame, table: str, fmt: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append to a table, creating it (partitioned as asked) on first use."""
    spark = df.sparkSession
    name = catalog_name(spark, table)
    ensure_namespace(spark, name)
    if spark.catalog.tableExists(name):
        finish_changes(spark, name)
        # Existing tables keep their own layout: insert by the table's column order.
        df.select(*spark.table(name).columns).write.insertInto(name)
        return
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def replace_rows(df: DataFrame, table: str) -> None:
    """Put ``df`` in place of all rows of an existing table, which keeps its format and partitioning."""
    change_tables(df.sparkSession, Change(table, df))


def new_keys_only(batch: DataFrame, table: str, keys: tuple[str, ...] = MERGE_KEY) -> DataFrame:
    """Rows of ``batch`` whose key is not stored in ``table`` yet, one row per key.

    The anti join shuffles only the key columns of the stored table; the result is
    checkpointed so the later append does not read the table it is writing.
    """
    spark = batch.sparkSession
    w = Window.partitionBy(*keys).orderBy(F.lit(1))
    one_per_key = batch.withColumn("_k", F.row_number().over(w)).where("_k = 1").drop("_k")
    if table_exists(spark, table):
        stored = spark.table(catalog_name(spark, table)).select(*keys).distinct()
        one_per_key = one_per_key.join(stored, list(keys), "left_anti")
    return checkpointed(one_per_key)


def write_messages(routed: DataFrame, table: str, *, fmt: str = DEFAULT_FORMAT,
                   partition_by: tuple[str, ...] = (), merge: bool = False, replace: bool = False) -> None:
    """Append decoded rows, creating namespace and table when absent (also for an empty batch).

    With ``replace`` they take the place of all stored rows.
    """
    rows = message_rows(routed)
    if replace and table_exists(routed.sparkSession, table):
        replace_rows(rows, table)
        return
    if merge:
        rows = new_keys_only(rows, table)
    _append(rows, table, fmt, partition_by)


def write_quarantine(failed: DataFrame, table: str, *, fmt: str = DEFAULT_FORMAT, merge: bool = False,
                     replace: bool = False, has_rows: bool | None = None) -> bool:
    """Append failed rows only when there are some; a clean batch creates no table.

    With ``replace`` they take the place of all stored rows, also when there are none.
    ``has_rows`` may pass on what the caller already knows. Returns whether it wrote.
    """
    rows = failed.select(*QUARANTINE_COLUMNS)
    if replace and table_exists(failed.sparkSession, table):
        replace_rows(rows, table)
        return True
    if has_rows is None:
        has_rows = not rows.isEmpty()
    if not has_rows:
        return False
    if merge:
        rows = new_keys_only(rows, table)
    _append(rows, table, fmt)
    return True


def append_evolving(batch: DataFrame, table: str, *, fmt: str = DEFAULT_FORMAT) -> None:
    """Append a batch that may carry new columns: the table gains them, older rows read null."""
    spark = batch.sparkSession
    name = catalog_name(spark, table)
    if not spark.catalog.tableExists(name):
        _append(batch, name, fmt)
        return
    current = spark.table(name).schema
    known = {f.name.lower() for f in current}
    extra = [f for f in batch.schema if f.name.lower() not in known]
    if extra:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extra)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(name)
    target = spark.table(name).schema
    have = {c.lower(): c for c in batch.columns}
    aligned = batch.select(*[
        (F.col(have[f.name.lower()]) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target])
    aligned.write.mode("append").format(fmt).insertInto(name)


def read_exchange(spark: SparkSession, table: str, exchange: str) -> DataFrame:
    """A message table's rows for one venue (normalised name), without the VARIANT column."""
    x = exchange.strip().upper()
    if not table_exists(spark, table):
        return spark.createDataFrame([], "fixMessage string, jsonData string, fileName string, rowNumber int, "
                                         "exchange string, parsedAt timestamp")
    finish_changes(spark, table)
    df = spark.table(catalog_name(spark, table)).where(F.col("exchange") == x)
    return df.select("fixMessage", "jsonData", "fileName", "rowNumber", "exchange", "parsedAt")


def written_count(spark: SparkSession, table: str, exchange: str) -> DataFrame:
    """Rows stored for one venue, cumulative over every run."""
    x = exchange.strip().upper()
    return read_exchange(spark, table, x).agg(F.count(F.lit(1)).alias("writtenCount")).select(
        F.lit(x).alias("exchange"), "writtenCount")


def latest_messages(spark: SparkSession, table: str, exchange: str, n: int = 5) -> DataFrame:
    """The venue's n most recently parsed rows; ties broken by file name and row number."""
    df = read_exchange(spark, table, exchange)
    return df.orderBy(F.desc("parsedAt"), "fileName", "rowNumber").limit(n).select("fileName", "rowNumber", "jsonData")


def quarantine_sample(spark: SparkSession, table: str, exchange: str, n: int = 5) -> DataFrame:
    """The venue's first n quarantined rows by file name and row number; empty without a table."""
    x = exchange.strip().upper()
    if not table_exists(spark, table):
        return spark.createDataFrame([], "fileName string, rowNumber int, fixMessage string")
    finish_changes(spark, table)
    df = spark.table(catalog_name(spark, table)).where(F.col("exchange") == x)
    return df.orderBy("fileName", "rowNumber").limit(n).select("fileName", "rowNumber", "fixMessage")


def data_files(spark: SparkSession, table: str) -> DataFrame:
    """(path, size) of a table's data files."""
    df = spark.table(catalog_name(spark, table))
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).distinct()


def compact(spark: SparkSession, table: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Rewrite a table in place into about size/target files (one per partition value at least).

    The table keeps its rows, format and partitioning, also when the rewrite is stopped.
    Returns rowsBefore, rowsAfter, filesBefore, filesAfter.
    """
    name = catalog_name(spark, table)
    finish_changes(spark, name)
    stats = data_files(spark, name).agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")).first()
    rows = spark.table(name)
    before_rows = rows.count()
    change_tables(spark, Change(name, rows, files=max(1, math.ceil((stats.bytes or 0) / target_bytes))))
    after_files = data_files(spark, name).count()
    after_rows = spark.table(name).count()
    return spark.range(1).select(
        F.lit(before_rows).cast("long").alias("rowsBefore"), F.lit(after_rows).cast("long").alias("rowsAfter"),
        F.lit(stats.files).cast("long").alias("filesBefore"), F.lit(after_files).cast("long").alias("filesAfter"))
