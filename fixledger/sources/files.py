"""Scans of landed log files with file and row lineage.

Row numbers come from the file splits themselves: rows of one split are contiguous and in
file order within a task, so a small per-split table (first id, row count) gives every
split its offset. No message is shuffled, and a huge file is read by as many tasks as it
has splits.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixledger.functions.text import base_name, is_blank
from fixledger.session import broadcast_if_small
from fixledger.sources.lines import csv_field
from fixledger.sources.profiles import Profile


def _logical_path(uri, strip_prefix: str | None):
    """Decoded file path, with an optional storage prefix removed."""
    path = F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), r"^file:(//)?", "")
    if strip_prefix:
        prefix = strip_prefix.rstrip("/")
        path = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    return path


def read_lines(spark: SparkSession, path: str | list[str], *, glob: str | None = None, encoding: str = "UTF-8",
               strip_prefix: str | None = None) -> DataFrame:
    """Lines of every file under ``path`` (a folder, glob or list of files) as (filePath, _split, value).

    Bytes are decoded in ``encoding``; LF and CRLF terminators are both removed. A path that
    matches nothing has no lines.
    """
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        raw = reader.load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "filePath string, _split long, value string")
    value = F.decode(F.col("value").cast("binary"), encoding) if encoding.upper() not in ("UTF-8", "UTF8") \
        else F.col("value")
    return raw.select(
        _logical_path(F.col("_metadata.file_path"), strip_prefix).alias("filePath"),
        F.col("_metadata.file_block_start").alias("_split"),
        value.alias("value"),
    )


def number_by_split(df: DataFrame, out: str = "rowNumber") -> DataFrame:
    """Number rows 1..n per file in read order from (filePath, _split); drops the helpers.

    Must be applied in the scan's own stage (filters allowed, no shuffle before it). Ids
    from ``monotonically_increasing_id`` rise within a task, and a task reads a split from
    start to end, so (id - first id of the split) is the position within the split.
    """
    df = df.withColumn("_id", F.monotonically_increasing_id()).persist()
    sizes = df.groupBy("filePath", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("filePath").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    joined = df.join(broadcast_if_small(offsets), ["filePath", "_split"])
    return joined.withColumn(out, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int")).drop(
        "_split", "_id", "_first", "_offset")


def number_lines(spark: SparkSession, path: str, *, strip_prefix: str | None = None,
                 charsets: DataFrame | None = None) -> DataFrame:
    """Every line of every file under ``path`` with its 1-based number: filePath, rowNumber, value.

    ``charsets`` (filePath, charset) names each file's encoding; files not listed are UTF-8.
    """
    numbered = number_by_split(read_lines(spark, path, strip_prefix=strip_prefix))
    if charsets is not None:
        numbered = numbered.join(broadcast_if_small(charsets.select("filePath", "charset")), "filePath", "left")
        numbered = numbered.withColumn("value", F.when(
            F.col("charset").isNull() | F.upper("charset").isin("UTF-8", "UTF8"), F.col("value"))
            .otherwise(F.expr("decode(cast(value as binary), charset)")))
    return numbered.select("filePath", "rowNumber", "value")


def scan_text(spark: SparkSession, path: str | list[str], *, glob: str | None = None, encoding: str = "UTF-8",
              strip_prefix: str | None = None) -> DataFrame:
    """Text logs, one message per line, blank lines kept: filePath, fixMessage, fileName, rowNumber."""
    lines = read_lines(spark, path, glob=glob, encoding=encoding, strip_prefix=strip_prefix)
    out = number_by_split(lines)
    return out.select("filePath", F.col("value").alias("fixMessage"),
                      base_name(F.col("filePath")).alias("fileName"), "rowNumber")


def scan_csv(spark: SparkSession, path: str | list[str], *, column: str = "_c11", glob: str | None = None,
             encoding: str = "UTF-8", strip_prefix: str | None = None) -> DataFrame:
    """Headerless CSV logs; field ``column`` of each record is the message.

    Every line is one RFC 4180 record of string fields; lines that are empty or hold only
    characters U+0000 to U+0020 are no records and are not numbered. A missing or unquoted-empty field gives a null message.
    """
    index = int(column.lstrip("_c"))
    lines = read_lines(spark, path, glob=glob, encoding=encoding, strip_prefix=strip_prefix)
    lines = lines.where(~is_blank(F.col("value")))
    out = number_by_split(lines)
    return out.select("filePath", csv_field(F.col("value"), F.lit(index), index).alias("fixMessage"),
                      base_name(F.col("filePath")).alias("fileName"), "rowNumber", "value")


def landed_files(spark: SparkSession, profile: Profile, landing_root: str = "") -> DataFrame:
    """The files that ``scan_profile`` reads: filePath, fileName, landedAt.

    They are listed like Spark lists them for a scan, but with the empty ones, which a scan leaves out.
    """
    root = landing_root.rstrip("/")
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}{profile.source_path}/{profile.file_glob}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    rows = [(f.getPath().toUri().getPath().removeprefix(root), f.getModificationTime()) for f in found if f.isFile()]
    return spark.createDataFrame(rows, "filePath string, millis long").select(
        "filePath", base_name(F.col("filePath")).alias("fileName"), F.timestamp_millis("millis").alias("landedAt"))


def scan_profile(spark: SparkSession, profile: Profile, landing_root: str = "", *,
                 name_filter: bool = True, paths: list[str] | None = None) -> DataFrame:
    """Source rows of one venue: its folders, its file-name pattern, its encoding.

    ``landing_root`` is where the profile's absolute landing paths are mounted; it is
    removed again from the reported ``filePath``. ``paths`` picks single files by ``filePath``.
    """
    root = landing_root.rstrip("/")
    path = root + profile.source_path if paths is None else [root + re.sub(r"([\[\]{}*?\\])", r"\\\1", p) for p in paths]
    glob = profile.file_glob if name_filter else None
    if profile.is_csv:
        df = scan_csv(spark, path, column=profile.csv_fix_column, glob=glob, encoding=profile.encoding,
                      strip_prefix=root or None)
        return df.select("filePath", "fixMessage", "fileName", "rowNumber", "value")
    df = scan_text(spark, path, glob=glob, encoding=profile.encoding, strip_prefix=root or None)
    return df.withColumn("value", F.col("fixMessage"))
