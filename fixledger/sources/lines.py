"""Message rows straight from the landing tables (``landed_files`` + ``log_lines``).

Each line of a file a profile selects becomes a message row: the line itself for text
venues, or one field of the line read as an RFC 4180 CSV record for CSV venues (blank
lines are no records). Rows keep ``line_id`` as their key and the file's lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixledger.functions.text import base_name, folder_glob_regex, is_blank, name_glob_regex
from fixledger.session import broadcast_if_small
from fixledger.sources.profiles import Profile

# Quoted empty CSV fields read as this marker, so they can be told from missing ones.
QUOTED_EMPTY = "\u0000\u0001quoted-empty\u0001\u0000"
CSV_READ_OPTIONS = {"escape": '"', "quote": '"', "emptyValue": QUOTED_EMPTY, "mode": "PERMISSIVE"}
# Lines are ranked within fixed line-number ranges of this width, so no task ever
# holds more than this many lines of one file, however large the file.
RANK_BUCKET = 1 << 17


def profile_files(files: DataFrame, profiles: list[Profile], *, name_filter: bool = True) -> DataFrame:
    """Landed files each profile reads, with the profile's decoding settings as columns.

    A file belongs to a profile when it lies directly in a folder its ``source_path`` glob
    names and, with ``name_filter``, its last path segment matches ``file_glob``.
    """
    parts = []
    for p in profiles:
        cond = F.col("file_path").rlike(folder_glob_regex(p.source_path))
        if name_filter:
            cond = cond & F.regexp_extract("file_path", r"([^/]*)$", 1).rlike(name_glob_regex(p.file_glob))
        parts.append(files.where(cond).select(
            "file_id", "file_path", "landed_at", "charset", "line_ending",
            F.lit(p.profile_id).cast("long").alias("profile_id"), F.lit(p.exchange).alias("exchange"),
            F.lit(p.dict_key).alias("dictKey"), F.lit(p.is_csv).alias("isCsv"),
            F.lit(p.csv_index if p.is_csv else -1).alias("csvIndex"),
        ))
    if not parts:
        raise ValueError("no profiles given")
    return reduce(DataFrame.unionByName, parts)


def csv_field(value: Column, index: Column, max_index: int) -> Column:
    """Field ``index`` (0-based) of a line read as one headerless CSV record.

    Missing or unquoted-empty fields give null; a quoted empty field gives ''.
    """
    schema = ", ".join(f"_c{i} STRING" for i in range(max_index + 1))
    # As an array element, the record is parsed once; otherwise Spark would parse it anew for each use.
    found = F.transform(F.array(F.from_csv(value, schema, CSV_READ_OPTIONS)), lambda rec: F.element_at(
        F.array(*[rec.getField(f"_c{i}") for i in range(max_index + 1)]), index + 1))
    return F.get(F.transform(found, lambda field: F.when(field == QUOTED_EMPTY, F.lit("")).otherwise(field)), F.lit(0))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its input has fewer splits than the cluster has.

    Decoding costs far more per row than reading, so a few unsplittable input files would
    otherwise leave most cores idle. Inputs with enough splits are left as they are.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def message_rows(files: DataFrame, lines: DataFrame, profiles: list[Profile]) -> DataFrame:
    """Message rows of every given profile.

    Columns: line_id, file_id, line_no, filePath, fileName, landed_at, charset, profile_id,
    exchange, dictKey, isCsv, fixMessage. Venue folders do not overlap, so a line belongs
    to one profile at most.
    """
    chosen = broadcast_if_small(profile_files(files, profiles).withColumn("fileName", base_name(F.col("file_path"))))
    rows = spread(lines.select("line_id", "file_id", "line_no", "value")).join(chosen, "file_id")
    csv_profiles = [p for p in profiles if p.is_csv]
    if csv_profiles:
        max_index = max(p.csv_index for p in csv_profiles)
        msg = F.when(F.col("isCsv"), csv_field(F.col("value"), F.col("csvIndex"), max_index)).otherwise(F.col("value"))
        rows = rows.where(~F.col("isCsv") | ~is_blank(F.col("value")))
    else:
        msg = F.col("value")
    return rows.select(
        "line_id", "file_id", "line_no", F.col("file_path").alias("filePath"),
        "fileName", "landed_at", "charset", "profile_id", "exchange",
        "dictKey", "isCsv", msg.alias("fixMessage"),
    )


def rank_within_file(df: DataFrame, file_col: str = "file_id", order_col: str = "line_no",
                     out: str = "rowNumber") -> DataFrame:
    """Number rows 1..n within each file in ``order_col`` order, without one task per file.

    Rows are ranked inside fixed ranges of ``order_col``; a small table of range sizes
    gives each range its offset. A file of any size is spread over many tasks.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / RANK_BUCKET))
    sizes = bucketed.groupBy(file_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(file_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w_local = Window.partitionBy(file_col, "_bucket").orderBy(order_col)
    ranked = bucketed.withColumn("_local", F.row_number().over(w_local))
    return ranked.join(offsets, [file_col, "_bucket"]).withColumn(
        out, (F.col("_offset") + F.col("_local")).cast("int")).drop("_bucket", "_local", "_offset")
