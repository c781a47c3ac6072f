"""Aggregations over classified message rows: load summaries and quarantine analysis.

All of them are partial-then-final hash aggregates keyed by venue, file, reason, tag or
message type, so a hot key is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percent(num: Column, den: Column) -> Column:
    """100 * num / den, rounded half up to one decimal; null when den is 0."""
    exact = num.cast("decimal(38,0)") * F.lit(100) / F.when(den != 0, den).cast("decimal(38,0)")
    return F.round(exact, 1).cast("double")


def counts_by(classified: DataFrame, keys: list[str]) -> DataFrame:
    """totalCount, successCount and quarantineCount of classified rows per key."""
    return classified.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("totalCount"),
        F.count_if(F.col("reason").isNull()).alias("successCount"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantineCount"),
    )


def parse_summary(classified: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per venue: total, decoded and quarantined rows and the success percentage.

    ``exchanges`` lists every venue to report, so a venue without rows shows zeros.
    """
    counts = counts_by(classified, ["exchange"])
    out = exchanges.join(counts, "exchange", "left").select(
        "exchange",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("totalCount", "successCount", "quarantineCount")],
    )
    return out.withColumn("successRate", percent(F.col("successCount"), F.col("totalCount")))


def quarantine_patterns(classified: DataFrame) -> DataFrame:
    """Per (venue, reason): failed rows, distinct files holding them, share of the venue's failures."""
    bad = classified.where(F.col("reason").isNotNull())
    agg = bad.groupBy("exchange", "reason").agg(
        F.count(F.lit(1)).alias("messageCount"), F.countDistinct("filePath").alias("fileCount"))
    total = F.sum("messageCount").over(Window.partitionBy("exchange"))
    return agg.withColumn("share", percent(F.col("messageCount"), total))


def top_reason(reason: Column, count: Column) -> Column:
    """Most frequent reason, ties to the alphabetically first; aggregate over (reason, count) rows."""
    return F.min_by(F.when(reason.isNotNull(), reason),
                    F.when(reason.isNotNull(), F.struct((-count).alias("c"), reason.alias("r"))))


def file_quality(classified: DataFrame) -> DataFrame:
    """Per landed file: rows, failures, success percentage and the most frequent failure."""
    per = classified.groupBy("filePath", "exchange", "reason").agg(F.count(F.lit(1)).alias("n"))
    out = per.groupBy("filePath", "exchange").agg(
        F.sum("n").cast("long").alias("totalCount"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("quarantineCount"),
        top_reason(F.col("reason"), F.col("n")).alias("topReason"),
    )
    return out.select("filePath", "exchange", "totalCount", "quarantineCount",
                      percent(F.col("totalCount") - F.col("quarantineCount"), F.col("totalCount")).alias("successRate"),
                      "topReason")


def unknown_tag_census(classified: DataFrame, names: DataFrame) -> DataFrame:
    """Per (venue, tag): rows failing UNKNOWN_TAG that contain the tag, and whether it is defined at all.

    ``names`` holds the tags that each dictionary combination defines (dictKey, tag).
    """
    counts = (classified.where(F.col("reason") == "UNKNOWN_TAG").select("exchange", "dictKey", F.explode("_unknown").alias("tag"))
              .groupBy("exchange", "dictKey", "tag").agg(F.count(F.lit(1)).alias("n")))
    defined = names.select("dictKey", "tag", F.lit(True).alias("defined"))
    return counts.join(defined, ["dictKey", "tag"], "left").groupBy("exchange", "tag").agg(
        F.sum("n").alias("messageCount"), F.bool_or(F.coalesce("defined", F.lit(False))).alias("definedInDictionary"))


def message_type_counts(classified: DataFrame) -> DataFrame:
    """Per (venue, message type) of decoded rows: the type's name, rows, and possible resends (43=Y)."""
    ok = classified.where(F.col("reason").isNull())
    return ok.groupBy("exchange", F.col("_msgType").alias("msgType")).agg(
        F.first("msgName").alias("name"),
        F.count(F.lit(1)).alias("messageCount"),
        F.count_if("_possDup").alias("possDupCount"),
    )


def version_mismatch_report(classified: DataFrame) -> DataFrame:
    """Per (venue, BeginString found) among VERSION_MISMATCH rows: expected version, rows, files."""
    bad = classified.where(F.col("reason") == "VERSION_MISMATCH").select(
        "exchange", "filePath", F.col("_begin").alias("found"), F.col("beginString").alias("expectedBegin"))
    return bad.groupBy("exchange", "found").agg(
        F.first("expectedBegin").alias("expected"),
        F.count(F.lit(1)).alias("messageCount"),
        F.countDistinct("filePath").alias("fileCount"),
    ).withColumnRenamed("found", "beginString").select(
        "exchange", "beginString", "expected", "messageCount", "fileCount")
