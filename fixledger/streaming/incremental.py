"""Incremental ingest: each newly landed file is processed once, as it first appears.

The file stream source remembers seen files in its checkpoint. Each micro-batch is a
plain DataFrame over the new files: lineage and row numbers from the file splits, one
decode, then both table appends. A micro-batch that was stopped at any point is run again
after a restart and adds only the rows that are not stored yet.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fixledger.functions.text import base_name, is_blank
from fixledger.operators import reports, sinks
from fixledger.operators.decode import classify
from fixledger.operators.dictionary import Dictionaries
from fixledger.plans.ingest import check_dictionaries, classify_source, plan_key, profile_plan, routed
from fixledger.session import checkpointed
from fixledger.sources.files import _logical_path, number_by_split
from fixledger.sources.lines import csv_field
from fixledger.sources.profiles import Profile

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _file_stream(spark: SparkSession, profile: Profile, landing_root: str) -> DataFrame:
    root = landing_root.rstrip("/")
    # Files may land with old times, so the stream must not leave out any for their age.
    raw = (spark.readStream.format("text").option("pathGlobFilter", profile.file_glob).option("maxFileAge", "36500d")
           .load(root + profile.source_path))
    value = F.col("value") if profile.encoding.upper() in ("UTF-8", "UTF8") else \
        F.decode(F.col("value").cast("binary"), profile.encoding)
    return raw.select(
        _logical_path(F.col("_metadata.file_path"), root or None).alias("filePath"),
        F.col("_metadata.file_block_start").alias("_split"), value.alias("value"))


def _source_rows(batch: DataFrame, profile: Profile) -> DataFrame:
    """Message rows of one micro-batch with file lineage and row numbers."""
    lines = batch
    if profile.is_csv:
        lines = lines.where(~is_blank(F.col("value")))
    rows = number_by_split(lines)
    msg = csv_field(F.col("value"), F.lit(profile.csv_index), profile.csv_index) if profile.is_csv \
        else F.col("value")
    return rows.select("filePath", msg.alias("fixMessage"), base_name(F.col("filePath")).alias("fileName"),
                       "rowNumber", "value")


def _batch_time(spark: SparkSession, checkpoint: str, batch_id: int) -> tuple[datetime, bool]:
    """The time that a batch stamps on its rows, and whether an earlier attempt has set it.

    It is saved before the first append, so a repeated batch stamps the same time and can
    tell what it has already stored.
    """
    path = f"{checkpoint.rstrip('/')}/_batch_times/{batch_id}"
    try:
        saved = spark.read.schema("micros long").parquet(path).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        saved = None
    if saved:
        return _EPOCH + timedelta(microseconds=saved.micros), True
    now = datetime.now(timezone.utc)
    micros = (now - _EPOCH) // timedelta(microseconds=1)
    spark.range(1).select(F.lit(micros).cast("long").alias("micros")).write.mode("overwrite").parquet(path)
    return now, False


def _not_stored(rows: DataFrame, table: str, stamp: str, now: datetime) -> DataFrame:
    """The rows that a stopped attempt of the same batch has not stored; repeated rows are counted."""
    spark = rows.sparkSession
    if not sinks.table_exists(spark, table):
        return rows
    stored = spark.table(sinks.catalog_name(spark, table)).where(F.col(stamp) == F.lit(now)).select(*rows.columns)
    return checkpointed(rows.exceptAll(stored))


def ingest_incremental(spark: SparkSession, profile: Profile, dicts: Dictionaries, landing_root: str,
                       checkpoint: str, *, merge: bool = False) -> StreamingQuery:
    """Start an available-now stream over the venue's landing folders; returns the query."""
    check_dictionaries(dicts, profile)
    plan = profile_plan(spark, dicts, profile)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        now, repeated = _batch_time(spark, checkpoint, batch_id)
        decoded = classify_source(_source_rows(batch, profile), profile, plan).persist(StorageLevel.MEMORY_AND_DISK)
        good, bad = routed(decoded, profile, now)
        if repeated:
            good = _not_stored(good, profile.target_table, "parsedAt", now)
            bad = _not_stored(bad, profile.quarantine_table, "quarantinedAt", now)
        sinks.write_messages(good, profile.target_table, partition_by=profile.partition_columns, merge=merge)
        sinks.write_quarantine(bad, profile.quarantine_table, merge=merge)
        decoded.unpersist()

    return (_file_stream(spark, profile, landing_root).writeStream.foreachBatch(run_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stored_rows(spark: SparkSession, profile: Profile) -> DataFrame:
    """What the ingest stored for a venue: fileName, rowNumber, status, reason, fixMessage."""
    x = profile.exchange
    parsed = sinks.read_exchange(spark, profile.target_table, x).select(
        "fileName", "rowNumber", F.lit("parsed").alias("status"), F.lit(None).cast("string").alias("reason"),
        "fixMessage")
    if not sinks.table_exists(spark, profile.quarantine_table):
        return parsed
    quar = spark.table(sinks.catalog_name(spark, profile.quarantine_table)).where(F.col("exchange") == x).select(
        "fileName", "rowNumber", F.lit("quarantined").alias("status"), "reason", "fixMessage")
    return parsed.unionByName(quar)


def incremental_counts(spark: SparkSession, profiles: list[Profile], dicts: Dictionaries, landing_root: str,
                       checkpoint: str, output_path: str) -> StreamingQuery:
    """Running per-venue totals over newly landed files, kept as streaming state.

    The complete aggregate is rewritten to ``output_path`` after every trigger; the
    checkpoint holds the counts and the seen files.
    """
    keys = []
    for p in profiles:
        keys.append(spark.range(1).select(F.lit(plan_key(p)).alias("dictKey"),
                                          F.lit(p.transport_dict_path).alias("dictPath"), F.lit(0).alias("rank")))
        if p.mode == "dual":
            keys.append(spark.range(1).select(F.lit(plan_key(p)).alias("dictKey"),
                                              F.lit(p.application_dict_path).alias("dictPath"),
                                              F.lit(1).alias("rank")))
    plan = dicts.decode_plan(reduce(DataFrame.unionByName, keys).distinct())
    streams = []
    for p in profiles:
        s = _file_stream(spark, p, landing_root)
        if p.is_csv:
            s = s.where(~is_blank(F.col("value")))
        msg = csv_field(F.col("value"), F.lit(p.csv_index), p.csv_index) if p.is_csv else F.col("value")
        streams.append(s.select(msg.alias("fixMessage"), F.lit(p.exchange).alias("exchange"),
                                F.lit(p.encoding).alias("charset"), F.lit(plan_key(p)).alias("dictKey")))
    rows = reduce(DataFrame.unionByName, streams)
    counts = reports.counts_by(classify(rows, plan, with_json=False), ["exchange"])

    venues = spark.createDataFrame([(p.exchange,) for p in profiles], "exchange string").distinct()

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)
        counted = spark.read.schema(batch.schema).parquet(output_path)
        silent = venues.join(counted, "exchange", "left_anti")
        none = [F.lit(0).cast(f.dataType).alias(f.name) for f in batch.schema if f.name != "exchange"]
        silent.select("exchange", *none).write.mode("append").parquet(output_path)

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
