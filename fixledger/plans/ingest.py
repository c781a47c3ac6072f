"""End-to-end ingest of a venue's landed logs from its profile.

validate the profile -> audit its dictionaries (stop on an error) -> scan files with
file and row lineage -> classify and decode -> persist once -> summary -> append decoded
rows (table created even when empty) -> append failed rows with reason (only when there
are some) -> read back how many rows the venue has stored, for the log.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixledger.operators import reports, sinks
from fixledger.operators.changes import Change, change_tables, finish_changes
from fixledger.operators.decode import CheckOptions, classify
from fixledger.operators.dictionary import DecodePlan, Dictionaries
from fixledger.session import checkpointed
from fixledger.sources.files import scan_profile
from fixledger.sources.profiles import Profile, profile_from_settings


_log = logging.getLogger(__name__)
#: Venues that are worked on at the same time.
VENUES_AT_ONCE = 4


class ProfileError(ValueError):
    """The profile cannot be used as written."""


class DictionaryError(ValueError):
    """A dictionary the profile names is missing or has an error finding."""


SUMMARY_SCHEMA = "exchange string, totalCount bigint, successCount bigint, quarantineCount bigint, successRate double"


def profile_plan(spark: SparkSession, dicts: Dictionaries, profile: Profile,
                 paths: list[str] | None = None) -> DecodePlan:
    """Decode plan for one profile, or for an explicit list of dictionary paths."""
    return dicts.plan_for([tuple(paths or profile.dictionary_paths)])


def check_dictionaries(dicts: Dictionaries, profile: Profile) -> None:
    """Raise unless every dictionary file of the profile exists and has no error finding."""
    paths = list(profile.dictionary_paths)
    present = {r.dict_path for r in dicts.source.where(F.col("dict_path").isin(paths)).select("dict_path").collect()}
    missing = [p for p in paths if p not in present]
    if missing:
        raise DictionaryError(f"{profile.exchange}: dictionary not found: {', '.join(missing)}")
    found = "; ".join(f"{p}: {check}" for p in paths for check in dicts.errors.get(p, []))
    if found:
        raise DictionaryError(f"{profile.exchange}: dictionary audit failed: {found}")


def classify_source(source: DataFrame, profile: Profile, plan: DecodePlan,
                    opts: CheckOptions = CheckOptions()) -> DataFrame:
    """Source rows with reason and jsonData, using the profile's charset and dictionaries."""
    rows = source.withColumn("charset", F.lit(profile.encoding)).withColumn("dictKey", F.lit(plan_key(profile)))
    columns = ["filePath", "fileName", "rowNumber", "fixMessage", "reason", "jsonData", *(["value"] if "value" in source.columns else [])]
    return classify(rows, plan, opts, with_json=True, columns=columns).select(*columns)


def plan_key(profile: Profile) -> str:
    return "|".join(profile.dictionary_paths)


def summarize(classified: DataFrame, exchange: str) -> DataFrame:
    agg = reports.counts_by(classified.withColumn("exchange", F.lit(exchange)), ["exchange"])
    base = classified.sparkSession.range(1).select(F.lit(exchange).alias("exchange"))
    out = base.join(agg, "exchange", "left").select(
        "exchange", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("totalCount", "successCount", "quarantineCount")])
    return out.withColumn("successRate", reports.percent(F.col("successCount"), F.col("totalCount")))


def routed(classified: DataFrame, profile: Profile, now: datetime) -> tuple[DataFrame, DataFrame]:
    """A venue's decoded and failed rows in the shapes of its two tables, stamped with one time."""
    exchange, stamp = F.lit(profile.exchange).alias("exchange"), F.lit(now)
    good = classified.where(F.col("reason").isNull()).select(
        "fixMessage", "jsonData", "fileName", "rowNumber", exchange, stamp.alias("parsedAt"))
    bad = classified.where(F.col("reason").isNotNull()).select(
        "fixMessage", "fileName", "rowNumber", exchange, stamp.alias("quarantinedAt"), "reason")
    return good, bad


def ingest_source(spark: SparkSession, profile: Profile, source: DataFrame, plan: DecodePlan, *,
                  merge: bool = False, replace: bool = False, fmt: str = sinks.DEFAULT_FORMAT,
                  clock: datetime | None = None) -> DataFrame:
    """Decode already-scanned source rows of one venue and write both tables; returns the summary."""
    classified = classify_source(source, profile, plan).persist(StorageLevel.MEMORY_AND_DISK)
    summary = checkpointed(summarize(classified, profile.exchange))
    good, bad = routed(classified, profile, clock or datetime.now(timezone.utc))
    sinks.write_messages(good, profile.target_table, fmt=fmt, partition_by=profile.partition_columns, merge=merge, replace=replace)
    sinks.write_quarantine(bad, profile.quarantine_table, fmt=fmt, merge=merge, replace=replace,
                           has_rows=summary.first().quarantineCount > 0)
    classified.unpersist()
    _log.info("%s has %d messages stored", profile.exchange, sinks.written_count(spark, profile.target_table, profile.exchange).first().writtenCount)
    return summary


def ingest_exchange(spark: SparkSession, profile: Profile, dicts: Dictionaries, landing_root: str = "", *,
                    merge: bool = False, replace: bool = False, fmt: str = sinks.DEFAULT_FORMAT,
                    clock: datetime | None = None, plan: DecodePlan | None = None) -> DataFrame:
    """Ingest one venue end to end; an invalid profile or a bad dictionary stops it before any log is read.

    Rows are added to the venue's tables; ``merge`` adds only new ones, ``replace`` leaves only this run's.
    ``plan`` may pass on a decode plan that covers the venue.
    """
    if not profile.valid:
        raise ProfileError(f"profile {profile.profile_id}: {'; '.join(profile.problems)}")
    check_dictionaries(dicts, profile)
    plan = plan or profile_plan(spark, dicts, profile)
    source = scan_profile(spark, profile, landing_root)
    return ingest_source(spark, profile, source, plan, merge=merge, replace=replace, fmt=fmt, clock=clock)


def for_venues(spark: SparkSession, profiles: list[Profile], work: Callable[[Profile], object]) -> list:
    """What ``work`` returns for each profile. Some venues run at the same time, unless two of them write to one table."""
    tables = [t.lower() for p in profiles for t in (p.target_table, p.quarantine_table)]
    with ThreadPoolExecutor(VENUES_AT_ONCE if len(set(tables)) == len(tables) else 1) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(work), p) for p in profiles]
    return [r.result() for r in running]


def ingest_all(spark: SparkSession, profiles: list[Profile], dicts: Dictionaries, landing_root: str = "", *,
               merge: bool = False) -> DataFrame:
    """Ingest every usable profile; rejected ones are reported with null counts and never stop the rest.

    Some venues run at the same time, unless two of them write to one table.
    """
    usable = []
    for p in profiles:
        try:
            if p.valid:
                check_dictionaries(dicts, p)
                usable.append(p)
        except DictionaryError as error:
            _log.warning("%s", error)
    plan = dicts.plan_for([p.dictionary_paths for p in usable]) if usable else None

    def load(p: Profile) -> tuple:
        return tuple(ingest_exchange(spark, p, dicts, landing_root, merge=merge, plan=plan).first())[1:]

    loaded = dict(zip([p.profile_id for p in usable], for_venues(spark, usable, load)))
    rows = [(p.profile_id, p.exchange or None, *(("ok", *loaded[p.profile_id]) if p in usable else ("rejected", None, None, None, None)))
            for p in profiles]
    return spark.createDataFrame(rows, "profile_id bigint, exchange string, status string, totalCount bigint, "
                                       "successCount bigint, quarantineCount bigint, successRate double")


# ----- nested configuration documents ----------------------------------------------------

REQUIRED_CONFIG_KEYS = {
    ("exchange", "name"), ("fix_protocol", "transport_dictionary_path"), ("source", "path"),
    ("target", "table"), ("target", "quarantine_table"),
}


def config_document(profile_row: dict) -> str:
    """The nested JSON configuration equivalent to one profile row."""
    doc = {
        "exchange": {"name": profile_row.get("exchange_name")},
        "fix_protocol": {
            "version": profile_row.get("fix_version"),
            "dictionary_mode": profile_row.get("dictionary_mode"),
            "transport_dictionary_path": profile_row.get("transport_dict_path"),
            "application_dictionary_path": profile_row.get("application_dict_path"),
        },
        "source": {
            "format": profile_row.get("source_format"), "path": profile_row.get("source_path"),
            "csv_fix_column": profile_row.get("csv_fix_column"),
            "file_glob_pattern": profile_row.get("file_glob"), "encoding": profile_row.get("encoding"),
        },
        "target": {
            "table": profile_row.get("target_table"), "quarantine_table": profile_row.get("quarantine_table"),
            "write_mode": "append", "partition_columns": list(profile_row.get("partition_columns") or []),
        },
        "profile_id": profile_row.get("profile_id"),
    }
    return json.dumps(doc)


def profile_from_config(document: str) -> Profile:
    """Read a nested config document into a profile; missing required keys make it invalid."""
    doc = json.loads(document)

    def get(section, key):
        return (doc.get(section) or {}).get(key)

    def table(key):
        name = get("target", key)
        return name and ".".join(part for part in (get("target", "catalog"), get("target", "schema"), name) if part)

    settings = {
        "profile_id": doc.get("profile_id"),
        "exchange_name": get("exchange", "name"),
        "fix_version": get("fix_protocol", "version"),
        "dictionary_mode": get("fix_protocol", "dictionary_mode"),
        "transport_dict_path": get("fix_protocol", "transport_dictionary_path"),
        "application_dict_path": get("fix_protocol", "application_dictionary_path"),
        "source_format": get("source", "format"), "source_path": get("source", "path"),
        "csv_fix_column": get("source", "csv_fix_column"), "file_glob": get("source", "file_glob_pattern"),
        "encoding": get("source", "encoding"), "target_table": table("table"),
        "quarantine_table": table("quarantine_table"),
        "partition_columns": get("target", "partition_columns"),
    }
    return profile_from_settings(settings)


def ingest_from_config(spark: SparkSession, document: str, dicts: Dictionaries, landing_root: str = "") -> DataFrame:
    """Validate a nested config document and ingest it exactly as its flat profile would.

    Its ``write_mode`` is ``append``, also where it is missing, or ``overwrite``.
    """
    mode = (json.loads(document).get("target") or {}).get("write_mode") or "append"
    if mode not in ("append", "overwrite"):
        raise ProfileError(f"unknown write_mode: {mode}")
    return ingest_exchange(spark, profile_from_config(document), dicts, landing_root, replace=mode == "overwrite")


# ----- follow-up jobs over stored tables ---------------------------------------------------

def reconcile_load(spark: SparkSession, source: DataFrame, profile: Profile) -> DataFrame:
    """Per file name: source rows against stored rows of both tables, matched as multisets."""
    x = profile.exchange
    src = source.select("fileName", "rowNumber", "fixMessage")
    parsed = sinks.read_exchange(spark, profile.target_table, x).select("fileName", "rowNumber", "fixMessage")
    if sinks.table_exists(spark, profile.quarantine_table):
        quar = spark.table(sinks.catalog_name(spark, profile.quarantine_table)).where(
            F.col("exchange") == x).select("fileName", "rowNumber", "fixMessage")
    else:
        quar = spark.createDataFrame([], "fileName string, rowNumber int, fixMessage string")
    tagged = (src.withColumn("_s", F.lit(1)).withColumn("_p", F.lit(0)).withColumn("_q", F.lit(0))
              .unionByName(parsed.withColumn("_s", F.lit(0)).withColumn("_p", F.lit(1)).withColumn("_q", F.lit(0)))
              .unionByName(quar.withColumn("_s", F.lit(0)).withColumn("_p", F.lit(0)).withColumn("_q", F.lit(1))))
    per_key = tagged.groupBy("fileName", "rowNumber", "fixMessage").agg(
        F.sum("_s").alias("s"), F.sum("_p").alias("p"), F.sum("_q").alias("q"))
    per_key = per_key.withColumn("missing", F.greatest(F.col("s") - F.col("p") - F.col("q"), F.lit(0))) \
        .withColumn("extra", F.greatest(F.col("p") + F.col("q") - F.col("s"), F.lit(0)))
    out = per_key.groupBy("fileName").agg(
        F.sum("s").cast("long").alias("sourceCount"), F.sum("p").cast("long").alias("parsedCount"),
        F.sum("q").cast("long").alias("quarantinedCount"), F.sum("missing").cast("long").alias("missingCount"),
        F.sum("extra").cast("long").alias("extraCount"))
    out = out.where(F.col("sourceCount") > 0)
    return out.withColumn("balanced", (F.col("missingCount") == 0) & (F.col("extraCount") == 0))


def reprocess_quarantine(spark: SparkSession, profile: Profile, dicts: Dictionaries, replacement: str, *,
                         clock: datetime | None = None) -> DataFrame:
    """Re-classify a venue's quarantined rows with another dictionary; move those that now decode.

    Newly decoded rows are appended to the message table; the quarantine table is
    rewritten with the venue's remaining rows (carrying their new reason) and every other
    venue's rows unchanged. A stopped run leaves both tables as they were or gets completed. Returns (reasonBefore, reasonAfter, messageCount).
    """
    now = clock or datetime.now(timezone.utc)
    qname = sinks.catalog_name(spark, profile.quarantine_table)
    if not spark.catalog.tableExists(qname):
        return spark.createDataFrame([], "reasonBefore string, reasonAfter string, messageCount bigint")
    finish_changes(spark, qname)
    plan = profile_plan(spark, dicts, profile, [replacement])
    stored = checkpointed(spark.table(qname))
    mine = stored.where(F.col("exchange") == profile.exchange)
    others = stored.where(~(F.col("exchange") == profile.exchange) | F.col("exchange").isNull())
    rows = mine.withColumnRenamed("reason", "reasonBefore").withColumn("charset", F.lit(profile.encoding)) \
        .withColumn("dictKey", F.lit(replacement))
    again = checkpointed(classify(rows, plan, with_json=True).select(
        "fixMessage", "fileName", "rowNumber", "exchange", "quarantinedAt", "reasonBefore",
        F.col("reason").alias("reasonAfter"), "jsonData"))
    moved = again.where(F.col("reasonAfter").isNull()).select(
        "fixMessage", "jsonData", "fileName", "rowNumber", "exchange", F.lit(now).alias("parsedAt"))
    if not sinks.table_exists(spark, profile.target_table):
        sinks.write_messages(moved.limit(0), profile.target_table, partition_by=profile.partition_columns)
    still = again.where(F.col("reasonAfter").isNotNull()).select(
        "fixMessage", "fileName", "rowNumber", "exchange", "quarantinedAt", F.col("reasonAfter").alias("reason"))
    change_tables(spark, Change(qname, others.select(*sinks.QUARANTINE_COLUMNS).unionByName(still)),
                  Change(profile.target_table, moved, added_at="parsedAt"))
    return again.groupBy("reasonBefore", "reasonAfter").agg(F.count(F.lit(1)).alias("messageCount"))
