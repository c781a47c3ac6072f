"""Jobs over the landing tables of one folder, each ``(spark, folder) -> DataFrame``.

They read ``fix_profiles``, ``fix_dictionaries``, ``landed_files`` and ``log_lines`` from
``folder`` and run over every usable venue profile (valid, with dictionaries that pass
the audit), so a single call covers the whole landing area. Reports cover all valid profiles,
so a venue with a faulty dictionary shows up with its failures. Message rows keep
``line_id`` as their key; a line belongs to one venue at most.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixledger.functions.text import base_name
from fixledger.operators import reports
from fixledger.operators.decode import FRAMING_REASONS, KNOWN_REASONS, UNPARSEABLE, CheckOptions, check_column, decoded_rows, register_decoder
from fixledger.operators.payload import utc_time
from fixledger.plans.context import LandingContext
from fixledger.session import broadcast_if_small
from fixledger.sources.lines import profile_files as files_of_profiles, rank_within_file, spread
from fixledger.sources.profiles import Profile

# Sample fraction and seed of the onboarding trial.
TRIAL_FRACTION = 0.01
TRIAL_SEED = 20260301


def _ctx(spark: SparkSession, folder: str) -> LandingContext:
    return LandingContext.open(spark, folder)


def _classified(spark, folder, *columns, opts=CheckOptions()):
    ctx = _ctx(spark, folder)
    return ctx.classified(ctx.usable_profiles(), opts, with_json="jsonData" in columns, with_paths="_paths" in columns, columns=columns)


def _classified_valid(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    ctx = _ctx(spark, folder)
    return ctx.classified(ctx.valid_profiles(), columns=columns)


def _exchanges(ctx: LandingContext, usable_only: bool = True) -> DataFrame:
    """The reported venues as a DataFrame derived from the profile table."""
    v = ctx.validated.where("valid")
    if usable_only:
        ids = [p.profile_id for p in ctx.usable_profiles()]
        v = v.where(F.col("profile_id").isin(ids))
    return v.select("exchange").distinct()


# ----- checks and decode ---------------------------------------------------------------

def classify_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message row with its first failing check, or null when it decodes."""
    return _classified(spark, folder, "line_id", "reason")


def _single_check(spark, folder, reasons) -> DataFrame:
    c = _classified(spark, folder, "line_id", "reason")
    return c.select("line_id", check_column(F.col("reason"), reasons).alias("reason"))


def check_blank(spark: SparkSession, folder: str) -> DataFrame:
    """EMPTY for null or blank messages; the rows stay, nothing is dropped."""
    return _single_check(spark, folder, ("EMPTY",))


def check_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    """BAD_DELIMITER for messages using '|' and no SOH."""
    return _single_check(spark, folder, ("BAD_DELIMITER",))


def check_framing(spark: SparkSession, folder: str) -> DataFrame:
    """TRUNCATED, MALFORMED, BAD_BODY_LENGTH or BAD_CHECKSUM by the framing rules."""
    return _single_check(spark, folder, FRAMING_REASONS)


def check_version(spark: SparkSession, folder: str) -> DataFrame:
    return _single_check(spark, folder, ("VERSION_MISMATCH",))


def check_known(spark: SparkSession, folder: str) -> DataFrame:
    return _single_check(spark, folder, KNOWN_REASONS)


def check_duplicate_tags(spark: SparkSession, folder: str) -> DataFrame:
    return _single_check(spark, folder, ("DUPLICATE_TAG",))


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    return _single_check(spark, folder, ("MISSING_REQUIRED",))


def check_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _single_check(spark, folder, ("BAD_GROUP",))


def normalize_pipe_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    """Pipe-delimited messages with every '|' turned back into SOH; others unchanged."""
    c = _classified(spark, folder, "line_id", "reason", "fixMessage")
    repaired = F.coalesce(F.col("reason") == "BAD_DELIMITER", F.lit(False))
    return c.select("line_id", repaired.alias("repaired"),
                    F.when(repaired, F.replace("fixMessage", F.lit("|"), F.lit("\x01")))
                    .otherwise(F.col("fixMessage")).alias("fixMessage"))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Reason and JSON of every message row; JSON is null exactly when a reason is set."""
    return _classified(spark, folder, "line_id", "reason", "jsonData")


def decode_all_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every usable venue in one job, each against its own dictionaries."""
    return _classified(spark, folder, "line_id", "exchange", "reason", "jsonData")


def decode_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Decode with unknown-tag, body-length and checksum checks off; unknown tags keyed by number."""
    return _classified(spark, folder, "line_id", "reason", "jsonData", opts=CheckOptions.lenient())


def explode_fields(spark: SparkSession, folder: str) -> DataFrame:
    """One row per field of every parseable message, named from the dictionary."""
    ctx = _ctx(spark, folder)
    plan = ctx.plan(ctx.usable_profiles())
    c = ctx.classified(ctx.usable_profiles(), with_fields=True, columns=("line_id", "dictKey", "reason", "_tags", "_values")).where(
        ~F.coalesce(F.col("reason").isin(*UNPARSEABLE), F.lit(False)))
    fields = c.select("line_id", "dictKey", F.posexplode(F.arrays_zip("_tags", "_values")).alias("p", "t")).select(
        "line_id", "dictKey", (F.col("p") + 1).cast("int").alias("pos"), F.col("t._tags").alias("tag"), F.col("t._values").alias("value"))
    names = broadcast_if_small(plan.names_long.select("dictKey", "tag", "name"))
    return fields.join(names, ["dictKey", "tag"], "left").select("line_id", "pos", "tag", "value", "name")


def resolve_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Instance path of every field of every decoded message, outermost group first."""
    c = decoded_rows(_classified(spark, folder, "line_id", "reason", "_tags", "_paths"), "line_id", "_tags", "_paths")
    return c.select("line_id", F.posexplode(F.arrays_zip("_tags", "_paths")).alias("p", "t")).select(
        "line_id", (F.col("p") + 1).cast("int").alias("pos"), F.col("t._tags").alias("tag"), F.col("t._paths").alias("instancePath"))


def with_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded rows with a VARIANT payload; message type and key counts read from it."""
    d = decoded_rows(_classified(spark, folder, "line_id", "reason", "jsonData"), "line_id", "jsonData")
    v = d.select("line_id", F.parse_json("jsonData").alias("fixVariant"))
    fields = F.expr("try_variant_get(fixVariant, '$', 'map<string,variant>')")
    return v.select(
        "line_id", F.expr("try_variant_get(fixVariant, '$.MsgType', 'string')").alias("msgType"),
        F.size(fields).cast("int").alias("fieldCount"),
        F.size(F.filter(F.map_values(fields), lambda x: F.schema_of_variant(x).startswith("ARRAY")))
        .cast("int").alias("groupCount"),
    )


def extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Typed columns read by field name from each decoded message's VARIANT payload."""
    d = decoded_rows(_classified(spark, folder, "line_id", "reason", "jsonData"), "line_id", "jsonData")
    v = d.select("line_id", F.parse_json("jsonData").alias("v"))

    def s(name):
        return F.expr(f"try_variant_get(v, '$.{name}', 'string')")

    return v.select(
        "line_id", s("MsgType").alias("msgType"), s("SenderCompID").alias("senderCompID"),
        s("TargetCompID").alias("targetCompID"), s("Symbol").alias("symbol"), s("Side").alias("side"),
        s("ClOrdID").alias("clOrdID"),
        F.expr("try_cast(try_variant_get(v, '$.MsgSeqNum', 'string') AS bigint)").alias("msgSeqNum"),
        utc_time(s("SendingTime")).alias("sendingTime"),
        F.expr("try_cast(try_variant_get(v, '$.OrderQty', 'string') AS decimal(18,4))").alias("orderQty"),
        F.expr("try_cast(try_variant_get(v, '$.Price', 'string') AS decimal(18,6))").alias("price"),
        F.expr("try_cast(try_variant_get(v, '$.LastPx', 'string') AS decimal(18,6))").alias("lastPx"),
        F.coalesce(F.size(F.expr("try_variant_get(v, '$.NoPartyIDs', 'array<variant>')")), F.lit(0))
        .cast("int").alias("partyCount"),
    )


def decoded_view_name(exchange: str) -> str:
    return f"fix_{exchange.lower()}_decoded"


def register_decoded_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register each venue's decode as a temporary view and query the views by name."""
    ctx = _ctx(spark, folder)
    out = None
    for p in ctx.usable_profiles():
        d = ctx.classified([p], with_json=True).select("line_id", "fixMessage", "jsonData", "reason")
        name = decoded_view_name(p.exchange)
        d.createOrReplaceTempView(name)
        q = spark.sql(f"SELECT line_id, fixMessage, jsonData, reason FROM {name}")
        out = q if out is None else out.unionByName(q)
    return out


def decode_from_sql(spark: SparkSession, folder: str, exchange: str | None = None) -> DataFrame:
    """Decode every line of the landing area with one venue's decoder, called by name in SQL.

    The decoder, ``parseUDF_<exchange>``, then works on any string column for the rest of the
    session. The first usable profile's unless named.
    """
    ctx = _ctx(spark, folder)
    p = ctx.exchange_profile(exchange) if exchange else ctx.usable_profiles()[0]
    register_decoder(spark, f"parseUDF_{p.exchange}", ctx.plan([p]), p.dict_key)
    return spark.sql(f"SELECT line_id, parseUDF_{p.exchange}(value) AS jsonData FROM {{lines}}", lines=spread(ctx.tables.lines))


def route_success(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded source rows in the message-table shape, stamped with venue and one parse time."""
    ctx = _ctx(spark, folder)
    c = ctx.classified(ctx.usable_profiles(), with_json=True, row_numbers=True)
    now = datetime.now(timezone.utc)
    return decoded_rows(c, "fixMessage", "jsonData", "fileName", "rowNumber", "exchange").withColumn("parsedAt", F.lit(now))


def route_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Failed source rows in the quarantine-table shape, with reason and one quarantine time."""
    ctx = _ctx(spark, folder)
    c = ctx.classified(ctx.usable_profiles(), row_numbers=True)
    now = datetime.now(timezone.utc)
    return c.where(F.col("reason").isNotNull()).select(
        "fixMessage", "fileName", "rowNumber", "exchange", F.lit(now).alias("quarantinedAt"), "reason")


# ----- dictionaries and profiles ----------------------------------------------------------

def load_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).dictionaries.load_dictionaries()


def dictionary_versions(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).dictionaries.versions()


def dictionary_message_types(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).dictionaries.message_type_table()


def combine_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Field table of the first usable dual-mode venue: transport definitions win."""
    ctx = _ctx(spark, folder)
    dual = [p for p in ctx.usable_profiles() if p.mode == "dual"]
    if not dual:
        return spark.createDataFrame([], "tag int, name string, type string, layer string")
    p = dual[0]
    return ctx.dictionaries.combine(p.transport_dict_path, p.application_dict_path)


def message_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).dictionaries.message_layouts().drop("delim", "sk")


def audit_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).dictionaries.audit()


def venue_extensions(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).dictionaries.venue_extensions()


def validate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).validated


# Stated versions and the dictionary versions they agree with.
VERSION_AGREEMENT = {
    "4.0": ("FIX.4.0", None), "4.2": ("FIX.4.2", None), "4.4": ("FIX.4.4", None),
    "5.0SP2": ("FIXT.1.1", ("FIX.5.0", "2")),
}


def profile_version_check(spark: SparkSession, folder: str) -> DataFrame:
    """Where a profile's stated FIX version disagrees with what its dictionaries declare."""
    ctx = _ctx(spark, folder)
    v = ctx.validated.where("valid").join(
        ctx.tables.profiles.select("profile_id", F.col("fix_version").alias("statedVersion")), "profile_id")
    ver = ctx.dictionaries.versions()
    t = ver.select(F.col("dictPath").alias("tPath"), F.col("beginString").alias("transportBegin"))
    a = ver.select(F.col("dictPath").alias("aPath"), F.col("beginString").alias("aBegin"),
                   F.col("servicepack").alias("aSp"))
    j = v.join(t, v.transportDictPath == t.tPath, "left").join(
        a, (v.applicationDictPath == a.aPath) & (v.mode == "dual"), "left")
    j = j.withColumn("applicationBegin", F.when(F.col("mode") == "dual", F.col("aBegin")))
    agrees = F.lit(False)
    for stated, (tb, app) in VERSION_AGREEMENT.items():
        cond = F.col("transportBegin") == tb
        if app is not None:
            cond = cond & (F.col("applicationBegin") == app[0]) & F.coalesce(F.col("aSp") == app[1], F.lit(False))
        agrees = F.when(F.col("statedVersion") == stated, cond).otherwise(agrees)
    needs_app = F.col("statedVersion") == "5.0SP2"
    missing = F.col("transportBegin").isNull() | (needs_app & F.col("applicationBegin").isNull())
    return j.select("profile_id", "exchange", "statedVersion", "transportBegin", "applicationBegin",
                    F.when(missing, F.lit(None).cast("boolean")).otherwise(agrees).alias("agrees"))


# ----- reports ----------------------------------------------------------------------------

def parse_summary(spark: SparkSession, folder: str) -> DataFrame:
    ctx = _ctx(spark, folder)
    c = ctx.classified(ctx.valid_profiles(), columns=("exchange", "reason"))
    return reports.parse_summary(c, _exchanges(ctx, usable_only=False))


def quarantine_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarantine_patterns(_classified_valid(spark, folder, "exchange", "filePath", "reason"))


def file_quality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.file_quality(_classified_valid(spark, folder, "exchange", "filePath", "reason"))


def unknown_tag_census(spark: SparkSession, folder: str) -> DataFrame:
    ctx = _ctx(spark, folder)
    c = ctx.classified(ctx.valid_profiles(), columns=("exchange", "dictKey", "reason", "_unknown"))
    return reports.unknown_tag_census(c, ctx.plan(ctx.valid_profiles()).names_long)


def message_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.message_type_counts(_classified_valid(spark, folder, "exchange", "reason", "msgName", "_msgType", "_possDup"))


def version_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.version_mismatch_report(_classified_valid(spark, folder, "exchange", "filePath", "reason", "beginString", "_begin"))


def onboarding_trial(spark: SparkSession, folder: str, fraction: float = TRIAL_FRACTION,
                     seed: int = TRIAL_SEED) -> DataFrame:
    """Success rate per venue estimated from a random sample of its message rows.

    A row is chosen by a hash of its id and the seed, so a seed gives the same rows on any cluster.
    """
    ctx = _ctx(spark, folder)
    ps = ctx.usable_profiles()
    from fixledger.operators.decode import classify
    sampled = ctx.rows(ps).where(F.pmod(F.xxhash64("line_id", F.lit(seed)), F.lit(1_000_000)) < fraction * 1_000_000)
    c = classify(sampled, ctx.plan(ps), with_json=False)
    agg = reports.counts_by(c, ["exchange"])
    out = _exchanges(ctx).join(agg, "exchange", "left")
    return out.select("exchange", F.coalesce("totalCount", F.lit(0)).cast("long").alias("sampledCount"),
                      reports.percent(F.col("successCount"), F.col("totalCount")).alias("successRate"))


def onboarding_trial_by_venue(spark: SparkSession, folder: str) -> DataFrame:
    """Every venue before its first ingest: what is wrong with its settings and dictionaries, and how its messages decode.

    All messages are decoded, and nothing is stored. A venue with problems is ``rejected`` and has
    no counts. Problems of a dictionary read ``path: check``, or ``path: missing``.
    """
    ctx = _ctx(spark, folder)

    def problems(p: Profile) -> list[str]:
        return [*p.problems, *sorted({f"{d}: {check}" for d in p.dictionary_paths if d for check in (
            ctx.dictionaries.errors.get(d, []) if d in ctx.known_dictionaries else ["missing"])})]

    found = [(p.profile_id, p.exchange or None, problems(p)) for p in ctx.profiles]
    venues = spark.createDataFrame(found, "profile_id long, exchange string, problems array<string>").withColumn(
        "status", F.when(F.size("problems") == 0, "ok").otherwise("rejected"))
    usable = ctx.usable_profiles()
    if usable:
        files = files_of_profiles(ctx.tables.files, usable).groupBy("profile_id").agg(F.count("*").alias("files"))
        per = ctx.classified(usable, columns=("profile_id", "reason")).groupBy("profile_id", "reason").agg(F.count("*").alias("n"))
        counts = per.groupBy("profile_id").agg(F.sum("n").alias("total"), F.sum(F.when(F.col("reason").isNull(), F.col("n"))).alias("good"),
                                               reports.top_reason(F.col("reason"), F.col("n")).alias("topReason"))
        venues = venues.join(files, "profile_id", "left").join(counts, "profile_id", "left")
    else:
        venues = venues.selectExpr("*", "0L AS files", "0L AS total", "0L AS good", "cast(null AS string) AS topReason")

    def count(name: str) -> Column:
        return F.when(F.col("status") == "ok", F.coalesce(name, F.lit(0))).cast("long")

    return venues.select("profile_id", "exchange", "status", "problems", count("files").alias("fileCount"), count("total").alias("totalCount"),
                         count("good").alias("successCount"), reports.percent(count("good"), count("total")).alias("successRate"), "topReason")


def pick_dictionary(spark: SparkSession, folder: str, exchange: str | None = None,
                    candidates: list[str] | None = None) -> DataFrame:
    """Rank candidate dictionaries (default: every dictionary file) by decoded rows of one venue."""
    ctx = _ctx(spark, folder)
    usable = ctx.usable_profiles()
    profile = ctx.exchange_profile(exchange) if exchange else usable[0]
    paths = candidates or sorted(ctx.known_dictionaries)
    plan = ctx.dictionaries.plan_for([(p,) for p in paths])
    rows = ctx.rows([profile]).drop("dictKey")
    cand = ctx.tables.dictionaries.where(F.col("dict_path").isin(paths)).select(
        F.col("dict_path").alias("dictKey"))
    from functools import reduce
    from fixledger.operators.decode import classify
    per = reduce(DataFrame.unionByName, [rows.withColumn("dictKey", F.lit(p)) for p in paths])
    c = classify(per, plan, with_json=False)
    by_reason = c.groupBy("dictKey", "reason").agg(F.count(F.lit(1)).alias("n"))
    agg = by_reason.groupBy("dictKey").agg(
        F.sum("n").cast("long").alias("totalCount"),
        F.sum(F.when(F.col("reason").isNull(), F.col("n")).otherwise(0)).cast("long").alias("decodedCount"),
        reports.top_reason(F.col("reason"), F.col("n")).alias("topReason"))
    files = ctx.dictionaries.files().select(F.col("dictPath").alias("dictKey"), (F.col("usable") & F.col("major").isNotNull()).alias("loads"))
    out = cand.join(agg, "dictKey", "left").join(files, "dictKey", "left").select(
        F.col("dictKey").alias("dictPath"),
        F.coalesce("totalCount", F.lit(0)).cast("long").alias("totalCount"),
        F.when(F.col("loads"), F.coalesce("decodedCount", F.lit(0))).otherwise(0).cast("long").alias("decodedCount"),
        F.when(F.col("loads"), F.col("topReason")).alias("topReason"))
    out = out.withColumn("successRate", reports.percent(F.col("decodedCount"), F.col("totalCount")))
    w = Window.orderBy(F.desc("decodedCount"), "dictPath")
    return out.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "dictPath", "totalCount", "decodedCount", "successRate", "topReason", "rank")


# ----- files and counts ----------------------------------------------------------------------

def ingest_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw source rows per venue before decoding: text lines incl. blank, CSV records."""
    ctx = _ctx(spark, folder)
    ps = ctx.valid_profiles()
    counts = ctx.rows(ps).groupBy("exchange").agg(F.count(F.lit(1)).alias("ingestedCount"))
    return _exchanges(ctx, usable_only=False).join(counts, "exchange", "left").select(
        "exchange", F.coalesce("ingestedCount", F.lit(0)).cast("long").alias("ingestedCount"))


def file_counts(spark: SparkSession, folder: str, exchange: str | None = None) -> DataFrame:
    """One venue's source rows per file name, sorted; the first valid profile's unless named.

    Files of one name in two of the venue's folders are counted together.
    """
    ctx = _ctx(spark, folder)
    profile = ctx.exchange_profile(exchange) if exchange else ctx.valid_profiles()[0]
    return ctx.rows([profile]).groupBy("fileName").agg(
        F.count(F.lit(1)).alias("recordCount")).orderBy("fileName")


def profile_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files each valid profile will read, with landing time, size in lines and lateness."""
    ctx = _ctx(spark, folder)
    files = files_of_profiles(ctx.tables.files, ctx.valid_profiles())
    sizes = ctx.tables.lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lineCount"))
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    folder_date = F.expr("try_to_date(regexp_extract(file_path, '([^/]*)/[^/]*$', 1), 'yyyy-MM-dd')")
    trade = F.regexp_extract(name, r"(?<![0-9])([0-9]{8})(?![0-9])", 1)
    trade_date = F.when(trade != "", F.try_to_date(trade, "yyyyMMdd"))
    return files.join(sizes, "file_id", "left").select(
        "profile_id", F.col("file_path").alias("filePath"), base_name(F.col("file_path")).alias("fileName"),
        F.col("landed_at").alias("landedAt"), F.coalesce("lineCount", F.lit(0)).cast("long").alias("lineCount"),
        (F.datediff(folder_date, trade_date) > 1).alias("late"))


def colliding_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """File names found in two or more folders of a venue, and whether those files are identical."""
    ctx = _ctx(spark, folder)
    files = files_of_profiles(ctx.tables.files, ctx.valid_profiles()).select(
        "file_id", "exchange", F.col("file_path").alias("path"), base_name(F.col("file_path")).alias("fileName"))
    groups = files.groupBy("exchange", "fileName").agg(
        F.count(F.lit(1)).cast("int").alias("pathCount"), F.array_sort(F.collect_list("path")).alias("paths"))
    groups = groups.where(F.col("pathCount") >= 2)
    members = files.join(groups.select("exchange", "fileName", "pathCount"), ["exchange", "fileName"])
    lines = ctx.tables.lines.select("file_id", "line_no", "value").join(members.select("file_id"), "file_id")
    ranked = rank_within_file(lines).join(members, "file_id")
    per_rank = ranked.groupBy("exchange", "fileName", "rowNumber").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.first("pathCount").alias("pathCount"))
    diffs = per_rank.where((F.col("n") != F.col("pathCount")) | (F.col("lo") != F.col("hi"))).select(
        "exchange", "fileName").distinct().withColumn("differs", F.lit(True))
    return groups.join(diffs, ["exchange", "fileName"], "left").select(
        "exchange", "fileName", "pathCount", "paths", F.coalesce(~F.col("differs"), F.lit(True)).alias("identical"))


# ----- expected results as DuckDB SQL (tables registered as views under their names) -----------

# Files each valid profile selects: folder glob on the path, name glob on the last segment.
_PROFILE_FILES_SQL = r"""
WITH p AS (
  SELECT profile_id, upper(trim(exchange_name)) AS exchange, lower(trim(source_format)) AS fmt,
         '^' || replace(rtrim(trim(source_path), '/'), '*', '[^/]*') || '/[^/]+$' AS folder_re,
         '^' || replace(replace(replace(trim(file_glob), '.', '\.'), '*', '.*'), '?', '.') || '$' AS name_re
  FROM fix_profiles
  WHERE coalesce(trim(exchange_name), '') <> '' AND coalesce(trim(transport_dict_path), '') <> ''
    AND coalesce(trim(source_path), '') <> '' AND coalesce(trim(target_table), '') <> ''
    AND coalesce(trim(quarantine_table), '') <> ''
    AND NOT (dictionary_mode = 'dual' AND coalesce(trim(application_dict_path), '') = '')
)
SELECT p.profile_id, p.exchange, p.fmt, f.*
FROM p JOIN landed_files f
  ON regexp_matches(f.file_path, p.folder_re)
 AND regexp_matches(regexp_extract(f.file_path, '([^/]*)$', 1), p.name_re)
"""

# Raw source rows per valid venue: every text line, CSV lines that are not blank.
INGEST_COUNT_SQL = rf"""
WITH pf AS ({_PROFILE_FILES_SQL})
SELECT pf.exchange, CAST(count(l.line_id) AS BIGINT) AS ingestedCount
FROM pf LEFT JOIN log_lines l ON l.file_id = pf.file_id AND (pf.fmt <> 'csv' OR regexp_matches(l.value, '[^\x00-\x20]'))
GROUP BY pf.exchange
"""

# Files each valid profile reads, with size in lines and lateness of the landing folder.
PROFILE_FILES_SQL = f"""
WITH pf AS ({_PROFILE_FILES_SQL}),
n AS (SELECT file_id, count(*) AS c FROM log_lines GROUP BY file_id)
SELECT pf.profile_id, pf.file_path AS filePath,
       replace(regexp_extract(pf.file_path, '([^/]*)$', 1), ' ', '%20') AS fileName,
       pf.landed_at AS landedAt, CAST(coalesce(n.c, 0) AS BIGINT) AS lineCount,
       date_diff('day', try_strptime(nullif(regexp_extract(regexp_extract(pf.file_path, '([^/]*)$', 1),
                 '(^|[^0-9])([0-9]{{8}})([^0-9]|$)', 2), ''), '%Y%m%d'),
                 try_strptime(regexp_extract(pf.file_path, '([^/]*)/[^/]*$', 1), '%Y-%m-%d')) > 1 AS late
FROM pf LEFT JOIN n ON n.file_id = pf.file_id
"""
