"""Reports on what the messages of all valid venues say: executions, orders, delays and lost messages.

Each takes ``(spark, folder)`` with the landing tables in ``folder``. Repeated lines and files
that were delivered twice never count twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixledger.operators.components import components
from fixledger.operators.decode import classify, decoded_rows
from fixledger.operators.payload import utc_time
from fixledger.plans.context import LandingContext
from fixledger.session import broadcast_if_small, checkpointed

# Sequence numbers are first merged within ranges of this width, so a busy session is shared by many tasks.
SEQUENCE_RANGE = 100_000


def _decoded(spark: SparkSession, folder: str, fields: list[str], *columns: str) -> DataFrame:
    """``exchange``, ``columns`` and the named payload fields, as text, of every decoded message."""
    ctx = LandingContext.open(spark, folder)
    rows = decoded_rows(ctx.classified(ctx.valid_profiles(), with_json=True), "exchange", "jsonData", *columns)
    said = F.from_json("jsonData", ", ".join(f"{name} string" for name in fields))
    return rows.select("exchange", *columns, said.alias("said")).select("exchange", *columns, "said.*")


def daily_executions(spark: SparkSession, folder: str) -> DataFrame:
    """Executed quantity and average price per venue, trading day and symbol.

    Reports that agree in receiver, execution id, symbol, side, quantity and price are one execution.
    """
    reports = _decoded(spark, folder, ["MsgType", "TargetCompID", "ExecID", "Symbol", "Side", "LastQty", "LastPx", "TransactTime"])
    fills = (reports.where("MsgType = '8'")
             .select("exchange", F.substring("TransactTime", 1, 8).alias("tradingDate"), F.col("Symbol").alias("symbol"),
                     "TargetCompID", "ExecID", "Side", F.col("LastQty").try_cast("decimal(18,4)").alias("qty"),
                     F.col("LastPx").try_cast("decimal(18,6)").alias("px"))
             .where("qty > 0 and px is not null").distinct())

    def quantity(of: Column) -> Column:
        return F.coalesce(F.sum(of), F.lit(0)).cast("decimal(28,4)")

    return fills.groupBy("exchange", "tradingDate", "symbol").agg(
        F.count("*").alias("executionCount"), quantity(F.when(F.col("Side") == "1", F.col("qty"))).alias("buyQty"),
        quantity(F.when(F.col("Side") == "2", F.col("qty"))).alias("sellQty"), quantity(F.col("qty")).alias("totalQty"),
        (F.sum(F.col("qty") * F.col("px")).cast("double") / F.sum("qty").cast("double")).alias("vwap"))


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """How each order ended: its amendments, cancels, fills and last status.

    Messages belong to one order where client order ids link them, through any number of
    amendments. An order is named by the smallest id of its new-order messages.
    """
    fields = ["MsgType", "ClOrdID", "OrigClOrdID", "SenderCompID", "TargetCompID", "SendingTime", "ExecID", "LastQty",
              "OrdStatus", "TransactTime", "MsgSeqNum"]
    said = _decoded(spark, folder, fields).where("MsgType in ('D', 'F', 'G', '8', '9') and ClOrdID is not null")
    firm = F.when(F.col("MsgType").isin("D", "F", "G"), F.col("SenderCompID")).otherwise(F.col("TargetCompID"))

    def node(order_id: str) -> Column:
        return F.struct("exchange", firm.alias("firm"), F.substring("SendingTime", 1, 8).alias("tradingDate"), F.col(order_id).alias("id"))

    qty = F.col("LastQty").try_cast("decimal(18,4)")
    report = F.col("MsgType") == "8"
    steps = checkpointed(said.select(
        node("ClOrdID").alias("node"), F.when(F.col("OrigClOrdID").isNotNull(), node("OrigClOrdID")).alias("earlier"),
        "MsgType", F.when(report, F.col("ExecID")).otherwise(F.col("ClOrdID")).alias("item"), F.when(report & (qty > 0), qty).alias("qty"),
        F.when(report, F.struct("TransactTime", F.col("MsgSeqNum").try_cast("long").alias("seq"), "OrdStatus")).alias("status"))
        .distinct())
    links = steps.where("earlier is not null and earlier != node").select(F.col("node").alias("a"), F.col("earlier").alias("b")).distinct()
    orders = components(steps.select("node").union(links.select("b")), links)
    once = steps.join(orders, "node").groupBy("component", "MsgType", "item", "qty").agg(F.max("status").alias("status"))
    return (once.groupBy("component").agg(
        F.min(F.when(F.col("MsgType") == "D", F.col("item"))).alias("ordered"),
        F.count_if(F.col("MsgType") == "G").alias("replaceCount"), F.count_if(F.col("MsgType") == "F").alias("cancelCount"),
        F.count("qty").alias("fillCount"), F.coalesce(F.sum("qty"), F.lit(0)).cast("decimal(28,4)").alias("filledQty"),
        F.max("status").alias("last"))
        .select("component.exchange", "component.firm", "component.tradingDate", F.coalesce("ordered", "component.id").alias("orderId"),
                "replaceCount", "cancelCount", "fillCount", "filledQty", F.col("last.OrdStatus").alias("lastStatus")))


def _medians(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The exact median of ``seconds`` for each value of ``keys``.

    Counts per whole second show which second holds the middle; only its rows are sorted.
    """
    rows = rows.select(*keys, "seconds", F.floor("seconds").alias("second"))
    sizes = rows.groupBy(*keys, "second").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys))
    sizes = sizes.select(*keys, "second", "n", F.floor((total - 1) / 2).alias("low"), F.floor(total / 2).alias("high"),
                         (F.sum("n").over(Window.partitionBy(*keys).orderBy("second")) - F.col("n")).alias("before"))
    middle = rows.join(sizes.where("before <= high and before + n > low"), [*keys, "second"])
    place = F.row_number().over(Window.partitionBy(*keys, "second").orderBy("seconds")) - 1 + F.col("before")
    return middle.withColumn("place", place).where("place in (low, high)").groupBy(*keys).agg(F.avg("seconds").alias(name))


def decode_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between sending and landing per venue and gateway, to find gateways that are late.

    A message that landed more than once counts from its first landing.
    """
    sent = _decoded(spark, folder, ["SendingTime"], "fixMessage", "filePath", "landed_at").withColumn("sent", utc_time(F.col("SendingTime")))
    gateway = F.regexp_extract("filePath", "^.*/[^/]*?(gw[0-9]+)[^/]*$", 1)
    first = (sent.where("sent is not null").groupBy("exchange", gateway.alias("gateway"), "fixMessage")
             .agg(F.min("landed_at").alias("landed"), F.min("sent").alias("sent")))
    seconds = (F.unix_micros(F.col("landed").cast("timestamp")) - F.unix_micros("sent")) / 1_000_000
    delays = checkpointed(first.select("exchange", "gateway", seconds.alias("seconds")))
    out = delays.groupBy("exchange", "gateway").agg(
        F.count("*").alias("messageCount"), F.min("seconds").alias("minSeconds"), F.max("seconds").alias("maxSeconds"))
    return (out.join(_medians(delays, ["exchange", "gateway"], "medianSeconds"), ["exchange", "gateway"])
            .join(_medians(delays, ["exchange"], "venueMedianSeconds"), "exchange")
            .select("exchange", F.nullif("gateway", F.lit("")).alias("gateway"), "messageCount", "minSeconds", "medianSeconds",
                    "maxSeconds", "venueMedianSeconds"))


def _tag(number: int) -> Column:
    """The value of a tag's first complete field in ``message``, which starts with a separator; null without one."""
    found = F.regexp_substr("message", F.lit(f"\x01{number}=[^\x01]*\x01"))
    start = len(str(number)) + 2
    return F.substr(found, F.lit(start + 1), F.char_length(found) - (start + 1))


def _number(tag: int) -> Column:
    return F.when(_tag(tag).rlike(r"^[0-9]{1,18}\z"), _tag(tag).cast("long"))


def _session_rows(ctx: LandingContext) -> DataFrame:
    """All message rows with their text as ``message``, pipes repaired, and the session and number that they name.

    Rows that fail the decode count too, since they did arrive; those without a session or number are left out.
    """
    text = F.col("fixMessage")
    repaired = F.when(text.contains("\x01"), text).otherwise(F.replace(text, F.lit("|"), F.lit("\x01")))
    # Spark copies no expression across an explode, so the text is read once, not for each tag.
    return (ctx.rows(ctx.valid_profiles()).select("*", F.explode(F.array(F.concat(F.lit("\x01"), repaired))).alias("message"))
            .withColumns({"senderCompID": _tag(49), "targetCompID": _tag(56), "sessionDate": F.substring(_tag(52), 1, 8), "seq": _number(34)})
            .dropna(subset=["senderCompID", "targetCompID", "sessionDate", "seq"]))


def _runs(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge spans (``fromSeq, toSeq``) that touch or overlap into maximal runs."""
    in_order = Window.partitionBy(*keys).orderBy("fromSeq", "toSeq")
    reached = F.max("toSeq").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.when(F.col("fromSeq") <= reached + 1, 0).otherwise(1))
    numbered = opened.withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "run").agg(F.min("fromSeq").alias("fromSeq"), F.max("toSeq").alias("toSeq")).drop("run")


def session_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing sequence numbers and resends of each venue session, to spot lost messages.

    Messages that fail the decode count too. A gap fill covers all the numbers that it skips.
    """
    session = ["exchange", "fileName", "senderCompID", "targetCompID", "sessionDate"]
    skips = (_tag(35) == "4") & (_tag(123) == "Y")
    seen = (_session_rows(LandingContext.open(spark, folder))
            .select(*session, F.col("seq").alias("fromSeq"), F.when(skips, _number(36) - 1).alias("skipped"),
                    F.coalesce(_tag(43) == "Y", F.lit(False)).alias("resent"))
            .groupBy(*session, "fromSeq").agg(F.greatest("fromSeq", F.max("skipped")).alias("toSeq"), F.max("resent").alias("resent")))
    seen = checkpointed(seen)
    totals = seen.groupBy(*session).agg(F.min("fromSeq").alias("firstSeq"), F.max("fromSeq").alias("lastSeq"),
                                        F.count_if("resent").alias("resendCount"))
    parts = _runs(seen.withColumn("part", F.floor(F.col("fromSeq") / SEQUENCE_RANGE)), [*session, "part"])
    runs = _runs(parts.drop("part"), session)
    after = F.lag("toSeq").over(Window.partitionBy(*session).orderBy("fromSeq")) + 1
    gaps = (runs.select(*session, after.alias("first"), (F.col("fromSeq") - 1).alias("last")).where("first is not null")
            .groupBy(*session).agg(F.sum(F.col("last") - F.col("first") + 1).alias("missingCount"),
                                   F.sort_array(F.collect_list(F.struct(F.col("first").alias("fromSeq"), F.col("last").alias("toSeq")))).alias("gaps")))
    none = F.array().cast("array<struct<fromSeq:bigint,toSeq:bigint>>")
    return totals.join(gaps, session, "left").select(
        *session, "firstSeq", "lastSeq", "resendCount", F.coalesce("missingCount", F.lit(0)).cast("long").alias("missingCount"),
        F.coalesce("gaps", none).alias("gaps"))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message behind every session-level Reject, to see what a counterparty refused and why.

    A reject names the number of a message that went the other way in the same session. It stays
    without one where that message was not captured. Only the messages that rejects name are
    checked against the dictionaries, for ``refusedReason``.
    """
    ctx = LandingContext.open(spark, folder)
    rows = _session_rows(ctx)
    rejects = checkpointed(rows.where((_tag(35) == "3") & _number(45).isNotNull()).select(
        "exchange", "fileName", "sessionDate", F.col("senderCompID").alias("rejectedBy"), F.col("targetCompID").alias("sentBy"),
        F.col("seq").alias("rejectSeqNum"), _number(45).alias("refSeqNum"), _tag(373).alias("rejectCode"), _tag(58).alias("rejectText")).distinct())
    link = ["exchange", "fileName", "sessionDate", "rejectedBy", "sentBy", "refSeqNum"]
    sent = rows.withColumnsRenamed({"senderCompID": "sentBy", "targetCompID": "rejectedBy", "seq": "refSeqNum"})
    named = sent.join(broadcast_if_small(rejects.select(*link).distinct()), link, "left_semi")
    refused = classify(named, ctx.plan(ctx.valid_profiles()), with_json=False).select(
        *link, _tag(35).alias("refusedMsgType"), _tag(11).alias("refusedClOrdID"), F.col("reason").alias("refusedReason"))
    return rejects.join(refused.distinct(), link, "left").select(
        "exchange", "fileName", "sessionDate", "rejectedBy", "sentBy", "rejectSeqNum", "refSeqNum", "rejectCode", "rejectText",
        "refusedMsgType", "refusedClOrdID", "refusedReason")
