"""Reports on message contents, against plain Python over the decoded rows and small made-up tables."""

import json
import statistics
import uuid
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixledger.operators import sinks
from fixledger.operators.components import components
from fixledger.plans import landing_jobs, trading_reports


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def decoded(spark, folder):
    rows = landing_jobs.decode_all_venues(spark, folder).where("reason is null").collect()
    return [(r.exchange, json.loads(r.jsonData)) for r in rows]


def test_daily_executions(spark, folder, decoded):
    fills = {(x, m.get("TransactTime", "")[:8] or None, m.get("Symbol"), m.get("TargetCompID"), m.get("ExecID"), m.get("Side"),
              Decimal(m["LastQty"]), Decimal(m["LastPx"]))
             for x, m in decoded if m["MsgType"] == "8" and "LastPx" in m and Decimal(m.get("LastQty", "0")) > 0}
    want = defaultdict(lambda: [0, 0, 0])
    for x, day, symbol, _, _, _, qty, px in fills:
        for k, add in enumerate((1, qty, qty * px)):
            want[x, day, symbol][k] += add
    got = {(r.exchange, r.tradingDate, r.symbol): r for r in trading_reports.daily_executions(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (n, qty, value) in want.items():
        assert (got[key].executionCount, got[key].totalQty) == (n, qty)
        assert got[key].vwap == pytest.approx(float(value / qty))


def test_order_lifecycle(spark, folder, decoded):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    orders = [(x, m["SenderCompID" if m["MsgType"] in "DFG" else "TargetCompID"], m["SendingTime"][:8], m)
              for x, m in decoded if m["MsgType"] in ("D", "F", "G", "8", "9") and "ClOrdID" in m]
    for *where, m in orders:
        one = find((*where, m["ClOrdID"]))
        if "OrigClOrdID" in m:
            root[one] = find((*where, m["OrigClOrdID"]))
    want = defaultdict(lambda: {"D": set(), "F": set(), "G": set(), "fills": set()})
    for *where, m in orders:
        order = want[find((*where, m["ClOrdID"]))]
        if m["MsgType"] in order:
            order[m["MsgType"]].add(m["ClOrdID"])
        if m["MsgType"] == "8" and Decimal(m.get("LastQty", "0")) > 0:
            order["fills"].add((m.get("ExecID"), Decimal(m["LastQty"])))
    got = trading_reports.order_lifecycle(spark, folder).collect()
    assert len(got) == len(want)
    counted = sorted((len(o["G"]), len(o["F"]), len(o["fills"]), sum(q for _, q in o["fills"])) for o in want.values())
    assert sorted((r.replaceCount, r.cancelCount, r.fillCount, r.filledQty) for r in got) == counted
    named = {(*key[:3], min(o["D"])) for key, o in want.items() if o["D"]}
    assert named <= {(r.exchange, r.firm, r.tradingDate, r.orderId) for r in got}


def test_latency_counts_each_message_once(spark, folder):
    rows = trading_reports.decode_latency_report(spark, folder).collect()
    assert rows and all(r.minSeconds <= r.medianSeconds <= r.maxSeconds for r in rows)
    assert len({(r.exchange, r.venueMedianSeconds) for r in rows}) == len({r.exchange for r in rows})


def test_medians_are_exact(spark):
    values = {"odd": [5.5, 1.0, 1.2], "even": [1.9, 1.1, 7.0, -3.5], "ties": [2.0] * 4, "far": [0.1, 100.0]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "name string, seconds double")
    got = {r.name: r.median for r in trading_reports._medians(rows, ["name"], "median").collect()}
    assert got == {k: pytest.approx(statistics.median(vs)) for k, vs in values.items()}


def test_sequence_spans_merge(spark):
    spans = [("a", 1, 1), ("a", 2, 9), ("a", 3, 3), ("a", 12, 12), ("b", 5, 5), ("b", 5, 5), ("b", 7, 8)]
    got = trading_reports._runs(spark.createDataFrame(spans, "s string, fromSeq long, toSeq long"), ["s"])
    assert sorted(map(tuple, got.collect())) == [("a", 1, 9), ("a", 12, 12), ("b", 5, 5), ("b", 7, 8)]


def test_session_gaps_agree_with_the_numbers_seen(spark, folder):
    rows = trading_reports.session_sequence_gaps(spark, folder).collect()
    assert rows
    for r in rows:
        assert r.missingCount == sum(g.toSeq - g.fromSeq + 1 for g in r.gaps) < r.lastSeq - r.firstSeq + 1
        assert all(r.firstSeq < g.fromSeq <= g.toSeq < r.lastSeq for g in r.gaps)


def test_components_follow_long_chains(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    nodes = spark.range(43).select(F.col("id").alias("node"))
    got = {r.node: r.component for r in components(nodes, edges).collect()}
    assert got == {k: 0 if k <= 40 else k for k in range(43)}


def test_replacing_rows_keeps_the_partitioning(spark):
    table = f"t_{uuid.uuid4().hex[:8]}.parts"
    sinks.ensure_namespace(spark, table)
    spark.range(9).withColumn("day", F.col("id") % 3).write.partitionBy("day").saveAsTable(table)
    sinks.replace_rows(spark.range(2).withColumn("day", F.lit(7).cast("long")), table)
    assert sorted(map(tuple, spark.table(table).collect())) == [(0, 7), (1, 7)]
    assert [c.name for c in spark.catalog.listColumns(table) if c.isPartition] == ["day"]
