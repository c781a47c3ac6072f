"""File scans with lineage under forced small splits, and the catalog sinks."""

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import functions as F

from fixledger.operators import sinks
from fixledger.sources.files import number_lines, scan_csv, scan_text


def _write(root, rel, lines, encoding="utf-8", ending="\n"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        for line in lines:
            f.write(line.encode(encoding) + ending.encode())
    return path


def test_row_numbers_survive_small_splits(spark, scratch_dir):
    big = [f"8=FIX.4.2\x019={i}\x01free text {i}" for i in range(3000)]
    _write(scratch_dir, "v/2026-01-01/big file.log", big)
    _write(scratch_dir, "v/2026-01-02/crlf.log", ["a", "", " ", "\x01", "é"], ending="\r\n")
    _write(scratch_dir, "v/2026-01-02/empty.log", [])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        out = scan_text(spark, scratch_dir + "/v/*/", strip_prefix=scratch_dir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big_rows = sorted((r.rowNumber, r.fixMessage) for r in out if r.fileName == "big%20file.log")
    assert big_rows == [(i + 1, m) for i, m in enumerate(big)]
    small = sorted((r.rowNumber, r.fixMessage) for r in out if r.fileName == "crlf.log")
    assert small == [(1, "a"), (2, ""), (3, " "), (4, "\x01"), (5, "é")]
    assert {r.filePath for r in out} == {"/v/2026-01-01/big file.log", "/v/2026-01-02/crlf.log"}


def test_latin1_and_csv_records(spark, scratch_dir):
    _write(scratch_dir, "t/d/a.log", ["prix=é€".replace("€", "")], encoding="latin-1")
    got = scan_text(spark, scratch_dir + "/t/*/", encoding="ISO-8859-1", strip_prefix=scratch_dir).first()
    assert got.fixMessage == "prix=é"
    _write(scratch_dir, "c/d/x.csv", ['1,a,"8=F\x01,""q""\x01"', "", "2,b", "3,c,", '4,d,""'])
    rows = sorted((r.rowNumber, r.fixMessage) for r in
                  scan_csv(spark, scratch_dir + "/c/*/", column="_c2", strip_prefix=scratch_dir).collect())
    assert rows == [(1, '8=F\x01,"q"\x01'), (2, None), (3, None), (4, "")]


def test_number_lines_keeps_every_line(spark, scratch_dir):
    _write(scratch_dir, "n/a/f1.csv", ["x", "", "y"])
    out = sorted((r.filePath, r.rowNumber, r.value) for r in number_lines(spark, scratch_dir + "/n/*/",
                                                                           strip_prefix=scratch_dir).collect())
    assert out == [("/n/a/f1.csv", 1, "x"), ("/n/a/f1.csv", 2, ""), ("/n/a/f1.csv", 3, "y")]


def _batch(spark, n, exchange="X"):
    now = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(f"m{i}", '{"MsgType":"0"}', "f.log", i, exchange, now) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "fixMessage string, jsonData string, fileName string, rowNumber int, "
                                       "exchange string, parsedAt timestamp")


def test_append_merge_and_quarantine_rules(spark):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    table = f"{ns}.msgs"
    sinks.write_messages(_batch(spark, 0), table)
    assert sinks.table_exists(spark, table) and spark.table(table).count() == 0
    sinks.write_messages(_batch(spark, 3), table)
    sinks.write_messages(_batch(spark, 3), table)
    assert spark.table(table).count() == 6
    assert spark.table(table).select(F.expr("variant_get(fixVariant, '$.MsgType', 'string')")).first()[0] == "0"
    merged = f"{ns}.merged"
    sinks.write_messages(_batch(spark, 3), merged, merge=True)
    sinks.write_messages(_batch(spark, 4).union(_batch(spark, 4)), merged, merge=True)
    assert spark.table(merged).count() == 4
    empty = spark.createDataFrame([], "fixMessage string, fileName string, rowNumber int, exchange string, "
                                      "quarantinedAt timestamp, reason string")
    assert not sinks.write_quarantine(empty, f"{ns}.quar")
    assert not sinks.table_exists(spark, f"{ns}.quar")


def test_append_evolving_adds_column(spark):
    table = f"t_{uuid.uuid4().hex[:8]}.evolve"
    sinks.append_evolving(_batch(spark, 2), table)
    sinks.append_evolving(_batch(spark, 2, "Y").withColumn("captureHost", F.lit("h1")), table)
    rows = sorted((r.exchange, r.captureHost) for r in spark.table(table).collect())
    assert rows == [("X", None), ("X", None), ("Y", "h1"), ("Y", "h1")]


def test_compact_keeps_rows(spark):
    table = f"t_{uuid.uuid4().hex[:8]}.compact"
    for _ in range(4):
        sinks.write_messages(_batch(spark, 5).coalesce(1), table)
    out = sinks.compact(spark, table).first()
    assert out.rowsBefore == out.rowsAfter == 20 and out.filesAfter <= out.filesBefore and out.filesAfter == 1
