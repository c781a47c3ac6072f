"""Rewrites of stored tables, stopped at every step, and the jobs that build on them. All messages are made up."""

import json
import threading
import uuid

import pytest
from pyspark.sql import functions as F
from small_venue import dictionaries, land, message, venue

from fixledger.operators import changes, sinks
from fixledger.plans import ingest
from fixledger.streaming.incremental import ingest_incremental, stored_rows


class Stopped(Exception):
    pass


def stop_at(monkeypatch, name, call):
    """Make the ``call``-th use of a function in ``changes`` stop the run."""
    made, real = [], getattr(changes, name)

    def run(*args, **kwargs):
        made.append(1)
        if len(made) == call:
            raise Stopped
        return real(*args, **kwargs)
    monkeypatch.setattr(changes, name, run)


@pytest.mark.parametrize("name, call, done", [
    ("_announce", 1, False), ("_announce", 2, False), ("_make", 1, True), ("_make", 2, True), ("_forget", 1, True), ("_forget", 2, True)])
def test_a_stopped_change_is_made_wholly_or_not_at_all(spark, monkeypatch, name, call, done):
    space = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {space}")
    whole, added = f"{space}.whole", f"{space}.added"
    rows = spark.range(4).withColumn("at", F.timestamp_seconds("id"))
    for table in (whole, added):
        rows.write.saveAsTable(table)
    new = spark.range(7, 9).withColumn("at", F.timestamp_seconds(F.lit(99)))
    with monkeypatch.context() as patch:
        stop_at(patch, name, call)
        with pytest.raises(Stopped):
            changes.change_tables(spark, changes.Change(whole, spark.table(whole).where("id > 1")), changes.Change(added, new, added_at="at"))
    for _ in range(2):
        changes.finish_changes(spark, added)
        changes.finish_changes(spark, whole)
        assert sorted(r.id for r in spark.table(whole).collect()) == ([2, 3] if done else [0, 1, 2, 3])
        assert sorted(r.id for r in spark.table(added).collect()) == ([0, 1, 2, 3, 7, 8] if done else [0, 1, 2, 3])


def test_quarantined_messages_decode_with_another_dictionary(spark, scratch_dir):
    old = "/d/old.xml"
    known = dictionaries(spark, **{old: '<fix type="FIX" major="4" minor="4"><header/><messages/><components/><fields/></fix>'})
    p = venue(f"t_{uuid.uuid4().hex[:8]}", transport_dict_path=old)
    land(scratch_dir, "/acorn/1/a.log", [message("one"), "junk", message("two")])
    ingest.ingest_exchange(spark, p, known, scratch_dir)
    assert sinks.written_count(spark, p.target_table, "acorn").first().writtenCount == 0
    for expected in ({("UNKNOWN_MSG_TYPE", None, 2), ("TRUNCATED", "TRUNCATED", 1)}, {("TRUNCATED", "TRUNCATED", 1)}):
        assert {tuple(r) for r in ingest.reprocess_quarantine(spark, p, known, "/d/news.xml").collect()} == expected
        assert [r.rowNumber for r in sinks.latest_messages(spark, p.target_table, "acorn").collect()] == [1, 3]
        assert [tuple(r) for r in sinks.quarantine_sample(spark, p.quarantine_table, "acorn").collect()] == [("a.log", 2, "junk")]


def test_a_stream_takes_files_that_land_with_old_times(spark, scratch_dir, tmp_path):
    p, known = venue(f"t_{uuid.uuid4().hex[:8]}"), dictionaries(spark)
    day = 86_400
    for name, time in (("new", 20_000 * day), ("old", 19_900 * day), ("older", 10_000 * day)):
        land(scratch_dir, f"/acorn/1/{name}.log", [message(name)], time)
        ingest_incremental(spark, p, known, scratch_dir, str(tmp_path)).awaitTermination()
    assert sorted(r.fileName for r in stored_rows(spark, p).collect()) == ["new.log", "old.log", "older.log"]


def test_a_config_adds_to_or_replaces_what_is_stored(spark, scratch_dir):
    space, known = f"t_{uuid.uuid4().hex[:8]}", dictionaries(spark)
    land(scratch_dir, "/acorn/1/a.log", [message("one"), "junk", message("two")])
    land(scratch_dir, "/acorn/1/b.log", [message("three")])
    document = {
        "exchange": {"name": "acorn"}, "fix_protocol": {"transport_dictionary_path": "/d/news.xml"}, "source": {"path": "/acorn/*/", "format": "text"},
        "target": {"schema": space, "table": "messages", "quarantine_table": "quarantine", "partition_columns": ["fileName"]}}
    for mode, times in ((None, 1), ("append", 2), ("overwrite", 1)):
        document["target"]["write_mode"] = mode
        summary = ingest.ingest_from_config(spark, json.dumps(document), known, scratch_dir).first()
        assert tuple(summary) == ("ACORN", 4, 3, 1, 75.0)
        stored = sorted(tuple(r)[1:] for r in sinks.read_exchange(spark, f"{space}.messages", " acorn ").select("exchange", "fileName", "rowNumber").collect())
        assert stored == sorted([("a.log", 1), ("a.log", 3), ("b.log", 1)] * times) and spark.table(f"{space}.quarantine").count() == times
    assert [c.name for c in spark.catalog.listColumns(f"{space}.messages") if c.isPartition] == ["fileName"]
    ingest.ingest_exchange(spark, ingest.profile_from_config(json.dumps(document)), known, scratch_dir, merge=True)
    assert (spark.table(f"{space}.messages").count(), spark.table(f"{space}.quarantine").count()) == (3, 1)
    assert sinks.read_exchange(spark, f"{space}.messages", "birch").count() == 0
