"""Changes to stored tables that stay whole when a run is stopped at any point.

The new rows are first written to the folder that all executors share. A property of the table
then names them, and from there on the change counts as made: if the run stops before the table
has them, ``finish_changes`` completes it. Everything in this library that uses a stored table
calls it first; other readers should after a stop.
"""

from __future__ import annotations

import json
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixledger.functions.text import sql_literal
from fixledger.operators.catalog import catalog_name
from fixledger.session import checkpointed, ensure_checkpoint_dir

_PROPERTY = "fixledger.change"
#: Held while a table is overwritten, since how to do so is a setting of the whole session.
_OVERWRITING = threading.Lock()


@dataclass(frozen=True)
class Change:
    """New rows for a table: in place of all its rows, or in place of the partitions that they belong to.

    With ``added_at``, the column with the time of this change, they are added instead.
    ``files`` is how many files to write, if that matters.
    """

    table: str
    rows: DataFrame
    added_at: str | None = None
    partitions: bool = False
    files: int | None = None


def _change_of(spark: SparkSession, name: str) -> dict | None:
    found = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == _PROPERTY).first()
    return json.loads(found["value"]) if found else None


def _announce(spark: SparkSession, name: str, change: dict) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({sql_literal(_PROPERTY)} = {sql_literal(json.dumps(change))})")


def _forget(spark: SparkSession, name: str) -> None:
    spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ({sql_literal(_PROPERTY)})")


def _make(spark: SparkSession, name: str, path: str, added_at: str | None, partitions: bool, files: int | None) -> None:
    """Bring a table to its new state; doing so again changes nothing."""
    rows, table = spark.read.parquet(path), spark.table(name)
    if added_at:
        time = rows.agg(F.min(F.unix_micros(added_at))).first()[0]
        there = table.where(F.col(added_at) == F.timestamp_micros(F.lit(time))).select(rows.columns)
        rows = checkpointed(rows.exceptAll(there))
        if "fixVariant" in table.columns:
            rows = rows.withColumn("fixVariant", F.parse_json("jsonData"))
        rows.select(table.columns).write.insertInto(name)
        return
    if files:
        rows = rows.repartition(files, *(c.name for c in spark.catalog.listColumns(name) if c.isPartition))
    setting = "spark.sql.sources.partitionOverwriteMode"
    with _OVERWRITING:
        before = spark.conf.get(setting)
        spark.conf.set(setting, "dynamic" if partitions else "static")
        try:
            rows.select(table.columns).write.insertInto(name, overwrite=True)
        finally:
            spark.conf.set(setting, before)


def finish_changes(spark: SparkSession, table: str) -> None:
    """Complete the change that a stopped run has announced for the table, if there is one."""
    name = catalog_name(spark, table)
    change = _change_of(spark, name) if spark.catalog.tableExists(name) else None
    if not change:
        return
    if "with" in change:  # announced together with another table, which holds the details if it came to that
        finish_changes(spark, change["with"])
    for step in change.get("steps", []):
        _make(spark, **step)
        spark.catalog.refreshTable(step["name"])
    for other in {step["name"] for step in change.get("steps", [])} - {name}:
        _forget(spark, other)
    _forget(spark, name)


def change_tables(spark: SparkSession, *changes: Change) -> None:
    """Make changes to existing tables: all of them, or none if it stops before they are announced."""
    names = [catalog_name(spark, c.table) for c in changes]
    for name in names:
        finish_changes(spark, name)
    steps = []
    for name, c in zip(names, changes):
        path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-change-{uuid.uuid4().hex[:12]}"
        c.rows.write.parquet(path)
        steps.append({"name": name, "path": path, "added_at": c.added_at, "partitions": c.partitions, "files": c.files})
    for other in names[1:]:
        _announce(spark, other, {"with": names[0]})
    _announce(spark, names[0], {"steps": steps})
    finish_changes(spark, names[0])
