"""The landing tables an ingest works from, read as Parquet from one folder.

* ``fix_profiles``     -- one row per venue profile (the ingest settings).
* ``fix_dictionaries`` -- one row per FIX data-dictionary file (path and bytes).
* ``landed_files``     -- one row per file in the landing area.
* ``log_lines``        -- one row per physical line of a landed file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LandingTables:
    profiles: DataFrame
    dictionaries: DataFrame
    files: DataFrame
    lines: DataFrame


def read_landing(spark: SparkSession, folder: str) -> LandingTables:
    """Open the four landing tables stored as ``<folder>/<name>.parquet``."""
    return LandingTables(
        profiles=read_table(spark, folder, "fix_profiles"),
        dictionaries=read_table(spark, folder, "fix_dictionaries"),
        files=read_table(spark, folder, "landed_files"),
        lines=read_table(spark, folder, "log_lines"),
    )
