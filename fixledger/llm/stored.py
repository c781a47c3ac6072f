"""Intermediate tables written to the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fixledger.session import ensure_checkpoint_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    This cuts the lineage, and the rows survive lost executors. The tables stay until the
    folder's owner expires them, since results that are read later still depend on them.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
