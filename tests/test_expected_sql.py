"""Jobs compared with DuckDB SQL stating their expected results over the same Parquet tables."""

from collections import Counter

import duckdb
import pytest

from fixledger.plans import landing_jobs as jobs

TABLES = ("fix_profiles", "fix_dictionaries", "landed_files", "log_lines")


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_count(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = Counter(tuple(r) for r in jobs.ingest_count(spark, folder).collect())
    assert got == Counter(_duck(folder, jobs.INGEST_COUNT_SQL))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_files(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = Counter((r.profile_id, r.filePath, r.fileName, r.lineCount, r.late)
                  for r in jobs.profile_files(spark, folder).collect())
    want = Counter((r[0], r[1], r[2], r[4], r[5]) for r in _duck(folder, jobs.PROFILE_FILES_SQL))
    assert got == want
