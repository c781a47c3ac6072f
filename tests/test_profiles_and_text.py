"""Profile validation, text helpers and split-independent row numbering."""

import re

from pyspark.sql import functions as F

from fixledger.functions.text import folder_glob_regex, name_glob_regex, trim_text
from fixledger.sources import lines as lines_mod
from fixledger.sources.profiles import profile_from_settings, validate_profiles

PROFILE_SCHEMA = (
    "profile_id bigint, exchange_name string, fix_version string, dictionary_mode string, "
    "transport_dict_path string, application_dict_path string, source_format string, source_path string, "
    "csv_fix_column string, target_table string, quarantine_table string, file_glob string, encoding string, "
    "partition_columns array<string>"
)


def test_validate_profiles_normalises_and_lists_problems(spark):
    rows = [
        (1, "  kestrel\t", "4.2", "single", " /d/k.xml ", None, "text", "/l/k/*/", None, "t.m", "t.q", "*.log",
         "UTF-8", []),
        (2, "quill", "5.0SP2", "dual", "/d/q.xml", " ", "text", "/l/q/*/", None, "t.m", None, "*.log", "UTF-8",
         None),
        (3, None, "4.4", "Dual", "", "", "csv", "", "_c5", "", "", "*.csv", "UTF-8", None),
    ]
    out = {r.profile_id: r for r in validate_profiles(spark.createDataFrame(rows, PROFILE_SCHEMA)).collect()}
    assert out[1].exchange == "KESTREL" and out[1].transportDictPath == "/d/k.xml" and out[1].valid
    assert out[2].mode == "dual" and out[2].problems == [
        "quarantine_table is required", "application_dict_path is required for dual"]
    assert out[3].mode == "single" and not out[3].valid
    assert out[3].problems[0] == "exchange_name is required"


def test_driver_side_profile_matches_spark_validation(spark):
    settings = {"profile_id": 7, "exchange_name": "\x01 boreal ", "dictionary_mode": "dual",
                "transport_dict_path": "/a", "application_dict_path": "", "source_path": "/s/*/",
                "target_table": "x.y", "quarantine_table": "x.z"}
    p = profile_from_settings(settings)
    assert p.exchange == "BOREAL" and p.problems == ("application_dict_path is required for dual",)
    assert trim_text("\t a \x01") == "a"


def _py(java_regex):
    # The patterns are Java regexes; \z (end of input) is \Z in Python.
    return java_regex.replace("\\z", "\\Z")


def test_glob_patterns():
    assert re.match(folder_glob_regex("/landing/kestrel/*/"), "/landing/kestrel/2026-03-04/a b.log")
    assert not re.match(folder_glob_regex("/landing/kestrel/*/"), "/landing/kestrel/x/y/a.log")
    assert re.match(_py(name_glob_regex("*.log")), "orders_1.log")
    assert not re.match(_py(name_glob_regex("*.log")), "orders_1.log.tmp")
    assert re.match(_py(name_glob_regex("a?.csv")), "ab.csv")


def test_rank_within_file_ignores_bucket_boundaries(spark, monkeypatch):
    # Small ranges force many buckets per file; sparse and shuffled line numbers.
    monkeypatch.setattr(lines_mod, "RANK_BUCKET", 4)
    data = [(f, n * 3 + f, f"v{f}-{n}") for f in (1, 2) for n in range(50)]
    df = spark.createDataFrame(data, "file_id long, line_no int, value string").repartition(7)
    out = lines_mod.rank_within_file(df).collect()
    for f in (1, 2):
        got = sorted((r.line_no, r.rowNumber) for r in out if r.file_id == f)
        assert [n for _, n in got] == list(range(1, 51))


def test_csv_field_rules(spark):
    df = spark.createDataFrame([("a,b,c",), ('x,"",z',), ('1,"q,""w""",3',), ("only",)], "value string")
    got = [r.m for r in df.select(lines_mod.csv_field(F.col("value"), F.lit(1), 2).alias("m")).collect()]
    assert got == ["b", "", 'q,"w"', None]
