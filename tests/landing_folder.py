"""Writes a small landing folder: venue profiles, dictionaries and log files as tables."""

from datetime import datetime, timezone

from small_venue import DICTIONARY

LANDED = datetime(2026, 3, 2, tzinfo=timezone.utc)
PROFILE = ("profile_id long, exchange_name string, fix_version string, dictionary_mode string, transport_dict_path string, "
           "application_dict_path string, source_format string, source_path string, csv_fix_column string, target_table string, "
           "quarantine_table string, file_glob string, encoding string, partition_columns array<string>")


def profile(number, name, **more):
    settings = {"profile_id": number, "exchange_name": name, "transport_dict_path": "/d/news.xml", "source_format": "text",
                "source_path": f"/{name.lower()}/*/", "target_table": "s.m", "quarantine_table": "s.q", "file_glob": "*.log"}
    return settings | more


def landing_folder(spark, folder, profiles, files, dictionaries=None):
    """``files`` maps paths to lines; a line's id is 100 times its file's place, from 1, plus its number."""
    xml = {"/d/news.xml": DICTIONARY} | (dictionaries or {})
    tables = {
        "fix_profiles": spark.createDataFrame(profiles, PROFILE),
        "fix_dictionaries": spark.createDataFrame([(p, bytearray(x.encode())) for p, x in xml.items()], "dict_path string, content binary"),
        "landed_files": spark.createDataFrame([(k, path, LANDED, "UTF-8", "LF") for k, path in enumerate(files, 1)],
                                              "file_id long, file_path string, landed_at timestamp, charset string, line_ending string"),
        "log_lines": spark.createDataFrame([(100 * k + n, k, n, line) for k, lines in enumerate(files.values(), 1) for n, line in enumerate(lines, 1)],
                                           "line_id long, file_id long, line_no int, value string")}
    for name, rows in tables.items():
        rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
