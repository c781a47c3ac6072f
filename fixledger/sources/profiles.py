"""Venue profiles: validation as a Spark job, and the frozen settings an ingest runs with."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixledger.functions.text import trim_controls, trim_text

PROFILE_COLUMNS = (
    "profile_id", "exchange_name", "fix_version", "dictionary_mode", "transport_dict_path",
    "application_dict_path", "source_format", "source_path", "csv_fix_column", "target_table",
    "quarantine_table", "file_glob", "encoding", "partition_columns",
)

# Problems reported by validation, in the order they are listed.
REQUIRED_SETTINGS = (
    ("exchange_name", "exchange", "exchange_name is required"),
    ("transport_dict_path", "transportDictPath", "transport_dict_path is required"),
    ("source_path", "sourcePath", "source_path is required"),
    ("target_table", "targetTable", "target_table is required"),
    ("quarantine_table", "quarantineTable", "quarantine_table is required"),
)
DUAL_PROBLEM = "application_dict_path is required for dual"


def validate_profiles(profiles: DataFrame) -> DataFrame:
    """Normalise every profile and list what makes it unusable.

    Trimming removes U+0000..U+0020 at both ends and turns null into ''. The mode is
    'dual' only for exactly 'dual'. ``fix_version`` is informational and never a problem.
    """
    df = profiles.select(
        "profile_id",
        F.upper(trim_controls(F.col("exchange_name"))).alias("exchange"),
        F.when(F.col("dictionary_mode") == "dual", "dual").otherwise("single").alias("mode"),
        trim_controls(F.col("transport_dict_path")).alias("transportDictPath"),
        trim_controls(F.col("application_dict_path")).alias("applicationDictPath"),
        trim_controls(F.col("source_path")).alias("sourcePath"),
        trim_controls(F.col("target_table")).alias("targetTable"),
        trim_controls(F.col("quarantine_table")).alias("quarantineTable"),
    )
    checks = [F.when(F.col(c) == "", F.lit(msg)) for _, c, msg in REQUIRED_SETTINGS]
    checks.append(
        F.when((F.col("mode") == "dual") & (F.col("applicationDictPath") == ""), F.lit(DUAL_PROBLEM))
    )
    problems = F.filter(F.array(*checks), lambda p: p.isNotNull())
    return df.withColumn("problems", problems).select(
        "profile_id", "exchange", "mode", "transportDictPath", "applicationDictPath", "sourcePath",
        "targetTable", "quarantineTable", (F.size("problems") == 0).alias("valid"), "problems",
    )


@dataclass(frozen=True)
class Profile:
    """One venue's ingest settings, normalised as validation does."""

    profile_id: int
    exchange: str
    fix_version: str
    mode: str
    transport_dict_path: str
    application_dict_path: str
    source_format: str
    source_path: str
    csv_fix_column: str
    target_table: str
    quarantine_table: str
    file_glob: str
    encoding: str
    partition_columns: tuple[str, ...] = field(default_factory=tuple)
    problems: tuple[str, ...] = field(default_factory=tuple)

    @property
    def valid(self) -> bool:
        return not self.problems

    @property
    def dictionary_paths(self) -> tuple[str, ...]:
        if self.mode == "dual":
            return (self.transport_dict_path, self.application_dict_path)
        return (self.transport_dict_path,)

    @property
    def dict_key(self) -> str:
        """Identifies the dictionary combination this profile decodes with."""
        return "|".join(self.dictionary_paths)

    @property
    def is_csv(self) -> bool:
        return self.source_format.lower() == "csv"

    @property
    def csv_index(self) -> int:
        col = self.csv_fix_column or "_c11"
        return int(col.lstrip("_c"))


def profile_from_settings(settings: dict) -> Profile:
    """Build a normalised profile from raw settings (a profile row or a config document)."""
    exchange = trim_text(settings.get("exchange_name")).upper()
    mode = "dual" if settings.get("dictionary_mode") == "dual" else "single"
    values = {
        "transport_dict_path": trim_text(settings.get("transport_dict_path")),
        "application_dict_path": trim_text(settings.get("application_dict_path")),
        "source_path": trim_text(settings.get("source_path")),
        "target_table": trim_text(settings.get("target_table")),
        "quarantine_table": trim_text(settings.get("quarantine_table")),
    }
    problems = []
    if not exchange:
        problems.append("exchange_name is required")
    for raw, _, msg in REQUIRED_SETTINGS[1:]:
        if not values[raw]:
            problems.append(msg)
    if mode == "dual" and not values["application_dict_path"]:
        problems.append(DUAL_PROBLEM)
    parts = settings.get("partition_columns")
    return Profile(
        profile_id=int(settings.get("profile_id") or 0),
        exchange=exchange,
        fix_version=settings.get("fix_version") or "",
        mode=mode,
        source_format=trim_text(settings.get("source_format")).lower() or "text",
        csv_fix_column=trim_text(settings.get("csv_fix_column")) or "_c11",
        file_glob=trim_text(settings.get("file_glob")) or "*",
        encoding=trim_text(settings.get("encoding")) or "UTF-8",
        partition_columns=tuple(p for p in (parts or []) if p),
        problems=tuple(problems),
        **values,
    )


def load_profiles(profiles: DataFrame) -> list[Profile]:
    """All profiles as driver-side settings. The profile table is small and fixed."""
    rows = profiles.select(*PROFILE_COLUMNS).orderBy("profile_id").collect()
    return [profile_from_settings(r.asDict()) for r in rows]
