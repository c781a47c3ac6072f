"""Shared state of a job over the landing tables: profiles, dictionaries and message rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixledger.operators.decode import CheckOptions, classify
from fixledger.operators.dictionary import DecodePlan, Dictionaries
from fixledger.sources.lines import message_rows, rank_within_file
from fixledger.sources.profiles import Profile, load_profiles, validate_profiles
from fixledger.sources.tables import LandingTables, read_landing


_DICTIONARIES: dict[tuple, Dictionaries] = {}


class LandingContext:
    """Profiles, dictionaries and message rows of one landing area."""

    def __init__(self, spark: SparkSession, tables: LandingTables, dictionaries: Dictionaries | None = None):
        self.spark = spark
        self.tables = tables
        self.dictionaries = dictionaries or Dictionaries(tables.dictionaries)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "LandingContext":
        """Open a landing folder; its dictionary tables are built anew only when a dictionary file has changed."""
        tables = read_landing(spark, folder)
        version = tables.dictionaries.agg(F.count("*"), F.bit_xor(F.xxhash64("dict_path", "content"))).first()
        key = (spark.sparkContext.applicationId, folder, *version)
        if key not in _DICTIONARIES:
            _DICTIONARIES[key] = Dictionaries(tables.dictionaries)
        return cls(spark, tables, _DICTIONARIES[key])

    @cached_property
    def validated(self) -> DataFrame:
        return validate_profiles(self.tables.profiles)

    @cached_property
    def profiles(self) -> list[Profile]:
        return load_profiles(self.tables.profiles)

    @cached_property
    def error_dictionaries(self) -> set[str]:
        return set(self.dictionaries.errors)

    @cached_property
    def known_dictionaries(self) -> set[str]:
        return {r.dict_path for r in self.tables.dictionaries.select("dict_path").collect()}

    def valid_profiles(self) -> list[Profile]:
        return [p for p in self.profiles if p.valid]

    def is_usable(self, p: Profile) -> bool:
        """Valid, and every dictionary file its mode uses exists with no error finding."""
        return p.valid and all(
            d in self.known_dictionaries and d not in self.error_dictionaries for d in p.dictionary_paths)

    def usable_profiles(self) -> list[Profile]:
        return [p for p in self.profiles if self.is_usable(p)]

    def profile(self, profile_id: int) -> Profile:
        for p in self.profiles:
            if p.profile_id == profile_id:
                return p
        raise KeyError(profile_id)

    def exchange_profile(self, exchange: str) -> Profile:
        for p in self.profiles:
            if p.exchange == exchange.strip().upper():
                return p
        raise KeyError(exchange)

    def plan(self, profiles: list[Profile]) -> DecodePlan:
        return self.dictionaries.plan_for([p.dictionary_paths for p in profiles])

    def rows(self, profiles: list[Profile], *, row_numbers: bool = False) -> DataFrame:
        df = message_rows(self.tables.files, self.tables.lines, profiles)
        if not row_numbers:
            return df
        # Rank first and keep the ranked rows, so the decode runs on them once.
        return rank_within_file(df).persist(StorageLevel.MEMORY_AND_DISK)

    def classified(self, profiles: list[Profile], opts: CheckOptions = CheckOptions(), *,
                   with_json: bool = False, with_fields: bool = False, with_paths: bool = False, row_numbers: bool = False,
                   plan: DecodePlan | None = None, columns: Sequence[str] | None = None) -> DataFrame:
        return classify(self.rows(profiles, row_numbers=row_numbers), plan or self.plan(profiles), opts,
                        with_json=with_json, with_fields=with_fields, with_paths=with_paths, columns=columns)
