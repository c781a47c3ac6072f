"""Dictionary tables built from flattened XML and expanded layouts.

All tables here derive from the dictionary files alone, a small fixed input, so they
are cached once and broadcast (behind a size check) into the message jobs.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixledger.session import checkpointed
from fixledger.sources.dictionaries import dictionary_elements, dictionary_layouts

class Dictionaries:
    """Queryable tables over a set of dictionary files (``dict_path``, ``content``)."""

    def __init__(self, dictionaries: DataFrame):
        self.source = dictionaries
        self.elements = checkpointed(dictionary_elements(dictionaries))
        self._fields = None
        self._layout_parts = None
        self._plans: dict[tuple[tuple[str, ...], ...], DecodePlan] = {}

    def plan_for(self, combos: list[tuple[str, ...]]) -> "DecodePlan":
        """Decode plan for dictionary combinations (transport path first), built once each.

        The key of a combination is its paths joined by '|'.
        """
        key = tuple(sorted(set(tuple(c) for c in combos)))
        if key not in self._plans:
            parts = []
            for combo in key:
                for rank, path in enumerate(combo):
                    parts.append(self.source.where(F.col("dict_path") == path).select(
                        F.lit("|".join(combo)).alias("dictKey"), F.col("dict_path").alias("dictPath"),
                        F.lit(rank).alias("rank")))
            self._plans[key] = DecodePlan(self, reduce(DataFrame.unionByName, parts))
        return self._plans[key]

    # ----- per-file facts -------------------------------------------------------------
    def files(self) -> DataFrame:
        """One row per file: parse status, root attributes and the BeginString it implies."""
        f = self.elements.where(F.col("rowKind") == "file")
        return f.select(
            "dictPath", "wellFormed", "bom", "root", "circular",
            F.col("fixType").alias("type"), "major", "minor", "servicepack",
            (F.col("wellFormed") & (F.col("root") == "fix")).alias("usable"),
            F.when(F.col("major").isNotNull() & F.col("minor").isNotNull(),
                   F.concat_ws(".", "fixType", "major", "minor")).alias("beginString"),
        )

    def _usable_paths(self) -> DataFrame:
        return self.files().where("usable").select("dictPath")

    def _elems(self) -> DataFrame:
        return self.elements.where(F.col("rowKind") == "elem")

    def _section_children(self, section: str, elem: str) -> DataFrame:
        secs = self.elements.where((F.col("rowKind") == "section") & (F.col("section") == section)).select(
            "dictPath", F.col("ord").alias("secOrd"))
        e = self._elems().where((F.col("section") == section) & (F.col("elem") == elem))
        return e.join(secs, (e.dictPath == secs.dictPath) & (e.parentOrd == secs.secOrd), "left_semi")

    def fields(self) -> DataFrame:
        """Field definitions directly under ``fields``: dictPath, tag, name, type, ord."""
        if self._fields is None:
            self._fields = self._section_children("fields", "field").join(
                self._usable_paths(), "dictPath", "left_semi"
            ).select(
                "dictPath", F.expr("try_cast(number AS INT)").alias("tag"), "name",
                F.col("ftype").alias("type"), "ord",
            )
        return self._fields

    def message_types(self) -> DataFrame:
        return self._section_children("messages", "message").join(
            self._usable_paths(), "dictPath", "left_semi"
        ).select("dictPath", F.col("msgtype").alias("msgType"), "name", F.col("msgcat").alias("category"),
                 F.col("ord").alias("msgOrd"))

    # ----- layout expansion -----------------------------------------------------------
    def _raw_layout(self) -> tuple[DataFrame, DataFrame]:
        """Expanded headers and trailers (by dictPath and tag), and bodies (by dictPath, msgType and tag)."""
        if self._layout_parts is None:
            rows = checkpointed(dictionary_layouts(self.source))
            self._layout_parts = (rows.where("section != 'body'").drop("msgType"), rows.where("section = 'body'"))
        return self._layout_parts

    def message_layouts(self) -> DataFrame:
        """Allowed and required tags of every (file, message type), components expanded."""
        frame, body = self._raw_layout()
        msgs = self.message_types().select("dictPath", "msgType")
        rows = frame.join(msgs, "dictPath").unionByName(body)
        order = F.when(F.col("section") == "header", 0).when(F.col("section") == "body", 1).otherwise(2)
        w = Window.partitionBy("dictPath", "msgType", "tag").orderBy(order, "sk")
        return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
            "dictPath", "msgType", "tag", "section", F.col("req").alias("required"), "groupPath",
            "isCounter", "isDelimiter", "delim", "sk")

    # ----- reports ----------------------------------------------------------------------
    def load_dictionaries(self) -> DataFrame:
        return self.fields().select("dictPath", "tag", "name", "type")

    def versions(self) -> DataFrame:
        return self.files().where("usable").select(
            "dictPath", "type", "major", "minor", "servicepack", "beginString")

    def message_type_table(self) -> DataFrame:
        return self.message_types().select("dictPath", "msgType", "name", "category")

    def venue_extensions(self) -> DataFrame:
        fields = self.fields().where(F.col("tag") > 5000).select(
            "dictPath", F.lit("field").alias("kind"), F.col("tag").cast("string").alias("code"), "name")
        msgs = self.message_types().where(F.col("msgType").startswith("U")).select(
            "dictPath", F.lit("message").alias("kind"), F.col("msgType").alias("code"), "name")
        return fields.unionByName(msgs)

    def audit(self) -> DataFrame:
        """Findings per file: not_well_formed, bom, wrong_root, no_major, circular_component, undefined_field."""
        f = self.files()
        nul = F.lit(None).cast("string")
        checks = [
            f.where(~F.col("wellFormed")).select("dictPath", F.lit("not_well_formed").alias("check"),
                                                 F.lit("error").alias("severity"), nul.alias("detail")),
            f.where("bom").select("dictPath", F.lit("bom"), F.lit("warning"), nul),
            f.where(F.col("wellFormed") & (F.col("root") != "fix")).select(
                "dictPath", F.lit("wrong_root"), F.lit("error"), nul),
            f.where(F.col("usable") & F.col("major").isNull()).select(
                "dictPath", F.lit("no_major"), F.lit("error"), nul),
            f.where(F.size("circular") > 0).select(
                "dictPath", F.lit("circular_component"), F.lit("error"), F.array_join("circular", ",")),
        ]
        uses = self._elems().where(
            (F.col("elem") == "field") & F.col("section").isin("header", "trailer", "messages", "components"))
        defined = self._section_children("fields", "field").select("dictPath", "name")
        undefined = uses.join(defined, ["dictPath", "name"], "left_anti").groupBy("dictPath").agg(
            F.array_join(F.array_sort(F.collect_set(F.coalesce("name", F.lit("")))), ",").alias("detail"))
        checks.append(undefined.select("dictPath", F.lit("undefined_field"), F.lit("error"), "detail"))
        return reduce(DataFrame.union, checks).toDF("dictPath", "check", "severity", "detail")

    @cached_property
    def errors(self) -> dict[str, list[str]]:
        """The checks that each faulty file fails."""
        found: dict[str, list[str]] = {}
        for r in self.audit().where("severity = 'error'").orderBy("dictPath", "check").collect():
            found.setdefault(r.dictPath, []).append(r.check)
        return found

    def combine(self, transport: str, application: str) -> DataFrame:
        """One row per tag of either file; the transport definition wins a shared tag."""
        f = self.fields().where(F.col("dictPath").isin(transport, application) & F.col("tag").isNotNull())
        f = f.withColumn("layer", F.when(F.col("dictPath") == transport, "transport").otherwise("application"))
        w = Window.partitionBy("tag").orderBy(F.when(F.col("layer") == "transport", 0).otherwise(1), "ord")
        return f.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("tag", "name", "type", "layer")

    # ----- decode plans -----------------------------------------------------------------
    def decode_plan(self, dict_files: DataFrame) -> "DecodePlan":
        """Tables that drive the message checks for each dictionary combination.

        ``dict_files`` has (dictKey, dictPath, rank): rank 0 is the transport file (the
        only file in single mode), rank 1 the application file of dual mode.
        """
        return DecodePlan(self, dict_files)


class DecodePlan:
    """Per dictionary combination (``dictKey``): expected BeginString, field names, layouts."""

    def __init__(self, dicts: Dictionaries, dict_files: DataFrame):
        files = dict_files.select("dictKey", "dictPath", "rank")
        transport = files.where(F.col("rank") == 0)
        versions = transport.join(dicts.files(), "dictPath", "left").select(
            "dictKey", F.when(F.col("usable"), F.col("beginString")).alias("beginString"),
            F.coalesce(F.col("usable"), F.lit(False)).alias("transportUsable"))
        names = files.join(dicts.fields().where(F.col("tag").isNotNull()), "dictPath")
        w = Window.partitionBy("dictKey", "tag").orderBy("rank", "ord")
        names = names.withColumn("_r", F.row_number().over(w)).where("_r = 1")
        self.names_long = checkpointed(names.select("dictKey", "tag", "name", "type"))
        name_maps = names.groupBy("dictKey").agg(
            F.map_from_entries(F.collect_list(F.struct("tag", "name"))).alias("names"))
        self.versions = checkpointed(versions.join(name_maps, "dictKey", "left").select(
            "dictKey", "beginString", "transportUsable",
            F.coalesce("names", F.create_map().cast("map<int,string>")).alias("names")))

        msgs = files.join(dicts.message_types(), "dictPath")
        wm = Window.partitionBy("dictKey", "msgType").orderBy("rank")
        msgs = msgs.withColumn("_r", F.row_number().over(wm)).where("_r = 1").select(
            "dictKey", "dictPath", "msgType", F.col("name").alias("msgName"))
        frame, body = dicts._raw_layout()
        frame_rows = transport.select("dictKey", "dictPath").join(frame, "dictPath").join(
            msgs.select("dictKey", "msgType"), "dictKey")
        body_rows = msgs.select("dictKey", "dictPath", "msgType").join(body, ["dictPath", "msgType"])
        rows = frame_rows.unionByName(body_rows.select(frame_rows.columns))
        order = F.when(F.col("section") == "header", 0).when(F.col("section") == "body", 1).otherwise(2)
        wl = Window.partitionBy("dictKey", "msgType", "tag").orderBy(order, "sk")
        rows = rows.withColumn("_r", F.row_number().over(wl)).where("_r = 1")
        rows = rows.join(self.names_long, ["dictKey", "tag"], "left")
        self.layout_long = checkpointed(rows.select("dictKey", "msgType", "tag", "section", "req", "groupPath",
                                       "isCounter", "isDelimiter", "delim", "name", "type", "sk"))
        entry = F.struct(
            F.coalesce("name", F.col("tag").cast("string")).alias("name"), F.col("req").alias("req"),
            F.col("groupPath").alias("gp"), F.col("isCounter").alias("ctr"),
            F.col("isDelimiter").alias("dlm"), F.col("delim").alias("delim"))
        layouts = rows.groupBy("dictKey", "msgType").agg(
            F.map_from_entries(F.collect_list(F.struct("tag", entry))).alias("layout"),
            F.array_sort(F.collect_list(F.when(F.col("req"), F.col("tag")))).alias("reqTags"),
        )
        self.layouts = checkpointed(layouts.join(msgs.select("dictKey", "msgType", "msgName"), ["dictKey", "msgType"]))
