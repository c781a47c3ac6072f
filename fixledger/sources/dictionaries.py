"""Dictionary files: read them, and flatten each XML file into element rows.

Dictionaries are few and small (one per venue and version), so each file is parsed
whole inside one task; the result is one row per XML element, carrying document order
and parent, from which :mod:`fixledger.operators.dictionary` builds its tables with
joins. Element order matters: Spark's XML reader separates ``field``, ``component``
and ``group`` children, yet a repeating group's first member is its delimiter.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator
from graphlib import CycleError, TopologicalSorter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTF8_BOM = b"\xef\xbb\xbf"

# Sections under the fix root whose elements become rows.
SECTIONS = ("header", "trailer", "messages", "components", "fields")

ELEMENT_SCHEMA = (
    "dictPath string, rowKind string, wellFormed boolean, bom boolean, root string, circular array<string>, "
    "fixType string, major string, minor string, servicepack string, "
    "ord int, parentOrd int, seq int, section string, elem string, name string, "
    "number string, ftype string, required string, msgtype string, msgcat string"
)
_COLUMNS = [c.strip().split(" ")[0] for c in ELEMENT_SCHEMA.split(",")]


def read_dictionary_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read dictionary files from storage into the ``fix_dictionaries`` shape."""
    return spark.read.format("binaryFile").load(path_glob).select(
        F.col("path").alias("dict_path"), "content", F.col("modificationTime").alias("modified_at")
    )


def _flatten(path: str, content: bytes | None) -> list[dict]:
    data = content or b""
    row = dict.fromkeys(_COLUMNS)
    row.update(dictPath=path, rowKind="file", bom=data.startswith(UTF8_BOM), wellFormed=False)
    try:
        root = ET.fromstring(data)
    except (ET.ParseError, ValueError, LookupError):
        return [row]
    row.update(wellFormed=True, root=root.tag, fixType=root.get("type"), major=root.get("major"),
               minor=root.get("minor"), servicepack=root.get("servicepack"))
    rows = [row]
    if root.tag != "fix":
        return rows
    counter = [0]

    def walk(node, parent_ord: int, section: str) -> None:
        for seq, child in enumerate(node):
            if not isinstance(child.tag, str):
                continue
            counter[0] += 1
            ordn = counter[0]
            rows.append({
                **dict.fromkeys(_COLUMNS),
                "dictPath": path, "rowKind": "elem", "ord": ordn, "parentOrd": parent_ord, "seq": seq,
                "section": section, "elem": child.tag, "name": child.get("name"),
                "number": child.get("number"), "ftype": child.get("type"),
                "required": child.get("required"), "msgtype": child.get("msgtype"),
                "msgcat": child.get("msgcat"),
            })
            if child.tag != "value":
                walk(child, ordn, section)

    for sec in root:
        if isinstance(sec.tag, str) and sec.tag in SECTIONS:
            counter[0] += 1
            sec_ord = counter[0]
            rows.append({**dict.fromkeys(_COLUMNS), "dictPath": path, "rowKind": "section",
                         "ord": sec_ord, "parentOrd": 0, "seq": 0, "section": sec.tag, "elem": sec.tag})
            walk(sec, sec_ord, sec.tag)
    row["circular"] = sorted(_Members(rows).component_order()[1])
    return rows


class _Members:
    """What headers, messages, components and groups of one file hold, in document order."""

    def __init__(self, rows: list[dict]):
        self.below: dict[int, list[dict]] = {}
        for r in rows[1:]:
            self.below.setdefault(r["parentOrd"], []).append(r)
        self.sections = self.below.get(0, [])
        self.components: dict[str, list[dict]] = {}
        for component in self.children("components", "component"):
            self.components.setdefault(component["name"], []).extend(self.members(component))

    def children(self, section: str, kind: str) -> list[dict]:
        return [r for s in self.sections if s["section"] == section for r in self.below.get(s["ord"], []) if r["elem"] == kind]

    def members(self, owner: dict) -> list[dict]:
        return [r for r in self.below.get(owner["ord"], []) if r["elem"] in ("field", "component", "group")]

    def _used(self, members: list[dict]) -> Iterator[str]:
        """Components that the members hold, also inside groups."""
        for r in members:
            if r["elem"] == "component" and r["name"] in self.components:
                yield r["name"]
            elif r["elem"] == "group":
                yield from self._used(self.members(r))

    def component_order(self) -> tuple[list[str], set[str]]:
        """Components after all that they hold, and those that hold themselves, which have no place in it."""
        holds = {name: set(self._used(members)) for name, members in self.components.items()}
        circular: set[str] = set()
        while True:
            try:
                left = {name: held - circular for name, held in holds.items() if name not in circular}
                return list(TopologicalSorter(left).static_order()), circular
            except CycleError as error:
                circular.update(error.args[1])


def _layout(path: str, content: bytes | None) -> list[tuple]:
    """Rows of ``LAYOUT_SCHEMA`` for one file; a component that holds itself is left out."""
    rows = _flatten(path, content)
    if rows[0]["root"] != "fix":
        return []
    file, tags = _Members(rows), {}
    for r in file.children("fields", "field"):
        number = (r["number"] or "").strip()
        if number.isascii() and number.isdigit() and int(number) < 1 << 31:
            tags[r["name"]] = min(int(number), tags.get(r["name"], 1 << 31))
    expanded: dict[str, dict[int, tuple]] = {}

    def expand(members: list[dict], groups: tuple[int, ...] = ()) -> dict[int, tuple]:
        """tag -> (required, groups around it, is a counter); a tag keeps its first place."""
        found: dict[int, tuple] = {}
        for r in members:
            required, tag = (r["required"] or "N").strip().upper() == "Y", tags.get(r["name"])
            if r["elem"] == "component":
                for inner, (needed, around, counts) in expanded.get(r["name"], {}).items():
                    found.setdefault(inner, (required and needed, groups + around, counts))
            elif tag is not None:
                found.setdefault(tag, (required, groups, r["elem"] == "group"))
                if r["elem"] == "group":
                    for inner, (needed, around, counts) in expand(file.members(r), (*groups, tag)).items():
                        found.setdefault(inner, (required and needed, around, counts))
        return found

    for name in file.component_order()[0]:
        expanded[name] = expand(file.components[name])

    def layout(section: str, message: str | None, found: dict[int, tuple]) -> Iterator[tuple]:
        first: dict[tuple, int] = {}
        for tag, (_, around, _) in found.items():
            first.setdefault(around, tag)
        for at, (tag, (required, around, counts)) in enumerate(found.items()):
            yield (path, section, message, tag, required, list(around), counts, bool(around) and first[around] == tag,
                   first.get((*around, tag)) if counts else None, at)

    out = []
    for section in ("header", "trailer"):
        found = expand([r for s in file.sections if s["section"] == section for r in file.members(s)])
        if section == "trailer" and 10 not in found and all(r[3] != 10 for r in out):
            found[10] = (True, (), False)  # closes every message, whether or not the file says so
        out += layout(section, None, found)
    bodies: dict[str, list[dict]] = {}
    for message in file.children("messages", "message"):
        bodies.setdefault(message["msgtype"], []).extend(file.members(message))
    for message, members in bodies.items():
        out += layout("body", message, expand(members))
    return out


LAYOUT_SCHEMA = ("dictPath string, section string, msgType string, tag int, req boolean, groupPath array<int>, "
                 "isCounter boolean, isDelimiter boolean, delim int, sk int")


def _for_each_file(read: Callable[[str, bytes | None], list], columns: list[str]) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [r for path, content in zip(pdf["dict_path"], pdf["content"]) for r in read(path, content)]
            frame = pd.DataFrame(out, columns=columns, dtype=object)
            yield frame.where(frame.notna(), None)
    return run


def dictionary_elements(dictionaries: DataFrame) -> DataFrame:
    """One row per dictionary file (``rowKind='file'``) and per XML element below its sections."""
    return dictionaries.select("dict_path", "content").mapInPandas(_for_each_file(_flatten, _COLUMNS), ELEMENT_SCHEMA)


def dictionary_layouts(dictionaries: DataFrame) -> DataFrame:
    """Tags that each file allows in its header, its trailer and each message body, components expanded.

    A tag occurs once in each of them, at its first place (``sk``). The first member of a group
    is its delimiter, which the group's counter names as ``delim``. A member is required only
    where all that it stands in is required.
    """
    columns = [c.strip().split(" ")[0] for c in LAYOUT_SCHEMA.split(",")]
    return dictionaries.select("dict_path", "content").mapInPandas(_for_each_file(_layout, columns), LAYOUT_SCHEMA)
