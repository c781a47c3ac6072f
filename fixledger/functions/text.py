"""Text helpers: blank detection, control-character trimming, glob patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SOH = "\x01"

# Characters U+0000 to U+0020: what counts as white space for blank messages and
# for trimming profile settings (space, tab and SOH included).
_CONTROL_CLASS = r"[\x00-\x20]"


#: ``is_blank`` of the column ``fixMessage``, as SQL.
IS_BLANK_SQL = r"(fixMessage IS NULL OR fixMessage RLIKE '^[\\x00-\\x20]*\\z')"


def is_blank(c: Column) -> Column:
    """True when the message is null or holds only characters U+0000..U+0020."""
    return c.isNull() | c.rlike(rf"^{_CONTROL_CLASS}*\z")


def sql_literal(text: str) -> str:
    """The text as a string in SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_controls(c: Column) -> Column:
    """Strip U+0000..U+0020 from both ends; null becomes the empty string."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), rf"^{_CONTROL_CLASS}+|{_CONTROL_CLASS}+\z", "")


def trim_text(s: str | None) -> str:
    """Driver-side twin of :func:`trim_controls` for single profile values."""
    if s is None:
        return ""
    return s.strip("".join(chr(i) for i in range(0x21)))


def glob_to_regex(pattern: str, *, whole_path: bool) -> str:
    """Translate a shell glob into an anchored Java regex.

    ``*`` matches any run and ``?`` one character; neither crosses ``/`` when
    ``whole_path`` is true (folder globs), as a file system listing would.
    """
    any_run = "[^/]*" if whole_path else ".*"
    one = "[^/]" if whole_path else "."
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(any_run)
        elif ch == "?":
            out.append(one)
        else:
            out.append(re.escape(ch))
    return "".join(out)


def folder_glob_regex(source_path: str) -> str:
    """Regex for files directly inside the folders a ``source_path`` glob names."""
    base = source_path.rstrip("/")
    return "^" + glob_to_regex(base, whole_path=True) + "/[^/]+$"


def name_glob_regex(file_glob: str) -> str:
    """Regex for a file-name glob such as ``*.log`` applied to the last path segment."""
    return "^" + glob_to_regex(file_glob, whole_path=False) + r"\z"


def base_name(path: Column) -> Column:
    """Last path segment with spaces written ``%20``, as file listings report names."""
    return F.replace(F.regexp_extract(path, r"([^/\\]*)$", 1), F.lit(" "), F.lit("%20"))


def json_quoted_sql(array_sql: str) -> str:
    """SQL for an array of JSON string literals (quotes included) from an array of strings.

    One JSON serialisation per row: ``to_json`` of the whole array, then a split on the
    ``","`` separators, which cannot occur inside an escaped string. The input array
    must be non-empty and hold no nulls.
    """
    return (
        "transform(split(regexp_extract(to_json({a}), '(?s)^\\\\[\"(.*)\"\\\\]$', 1), '\",\"'), "
        "s -> concat('\"', s, '\"'))"
    ).format(a=array_sql)
