"""FIX framing as column expressions: tokens, tags, body length and checksum.

Everything is built from Spark SQL built-ins so it stays in the JVM. Byte counts use the
text encoded in the file's charset, so multi-byte characters count as the wire does.
"""

from __future__ import annotations

SOH_SQL = "chr(1)"

# Tokens: split at SOH, one trailing empty token dropped, and the value of tag 96
# (RawData) re-joined until it spans the byte count stated by the preceding tag 95.
_SPLIT_SQL = f"split(fixMessage, {SOH_SQL}, -1)"
_DROP_TRAILING_SQL = (
    f"CASE WHEN get(__raw, size(__raw) - 1) = '' THEN slice(__raw, 1, size(__raw) - 1) ELSE __raw END"
)
_RAWDATA_SQL = f"""
aggregate(__raw2,
  named_struct('t', cast(array() as array<string>), 'need', 0, 'p95', cast(null as int)),
  (a, x) -> CASE
    WHEN a.need > 0 THEN named_struct(
      't', concat(slice(a.t, 1, size(a.t) - 1), array(concat(get(a.t, size(a.t) - 1), {SOH_SQL}, x))),
      'need', a.need - octet_length(encode(x, charset)) - 1, 'p95', a.p95)
    WHEN x LIKE '96=%' AND a.p95 IS NOT NULL THEN named_struct(
      't', concat(a.t, array(x)), 'need', a.p95 - octet_length(encode(substr(x, 4), charset)),
      'p95', cast(null as int))
    WHEN x LIKE '95=%' THEN named_struct(
      't', concat(a.t, array(x)), 'need', 0, 'p95', try_cast(substr(x, 4) as int))
    ELSE named_struct('t', concat(a.t, array(x)), 'need', 0, 'p95', a.p95)
  END,
  a -> a.t)
"""


def tokens_sql() -> str:
    """SQL for the token array of column ``fixMessage`` (with ``charset`` in scope)."""
    raw = _SPLIT_SQL
    raw2 = _DROP_TRAILING_SQL.replace("__raw", f"({raw})")
    rejoin = _RAWDATA_SQL.replace("__raw2", f"({raw2})")
    return (
        f"CASE WHEN instr(fixMessage, concat({SOH_SQL}, '95=')) > 0 OR startswith(fixMessage, '95=') "
        f"THEN {rejoin} ELSE {raw2} END"
    )


# For bit i, the Latin-1 characters (bytes) whose bit i is clear; deleting them with
# translate leaves one character per byte that has the bit set.
_CLEAR_BIT = tuple("".join(f"\\u{v:04x}" for v in range(256) if not (v >> i) & 1) for i in range(8))


def byte_sum_sql(latin: str) -> str:
    """SQL for the sum of all bytes of a value modulo 256.

    ``latin`` holds the bytes as Latin-1 text (one character per byte); for each bit, a
    ``translate`` that deletes the bytes without it counts the bytes with it, and the
    sum is the weighted total of those counts.
    """
    counts = (f"{1 << i} * length(translate({latin}, '{clear}', ''))" for i, clear in enumerate(_CLEAR_BIT))
    return f"pmod({' + '.join(counts)}, 256)"
