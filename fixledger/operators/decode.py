"""Validate and decode FIX messages against dictionary layouts, one row at a time.

Input rows carry ``fixMessage``, ``charset`` and ``dictKey``. Each task checks its messages in
one pass against the dictionary side (expected BeginString, field names, per-message-type
layouts), which is broadcast. Nothing is shuffled: the decode is a map-only stage whatever the
data size, and a hot file or venue costs no more than any other. For use in SQL, the same
checks exist as an SQL function of column expressions.

Reasons, the first that applies: EMPTY, BAD_DELIMITER, TRUNCATED, MALFORMED,
VERSION_MISMATCH, BAD_BODY_LENGTH, BAD_CHECKSUM, UNKNOWN_MSG_TYPE, UNKNOWN_TAG,
DUPLICATE_TAG, MISSING_REQUIRED, BAD_GROUP. ``jsonData`` is null exactly when a reason is set.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fixledger.functions.framing import SOH_SQL, byte_sum_sql, tokens_sql
from fixledger.functions.messages import Field, Layout, decode_message
from fixledger.functions.text import IS_BLANK_SQL, json_quoted_sql, sql_literal
from fixledger.operators.dictionary import DecodePlan

FRAMING_REASONS = ("TRUNCATED", "MALFORMED", "BAD_BODY_LENGTH", "BAD_CHECKSUM")
KNOWN_REASONS = ("UNKNOWN_MSG_TYPE", "UNKNOWN_TAG")
# Reasons that stop a message before its fields can be listed.
UNPARSEABLE = ("EMPTY", "BAD_DELIMITER", "TRUNCATED", "MALFORMED")


@dataclass(frozen=True)
class CheckOptions:
    """Which checks apply. The defaults are strict; lenient decoding turns three off."""

    unknown_tags: bool = True
    body_length: bool = True
    checksum: bool = True

    @staticmethod
    def lenient() -> "CheckOptions":
        return CheckOptions(unknown_tags=False, body_length=False, checksum=False)


_LEVELS = "array<struct<c:int,d:int,n:int,seen:array<int>>>"


def _let(value: str, var: str, body: str) -> str:
    """Bind ``var`` to ``value`` once inside ``body`` (a one-element transform)."""
    return f"get(transform(array({value}), {var} -> {body}), 0)"


def _group_fold_sql(with_json: bool, with_paths: bool) -> str:
    """SQL folding a message's tokens through a stack of open repeating groups.

    Each open group keeps its counter tag, declared count, instances so far and the tags
    seen in the current instance. The fold flags BAD_GROUP, and can also emit the JSON
    text (groups as arrays of objects) and each token's instance path.
    """
    ok_prefix = "(x.d <= size(a.st) AND slice(transform(a.st, s -> s.c), 1, x.d) = x.g)"
    head = "slice(a.st, 1, greatest(x.d - 1, 0))"
    new_delim = "named_struct('c', l.c, 'd', l.d, 'n', l.n + 1, 'seen', array(x.tag))"
    new_member = "named_struct('c', l.c, 'd', l.d, 'n', l.n, 'seen', concat(l.seen, array(x.tag)))"
    levels = (f"CASE WHEN x.d = 0 THEN cast(array() as {_LEVELS}) "
              f"WHEN x.dl THEN concat({head}, array({new_delim})) "
              f"ELSE concat({head}, array({new_member})) END")
    pushed = ("IF(x.ct, concat(lv, array(named_struct('c', x.tag, 'd', x.cnt, 'n', 0, "
              "'seen', cast(array() as array<int>)))), lv)")
    bad_now = (f"(NOT {ok_prefix} OR (a.pend IS NOT NULL AND a.pend != x.tag) "
               "OR exists(pop, s -> s.n != s.d) "
               "OR (x.d > 0 AND NOT x.dl AND (l.n = 0 OR array_contains(l.seen, x.tag))) "
               "OR (x.ct AND x.cnt IS NULL))")
    is_open = "(x.dl AND x.d > 0)"
    if with_json:
        close = "array_join(transform(reverse(pop), s -> IF(s.n > 0, '}]', ']')), '')"
        opener = f"IF({is_open}, IF(l.n = 0, '{{', '}},{{'), '')"
        nc_before = f"IF({is_open}, false, a.nc OR size(pop) > 0)"
        field = f"concat(IF({nc_before}, ',', ''), x.k, ':', IF(x.ct, '[', x.v))"
        js = f"concat(a.js, {close}, {opener}, {field})"
    else:
        js = "a.js"
    pp = "concat(a.pp, array(transform(lv, s -> s.n)))" if with_paths else "a.pp"
    step = (f"named_struct('st', {pushed}, 'bad', {bad_now}, "
            f"'pend', IF(x.ct AND x.cnt > 0, x.delim, cast(null as int)), "
            f"'js', {js}, 'nc', NOT x.ct, 'pp', {pp})")
    step = _let(levels, "lv", step)
    step = _let("slice(a.st, x.d + 1, greatest(size(a.st) - x.d, 0))", "pop", step)
    step = _let("get(a.st, x.d - 1)", "l", step)
    init = (f"named_struct('st', cast(array() as {_LEVELS}), 'bad', false, 'pend', cast(null as int), "
            f"'js', '{{', 'nc', false, 'pp', cast(array() as array<array<int>>))")
    finish = ("named_struct('bad', a.bad OR a.pend IS NOT NULL OR exists(a.st, s -> s.n != s.d), "
              "'json', concat(a.js, array_join(transform(reverse(a.st), s -> IF(s.n > 0, '}]', ']')), ''), '}'), "
              "'paths', a.pp)")
    return (f"aggregate(__gtok, {init}, (a, x) -> CASE WHEN a.bad THEN a ELSE {step} END, a -> {finish})")


def _framing_steps(opts: CheckOptions) -> list[tuple[str, str]]:
    """Columns, as name and SQL, that cut ``fixMessage`` into tokens and check its frame."""
    prefix = f"substring(fixMessage, 1, length(fixMessage) - length(_last) - IF(endswith(fixMessage, {SOH_SQL}), 1, 0))"
    head = f"octet_length(encode(concat(get(_toks, 0), {SOH_SQL}, get(_toks, 1), {SOH_SQL}), charset))"
    declared = r"IF(get(_toks, 1) RLIKE '^9=[0-9]+\\z', try_cast(substr(get(_toks, 1), 3) AS int), null)"
    return [
        ("_blank", IS_BLANK_SQL),
        ("_pipe", f"NOT _blank AND instr(fixMessage, {SOH_SQL}) = 0 AND instr(fixMessage, '|') > 0"),
        ("_toks", f"CASE WHEN NOT _blank AND NOT _pipe THEN {tokens_sql()} END"),
        ("_last", "get(_toks, size(_toks) - 1)"),
        ("_trunc", r"NOT coalesce(_last RLIKE '^10=[0-9]{3}\\z', false)"),
        ("_malformed", "size(_toks) < 3 OR exists(_toks, t -> NOT t rlike '^[0-9]+=') "
         "OR substring_index(get(_toks, 0), '=', 1) != '8' OR substring_index(get(_toks, 1), '=', 1) != '9' "
         "OR substring_index(get(_toks, 2), '=', 1) != '35'"),
        ("_parsed", "coalesce(NOT (_blank OR _pipe OR _trunc OR _malformed), false)"),
        ("_msgType", "CASE WHEN _parsed THEN substr(get(_toks, 2), 4) END"),
        ("_begin", "CASE WHEN _parsed THEN substr(get(_toks, 0), 3) END"),
        ("_prefix", f"CASE WHEN _parsed AND {str(opts.body_length or opts.checksum)} THEN encode({prefix}, charset) END"),
        ("_badLen", f"CASE WHEN _parsed THEN NOT coalesce({declared} = octet_length(_prefix) - {head}, false) END"
         if opts.body_length else "false"),
        ("_bytes", "decode(_prefix, 'ISO-8859-1')"),
        ("_badSum", f"CASE WHEN _parsed THEN NOT coalesce(try_cast(substr(_last, 4) AS int) = {byte_sum_sql('_bytes')}, false) END"
         if opts.checksum else "false"),
    ]


def _message_steps(opts: CheckOptions, with_json: bool, with_paths: bool) -> list[tuple[str, str]]:
    """Columns that check a framed message against ``beginString``, ``layout`` and ``reqTags`` and decode it."""
    texts = ("get(_jk, i)", "get(_jv, i)") if with_json else ("''", "''")
    tokens = (
        f"transform(_tk, (x, i) -> named_struct('tag', x.tag, 'k', {texts[0]}, 'v', {texts[1]}, "
        "'g', coalesce(x.e.gp, cast(array() as array<int>)), 'd', coalesce(size(x.e.gp), 0), "
        "'dl', coalesce(x.e.dlm, false), 'ct', coalesce(x.e.ctr, false), 'delim', x.e.delim, "
        r"'cnt', IF(x.val RLIKE '^[0-9]+\\z', try_cast(x.val AS int), cast(null AS int))))")
    fold = _group_fold_sql(with_json, with_paths).replace("__gtok", f"({tokens})")
    steps = [
        ("_vm", "_parsed AND NOT coalesce(_begin = beginString, false)"),
        ("_tk0", "CASE WHEN _parsed THEN transform(_toks, t -> named_struct('tag', try_cast(substring_index(t, '=', 1) AS int), "
         "'val', substr(t, instr(t, '=') + 1))) END"),
        # One layout lookup per token; later checks read x.e.
        ("_tk", "transform(_tk0, x -> named_struct('tag', x.tag, 'val', x.val, 'e', element_at(layout, coalesce(x.tag, -1))))"),
        ("_tags", "transform(_tk, x -> x.tag)"),
        ("_umt", "layout IS NULL"),
        ("_ut", "exists(_tk, x -> x.tag IS NULL OR (x.tag != 10 AND x.e IS NULL))" if opts.unknown_tags else "false"),
        ("_top", "transform(filter(_tk, x -> coalesce(size(x.e.gp) = 0, false)), x -> x.tag)"),
        ("_dup", "size(array_distinct(_top)) < size(_top)"),
        ("_mr", "exists(reqTags, r -> r != 10 AND NOT array_contains(_tags, r))"),
        ("_groupish", "exists(_tk, x -> coalesce(x.e.ctr, false) OR coalesce(size(x.e.gp) > 0, false))"),
        ("_keys", "transform(_tk, (x, i) -> coalesce(x.e.name, cast(x.tag AS string), substring_index(get(_toks, i), '=', 1)))"),
        ("_clean", "coalesce(_parsed AND NOT (_vm OR _badLen OR _badSum OR _umt OR _ut OR _dup OR _mr), false)"),
        ("_foldNeeded", "_clean AND (_groupish OR size(array_distinct(_keys)) != size(_keys))"),
    ]
    if with_json:
        steps += [("_jk", f"CASE WHEN _foldNeeded THEN {json_quoted_sql('_keys')} END"),
                  ("_jv", f"CASE WHEN _foldNeeded THEN {json_quoted_sql('transform(_tk, x -> x.val)')} END")]
    steps += [
        ("_fold", f"CASE WHEN _foldNeeded THEN {fold} END"),
        ("reason", "CASE WHEN _blank THEN 'EMPTY' WHEN _pipe THEN 'BAD_DELIMITER' WHEN _trunc THEN 'TRUNCATED' "
         "WHEN _malformed THEN 'MALFORMED' WHEN _vm THEN 'VERSION_MISMATCH' WHEN _badLen THEN 'BAD_BODY_LENGTH' "
         "WHEN _badSum THEN 'BAD_CHECKSUM' WHEN _umt THEN 'UNKNOWN_MSG_TYPE' WHEN _ut THEN 'UNKNOWN_TAG' "
         "WHEN _dup THEN 'DUPLICATE_TAG' WHEN _mr THEN 'MISSING_REQUIRED' WHEN coalesce(_fold.bad, false) THEN 'BAD_GROUP' END"),
    ]
    if with_json:
        steps.append(("jsonData", "CASE WHEN reason IS NULL THEN CASE WHEN _fold IS NOT NULL THEN _fold.json "
                      "ELSE to_json(map_from_arrays(_keys, transform(_tk, x -> x.val))) END END"))
    if with_paths:  # without groups, every field sits outside any group
        steps.append(("_paths", "coalesce(_fold.paths, transform(_tk, x -> cast(array() AS array<int>)))"))
    return steps


def _with(df: DataFrame, steps: list[tuple[str, str]]) -> DataFrame:
    for name, sql in steps:
        df = df.withColumn(name, F.expr(sql))
    return df


#: Columns that ``classify`` adds, and those that it adds when asked.
_OUTCOME = {"reason": "string", "beginString": "string", "msgName": "string", "_begin": "string", "_msgType": "string",
            "_possDup": "boolean", "_unknown": "array<int>"}
_JSON, _FIELDS, _PATHS = {"jsonData": "string"}, {"_tags": "array<int>", "_values": "array<string>"}, {"_paths": "array<array<int>>"}
_ARROW = {"string": pa.string(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string()),
          "array<array<int>>": pa.list_(pa.list_(pa.int32()))}


def _known(plan: DecodePlan) -> dict[str, tuple[str | None, dict[str, Layout]]]:
    """BeginString and layouts by message type for each dictionary combination."""
    known = {r.dictKey: (r.beginString, {}) for r in plan.versions.select("dictKey", "beginString").collect()}
    for r in plan.layouts.select("dictKey", "msgType", "msgName", "layout", "reqTags").collect():
        fields = {str(tag): Field(tuple(map(str, e.gp or ())), bool(e.ctr), bool(e.dlm), None if e.delim is None else str(e.delim))
                  for tag, e in r.layout.items()}
        known[r.dictKey][1][r.msgType] = Layout(r.msgName, {str(tag): e.name for tag, e in r.layout.items()}, fields,
                                                frozenset(map(str, r.reqTags)) - {"10"})
    return known


def classify(df: DataFrame, plan: DecodePlan, opts: CheckOptions = CheckOptions(), *,
             with_json: bool = True, with_fields: bool = False, with_paths: bool = False,
             columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``reason`` and ``jsonData`` to rows with fixMessage/charset/dictKey.

    Also added are ``beginString`` (the expected one), ``msgName`` and helper columns, which start
    with ``_``: the BeginString and type found, whether the message may be a resend (43=Y) and the
    tags that fail UNKNOWN_TAG. On request these are the tags and values of every message that can
    be cut into fields, and the instance paths of the fields of decoded messages.

    ``columns`` names the columns to return, old and new. Jobs that need few should say so: each one is
    copied between Spark and the Python tasks.
    """
    added = _OUTCOME | (_JSON if with_json else {}) | (_FIELDS if with_fields or with_paths else {}) | (_PATHS if with_paths else {})
    kept = [c for c in df.columns if c not in added and (columns is None or c in columns)]
    added = {name: kind for name, kind in added.items() if columns is None or name in columns}
    df = df.select(*dict.fromkeys([*kept, "fixMessage", "charset", "dictKey"]))
    known = df.sparkSession.sparkContext.broadcast(_known(plan))
    checks = asdict(opts) | {"with_json": "jsonData" in added, "with_fields": with_fields or with_paths}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionaries = known.value
        for batch in batches:
            messages = zip(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("fixMessage", "charset", "dictKey")))
            rows = [decode_message(text, charset, *dictionaries.get(key, (None, {})), **checks) for text, charset, key in messages]
            found = [pa.array(map(attrgetter(name.lstrip("_")), rows), _ARROW[kind], size=len(rows)) for name, kind in added.items()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found], names=[*kept, *added])

    schema = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in added.items()))
    return df.mapInArrow(run, StructType([*df.select(*kept).schema.fields, *schema.fields]))


_LAYOUTS = ("map<string, struct<fields: array<struct<key: int, value: struct<name: string, req: boolean, "
            "gp: array<int>, ctr: boolean, dlm: boolean, delim: int>>>, required: array<int>>>")


def register_decoder(spark: SparkSession, name: str, plan: DecodePlan, dict_key: str,
                     opts: CheckOptions = CheckOptions()) -> None:
    """Make ``name(text)`` callable in SQL: the JSON of a FIX message, null where it fails a check.

    The function holds one dictionary combination of ``plan`` and works on any string column,
    with bytes counted in UTF-8. It is an SQL function of built-in expressions, the same ones
    that decode tables of messages, and lasts as long as the session.
    """
    layouts = plan.layouts.where(F.col("dictKey") == dict_key).select(
        "msgType", F.to_json(F.struct(F.map_entries("layout").alias("fields"), F.col("reqTags").alias("required"))).alias("layout"))
    known = "{" + ",".join(f"{json.dumps(r.msgType)}:{r.layout}" for r in layouts.collect()) + "}"
    version = plan.versions.where(F.col("dictKey") == dict_key).first()
    steps = [
        ("charset", "'UTF-8'"), *_framing_steps(opts),
        ("beginString", sql_literal(version.beginString) if version and version.beginString else "cast(null AS string)"),
        ("_layout", f"try_element_at(from_json({sql_literal(known)}, '{_LAYOUTS}'), _msgType)"),
        ("layout", "map_from_entries(_layout.fields)"), ("reqTags", "_layout.required"),
        *_message_steps(opts, True, False),
        # Spark moves no filter below a random value; there, it would compute all steps anew for each use of a column.
        ("_decoded", "IF(isnan(rand(0)), null, jsonData)"), ("result", "_decoded")]
    _register_steps(spark, name, steps, "result")


def _register_steps(spark: SparkSession, name: str, steps: list[tuple[str, str]], result: str) -> None:
    """Register ``name(fixMessage)``, which computes the columns in ``steps`` and returns ``result``.

    Each level of steps is a function that hands its columns on to the next one, so Spark
    computes every column once, as it does in a chain of projections.
    """
    kinds = {f.name: f.dataType.simpleString() for f in _with(spark.range(0).select(F.lit("").alias("fixMessage")), steps).schema}
    code, level, uses = dict(steps), {"fixMessage": 0}, {}
    for column, sql in steps:
        uses[column] = {word for word in re.findall(r"\w+", sql) if word in level}
        level[column] = 1 + max((level[u] for u in uses[column]), default=0)
    body, live = code[result], uses[result]
    for k in range(level[result] - 1, -1, -1):
        given = sorted(live)
        step = f"{name}_step{k + 1}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {step}({', '.join(f'{c} {kinds[c]}' for c in given)}) "
                  f"RETURNS {kinds[result]} RETURN {body}")
        body = f"{step}({', '.join(code[c] if level[c] == k and k else c for c in given)})"
        live = {u for c in given for u in (uses[c] if level[c] == k and k else {c})}
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(fixMessage STRING) RETURNS {kinds[result]} RETURN {body}")


def decoded_rows(classified: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the rows that decode."""
    return classified.where("reason is null").select(*columns)


def check_column(reason: Column, reasons: tuple[str, ...]) -> Column:
    """A single check's verdict: the row's reason when it is one of ``reasons``, else null."""
    return F.when(reason.isin(*reasons), reason)
