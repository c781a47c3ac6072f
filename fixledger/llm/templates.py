"""Lines and sentences that recur across documents, found with a tree of templates.

A line runs down a tree of fixed depth: by its number of tokens, by its leading tokens, and by
the rest of its tokens in ``PARTS`` parts. At the last level one part at a time stands for
anything, and digits always stand for any number. So lines that differ only in a name, a date
or a counter share a template. The first document with a template keeps its line, and later
documents lose theirs.

What is left then runs down the same tree sentence by sentence. This finds passages that stand
inside other lines, or whose copies have words added or missing elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixledger.llm.stored import stored

#: Leading tokens that must be equal, and parts of the rest, one of which may differ.
LEADING, PARTS = 3, 5
#: Shorter lines recur by chance: they must be equal and occur this often to count as templates.
SHORT_TOKENS, SHORT_LINES = 8, 10


#: All that a line is split at, as characters to trim.
_SPACE = " \t\n\x0b\f\r"
#: A sentence of ``SHORT_TOKENS`` or more tokens, with the white space after it.
_LONG_SENTENCE = rf"(?<!\S)((?:\S*[^\s.!?]\s++){{{SHORT_TOKENS - 1}}}(?:[^\n]*?[.!?]\s++|[^\n]*+))"


def _pieces(line: Column) -> Column:
    """The long sentences of a line and the runs of short ones between them; together they are the line."""
    return F.split(F.regexp_replace(line, _LONG_SENTENCE, "\n$1\n"), "\n")


def _templates(units: DataFrame) -> DataFrame:
    """``doc_id, line, unit, short, leaf, templates`` for each row of ``doc_id, line, unit`` that is not blank."""
    read = units.select("doc_id", F.xxhash64("line").alias("line"), F.xxhash64("unit").alias("unit"),
                        F.split(F.trim(F.regexp_replace("unit", "[0-9]+", "0"), F.lit(_SPACE)), r"\s+").alias("tokens"))
    read = read.where(F.col("tokens")[0] != "").withColumn("size", F.size("tokens"))

    rest = F.greatest(F.col("size") - LEADING, F.lit(0))

    def part(k: int):
        start, end = (F.floor(rest * j / PARTS).cast("int") for j in (k, k + 1))
        return F.xxhash64(F.slice("tokens", start + (LEADING + 1), end - start))

    hashed = read.select(
        "doc_id", "line", "unit", (F.col("size") < SHORT_TOKENS).alias("short"), F.xxhash64("tokens").alias("whole"),
        F.xxhash64("size", F.slice("tokens", 1, LEADING)).alias("leaf"), *(part(k).alias(f"part{k}") for k in range(PARTS)))
    wild = [F.xxhash64("leaf", F.lit(k), *(f"part{j}" for j in range(PARTS) if j != k)) for k in range(PARTS)]
    return hashed.select("doc_id", "line", "unit", "short", F.when(F.col("short"), F.col("whole")).otherwise(F.col("leaf")).alias("leaf"),
                         F.when(F.col("short"), F.array("whole")).otherwise(F.array(*wild)).alias("templates"))


def _recurring(units: DataFrame) -> DataFrame:
    """``doc_id, unit`` of the units (rows of ``_templates``) that an earlier document has.

    Only units that share their leaf with another document go on to the last level of the tree.
    """
    shared = units.groupBy("leaf").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("leaf")
    places = stored(units.join(shared, "leaf", "left_semi").select("doc_id", "unit", "short", F.explode("templates").alias("template")), "line-places")
    known = (places.groupBy("template", "short").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
             .where((F.col("first") < F.col("last")) & (~F.col("short") | (F.col("n") >= SHORT_LINES))).select("template", "first"))
    return (places.join(stored(known, "line-templates"), "template").where(F.col("doc_id") > F.col("first"))
            .select("doc_id", "unit").distinct())


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the lines and long sentences removed from ``text`` that an earlier document has.

    ``n_lines`` and ``n_dropped`` are added, in place of columns of these names; a line that
    keeps some of its sentences is not counted as dropped. Of the documents with a template,
    the one with the smallest ``doc_id`` keeps its line or sentence. Rows that share a
    ``doc_id`` count as one document. Blank lines always stay. A null text stays null
    and has no lines; a text may become empty where all its lines are known from before.
    """
    taken = {c.lower() for c in docs.columns}
    in_lines, in_parts, kept_lines = ("_" * len(max(taken, key=len)) + name for name in ("lines", "parts", "kept"))
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    whole = stored(_recurring(stored(_templates(lines.withColumn("unit", F.col("line"))), "lines")), "recurring-lines")
    sentences = _templates(lines.select("doc_id", "line", F.explode(_pieces(F.col("line"))).alias("unit"))).where("not short")
    left = sentences.join(whole.withColumnRenamed("unit", "line"), ["doc_id", "line"], "left_anti")
    parts = _recurring(stored(left, "sentences"))
    dropped = (whole.withColumn("part", F.lit(False)).union(parts.withColumn("part", F.lit(True)))
               .groupBy("doc_id").agg(F.collect_set(F.when(~F.col("part"), F.col("unit"))).alias(in_lines),
                                      F.collect_set(F.when(F.col("part"), F.col("unit"))).alias(in_parts)))

    def shortened(line: Column) -> Column:
        """The line without its dropped sentences, or null where nothing is left of it."""
        pieces = _pieces(line)
        kept = F.filter(pieces, lambda piece: ~F.array_contains(in_parts, F.xxhash64(piece)))
        rest = F.rtrim(F.array_join(kept, ""), F.lit(_SPACE))
        return F.when(F.size(kept) == F.size(pieces), line).when(rest != "", rest)

    split = F.split("text", "\n")
    kept = F.filter(split, lambda line: ~F.array_contains(in_lines, F.xxhash64(line)))
    kept = F.when(F.size(in_parts) == 0, kept).otherwise(F.filter(F.transform(kept, shortened), lambda line: line.isNotNull()))
    return (docs.join(dropped, "doc_id", "left").withColumn(kept_lines, F.when(F.col(in_lines).isNotNull(), kept))
            .withColumns({"n_lines": F.greatest(F.coalesce(F.size(split), F.lit(0)), F.lit(0)),
                          "n_dropped": F.when(F.col(kept_lines).isNull(), 0).otherwise(F.size(split) - F.size(kept_lines)),
                          "text": F.when(F.col(kept_lines).isNull(), F.col("text")).otherwise(F.array_join(kept_lines, "\n"))})
            .select(*docs.drop("n_lines", "n_dropped").columns, "n_lines", "n_dropped"))
