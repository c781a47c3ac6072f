"""Exact duplicates: documents with the same text but for white space.

Texts are grouped by a 128-bit hash of their content. The contents of groups with more than one
member are then compared byte by byte, so two texts that only share a hash are never taken for
copies. Equal contents are merged before they are moved, which keeps a text with very many
copies as cheap as any other.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixledger.llm.stored import stored
from fixledger.session import broadcast_if_small

#: What does not count as content.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Groups with more than this share of all rows are joined apart; there can't be more than its inverse.
LARGE_SHARE = 0.001


def content(text: Column) -> Column:
    """The text without its white space; a null text has an empty content."""
    return reduce(lambda rest, space: F.replace(rest, F.lit(space), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs``.

    Documents with equal contents form a group. The one with the longest original text stays,
    and of equally long ones that with the smallest ``doc_id`` (null before all others); its id
    is the group's ``keep_id``. ``group_size`` counts rows. Rows that share a ``doc_id`` stay or
    go together if their contents are equal. A null text counts as an empty one, and empty texts
    are copies of each other. ``text_sha256`` is the digest of the content. Other columns play
    no part. ``digest`` hashes the contents; a weak one costs time, but gives the same groups.
    """
    read = (docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"), content(F.col("text")).alias("content"))
            .withColumn("digest", digest(F.col("content"))))
    columns = ["doc_id", "n_chars", F.sha2("content", 256).alias("text_sha256")]
    rows = stored(read.select(*columns, F.col("digest").alias("group")), "content-hashes")

    repeated = stored(rows.groupBy("group").count().where("count > 1").select(F.col("group").alias("digest")), "repeated-hashes")
    contents = read.join(broadcast_if_small(repeated), "digest", "left_semi").select("digest", "content").distinct()
    collisions = stored(contents.groupBy("digest").count().where("count > 1").select("digest", F.lit(True).alias("collides")), "hash-collisions")
    if not collisions.isEmpty():  # there, the content itself names the group
        named = F.when(F.col("collides"), F.concat(F.lit("="), "content")).otherwise(F.col("digest"))
        rows = stored(read.join(broadcast_if_small(collisions), "digest", "left").select(*columns, named.alias("group")), "contents")

    groups = stored(rows.groupBy("group").agg(F.count("*").alias("group_size"), F.min(F.struct(-F.col("n_chars"), "doc_id")).alias("best"))
                    .select("group", "group_size", F.col("best.doc_id").alias("keep_id")), "copy-groups")
    large = groups.where(F.col("group_size") > F.lit(LARGE_SHARE * rows.count()))
    joined = (rows.join(F.broadcast(large), "group")
              .unionByName(rows.join(F.broadcast(large), "group", "left_anti").join(groups, "group")))
    return joined.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
