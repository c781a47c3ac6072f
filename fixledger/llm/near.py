"""Near-duplicate documents: bottom-k sketches find candidates, full sets confirm them.

A document is its set of word shingles, and one hash function gives every shingle its place.
A sketch retains the lowest values, taken from each of ``BANDS`` equal parts of the hash range
so that each part can be compared alone. The retained values of a part together are the key of
an inverted list, which keeps frequent shingles from making long lists. Two documents with a
similarity of 0.8 share a given list with a chance of one half, and miss all of them with one
of about 1e-10.

Documents in one list are not compared all with all. First each is compared with two members
of the list, which joins most of every group. Only documents that are still in different
components after that are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixledger.llm.stored import stored
from fixledger.llm.words import mix, shingle_set, word_hashes
from fixledger.operators.components import components
from fixledger.session import broadcast_if_small

#: Parts of the hash range, and values retained from each.
BANDS, RETAINED = 32, 3
#: Similar documents share half of their lists; fewer than one in so many happens once in ten million links.
LISTS_PER_COMMON = 12
#: Hundredths by which the similarity of sketches may fall short of that of the full sets: five deviations.
SLACK = 20


def _retained(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The retained values of a sorted set, one row per part, and which of them exist."""
    borders = np.searchsorted(shingles, np.arange(BANDS, dtype=np.uint64) << np.uint64(64 - 5))
    ends = np.append(borders[1:], len(shingles))
    at = borders[:, None] + np.arange(RETAINED)
    real = at < ends[:, None]
    return np.where(real, shingles[np.minimum(at, len(shingles) - 1)], np.uint64(0)), real


def _keys(shingles: np.ndarray) -> np.ndarray:
    """The inverted lists that a set belongs to: one for each part with any value."""
    values, real = _retained(shingles)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.T:
        key = mix(key + column)
    return key[real[:, 0]]


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _list_keys(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for found in word_hashes(batch["text"].tolist()):
                s = shingle_set(found, words)
                if not len(s):
                    rows.append((0, None, []))
                    continue
                digest = f"{int(np.bitwise_xor.reduce(mix(s))):016x}{int(np.add.reduce(mix(s ^ np.uint64(77)))):016x}"
                rows.append((len(s), digest, _signed(_keys(s))))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "keys"]).assign(doc_id=batch["doc_id"].to_numpy())[
                ["doc_id", "n_shingles", "digest", "keys"]]

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_shingles long, digest string, keys array<long>")


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(found, words) for found in word_hashes(batch["text"].tolist())]
            kept = [_signed(values[real]) for values, real in map(_retained, sets)]
            yield pd.DataFrame({"node": batch["node"], "sketch": kept, "shingles": [_signed(s) for s in sets]})

    return docs.mapInPandas(run, "node long, sketch array<long>, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a, b``) whose sets are similar: sketches rule most others out, full sets decide."""
    def joined(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
        one, two = (sets.select(F.col("node").alias(side), F.col(column).alias(f"of_{side}")) for side in "ab")
        return (pairs.join(one, "a").join(two, "b")
                .select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("shared"),
                        F.size("of_a").alias("size_a"), F.size("of_b").alias("size_b")))

    likely = stored(joined(pairs, sets, "sketch").where(100 * F.col("shared") >= (percent - SLACK) * F.least("size_a", "size_b"))
                    .select("a", "b"), "likely-links")
    nodes = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    exact = joined(likely, sets.join(broadcast_if_small(nodes), "node", "left_semi"), "shingles")
    return stored(exact.where(100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared")))
                  .select("a", "b"), "links")


def _saved(labels: DataFrame) -> DataFrame:
    return stored(labels, "components")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked where their sets of ``words``-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths. ``component_id`` is the smallest ``doc_id`` that links
    lead to, and the document with that id is ``kept``. A text with fewer words is one shingle;
    one that is null or has no words is linked with nothing. Rows that share a ``doc_id`` are
    one document, linked through each of its texts. Other columns play no part.
    """
    found = stored(_list_keys(docs, words), "shingle-keys")
    nodes = stored(found.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node")), "shingle-sets")
    members = (found.select("digest", "doc_id", "n_shingles", "keys").join(nodes, "digest").where("doc_id = node")
               .select("node", "n_shingles", "keys").distinct())
    lists = members.select("node", "n_shingles", F.explode("keys").alias("key"))
    shared = lists.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key")
    lists = stored(lists.join(shared, "key"), "inverted-lists")
    candidates = lists.select("node").distinct()
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(broadcast_if_small(candidates), "node")
    sets = stored(_full_sets(texts, words), "candidate-sets")

    def of_like_size(a: Column, b: Column) -> Column:
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    member, by_hash = F.struct("node", "n_shingles"), F.xxhash64("node", "key")
    pivots = lists.groupBy("key").agg(F.array(F.min_by(member, by_hash), F.max_by(member, by_hash)).alias("pivots"))
    met = (lists.join(pivots, "key").withColumn("pivot", F.explode("pivots"))
           .where((F.col("node") != F.col("pivot.node")) & of_like_size(F.col("n_shingles"), F.col("pivot.n_shingles")))
           .select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct())
    links = _confirmed(met, sets, percent)
    labels = components(candidates, links, _saved)

    grouped = (lists.join(labels, "node").groupBy("node", "n_shingles", "component").agg(F.sort_array(F.collect_list("key")).alias("keys")))
    grouped = stored(grouped.join(sets.select("node", "sketch"), "node"), "labelled-lists")
    common = F.array_intersect("one.keys", "two.keys")
    one = grouped.withColumn("key", F.explode("keys")).alias("one")
    two = grouped.withColumn("key", F.explode("keys")).alias("two")
    apart = one.join(two, (F.col("one.key") == F.col("two.key")) & (F.col("one.node") < F.col("two.node"))
                     & (F.col("one.component") != F.col("two.component"))
                     & of_like_size(F.col("one.n_shingles"), F.col("two.n_shingles"))
                     & (LISTS_PER_COMMON * F.size(common) >= F.least(F.size("one.keys"), F.size("two.keys")))
                     & (F.array_min(common) == F.col("one.key"))
                     & (100 * F.size(F.array_intersect("one.sketch", "two.sketch"))
                        >= (percent - SLACK) * F.least(F.size("one.sketch"), F.size("two.sketch"))))
    links = links.union(_confirmed(apart.select(F.col("one.node").alias("a"), F.col("two.node").alias("b")), sets, percent))
    groups = stored(nodes.join(components(candidates, links, _saved), "node", "left")
                    .select("digest", F.coalesce("component", "node").alias("component_id")), "duplicate-groups")
    return (found.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
