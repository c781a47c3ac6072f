"""Hard negatives: rows of another label that score close to an anchor's positives.

Anchors that point the same way form clusters. For a cluster, the candidates are sorted once by
the highest inner product that any member could have with them, which follows from their length
and their angle to the cluster's centre. Every member walks this list and stops as soon as the
bound shows that nothing better can follow. The results are exact.

Anchors and candidates meet in a grid of cells of bounded size, so memory doesn't depend on the
size of a label, of a cluster or of the table.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixledger.llm.stored import stored

#: Anchors and candidates in a cell of the grid.
ANCHORS, CANDIDATES = 8192, 8192
#: Members of an average cluster, and rounds in which centres move to the middle of their members.
MEMBERS, ROUNDS = 64, 3
#: Anchors that walk a list side by side, and candidates in a step.
ABREAST, STEP = 128, 512
#: Beyond all scores; inner products must stay within it.
_END = 1 << 62


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.tolist()).astype(np.int64)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def _clustered(anchors: pd.DataFrame) -> pd.DataFrame:
    """The anchors of a group with the cluster of each."""
    points, _ = _directions(_matrix(anchors["vector"]))
    centres = points[:: max(1, min(MEMBERS, len(points)))]
    for _ in range(ROUNDS):
        nearest = (points @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = sums / np.maximum(np.sqrt((sums**2).sum(1)), 1e-300)[:, None]
    return anchors.assign(cluster=nearest)


class _Candidates:
    """Candidates of one cell, sorted anew for each cluster of anchors."""

    def __init__(self, held: pd.DataFrame):
        self.ids, self.labels, self.vectors = held["id"].to_numpy(), held["label"].to_numpy(), _matrix(held["vector"])
        self.points, self.lengths = _directions(self.vectors)
        self.largest = float(np.abs(self.vectors).max()) * self.vectors.shape[1]

    def shared_list(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Candidates by their highest possible inner product with a member of length 1, and that product."""
        points, lengths = _directions(members)
        centre = points.sum(0)
        centre /= max(np.sqrt((centre**2).sum()), 1e-300)
        width = np.arccos(np.clip(points[lengths > 0] @ centre, -1, 1)).max(initial=0)
        angles = np.arccos(np.clip(self.points @ centre, -1, 1))
        reach = self.lengths * (np.cos(np.maximum(angles - width, 0)) + 1e-6)  # more than rounding can take away
        order = np.argsort(-reach)
        return order, reach[order]

    def walk(self, anchors: pd.DataFrame, shared: tuple[np.ndarray, np.ndarray], k: int, same_label: bool) -> pd.DataFrame:
        """The ``k`` best candidates within each range of scores that the anchors ask for."""
        order, reach = shared
        asked, ids, labels = _matrix(anchors["vector"]), anchors["id"].to_numpy(), anchors["label"].to_numpy()
        ranges = [(row, r["name"], r["low"], r["high"]) for row, all_of in enumerate(anchors["ranges"]) for r in all_of]
        of, names, low, high = np.array(ranges, np.int64).T
        # products of whole numbers are exact in floating point while all sums stay below 2**53
        kind = np.float64 if float(np.abs(asked).max()) * self.largest < 2**53 else np.int64
        asked, lengths = asked.astype(kind), _directions(asked)[1]
        need, best, live, hits = low.copy(), np.full((len(of), k), -_END), np.arange(len(of)), []
        for at in range(0, len(order), STEP):
            live = live[need[live] <= lengths[of[live]] * reach[at]]
            if not len(live):
                break
            part = order[at : at + STEP]
            rows, row_of = np.unique(of[live], return_inverse=True)
            scores = (asked[rows] @ self.vectors[part].astype(kind).T).astype(np.int64)[row_of]
            fits = ((labels[of[live], None] == self.labels[part]) == same_label) & (ids[of[live], None] != self.ids[part])
            fits &= (scores >= need[live, None]) & (scores <= high[live, None])
            top = np.concatenate([best[live], np.where(fits, scores, -_END)], 1)
            best[live] = -np.partition(-top, k - 1, axis=1)[:, :k]
            need[live] = np.maximum(need[live], best[live].min(1))
            one, two = np.nonzero(fits & (scores >= need[live, None]))
            hits.append(np.stack([ids[of[live[one]]], names[live[one]], self.ids[part[two]], scores[one, two], need[live[one]]], 1))
        found = pd.DataFrame(np.concatenate(hits) if hits else np.empty((0, 5), np.int64), columns=["anchor", "name", "id", "score", "need"])
        found = found.sort_values(["anchor", "name", "score", "id"], ascending=[True, True, False, True])
        return found.groupby(["anchor", "name"]).head(k)[["anchor", "name", "id", "score"]]


def _search(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor, name, rank, id, score``: the ``k`` best rows for each of an anchor's ``ranges`` of scores."""
    wide, high = (max(1, ceil(x.count() / size)) for x, size in ((rows, CANDIDATES), (anchors, ANCHORS)))

    def walk(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c: pd.Series(dtype="int64") for c in ("anchor", "name", "id", "score")})]
        if len(asked) and len(held):
            candidates = _Candidates(held)
            for _, members in asked.groupby("cluster"):
                shared = candidates.shared_list(_matrix(members["vector"]))
                for at in range(0, len(members), ABREAST):
                    found.append(candidates.walk(members.iloc[at : at + ABREAST], shared, k, same_label))
        return pd.concat(found)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = anchors.withColumn("column", every(wide)).groupBy("group", "column")
    held = (rows.withColumn("column", F.pmod(F.xxhash64("id"), F.lit(wide)).cast("int"))
            .withColumn("group", every(high)).groupBy("group", "column"))
    found = asked.cogroup(held).applyInPandas(walk, "anchor long, name long, id long, score long")
    best = Window.partitionBy("anchor", "name").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, k: int = 10, positives: int = 5, low: int = 30, high: int = 90) -> DataFrame:
    """The ``k`` hardest negatives for each positive of each anchor.

    ``rows`` have ``id, label, vector`` with whole numbers; ``anchors`` are some of them, given by ``id``.
    An anchor's positives are the ``positives`` other rows of its label with the highest inner
    products; its negatives for one of them are rows of other labels whose products lie between
    ``low`` and ``high`` hundredths of the positive's. Equal products go to the smaller ``id``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, with
    ranks from 1. Rows take no part if anything in them is null or their vector is empty or of
    another length than most. Of rows that share an ``id``, the one with the smallest label and
    vector counts. An anchor without positives, or only with negative products, has no result.
    """
    rows = rows.where("id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    rows = rows.groupBy("id").agg(F.min(F.struct(F.col("label").cast("long"), F.col("vector").cast("array<long>"))).alias("row")).select("id", "row.*")
    rows = stored(rows.toDF("id", "label", "vector"), "labelled-vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (sizes["size"] if sizes else 0))

    chosen = rows.join(anchors.select("id").distinct(), "id", "left_semi")
    groups = max(1, ceil(chosen.count() / ANCHORS))
    chosen = chosen.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    clusters = stored(chosen.groupBy("group").applyInPandas(_clustered, "id long, label long, vector array<long>, group int, cluster long"), "anchor-clusters")

    anything = F.array(F.struct(F.col("id").alias("name"), F.lit(-_END).alias("low"), F.lit(_END).alias("high")))
    close = stored(_search(clusters.withColumn("ranges", anything), rows, positives, True)
                   .select(F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    exact = "cast(positive_score as decimal(20))"
    wanted = F.struct(F.col("positive_id").alias("name"), F.expr(f"({low} * {exact} + 99) div 100").alias("low"),
                      F.expr(f"({high} * {exact}) div 100").alias("high"))
    ranges = close.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(wanted).alias("ranges"))
    found = _search(clusters.join(ranges, "id"), rows, k, False)
    return (found.select(F.col("anchor").alias("anchor_id"), F.col("name").alias("positive_id"), "rank",
                         F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(close, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding, with vectors in steps of 1/256.

    The labels of every seventh row are moved on by one, as labels from a weak labeller would be.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(finite).select(
        F.col("vec_id").alias("id"), F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return hard_negatives(rows, rows.where("id % 100 = 0"))
