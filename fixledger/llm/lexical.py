"""Ranked lexical search: the best documents for each item of a fixed set of queries.

Documents are reduced to how often they hold the terms that any item has. Such vectors, most
frequent term first, share the paths of a trie. A node knows the largest count of each term and
the smallest length norm below it, which bounds the score of every document there. For each
item, a depth-first search takes the most promising branch first and leaves out those that
can't reach the best documents found so far. Each task builds trees of bounded size over the
documents it reads, and hands on only its best documents for each item.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixledger.llm.stored import stored
from fixledger.llm.words import PUNCTUATION, word_hashes

#: Characters of items that are searched for in one pass over the documents.
PASS_CHARS = 400_000
#: Counts (documents times terms) in a tree, terms in its longest path, and documents in a leaf.
TREE_COUNTS, DEPTH, LEAF = 16_000_000, 24, 64


class DocumentTree:
    """A trie over term vectors; ``counts`` has a row per document and a column per term, frequent ones first."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, counts: np.ndarray):
        rows, terms = np.nonzero(counts)
        step = np.arange(len(rows)) - np.searchsorted(rows, rows)
        paths = np.full((len(ids), DEPTH), counts.shape[1], np.int32)
        paths[rows[step < DEPTH], step[step < DEPTH]] = terms[step < DEPTH]
        order = np.lexsort(paths.T[::-1])
        self.ids, self.norms, self.counts, paths = ids[order], norms[order], counts[order], paths[order]
        self.spans, self.children = [(0, len(ids))], [[]]
        open_nodes = [(0, 0)]
        while open_nodes:
            node, depth = open_nodes.pop()
            for start, end, deeper in self._split(paths, *self.spans[node], depth):
                self.children[node].append(len(self.spans))
                open_nodes.append((len(self.spans), deeper))
                self.spans.append((start, end))
                self.children.append([])
        self.most = np.stack([self.counts[a:b].max(0) for a, b in self.spans])
        self.least_norm = np.array([self.norms[a:b].min() for a, b in self.spans])

    @staticmethod
    def _split(paths: np.ndarray, start: int, end: int, depth: int) -> list[tuple[int, int, int]]:
        """The branches below a node; small ones next to each other share a leaf."""
        while depth < DEPTH and end - start > LEAF:
            borders = start + 1 + np.flatnonzero(np.diff(paths[start:end, depth]))
            depth += 1
            if len(borders):
                branches = [(start, start)]
                for a, b in zip([start, *borders], [*borders, end]):
                    if b - branches[-1][0] <= LEAF:
                        branches[-1] = (branches[-1][0], b)
                    else:
                        branches.append((a, b))
                return [(int(a), int(b), depth) for a, b in branches if a < b]
        return []

    @staticmethod
    def _scores(counts: np.ndarray, norms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        counts = counts.astype(np.int64)
        return (weights * (1_000_000_000 * counts // (1000 * counts + 8 * norms[:, None]))).sum(1)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` best of ``best`` (rows of score and id, best first) and the documents here."""
        bounds = self._scores(self.most[:, terms], self.least_norm, weights)
        nodes = [0]
        while nodes:
            node = nodes.pop()
            needed = max(best[k - 1, 0], 1) if len(best) == k else 1
            if bounds[node] < needed:
                continue
            if self.children[node]:
                nodes += sorted(self.children[node], key=bounds.__getitem__)
                continue
            a, b = self.spans[node]
            scores = self._scores(self.counts[a:b, terms], self.norms[a:b], weights)
            good = scores >= needed
            if good.any():
                best = np.concatenate([best, np.stack([scores[good], self.ids[a:b][good]], 1)])
                best = best[np.lexsort((best[:, 1], -best[:, 0]))[:k]]
        return best


def _vectors(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: how often a document has each of the ``known`` terms (sorted hashes)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for found in word_hashes(batch["text"].tolist(), PUNCTUATION):
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                rows.append((len(found), *np.unique(at[known[at] == found], return_counts=True)))
            yield pd.DataFrame(rows, columns=["n_terms", "terms", "counts"]).assign(doc_id=batch["doc_id"].to_numpy())[
                ["doc_id", "n_terms", "terms", "counts"]]

    found = docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_terms long, terms array<int>, counts array<int>")
    return found.where("n_terms > 0")


def _pass(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item_id, doc_id, score``: each task's best documents for each of ``items``."""
    wanted: dict[int, list[np.ndarray]] = {}
    for item, text in items.collect():
        wanted.setdefault(item, []).extend(word_hashes([text], PUNCTUATION))
    terms = {item: np.unique(np.concatenate(found), return_counts=True) for item, found in wanted.items()}
    known = np.unique(np.concatenate([np.zeros(1, np.uint64), *(found for found, _ in terms.values())]))

    vectors = stored(_vectors(docs, known), "term-vectors")
    n_docs, all_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    spread = np.zeros(len(known), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        spread[term] = n
    place = np.empty(len(known), np.int64)  # frequent terms first
    place[np.argsort(-spread, kind="stable")] = np.arange(len(known))
    rarity = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in spread.tolist()], np.int64)
    asked = []
    for item, (found, repeats) in terms.items():
        at = np.searchsorted(known, found)
        asked.append((item, place[at], rarity[at] * repeats))
    shared = docs.sparkSession.sparkContext.broadcast((place, asked))
    size = max(LEAF, TREE_COUNTS // len(known))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, asked = shared.value
        best = [np.empty((0, 2), np.int64)] * len(asked)
        for batch in (b.iloc[at : at + size] for b in batches for at in range(0, len(b), size)):
            counts = np.zeros((len(batch), len(place)), np.int32)
            rows = np.repeat(np.arange(len(batch)), batch["terms"].map(len))
            counts[rows, place[np.concatenate(batch["terms"].tolist())]] = np.concatenate(batch["counts"].tolist())
            norms = 25 + 75 * batch["n_terms"].to_numpy() * n_docs // all_terms
            tree = DocumentTree(batch["doc_id"].to_numpy(), norms, counts)
            best = [tree.search(terms, weights, found, k) for (_, terms, weights), found in zip(asked, best)]
        for (item, _, _), found in zip(asked, best):
            yield pd.DataFrame({"item_id": item, "doc_id": found[:, 1], "score": found[:, 0]})

    return vectors.mapInPandas(run, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores for each item.

    Terms are runs of letters, digits and non-ASCII characters, with ``A-Z`` read as ``a-z``.
    A document scores by the item's terms, rare ones more, repeats in the item included, and
    less the longer it is; all in whole numbers. Only scores above 0 count, and equal ones go to
    the smaller ``doc_id``. Texts that are null or without terms match nothing and don't count
    as documents. Rows that share a ``doc_id`` are ranked one by one. Rows that share an
    ``item_id`` are one item with the terms of all its different texts. Other columns play no part.

    The documents are read once for every ``PASS_CHARS`` characters of items.
    """
    items = items.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    n_passes = ceil((items.agg(F.sum(F.char_length("text"))).first()[0] or 1) / PASS_CHARS)
    found = _pass(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_passes)) == 0), k)
    for at in range(1, n_passes):
        found = found.union(_pass(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_passes)) == at), k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
