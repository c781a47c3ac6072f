"""Document scores from a Katz backoff language model over the whole corpus.

The model predicts each word from the one before it. Bigram counts are discounted as Good and
Turing propose, and what that frees goes to words not seen after the context, in proportion to
their add-one unigram probabilities, so the probabilities after each context sum to one.

Documents are kept in blocks of about a million words. A block asks for the corpus counts of
each of its distinct words and bigrams once. The requests are dealt out by ranges of 64-bit
hashes, one range per task, so a frequent word weighs no more than a rare one, and neither the
counts nor the documents ever meet in one place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixledger.llm.stored import stored
from fixledger.llm.words import mix, word_hashes

#: Words in a block of documents, and distinct words or bigrams of all blocks in a range of hashes.
BLOCK_WORDS, RANGE_KEYS = 1_200_000, 1_500_000
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Marks before the first and after the last word of a document. Only the end is a token.
START, END = np.uint64(1), np.uint64(2)

_ANSWER = "block long, kind string, range int, data binary, total long, kinds long, repeats array<long>"


def _pack(values: np.ndarray) -> bytes:
    """Compress an array with equal bytes of neighbouring values side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(1).compress(values.dtype.str.encode() + planes.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    raw = zstandard.ZstdDecompressor().decompress(data)
    kind = np.dtype(raw[:3].decode())
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8, offset=3).reshape(kind.itemsize, -1).T).view(kind).ravel()


def _as_blocks(held_out: Callable[[int], bool]):
    def row(docs: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
        vocabulary, coded, counts = np.unique(np.concatenate([w for _, w in docs]), return_inverse=True, return_counts=True)
        place = np.argsort(np.argsort(-counts, kind="stable"), kind="stable")  # frequent words get small codes, which pack well
        return pd.DataFrame([{
            "block": uuid.uuid4().int >> 65, "n_words": len(vocabulary), "n_tokens": len(coded), "docs": _pack(np.array([d for d, _ in docs])),
            "sizes": _pack(np.array([len(w) for _, w in docs])), "learned": _pack(np.array([not held_out(d) for d, _ in docs])),
            "vocabulary": _pack(np.diff(vocabulary, prepend=np.uint64(0))), "places": _pack(place.astype(np.uint32)),
            "tokens": _pack(place[coded].astype(np.uint32))}])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for doc, words in zip(batch["doc_id"], word_hashes(batch["text"].tolist())):
                held.append((doc, np.concatenate([[START], words, [END]])))
                size += len(words) + 2
                if size >= BLOCK_WORDS:
                    yield row(held)
                    held, size = [], 0
        if held:
            yield row(held)

    return run


class _Block:
    """The documents of one block, with its distinct words and bigrams in order of their hashes."""

    def __init__(self, row):
        self.block, self.docs, self.sizes = row["block"], _unpack(row["docs"]), _unpack(row["sizes"])
        self.vocabulary = np.cumsum(_unpack(row["vocabulary"]), dtype=np.uint64)
        at = np.argsort(_unpack(row["places"]))
        self.tokens = at[_unpack(row["tokens"])]
        self.starts = np.cumsum([0, *self.sizes[:-1]])
        self.learned = np.repeat(_unpack(row["learned"]), self.sizes)
        self.second = np.ones(len(self.tokens), bool)  # tokens that the model predicts
        self.second[self.starts] = False

    def bigrams(self) -> None:
        after = np.flatnonzero(self.second)
        words = self.vocabulary[self.tokens]
        self.pairs, first, self.pair = np.unique(mix(mix(words[after - 1]) + words[after]), return_index=True, return_inverse=True)
        self.context, self.word = self.tokens[after[first] - 1], self.tokens[after[first]]


def _requests(block: _Block, kind: str, ranges: int, keys: np.ndarray, *values: np.ndarray) -> pd.DataFrame:
    edges = [k * (1 << 64) // ranges for k in range(1, ranges)]
    at = [0, *np.searchsorted(keys, np.array(edges, np.uint64)), len(keys)]
    return pd.DataFrame([{"block": block.block, "kind": kind, "range": k, "keys": _pack(np.diff(keys[a:b], prepend=np.uint64(0))),
                          "values": [_pack(v[a:b]) for v in values]} for k, (a, b) in enumerate(zip(at, at[1:])) if b > a])


_REQUEST = "block long, kind string, range int, keys binary, values array<binary>"


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum what all blocks say about each key of a range and tell each block, in the order it asked.

    Bigram counts carry in their lowest bit whether the block is the one that accounts for the
    bigram, so that later sums over bigrams take each once.
    """
    rows = rows.sort_values("block")
    asked = [np.cumsum(_unpack(k), dtype=np.uint64) for k in rows["keys"]]
    keys, first, place = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    sums = [np.bincount(place, np.concatenate([_unpack(v[k]) for v in rows["values"]]), len(keys)) for k in range(len(rows["values"].iloc[0]))]
    kind, repeats = rows["kind"].iloc[0], []
    if kind == "backoff":
        told = (sums[0] / np.maximum(1 - sums[1], 1e-12)).astype(np.float32)[place]
    else:
        told = sums[0].astype(np.uint64)[place]
        if kind == "pair":
            owner = np.zeros(len(place), np.uint64)
            owner[first] = 1
            told = 2 * told + owner
            repeats = np.bincount(np.minimum(sums[0], DISCOUNTED + 2).astype(int), minlength=DISCOUNTED + 3)[: DISCOUNTED + 2].tolist()
        told = told.astype(np.uint32) if told.max(initial=0) < 2**32 else told
    token = keys != START
    parts = np.split(told, np.cumsum([len(a) for a in asked])[:-1])
    return pd.DataFrame({"block": rows["block"], "kind": kind, "range": rows["range"], "data": [_pack(p) for p in parts],
                         "total": [int(sums[0][token].sum()), *[0] * (len(rows) - 1)],
                         "kinds": [int((sums[0][token] > 0).sum()), *[0] * (len(rows) - 1)], "repeats": [repeats, *[[]] * (len(rows) - 1)]})


def _told(answers: pd.DataFrame, kind: str) -> np.ndarray:
    own = answers[answers["kind"] == kind].sort_values("range")
    return np.concatenate([_unpack(d) for d in own["data"]]) if len(own) else np.zeros(0)


def discounts(repeats: list[int]) -> np.ndarray:
    """The factor for counts 0, 1, ... ``DISCOUNTED`` and above, from how many bigrams have each count.

    Where the corpus is too small for Good-Turing estimates between 0 and 1, half a count is taken off.
    """
    n = [float(x) for x in repeats]
    out = np.ones(DISCOUNTED + 2)
    tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail != 1 else 0.0
        out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return out


def score(docs: DataFrame, held_out: Callable[[int], bool]) -> DataFrame:
    """Score each row of ``docs`` with a model of the documents whose ids are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are
    the words and one end; ``n_known`` of them occur in the training documents, which have
    ``train_tokens``. ``base_score`` is the log10 probability under the add-one unigram model and
    ``score`` that under the Katz model. A null text is read like an empty one, whose only
    token is its end. Repeated rows count and are scored each; other columns play no part.
    """
    blocks = stored(docs.select("doc_id", "text").mapInPandas(
        _as_blocks(held_out), "block long, n_words long, n_tokens long, docs binary, sizes binary, learned binary, vocabulary binary, "
                              "places binary, tokens binary"), "token-blocks")
    size = blocks.agg(F.coalesce(F.sum("n_words"), F.lit(0)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    word_ranges, pair_ranges = (x // RANGE_KEYS + 1 for x in size)

    def ask_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in (_Block(row) for batch in batches for _, row in batch.iterrows()):
            counts = np.bincount(block.tokens[block.learned], minlength=len(block.vocabulary))
            yield _requests(block, "word", word_ranges, block.vocabulary, counts.astype(np.uint32))

    def ask_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in (_Block(row) for batch in batches for _, row in batch.iterrows()):
            block.bigrams()
            counts = np.bincount(block.pair[block.learned[block.second]], minlength=len(block.pairs))
            yield _requests(block, "pair", pair_ranges, block.pairs, counts.astype(np.uint32))

    def answered(requests: DataFrame) -> DataFrame:
        return stored(requests.groupBy("kind", "range").applyInPandas(_answer, _ANSWER), "corpus-counts")

    words = answered(blocks.mapInPandas(ask_words, _REQUEST))
    pairs = answered(blocks.mapInPandas(ask_pairs, _REQUEST))
    known = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    tokens, types = int(known[0]), int(known[1])
    repeats = pairs.select(F.posexplode("repeats").alias("count", "n")).groupBy("count").agg(F.sum("n").alias("n")).collect()
    factors = discounts([{r["count"]: r["n"] for r in repeats}.get(k, 0) for k in range(DISCOUNTED + 2)])

    def read(own: pd.DataFrame, answers: pd.DataFrame):
        block = _Block(own.iloc[0])
        block.bigrams()
        counts, told = _told(answers, "word").astype(np.float64), _told(answers, "pair").astype(np.int64)
        return block, counts, (counts + 1) / (tokens + types + 1), told >> 1, told & 1

    def ask_backoff(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block, _, chance, count, owner = read(own, answers)
        mine = (count > 0) & (owner == 1)
        context, count = block.context[mine], count[mine]
        freed = np.bincount(context, (1 - factors[np.minimum(count, DISCOUNTED + 1)]) * count, len(block.vocabulary))
        taken = np.bincount(context, chance[block.word[mine]], len(block.vocabulary))
        return _requests(block, "backoff", word_ranges, block.vocabulary, freed.astype(np.float32), taken.astype(np.float32))

    def scored(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block, counts, chance, count, _ = read(own, answers)
        before = np.maximum(counts[block.context], 1)
        seen = factors[np.minimum(count, DISCOUNTED + 1)] * count / before
        weight = np.where(counts[block.context] > 0, _told(answers, "backoff")[block.context] / before, 1)
        # a context seen only with counts too high to be discounted frees nothing for other words
        katz = np.log10(np.where(count > 0, seen, np.maximum(weight, 1e-12) * chance[block.word]))[block.pair]
        predicted = block.tokens[block.second]
        starts = np.cumsum([0, *(block.sizes[:-1] - 1)])
        total = lambda values: np.add.reduceat(values, starts)
        return pd.DataFrame({
            "doc_id": block.docs, "held_out": ~_unpack(own["learned"].iloc[0]), "n_tokens": block.sizes - 1,
            "n_known": total((counts[predicted] > 0).astype(np.int64)), "train_tokens": tokens,
            "base_score": total(np.log10(chance[predicted])), "score": total(katz)})

    def by_block(answers: DataFrame, then: Callable, schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(then, schema)

    counts = words.union(pairs).select("block", "kind", "range", "data")
    backoff = answered(by_block(counts, ask_backoff, _REQUEST)).select("block", "kind", "range", "data")
    return by_block(counts.union(backoff), scored, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                                   "train_tokens long, base_score double, score double")


def every_seventh(doc_id: int) -> bool:
    """Whether a document is held out when one fold in seven is."""
    return crc32(str(doc_id).encode()) % 7 == 2


def corpus_scores(docs: DataFrame) -> DataFrame:
    """Scores from a model that learns from six sevenths of the documents."""
    return score(docs, every_seventh)
