"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over letters, fitted on a bounded sample
of labelled documents. The n-grams of all languages share one sorted hash array per order,
with a column of probabilities per language. A text gets the language whose model gives it
the lowest cross-entropy per letter. It is rejected where even that lies far above what the
language's own documents show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Letters in the longest n-gram; each takes 16 bits of a 64-bit key.
ORDER = 4
DISCOUNT = 0.75
#: Chance of a letter that no model has seen.
UNSEEN = 1e-4
#: Labelled documents that are read for each language, and characters of each of them.
SAMPLE_DOCS, SAMPLE_CHARS = 600, 20_000
#: A text is rejected above this many times its language's usual cross-entropy, plus as many
#: standard errors, which give short texts more room.
REJECT_RATIO, REJECT_ERRORS = 1.5, 5.0
UNDETERMINED = "und"

_LETTER = np.array([chr(c).isalpha() for c in range(0x10000)])
_GAP = 32
_STEP_CHARS = 1_000_000


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A key for the n-gram that ends at each letter or gap, and the number of keys of each text."""
    coded = [(" " * ORDER + t.lower()).encode("utf-16-le", "surrogatepass") for t in texts]
    units = np.frombuffer(b"".join(coded), np.uint16)
    ends = np.cumsum([0, *(len(c) // 2 for c in coded)])
    letter = _LETTER[units]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one gap after each word
    for k in range(ORDER - 1):
        keep[ends[:-1] + k] = True  # and some before each text, which no n-gram spans
    keep[ends[:-1] + ORDER - 1] = False
    before = np.concatenate([[0], np.cumsum(keep)])[ends]
    chars = np.where(letter, units, _GAP)[keep].astype(np.uint64)
    keys = chars.copy()
    for k in range(1, ORDER):
        keys[k:] |= chars[:-k] << np.uint64(16 * k)
    scored = np.ones(len(keys), bool)
    for k in range(ORDER - 1):
        scored[before[:-1] + k] = False
    return keys[scored], np.diff(before) - (ORDER - 1)


def _find(array: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(array, keys), max(len(array) - 1, 0))
    return at, (array[at] == keys if len(array) else np.zeros(len(keys), bool))


def _kneser_ney(samples: list[np.ndarray]) -> list[tuple[np.ndarray, ...]]:
    """Per order: keys with log probabilities, and contexts with log backoff weights, a column per language."""
    counts = []  # per language and order: keys and their counts, below the top order of distinct left neighbours
    for keys in samples:
        levels = [np.unique(keys, return_counts=True)]
        for n in range(ORDER - 1, 0, -1):
            levels.append(np.unique(levels[-1][0] & np.uint64((1 << 16 * n) - 1), return_counts=True))
        counts.append(levels[::-1])
    orders: list[tuple[np.ndarray, ...]] = []
    for n in range(ORDER):
        grams = np.unique(np.concatenate([c[n][0] for c in counts]))
        contexts = np.unique(grams >> np.uint64(16))
        chance, backoff = np.zeros((len(grams), len(samples))), np.ones((len(contexts), len(samples)))
        of_context = _find(contexts, grams >> np.uint64(16))[0]
        for k, levels in enumerate(counts):
            at = _find(grams, levels[n][0])[0]
            seen = np.zeros(len(grams))
            seen[at] = levels[n][1]
            total = np.bincount(of_context, seen, len(contexts))
            kinds = np.bincount(of_context, seen > 0, len(contexts))
            known = total > 0
            backoff[known, k] = DISCOUNT * kinds[known] / total[known]
            chance[:, k] = np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1)[of_context]
        lower = UNSEEN
        if n:
            suffixes, chances = orders[-1][:2]
            lower = np.exp(chances[_find(suffixes, grams & np.uint64((1 << 16 * n) - 1))[0]])
        orders.append((grams, np.log(chance + backoff[of_context] * lower).astype(np.float32), contexts,
                       np.log(backoff).astype(np.float32)))
    return orders


@dataclass(frozen=True)
class LanguageModels:
    """Fitted models of some languages and the cross-entropy that their own documents have."""

    languages: list[str]
    orders: list[tuple[np.ndarray, ...]]
    usual: np.ndarray  # per language: mean and deviation over the letters of its sample

    def log_chances(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of each n-gram's last letter in each language."""
        out = np.zeros((len(keys), len(self.languages)), np.float32)
        left = np.arange(len(keys))
        for n in range(ORDER - 1, -1, -1):
            grams, chances, contexts, backoffs = self.orders[n]
            at, hit = _find(grams, keys)
            if n == ORDER - 1:
                out[hit] = chances[at[hit]]
            else:
                out[left[hit]] += chances[at[hit]]
            left, keys = left[~hit], keys[~hit]
            at, known = _find(contexts, keys >> np.uint64(16))
            out[left[known]] += backoffs[at[known]]
            keys = keys & np.uint64((1 << 16 * n) - 1)
        out[left] += np.log(UNSEEN)
        return out

    def predict(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        """Language, confidence from 0 to 1, and whether the text is rejected."""
        keys, sizes = _ngrams(texts)
        starts = np.cumsum([0, *sizes[:-1]])
        sums = np.zeros((len(texts), len(self.languages)))
        full = sizes > 0
        if full.any():
            sums[full] = np.add.reduceat(self.log_chances(keys), starts[full], dtype=np.float64)
        entropy = -sums / np.maximum(sizes, 1)[:, None]
        best = entropy.argmin(1)
        lowest = entropy[np.arange(len(texts)), best]
        odds = np.exp((lowest[:, None] - entropy) * np.minimum(sizes, 50)[:, None]).sum(1)
        mean, deviation = self.usual[best].T
        far = lowest > REJECT_RATIO * mean + REJECT_ERRORS * deviation / np.sqrt(np.maximum(sizes, 1))
        return [
            (self.languages[b], 1 / o, bool(r)) if n or any(map(str.isalpha, t)) else (UNDETERMINED, 0.0, True)
            for t, n, b, o, r in zip(texts, sizes, best, odds, far)
        ]


def fit(labelled: DataFrame) -> LanguageModels | None:
    """Fit a model for each ``lang`` of ``labelled`` (``doc_id, text, lang``); ``None`` without any.

    Of each language, the ``SAMPLE_DOCS`` documents with the lowest hashes of their ids are
    read, up to ``SAMPLE_CHARS`` characters each, so the sample doesn't grow with the table.
    """
    usable = labelled.where("text is not null and lang is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("place", F.row_number().over(by_hash))
              .where(F.col("place") <= SAMPLE_DOCS).select("doc_id").distinct())
    sample = (usable.join(F.broadcast(chosen), "doc_id")
              .select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"), "doc_id").toPandas())
    sample = sample.sort_values(["lang", "doc_id", "text"])
    sample = sample[[any(map(str.isalpha, t)) for t in sample["text"]]]
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    texts = [sample["text"][sample["lang"] == x].tolist() for x in languages]
    models = LanguageModels(languages, _kneser_ney([_ngrams(t)[0] for t in texts]), np.zeros((len(languages), 2)))
    for k, own in enumerate(texts):
        chances = -models.log_chances(_ngrams(own)[0])[:, k]
        models.usual[k] = chances.mean(), chances.std()
    return models


def _predicted(models: LanguageModels | None, texts: list[str | None]) -> pd.DataFrame:
    texts, found, at = [t or "" for t in texts], [], 0
    while at < len(texts):
        end, size = at + 1, len(texts[at])
        while end < len(texts) and size + len(texts[end]) <= _STEP_CHARS:
            size += len(texts[end])
            end += 1
        found += models.predict(texts[at:end]) if models else [(UNDETERMINED, 0.0, True)] * (end - at)
        at = end
    return pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])


def identify(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for each row of ``docs``, from its whole text.

    A text that is null or has no letter gets ``und`` with score 0 and is rejected, and so is
    every text without models. Repeated rows are each answered; other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = _predicted(shared.value, batch["text"].tolist())
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, lang_pred string, score double, rejected boolean")


def without_rejected(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the known languages, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rejected = _predicted(shared.value, batch.column(text).to_pylist())["rejected"]
            yield batch.filter(pa.array(~rejected.to_numpy(dtype=bool)))

    return docs.mapInArrow(run, docs.schema)


def held_out(folds: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def predict_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language with models that learn from three quarters of them."""
    models = fit(docs.where(~held_out(4)))
    return identify(docs, models).select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "rejected")
