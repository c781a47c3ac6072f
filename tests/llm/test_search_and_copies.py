"""Exact copies, lexical search and hard negatives, against plain versions. All texts and vectors are made up."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixledger.llm import exact, lexical, negatives

DOCS = "doc_id long, text string, digest string, rank int"


def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", 3) for k, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("digest", [F.md5, lambda content: F.substring(F.md5(content), 1, 1)])
def test_copies_equal_but_for_white_space(spark, digest):
    texts = ["a b", "ab", " a\tb\n", None, "", " \r\n", "A b", "a\xa0b", "é" * 9000, "é " * 9000, *(f"own {k % 40}" for k in range(300))]
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    best = {}
    for k, t in enumerate(texts):
        best[plain[k]] = min(best.get(plain[k], (1, 0)), (-len(t or ""), k))
    sizes = Counter(plain)
    found = exact.exact_duplicates(docs(spark, texts), digest).collect()
    assert sorted(map(tuple, found)) == [
        (k, best[p][1], sizes[p], best[p][1] == k, hashlib.sha256(p.encode()).hexdigest()) for k, p in enumerate(plain)]


def ranked(texts, items, k):
    """All scores of all documents, in plain Python."""
    def terms(text):
        return re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = {d: Counter(terms(t)) for d, t in texts if terms(t)}
    n_docs, length = len(counts), sum(map(Counter.total, counts.values()))
    spread = Counter(t for c in counts.values() for t in c)
    for item, text in items:
        scores = []
        for d, c in counts.items():
            m = 25 + (75 * c.total() * n_docs) // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, d))
        for rank, (score, d) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, d, -score


@pytest.mark.parametrize("pass_chars", [400_000, 300])
def test_search_equals_scoring_every_document(spark, monkeypatch, pass_chars):
    monkeypatch.setattr(lexical, "PASS_CHARS", pass_chars)
    rng = random.Random(7)
    words = [f"W{k}" for k in range(60)] + ["é", "日本", "it's", "a_b"]
    texts = [None, "", "- !", "solo", "É é"] + [" ".join(rng.choices(words, range(64, 0, -1), k=rng.choice([1, 8, 50]))) for _ in range(500)]
    texts += texts[40:60] + [" ".join(words * 300)]
    items = [(1, "w1 w1 W59, w40"), (2, None), (3, "?"), (4, "unheard"), (5, texts[30]), (6, texts[50]), (6, texts[50]), (7, "É 日本 it")]
    found = lexical.best_documents(docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 10).collect()
    assert sorted(map(tuple, found)) == sorted(ranked(list(enumerate(texts)), dict(items).items(), 10))


def mined(rows, anchors):
    for a in anchors:
        label, vector = rows[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, (other, v) in rows.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            fits = [(s, i) for s, i, same in scores if not same and 30 * -p <= 100 * -s <= 90 * -p]
            for rank, (s, i) in enumerate(fits[:10], 1):
                yield a, positive, rank, i, -p, -s


@pytest.mark.parametrize("large", [False, True])
def test_negatives_equal_all_comparisons(spark, monkeypatch, large):
    for name, size in (("ANCHORS", 20), ("CANDIDATES", 150), ("MEMBERS", 4), ("ABREAST", 3), ("STEP", 16)):
        monkeypatch.setattr(negatives, name, size)
    rng = random.Random(2)
    centres = [[rng.randint(-200, 200) for _ in range(6)] for _ in range(5)]
    rows = {k: (rng.choice([0, 0, 0, 1, 2]), [x + rng.randint(-40, 40) for x in rng.choice(centres)]) for k in range(400)}
    rows |= {k: rows[k - 100] for k in range(400, 420)} | {420: (0, [0] * 6), 421: (7, [5] * 6)}
    if large:  # products beyond what floating point holds exactly
        rows = {k: (label, [x * 2**21 + 1 for x in v]) for k, (label, v) in rows.items()}
    odd = [(900, None, [1] * 6), (901, 1, None), (902, 1, [1, None, 1, 1, 1, 1]), (903, 1, []), (904, 1, [1, 2]), (0, 9, [9] * 6)]
    table = spark.createDataFrame([(k, *row, 1) for k, row in rows.items()] + [(*row, 1) for row in odd], "id long, label int, vector array<long>, score int")
    anchors = [*range(0, 420, 9), 420, 421]
    found = negatives.hard_negatives(table, spark.createDataFrame([(a,) for a in [*anchors, 901, 5000]], "id long")).collect()
    assert sorted(map(tuple, found)) == sorted(mined(rows, anchors))


def test_empty_tables(spark):
    none = docs(spark, [])
    assert exact.exact_duplicates(none).count() == 0
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.best_documents(none, items).count() == lexical.best_documents(docs(spark, ["a"]), items.limit(0)).count() == 0
    rows = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert negatives.hard_negatives(rows, rows).count() == 0
