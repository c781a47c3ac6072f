"""Vectors, reply trees, language model and web pages on small made-up input."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fixledger.llm import katz, replies, webpage


def test_reply_trees(spark):
    rows = [("t", 1, None, "user", "hi <|end|>\\", 0.0), ("t", 2, 1, "assistant", "one", 5.0), ("t", 3, 1, "assistant", "two", 1.0),
            ("t", 4, 2, "user", None, 0.0), ("t", 5, 4, "assistant", "<\\| more", 3.0), ("u", 1, 99, None, "alone", None)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    read = replies.format_trees(messages).select(
        "tree", "leaf", replies.read_turns(F.col("text")).alias("turns"), replies.read_learned(F.col("text"), F.col("learned")).alias("loss"))
    found = {(r.tree, r.leaf): ([tuple(t) for t in r.turns], r.loss) for r in read.collect()}
    assert found == {
        ("t", 5): ([("user", "hi <|end|>\\"), ("assistant", "one"), ("user", ""), ("assistant", "<\\| more")], "one<\\| more"),
        ("t", 3): ([("user", "hi <|end|>\\"), ("assistant", "two")], "two"), ("u", 1): ([("", "alone")], "")}
    assert {(r.tree, r.leaf) for r in replies.format_trees(messages, 1).collect()} == {("t", 5), ("u", 1)}


def test_roles_with_control_strings_and_circular_replies(spark):
    # made-up turns whose roles look like the marks around them
    roles = ["a|>b", ">", "|", "<|", "<|>", "|\\>", "\\", "x|"]
    rows = [("t", k, k - 1, role, "hi|>", 0.0) for k, role in enumerate(roles)]
    rows += [("c", 1, 2, "user", "round", 0.0), ("c", 2, 1, "user", "round", 0.0), ("c", 3, 1, "user", "on it", 0.0), ("c", 5, None, "user", "free", 0.0)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    found = {r.tree: [tuple(t) for t in r.turns] for r in replies.format_trees(messages).select("tree", replies.read_turns(F.col("text")).alias("turns")).collect()}
    assert found == {"t": [(role, "hi|>") for role in roles], "c": [("user", "free")]}


def test_formulas_stand_in_their_sentence():
    page = "<body><p>Let <math><mi>x</mi><annotation>tex</annotation></math> be small</p></body>"
    assert [text for _, text in webpage.blocks(page)] == ["Let x be small"]


def test_katz_equals_a_plain_model_that_sums_to_one(spark):
    rng = np.random.default_rng(5)
    texts = {k: " ".join(rng.choice(list("aabbbcdefgh"), rng.integers(1, 9))) for k in range(60)} | {100: "a x b", 101: "", 102: None, 103: "h a h"}
    tokens = {k: ["<", *(t or "").split(), ">"] for k, t in texts.items()}
    words = Counter(w for k, t in tokens.items() if k < 100 for w in t)
    pairs = Counter(p for k, t in tokens.items() if k < 100 for p in zip(t, t[1:]))
    total, types = sum(words.values()) - words["<"], len(words) - 1
    repeats = Counter(pairs.values())
    factor = katz.discounts([repeats[k] for k in range(katz.DISCOUNTED + 2)])

    def base(word):
        return (words[word] + 1) / (total + types + 1)

    def seen(one, two):
        return factor[min(pairs[one, two], katz.DISCOUNTED + 1)] * pairs[one, two] / words[one]

    def chance(one, two):
        if not words[one]:
            return base(two)
        after = [w for w in words if pairs[one, w]]
        return seen(one, two) if two in after else (1 - sum(seen(one, w) for w in after)) / (1 - sum(map(base, after))) * base(two)

    assert all(math.isclose(sum(chance(w, v) for v in [*words, "unknown"] if v != "<"), 1) for w in words if w != ">")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in katz.score(docs, lambda d: d >= 100).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own) - 1, sum(words[w] > 0 for w in own[1:]), total)
        assert math.isclose(r.base_score, sum(math.log10(base(w)) for w in own[1:]))
        assert math.isclose(r.score, sum(math.log10(chance(*p)) for p in zip(own, own[1:])), rel_tol=1e-5)


def test_articles():
    page = """<html><head><title>T</title></head><body><nav><ul><li>Home</li></ul></nav><div class="ad">Buy it</div>
        <article><h1>On &amp; on</h1><p>First  <b>part</b><p>Second{}</p>{}</article><footer>(c)</footer></body></html>"""
    model = webpage.train([page.format(k, "") for k in range(60)])
    found = webpage.blocks(page.format("", '<div class="comments"><p>Me too</p></div>'))
    chances = model.chances(*webpage._padded([webpage._vectors(found)]))[:, 0]
    assert [text for (_, text), p in zip(found, chances) if p >= 0.5] == ["On & on", "First part", "Second"]
    assert webpage.blocks("") == []
