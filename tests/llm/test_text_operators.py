"""Operators on texts, against plain versions. All texts and credentials here are made up."""

import base64
import gzip
import random
import re
from urllib.parse import quote

import pytest
from tokenizers import Tokenizer

from fixledger.llm import bpe, decontaminate, language, near, secrets, templates, webpage
from fixledger.llm.jobs import tokenizer_path

DOCS = "doc_id long, text string, lang string"
ODD = [None, "", "  \n ", "one", "One  one", "é ́e <|endoftext|>x 's", "x\x1cy\x85z\xa0q", "a" * 40_000, "ΟΔΟΣ İstanbul 😀\r\n"]


def words(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + size]) for k in range(max(len(found) - size + 1, 1))} if found else set()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(400)]
    base = [[rng.choice(vocabulary) for _ in range(rng.choice([6, 40, 200]))] for _ in range(25)]
    copies = []
    for text in base[:12]:
        for edits in (0, 1, 2, len(text) // 12):
            copy = list(text)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            copies.append(copy)
    return ODD + [" ".join(t) for t in base + copies]


def table(spark, texts):
    return spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], DOCS)


def test_encoding_equals_the_tokenizer(spark, texts):
    plain = Tokenizer.from_file(tokenizer_path())
    for row in bpe.encode(table(spark, texts), tokenizer_path()).collect():
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == plain.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, texts, size):
    sets = [words(t, size) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= 80 * len(one | two):
                    component[a] = component[b] = min(component[a], component[b])
    found = near.near_duplicates(table(spark, texts), size).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (k, len(s), component[k], component[k] == k) for k, s in enumerate(sets)}


def test_benchmark_items_are_found_inside_long_documents(spark, texts):
    items = [(k, t) for k, t in enumerate(texts[9:30])] + [(98, None), (99, "")]
    long = [*texts, " ".join(t for t in texts[9:14])]
    found = decontaminate.contaminated(table(spark, long), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {
        (d, k) for d, doc in enumerate(long) for k, item in items
        if (s := words(item, 5)) and 100 * len(s & words(doc, 5)) >= 80 * len(s)}


def test_secrets_inside_encoded_layers():
    secret = "password=hunter2hunter2"
    packed = base64.b64encode(gzip.compress(f"x {secret} y".encode())).decode()
    for wrapped in (quote(secret, safe=""), base64.b64encode(secret.encode()).decode(), packed,
                    base64.b64encode(quote(packed, safe="").encode()).decode(), "".join(f"\\u{ord(c):04x}" for c in secret)):
        text = f"see {wrapped} there"
        assert (4, 4 + len(wrapped), "assign") in secrets.find_hidden_secrets(text)
        assert not secrets.find_secrets(text)
    assert secrets.find_secrets("secret:token:abcdefg AKIA" + "A" * 16) == [(21, 41, "access")]


def test_hidden_secrets_have_their_own_spans():
    for first, second in (("token=abcdef12", "password%3Dhunter22"), ("token%3Dabcdef12", "p%61ssword=hunter22"),
                          ("token=abcdef12", r"password\u003dhunter22"), ("%E2%82%AC%FFtoken%253Dabcdef12", "password%253Dhunter22")):
        text = f"https://x/?{first}&next={second}&z=%20"
        start = text.index("token")
        both = {(start, 11 + len(first), "assign"), (text.index(second), text.index(second) + len(second), "assign")}
        assert secrets.find_hidden_secrets(text) | set(secrets.find_secrets(text)) == both


def test_secrets_in_packed_logs():
    # made-up logs with colour codes, Latin-1 letters and much text before the secret
    secret = b"password=hunter2hunter2"
    noisy = b"\x1b[31mcaf\xe9\x1b[0m " + secret
    long = "é line\n".encode() * 2_500_000 + secret
    for data in (gzip.compress(noisy), noisy, gzip.compress(b"first") + gzip.compress(noisy), gzip.compress(long, 1), gzip.compress(noisy)[:-9]):
        part = base64.b64encode(data).decode()
        assert secrets.find_hidden_secrets(f"log {part}") == {(4, 4 + len(part), "assign")}


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<body>", "", "</head><body><p>", "<noscript><link></noscript><p>"])
def test_pages_without_an_end_of_head(start):
    page = f"<html><head><meta charset=utf-8><title>name</title><template><p>later</p></template>\n{start}The text</html>"
    assert [text for _, text in webpage.blocks(page)] == ["The text"]


def test_languages(spark):
    rng = random.Random(1)
    parts = {"xa": ["ba", "na", "ko", "mi"], "xb": ["str", "eng", "old", "urt"]}
    rows = [(k, " ".join("".join(rng.choices(parts[x], k=3)) for _ in range(30)), x) for k in range(80) for x in [("xa", "xb")[k % 2]]]
    models = language.fit(spark.createDataFrame(rows[:60], DOCS))
    asked = [*rows[60:], (100, None, None), (101, "12 !", None), (102, "qzxv jqwx vvkq zzqj " * 9, None)]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(asked, DOCS), models).collect()}
    assert all(found[k].lang_pred == x and not found[k].rejected for k, _, x in rows[60:])
    assert found[100].lang_pred == found[101].lang_pred == "und" and found[102].rejected


def test_lines_with_variable_fields_recur(spark):
    line = "Posted on behalf of {} on day {} in the public archive"
    rows = [(1, line.format("ann", 12) + "\nmine", None), (2, "own text\n" + line.format("bob", 7), None), (3, None, None), (4, "", None)]
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: (rows[0][1], 2, 0), 2: ("own text", 2, 1), 3: (None, 0, 0), 4: ("", 1, 0)}


def test_sentences_recur_inside_other_lines(spark):
    known = "Every visitor must sign the book at the gate before noon."
    other = "Lamps in the long hall are lit by hand each evening."
    rows = [(1, f"{known} {other}", None), (2, f"Yes. A heron stood on the old bridge for an hour. {known} No.", None),
            (3, f"{other}\n\nShort own line", None)]
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: (rows[0][1], 1, 0), 2: ("Yes. A heron stood on the old bridge for an hour. No.", 1, 0),
                     3: ("\nShort own line", 3, 1)}


def test_extra_columns_stay_whatever_their_names(spark):
    rows = [(k, "one line that both of these documents have in them", 7, "x", None, 5) for k in (1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _lines int, _Parts string, _kept string, n_lines int")
    found = templates.drop_recurring_lines(docs)
    assert found.columns == ["doc_id", "text", "_lines", "_Parts", "_kept", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect())) == [(1, rows[0][1], 7, "x", None, 1, 0), (2, "", 7, "x", None, 1, 1)]


def test_indented_lines_recur(spark):
    line = "\tthis file may be used by all who keep this notice"
    rows = [(1, line, None), (2, f"own\n{line}\n\t\n\t{line} \r", None)]
    found = {r.doc_id: (r.text, r.n_dropped) for r in templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: (line, 0), 2: ("own\n\t", 2)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near.near_duplicates(none).count() == bpe.encode(none, tokenizer_path()).count() == 0
    assert language.identify(none, language.fit(none)).count() == templates.drop_recurring_lines(none).count() == 0
    assert decontaminate.contaminated(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
