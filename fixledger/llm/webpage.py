"""Main text of web pages, by a recurrent network that labels each block of a page.

A page is read as its sequence of text blocks. Each block is a vector of its tag path and of
its hashed words. A bidirectional LSTM in numpy reads the whole sequence and gives each block
the chance of belonging to the article. It is trained where the job starts, on a bounded sample
of the pages themselves, whose blocks get their labels from telling tags and class names. So
that the network also knows furniture that the sample happens to lack, blocks of other pages
are put among the sample's own under paths such as a cookie notice or reader comments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixledger.llm.words import word_hashes

#: Pages in the training sample, and blocks of each that are read in training.
SAMPLE_PAGES, SAMPLE_BLOCKS = 240, 60
PATH_SIZE, WORD_SIZE, HIDDEN = 192, 16, 16
STEPS, PAGES_A_STEP, RATE = 160, 24, 0.02

#: Elements without text of the page, and those that have no end tag.
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "annotation", "annotation-xml", "iframe", "object",
          "select", "textarea", "canvas", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that can stand in a head; anything else ends a head whose end tag is left out.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
#: Elements inside a block; all others start a new one.
INLINE = {"annotation", "annotation-xml", "math", "mfrac", "mi", "mn", "mo", "mrow", "ms", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext", "semantics",
          "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that an opening tag of the same kind ends.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Tags and class or id words of page furniture, and those of the article.
FURNITURE = ("nav header footer aside form button menu dialog comments comment sidebar ad ads advert advertisement "
             "banner cookie cookies consent notice popup modal newsletter subscribe share social related recommended "
             "breadcrumb breadcrumbs pagination login search toolbar widget promo sponsored disclaimer copyright "
             "replies respond navigation navbar topbar masthead").split()
ARTICLE = "article main content post entry story".split()

_WORD = re.compile(r"[a-z]+")


class _Blocks(HTMLParser):
    """Collects the text blocks of a page with their tag paths."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.silent = 0
        self.text: list[str] = []
        self.found: list[tuple[tuple[str, ...], str]] = []

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            path = tuple(dict.fromkeys(word for _, words in self.open for word in words))
            self.found.append((path, text))
        self.text.clear()

    def end_head(self, tag: str = "") -> None:
        """End an open head where ``tag``, or text, starts that cannot stand in it."""
        names = [t for t, _ in self.open]
        if names[-1:] == ["head"] and tag not in IN_HEAD or tag == "body" and "head" in names and "template" not in names:
            self.handle_endtag("head")

    def handle_starttag(self, tag, attrs):
        if self.silent:
            self.end_head(tag)
        if tag not in INLINE:
            self.end_block()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in SELF_CLOSING and any(t == tag for t, _ in self.open[-4:]):
            self.handle_endtag(tag)
        names = [w for key, value in attrs if key in ("class", "id", "role") and value
                 for w in _WORD.findall(value.lower())]
        self.open.append((tag, (tag, *(f".{w}" for w in names))))
        self.silent += tag in SILENT

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.silent -= sum(t in SILENT for t, _ in self.open[at:])
                del self.open[at:]
                return

    def handle_data(self, data):
        if self.silent and data.strip():
            self.end_head()
        if not self.silent:
            self.text.append(data)


Block = tuple[tuple[str, ...], str]


def blocks(html: str) -> list[Block]:
    """Tag path and text of each block of a page, in page order, with white space made single."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


@lru_cache(10_000)
def _columns(path: tuple[str, ...]) -> list[int]:
    return [crc32(word.encode()) % PATH_SIZE for word in path]


def _vectors(found: list[Block]) -> np.ndarray:
    """Per block: hashed path words, then the shares of hashed text words, then length and constant."""
    out = np.zeros((len(found), PATH_SIZE + WORD_SIZE + 2), np.float32)
    for row, (path, _) in zip(out, found):
        row[_columns(path)] = 1
    words = list(word_hashes([text for _, text in found]))
    sizes = np.fromiter(map(len, words), int)
    places = np.repeat(np.arange(len(found)) * WORD_SIZE, sizes) + (np.concatenate(words) % np.uint64(WORD_SIZE)).astype(int)
    counts = np.bincount(places, minlength=len(found) * WORD_SIZE).reshape(-1, WORD_SIZE)
    out[:, PATH_SIZE:-2] = counts / np.maximum(sizes, 1)[:, None]
    out[:, -2] = np.log1p(sizes) / 5
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """A bidirectional LSTM with one output per block; ``weights`` hold both directions and the output."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, size: int) -> Labeller:
        rng = np.random.default_rng(7)
        weights = {f"{side}{part}": rng.normal(0, 0.1, shape).astype(np.float32)
                   for side in "fb" for part, shape in (("x", (size, 4 * HIDDEN)), ("h", (HIDDEN, 4 * HIDDEN)))}
        return cls(weights | {"out": rng.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)})

    def _read(self, x: np.ndarray, mask: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States after each step, for inputs of (step, page, feature); padded steps keep the state."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        drive = x @ self.weights[f"{side}x"]
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            z = drive[t] + h @ self.weights[f"{side}h"]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            m = mask[t][:, None]
            new = f * c + i * g
            kept.append((t, h, c, i, f, o, g, np.tanh(new), m))
            h, c = np.where(m, o * np.tanh(new), h), np.where(m, new, c)
            states[t] = h
        return states, kept

    def chances(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(x, mask, side)[0] for side in "fb"], axis=2)
        return _sigmoid(both @ self.weights["out"][:-1] + self.weights["out"][-1])

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, by backpropagation through both directions."""
        runs = {side: self._read(x, mask, side) for side in "fb"}
        both = np.concatenate([runs[side][0] for side in "fb"], axis=2)
        out = self.weights["out"]
        error = (_sigmoid(both @ out[:-1] + out[-1]) - labels) * mask / mask.sum()
        found = {"out": np.append(np.einsum("tp,tph->h", error, both), error.sum())}
        for k, side in enumerate("fb"):
            to_state = error[..., None] * out[k * HIDDEN : (k + 1) * HIDDEN]
            recurrent, dz_all = self.weights[f"{side}h"], np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            found[f"{side}h"] = np.zeros_like(recurrent)
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, c, i, f, o, g, squashed, m in reversed(runs[side][1]):
                dh = dh + to_state[t]
                inner = dc + dh * o * (1 - squashed**2)
                dz = m * np.hstack([inner * g * i * (1 - i), inner * c * f * (1 - f), dh * squashed * o * (1 - o),
                                    inner * i * (1 - g**2)])
                dz_all[t] = dz
                found[f"{side}h"] += h.T @ dz
                dh, dc = np.where(m, dz @ recurrent.T, dh), np.where(m, inner * f, dc)
            found[f"{side}x"] = np.einsum("tpi,tpj->ij", x, dz_all, optimize=True)
        return found


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros((longest, len(pages)), bool)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, True
    return x, mask


def _telling(path: tuple[str, ...]) -> int:
    """1 for a path of the article, 0 for one of page furniture."""
    words = {w.lstrip(".") for w in path}
    return int(not words & set(FURNITURE) and (bool(words & set(ARTICLE)) or "li" not in words))


def train(pages: list[str]) -> Labeller:
    """Fit a labeller on a sample of pages, the same one for the same pages in the same order."""
    rng = np.random.default_rng(11)
    parsed = [found[:SAMPLE_BLOCKS] for page in pages if (found := blocks(page))]
    texts = [text for found in parsed for _, text in found] or ["text"]
    examples = []
    for k, found in enumerate(parsed or [[(("p",), "text")]]):
        mixed = list(found)
        for _ in range(4):  # furniture of other sites, in and around the article
            word = str(rng.choice(FURNITURE))
            at = int(rng.integers(len(mixed) + 1))
            around = mixed[min(at, len(mixed) - 1)][0]
            own = [("div", f".{word}"), ("section", f".{word}"), (word,)][int(rng.integers(3))]
            extra = [(tuple(dict.fromkeys((*around, *own, "p"))), texts[int(rng.integers(len(texts)))]) for _ in range(int(rng.integers(1, 4)))]
            mixed[at:at] = extra
        if k % 3 == 0:  # sites that name their article in another way, or not at all
            name = [(), ("main",), ("div", ".content"), ("div", ".post")][int(rng.integers(4))]
            mixed = [(tuple(dict.fromkeys(w for p in path for w in (name if p == "article" else (p,)))), text)
                     for path, text in mixed]
        examples.append((_vectors(mixed), np.array([_telling(path) for path, _ in mixed], np.float32)))
    model = Labeller.new(examples[0][0].shape[1])
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    square = {k: np.zeros_like(w) for k, w in model.weights.items()}
    for step in range(1, STEPS + 1):  # Adam
        chosen = rng.integers(len(examples), size=PAGES_A_STEP)
        x, mask = _padded([examples[k][0] for k in chosen])
        labels = np.zeros(mask.shape, np.float32)
        for column, k in enumerate(chosen):
            labels[: len(examples[k][1]), column] = examples[k][1]
        for name, slope in model.gradients(x, mask, labels).items():
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            model.weights[name] -= RATE * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
    return model


def fit(pages: DataFrame) -> Labeller:
    """Train on the ``SAMPLE_PAGES`` pages with the lowest hashes of their ids."""
    sample = (pages.where("html is not null").select("page_id", "html")
              .orderBy(F.xxhash64("page_id"), "page_id", "html").limit(SAMPLE_PAGES).toPandas())
    return train(sample["html"].tolist())


def extract(pages: DataFrame, model: Labeller) -> DataFrame:
    """``page_id, url, text``: the article of each row of ``pages``, one line per block.

    A page that is null, empty or has no article gets an empty text. Pages of any length are
    read whole. Repeated rows are each answered; other columns play no part.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def texts(html: list[str]) -> Iterator[str]:
        for at in range(0, len(html), 256):
            parsed = [blocks(page or "") for page in html[at : at + 256]]
            full = sorted((k for k, found in enumerate(parsed) if found), key=lambda k: len(parsed[k]))
            kept = [""] * len(parsed)
            for first in range(0, len(full), 64):  # pages of like length together
                group = full[first : first + 64]
                chances = shared.value.chances(*_padded([_vectors(parsed[k]) for k in group]))
                for column, k in enumerate(group):
                    kept[k] = "\n".join(text for (_, text), p in zip(parsed[k], chances[:, column]) if p >= 0.5)
            yield from kept

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=list(texts(batch["html"].tolist())))

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string")


def main_texts(pages: DataFrame) -> DataFrame:
    """The article of each page and its length in code points, by a labeller fitted on the pages."""
    return extract(pages, fit(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
