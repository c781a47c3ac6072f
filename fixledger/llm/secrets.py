"""Secret scan that also looks inside encoded parts of a text.

Every text is scanned for three kinds of secrets. Encoded parts (percent escapes, Unicode
escapes, base64, and zlib or gzip data inside base64) are unwrapped into layers that are
scanned the same way, layer by layer, until nothing new can be unwrapped. A secret found in
a layer is reported at its own span in the original text where it is written in escapes, and at
the span of the whole part where it is in base64.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

#: Compressed data is unpacked and read in steps of this many bytes, so that a few kilobytes cannot fill a worker's memory.
STEP_BYTES = 4_000_000
#: Characters before the end of a step that are read again with the next one, and the longest word that is kept whole.
OVERLAP, LONGEST_WORD = 1_000, 16_000_000

Span = tuple[int, int, str]


def find_secrets(text: str) -> list[Span]:
    """``(start, end, kind)`` of each secret that stands in the text as it is."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def _unpacked(data: bytes) -> Iterator[bytes]:
    """What zlib or gzip data holds, in steps; several gzip members follow one another."""
    while data:
        member = zlib.decompressobj(47)
        while not member.eof:
            step = member.decompress(data, STEP_BYTES)
            data = member.unconsumed_tail
            if not step and not data and not member.eof:
                return  # cut short
            yield step
        data = member.unused_data if member.unused_data[:2] == b"\x1f\x8b" else b""


def _from_base64(part: str) -> Iterator[str]:
    """The texts that a base64 part may stand for. Bytes that are not UTF-8 are replaced.

    A long unpacked text comes in pieces that overlap and end between words.
    """
    body = part.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        raw = base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return
    if raw[:2] == b"\x1f\x8b" or raw[:1] == b"\x78":
        decoder, held = codecs.getincrementaldecoder("utf-8")("replace"), ""
        try:
            for step in _unpacked(raw):
                held += decoder.decode(step)
                if len(held) >= STEP_BYTES // 4:
                    yield held
                    word = max(held.rfind(" "), held.rfind("\n")) + 1
                    held = held[max((word if len(held) - word < LONGEST_WORD else len(held)) - OVERLAP, 0) :]
        except zlib.error:
            pass
        if held:
            yield held
    yield raw.decode("utf-8", "replace")


def _percent(m: re.Match) -> list[tuple[str, int, int]]:
    """The characters that a run of percent escapes stands for, each with its span."""
    raw, at, out = bytes.fromhex(m[0].replace("%", "")), m.start(), []
    for char in raw.decode("utf-8", "surrogateescape"):
        size = 3 * len(char.encode("utf-8", "surrogateescape"))
        out.append(("\ufffd" if "\udc80" <= char <= "\udcff" else char, at, at + size))
        at += size
    return out


def _unicode(m: re.Match) -> list[tuple[str, int, int]]:
    return [(chr(int(m[1] or m[2], 16)), m.start(), m.end())]


class _Layer:
    """A text with the span in the original text of each of its characters.

    ``starts`` and ``ends`` are None in the original text itself, and one number each in a
    layer from base64, whose characters all have the span of the whole part.
    """

    def __init__(self, text: str, starts=None, ends=None):
        self.text, self.starts, self.ends = text, starts, ends

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        if isinstance(self.starts, int):
            return self.starts, self.ends
        return int(self.starts[start]), int(self.ends[end - 1])

    def unescaped(self, escape: re.Pattern, read: Callable[[re.Match], list[tuple[str, int, int]]]) -> _Layer | None:
        """The layer with its escapes of one kind replaced, or None if it has none."""
        texts, starts, ends, at = [], [], [], 0
        for m in escape.finditer(self.text):
            chars = read(m)
            texts += [self.text[at : m.start()], *(c for c, _, _ in chars)]
            starts += [np.arange(at, m.start()), np.array([a for _, a, _ in chars])]
            ends += [np.arange(at, m.start()) + 1, np.array([b for _, _, b in chars])]
            at = m.end()
        if not texts:
            return None
        text = "".join([*texts, self.text[at:]])
        if isinstance(self.starts, int):
            return _Layer(text, self.starts, self.ends)
        starts = np.concatenate([*starts, np.arange(at, len(self.text))])
        ends = np.concatenate([*ends, np.arange(at, len(self.text)) + 1])
        return _Layer(text, starts, ends) if self.starts is None else _Layer(text, self.starts[starts], self.ends[ends - 1])

    def unwrapped(self) -> Iterator[_Layer]:
        for mark, escape, read in (("%", _PERCENT, _percent), ("\\", _UNICODE, _unicode)):
            if mark in self.text and (inner := self.unescaped(escape, read)) is not None:
                yield inner
        for m in _BASE64.finditer(self.text):
            for inner in _from_base64(m[0]):
                yield _Layer(inner, *self.span(*m.span()))


def find_hidden_secrets(text: str) -> set[Span]:
    """Secrets inside encoded parts, at their spans in ``text``.

    The worklist holds what is still to be unwrapped, one layer at a time. A layer that was
    already seen at the same place is not unwrapped again, so texts that decode to themselves
    end. Escapes are replaced in the whole layer, so secrets that are written in plain are
    found there again, at the same spans.
    """
    found: set[Span] = set()
    seen, work = set(), [_Layer(text).unwrapped()]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.text and (key := (hash(layer.text), len(layer.text), *layer.span(0, len(layer.text)))) not in seen:
            seen.add(key)
            found.update((*layer.span(start, end), kind) for start, end, kind in find_secrets(layer.text))
            work.append(layer.unwrapped())
    return found


def _written(spans: Iterable[Span]) -> str:
    ordered = sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            text = text or ""
            plain = find_secrets(text)
            hidden = find_hidden_secrets(text).difference(plain)
            counts = (sum(k == kind for _, _, k in plain) for kind in KINDS)
            rows.append((doc_id, *counts, _written(plain), _written([*plain, *hidden])))
        yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base", "spans"])


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document with its counts of plain secrets and the spans of all secrets.

    ``base_sha256`` digests the plain spans and ``spans`` lists all, as ``kind:start:end``
    joined by commas in order of start, then kind; offsets count code points. Null and empty
    texts have no secrets. Repeated rows each get their own. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text").mapInPandas(
        _summarise, "doc_id long, n_assign long, n_access long, n_hex long, base string, spans string")
    return rows.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")
