"""BPE encoding that encodes text shared between documents once.

A rolling hash over the bytes cuts each text into chunks whose borders depend on the content
alone, so a passage copied into many documents gives the same chunks in each. A chunk is
encoded the first time a task meets it. Words cut by a border are then encoded anew from both
sides of it, over as many chunks as it takes to reach white space, where the tokenizer starts
afresh; from there on, the tokens agree with those of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Chunks are cut where this many low bits of the hash are zero: every 512 bytes on average.
CUT_BITS = 9
#: Characters of chunks, and bytes of words with their tokens, that a task keeps for reuse.
KEPT_CHUNK_CHARS, KEPT_WORD_BYTES = 12_000_000, 120_000_000
#: What a word takes besides its characters and tokens.
_WORD_BYTES = 200
#: Documents with more characters than this together are not encoded in one step.
STEP_CHARS = 3_000_000

_GEAR = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)


def cut(text: str) -> list[str]:
    """Content-defined chunks of a text; together they are the text."""
    raw = text.encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    rolled = _GEAR[data]
    for width in (1, 2, 4, 8):  # a hash of the last 16 bytes
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
    ends = np.flatnonzero((rolled[:-1] >> np.uint32(32 - CUT_BITS) == 0) & (data[1:] & 0xC0 != 0x80)) + 1
    at = [0, *ends.tolist(), len(raw)]
    return [raw[a:b].decode("utf-8", "surrogatepass") for a, b in zip(at, at[1:])]


class ChunkEncoder:
    """Encodes texts with one tokenizer and keeps the tokens of chunks and words it has seen.

    The tokenizer must drop white space and never join text across it.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.chunks: dict[str, tuple[str, np.ndarray, str] | None] = {}
        self.words: dict[str, tuple[int, ...]] = {"": ()}
        self.older: dict[str, tuple[int, ...]] = {}
        self.names = [self.tokenizer.id_to_token(k) or "" for k in range(self.tokenizer.get_vocab_size())]
        self.chars = self.word_bytes = 0

    def _learn(self, words: set[str]) -> None:
        if self.word_bytes > KEPT_WORD_BYTES // 2:  # words that are met again move on to the new half
            self.words, self.older, self.word_bytes = {"": ()}, self.words, 0
        new = []
        for word in words:
            if word not in self.words:
                if word in self.older:
                    self.words[word] = self.older[word]
                    self.word_bytes += _WORD_BYTES + 10 * len(word)
                else:
                    new.append(word)
        for at in range(0, len(new), 20_000):  # many words in one call, told apart by where their tokens start
            part = new[at : at + 20_000]
            coded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids, starts = coded.ids, [start for start, _ in coded.offsets]
            borders = np.searchsorted(starts, np.cumsum([0, *(len(w) + 1 for w in part)])).tolist()
            self.words.update((w, tuple(ids[a:b])) for w, a, b in zip(part, borders, borders[1:]))
            self.word_bytes += sum(_WORD_BYTES + 10 * len(w) for w in part)

    def _ids(self, words: list[str]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.words.__getitem__, words)), np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, the same as encoding the whole text at once."""
        if self.chars > KEPT_CHUNK_CHARS:
            self.chunks, self.chars = {}, 0
        cuts = [cut(t.replace("\n", " ")) for t in texts]
        new = {c: c.split(" ") for chunks in cuts for c in chunks if c not in self.chunks}
        edges, found = [], set()
        for chunks in cuts:  # the words at borders, each joined from all the chunks it runs through
            joined, edge = [], ""
            for chunk in chunks:
                first, space, rest = chunk.partition(" ")
                edge += first
                if space:
                    joined.append(edge)
                    edge = rest.rpartition(" ")[2]
            edges.append([*joined, edge])
            found.update(edges[-1])
        for words in new.values():
            found.update(words[1:-1])
        self._learn(found)
        for chunk, words in new.items():
            self.chunks[chunk] = self._ids(words[1:-1]) if len(words) > 1 else None
            self.chars += len(chunk)
        coded = []
        for chunks, joined in zip(cuts, edges):
            inner = [ids for c in chunks if (ids := self.chunks[c]) is not None]
            parts = [self._ids(joined[:1])]
            for ids, edge in zip(inner, joined[1:]):
                parts += [ids, self._ids([edge])]
            coded.append(np.concatenate(parts))
        return coded


    def decode(self, ids: list[int]) -> str:
        """The tokenizer's own decoding, special tokens included; without a decoder that is the tokens' names."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.names.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


def _steps(texts: list[str]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > STEP_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` for each row of ``docs``, repeated rows included.

    ``tokenizer`` is the path of a definition file of the tokenizers library, read where the
    job starts. ``decoded`` is what the tokenizer's own decoding makes of the ids, special
    tokens included. A null text is encoded like an empty one: no ids and an empty string.
    Texts of any length are encoded whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(shared.value)
        for batch in batches:
            ids = iter(batch.column("doc_id"))
            for texts in _steps([t or "" for t in batch.column("text").to_pylist()]):
                coded = encoder.encode(texts)
                ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([i.as_py() for i in islice(ids, len(texts))], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(coded), pa.int32())),
                    pa.array([encoder.decode(c.tolist()) for c in coded], pa.string()),
                ], ["doc_id", "token_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>, decoded string")


def encoding_digest(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of its decoded text."""
    return encode(docs, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
