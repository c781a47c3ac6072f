"""Documents that contain benchmark items: containment search with size-partitioned MinHash.

An item is its set of word shingles. A document that holds 80 % of them misses at most a
fifth, so it must hold one of the item's lowest-hashed shingles if the sketch has one more
than that fifth. Items are partitioned by the size of their sets, and the partition sets the
length of the sketch. Documents of any length are searched with all their shingles, so a short
item inside a very long document is found as surely as in a short one. Documents that hold
sketch values are then checked against the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixledger.llm.stored import stored
from fixledger.llm.words import shingle_set, word_hashes
from fixledger.session import broadcast_if_small

#: Bits of the filters that tasks test shingles against: 1 MB each, whatever the benchmark's size.
#: A large benchmark makes them less selective but loses nothing.
FILTER_BITS = 1 << 23


def _item_shingles(items: DataFrame, words: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, found in zip(batch["item_id"], word_hashes(batch["text"].tolist())):
                s = shingle_set(found, words)
                largest = 1 << max(len(s) - 1, 0).bit_length()  # of the item's partition
                sketch = np.arange(len(s)) <= (100 - percent) * largest // 100
                yield pd.DataFrame({"item_id": item, "size": len(s), "shingle": s.view(np.int64), "sketch": sketch})

    return items.select("item_id", "text").where("item_id is not null").distinct().mapInPandas(
        run, "item_id long, size long, shingle long, sketch boolean")


def _filter(shingles: DataFrame) -> np.ndarray:
    bits = np.zeros(FILTER_BITS, bool)
    places = shingles.select(F.col("shingle").bitwiseAND(FILTER_BITS - 1).alias("place")).distinct().toPandas()
    bits[places["place"].to_numpy(dtype=np.int64)] = True
    return np.packbits(bits)


def contaminated(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, n_shared, n_shingles, containment`` of each document that holds an item.

    A document holds an item (``item_id, text``) where at least ``percent`` hundredths of the
    item's distinct ``words``-word shingles occur in it. A text with fewer words is a single
    shingle, so such an item is found only where it is the whole document. Null texts, and
    texts without words, hold nothing and are held by nothing. Repeated rows count once.
    """
    wanted = stored(_item_shingles(items, words, percent), "benchmark-shingles")
    spark = docs.sparkSession
    filters = spark.sparkContext.broadcast((_filter(wanted.where("sketch")), _filter(wanted)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        in_sketch, in_item = (np.unpackbits(bits).view(bool) for bits in filters.value)
        for batch in batches:
            for doc, found in zip(batch["doc_id"], word_hashes(batch["text"].tolist())):
                s = shingle_set(found, words)
                places = s & np.uint64(FILTER_BITS - 1)
                if in_sketch[places].any():
                    yield pd.DataFrame({"doc_id": doc, "shingle": s[in_item[places]].view(np.int64)})

    hits = docs.select("doc_id", "text").mapInPandas(run, "doc_id long, shingle long")
    return (hits.distinct().join(broadcast_if_small(wanted), "shingle")
            .groupBy("doc_id", "item_id", F.col("size").alias("n_shingles"))
            .agg(F.count("*").alias("n_shared"), F.max("sketch").alias("found"))
            .where(F.col("found") & (100 * F.col("n_shared") >= percent * F.col("n_shingles")))
            .select("doc_id", "item_id", "n_shared", "n_shingles", (F.col("n_shared") / F.col("n_shingles")).alias("containment")))
