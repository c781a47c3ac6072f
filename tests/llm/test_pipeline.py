"""The stages that prepare documents, on made-up texts."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices(["ba", "na", "ko", "mi", "tu", "re"], k=3)) for _ in range(150)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(80)]
    item, shared = " ".join(rng.choices(words, k=30)), " ".join(rng.choices(words, k=20))
    texts += [texts[3], texts[4] + " " + words[0], f"{texts[5][:100]}\n{item}\n{texts[6][:100]}", None, "12 !", "qzxv jqwx vvkq " * 20]
    texts[7], texts[8] = f"{shared}\n{texts[7]}", f"{shared}\n{texts[8]}"
    docs = spark.createDataFrame([(k, t, "xa" if k < 83 else None, "s", len(t or "")) for k, t in enumerate(texts)], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, left = docs, []
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, str(tmp_path))
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
    language, lines, near, leaks, encoded = left
    clean = set(range(80))
    assert language == clean | {80, 81, 82}
    assert 80 not in lines and clean <= lines
    assert near == lines - {81} and leaks == near - {82} and encoded == leaks == clean
    sizes = {r.doc_id: len(r.token_ids) for r in kept.collect()}
    assert sizes[8] < 0.85 * sizes[7]  # without the line that an earlier document has
