"""Each stage of the corpus pipeline on small rows: what it drops, what it changes, and that the rest stays."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline as pipeline
import numpy as np

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, words: int = 200) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)], COLUMNS)


def _ids(rows) -> list[int]:
    return sorted(r["doc_id"] for r in rows.collect())


def test_one_document_of_each_group_stays(spark):
    docs = _documents(spark, [_text(1), _text(1), _text(2), _text(1) + " end", None, "", _text(3)])
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and _ids(kept) == [0, 2, 4, 6]


def test_documents_with_benchmark_passages_go(spark, scratch):
    item = _text(4, 15)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    ten, nine = (" ".join(item.split()[:n]) for n in (10, 9))
    docs = _documents(spark, [f"{_text(5)} {ten.upper()} {_text(6)}", f"{_text(5)} {nine} {_text(6)}", None, ""])
    kept = pipeline.drop_contaminated(spark, docs, scratch)
    assert kept.columns == docs.columns and _ids(kept) == [1, 2, 3]


def test_secrets_are_replaced_and_lengths_counted_anew(spark):
    key = "AKIA" + hashlib.sha256(b"made up").hexdigest()[:16].upper()  # invented for this test
    docs = _documents(spark, [f"so the {key} and", "nothing here", None, ""])
    kept = pipeline.redact_secrets(spark, docs, "")
    assert kept.schema.names == docs.schema.names and kept.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    assert [(r.text, r.n_chars) for r in kept.orderBy("doc_id").collect()] == [
        ("so the [SECRET] and", 19), ("nothing here", 12), (None, None), ("", 0)]


def test_rejected_documents_go_and_good_ones_stay(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.keep_good_quality(spark, docs, folder)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if r.quality is not None}
    ids = set(_ids(kept))
    assert kept.columns == docs.columns
    assert np.mean([(i in ids) == (q == 1) for i, q in labels.items()]) > 0.95


def test_all_stages_together(spark, scratch, data_root):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id").collect()]
    _documents(spark, texts + texts[:5]).write.parquet(f"{scratch}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    packed = {r.doc_id for r in pipeline.run(spark, scratch).collect()}
    assert packed and packed <= set(range(len(texts)))  # of two equal documents the first stays
