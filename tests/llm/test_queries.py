"""Each job over whole tables, digests and flags included, against a plain reading of the same rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from cadenza.llm import queries


@pytest.fixture(scope="module", params=["odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def _read(spark, folder: str, table: str, *columns: str) -> list[tuple]:
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return {i: t or "" for i, t in _read(spark, folder, "documents", "doc_id", "text")}


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_benchmark_contamination(spark, folder, texts):
    windows = defaultdict(set)
    for item, text in _read(spark, folder, "benchmark", "item_id", "text"):
        words = _words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item))
    lengths = {len(w) for w in windows}
    expected = {}
    for doc_id, text in texts.items():
        words, hit, items = _words(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    items |= found
        digest = sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[doc_id] = (len(words), len(hit), len(items), digest, bool(hit))
    got = queries.benchmark_contamination(spark, folder).drop("spans").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected and len(got) == len(texts)
    assert any(e[-1] for e in expected.values())


def test_packed_documents(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at and length > 0
            at += length
        assert at <= 2048


def _held_out(doc_id: int, divisor: int, remainder: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % divisor == remainder


def test_held_out_quality_labels_are_not_learnt(spark, folder, texts, scratch):
    labels = dict(_read(spark, folder, "labels", "doc_id", "quality"))
    scores = []
    for flip in (False, True):  # the second time, every label that must not be learnt is wrong
        rows = [(i, 1 - q if flip and q is not None and _held_out(i, 3, 1) else q) for i, q in labels.items()]
        source = f"{scratch}/{flip}"
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{source}/labels.parquet")
        spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{source}/documents.parquet")
        scores.append({r.doc_id: r for r in queries.document_quality(spark, source).collect()})
    first, second = scores
    assert first.keys() == texts.keys()
    for i, r in first.items():
        assert r.held_out == _held_out(i, 3, 1) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1
        assert abs(r.score - second[i].score) < 1e-6
    judged = [first[i].predicted == q for i, q in labels.items() if i in first and q is not None and first[i].held_out]
    assert np.mean(judged) > 0.95


def test_document_languages(spark, folder, texts):
    lang = dict(_read(spark, folder, "documents", "doc_id", "lang"))
    got = queries.document_languages(spark, folder).collect()
    assert len(got) == len(texts)
    right = []
    for r in got:
        assert r.held_out == _held_out(r.doc_id, 4, 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id]))
        if r.held_out and lang[r.doc_id] and r.lang_pred != "und":
            right.append(r.lang_pred == lang[r.doc_id])
    assert np.mean(right) > 0.95
