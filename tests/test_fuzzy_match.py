"""Similar texts and tracks against comparing all pairs."""

from __future__ import annotations

import random
import time

import pytest

from cadenza import jobs
from tests.builders import plain_name_key


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _alike(a: str, b: str) -> float:
    return 1 - _edits(a, b) / max(len(a), len(b), 1)


def _letters(name: str | None) -> str:
    return (plain_name_key(name) or "").replace(" ", "")


def test_fuzzy_match_equals_all_pairs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    recordings = spark.read.parquet(f"{folder}/recordings.parquet").where("country IS NOT NULL OR area IS NOT NULL").collect()
    known = [(_letters(r.artist_name), _letters(r.title), r) for r in recordings]
    expected = {}
    for t in jobs._warehouse(spark, folder).matched().where("match_method = 'no_match'").collect():
        artist, title = _letters(t.artist_name), _letters(t.track_name)
        found = [
            (-(_alike(artist, a) + _alike(title, b)), abs(t.duration_ms - r.duration_ms), r.recording_id)
            for a, b, r in known
            if artist and title and a and b and None not in (t.duration_ms, r.duration_ms)
            and abs(t.duration_ms - r.duration_ms) <= 3000 and _alike(artist, a) >= 0.9 and _alike(title, b) >= 0.9
        ]
        if found:
            expected[t.track_id] = min(found)[2]
    got = {r.track_id: r.recording_id for r in jobs.fuzzy_artist_match(spark, folder).collect()}
    assert got == expected and expected
