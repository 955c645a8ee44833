"""Finds passages of benchmark items inside documents.

Item texts and documents are normalised alike: ASCII letters lower-cased, words
cut at every other ASCII character that is no digit. Each run of ``WINDOW`` item
words is one pattern of a single Aho-Corasick automaton over word numbers; an
item of fewer words is one pattern as a whole. A document is scanned once, and
the hit words are mapped back to character positions of the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.text import ALPHANUMERIC, words_of

WINDOW = 10
#: The benchmark is sent to every executor, so its size is checked first.
MAX_BENCHMARK_BYTES = 32 << 20

_RESULT = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_RESULT_DDL = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:long,end:long>>>"


class Matcher:
    """The automaton over all windows of the items, and the scan of one text."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + window]), set()).add(item_id)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, ids in owners.items():
            self.automaton.add_word(key, (len(key), ids))
        self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, text: bytes | None) -> dict:
        """Word count, hit words, found items and hit character spans of one text."""
        words = words_of(text)
        found = {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
        if self.empty or not words:
            return found
        numbers = self.numbers
        hit, items = bytearray(len(words) + 1), set()
        for end, (n, ids) in self.automaton.iter(tuple([numbers.get(w, 0) for w in words])):
            hit[end - n + 1 : end + 1] = b"\1" * n
            items |= ids
        if items:
            found |= {"n_hit": hit.count(1), "items": sorted(items), "spans": _spans(text, hit)}
        return found


def _spans(text: bytes, hit: bytearray) -> list[dict]:
    """Character positions, end exclusive, of each run of hit words."""
    inside = np.frombuffer(text.translate(ALPHANUMERIC), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    runs = np.flatnonzero(np.diff(np.frombuffer(b"\0" + bytes(hit), np.uint8).astype(np.int8)))
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [{"start": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])} for a, b in zip(runs[::2], runs[1::2])]


def benchmark_items(benchmark: DataFrame) -> list[tuple[str, bytes]]:
    """The benchmark's (id, text) pairs, for a table below ``MAX_BENCHMARK_BYTES``.

    Items without text have no words and match nothing; a null id is read as ''.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"benchmark texts hold {size} bytes; pass at most {MAX_BENCHMARK_BYTES} at a time")
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"))
    return [(i, bytes(t)) for i, t in rows.where(F.col("text").isNotNull()).collect()]


def contamination(benchmark: DataFrame, window: int = WINDOW) -> Callable[[Column | str], Column]:
    """A function from a text column to a struct: n_words, n_hit, items, spans.

    A null or empty text has no words and no hits. The result depends on the text
    alone, so repeated rows, null ids and further columns make no difference.
    """
    items = benchmark_items(benchmark)

    @F.arrow_udf(_RESULT_DDL)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(items, window)
        for batch in batches:
            yield pa.array([matcher.scan(t) for t in batch.to_pylist()], _RESULT)

    return lambda text: scan((F.col(text) if isinstance(text, str) else text).cast("binary"))
