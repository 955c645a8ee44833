"""Helpers shared by the text operators: word splitting, word tables, sampling and digests."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.workspace import checkpoint_root

#: Byte table: A-Z to a-z, every other ASCII character but a-z and 0-9 to a space.
ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)
#: The same with digits as spaces too.
ALPHABETIC = bytes(32 if 48 <= b <= 57 else b for b in ALPHANUMERIC)


def words_of(text: bytes | None, table: bytes = ALPHANUMERIC) -> list[bytes]:
    """The words of UTF-8 bytes, ASCII letters lower-cased; none for a null text."""
    return text.translate(table).split() if text else []


class WordTable(dict):
    """Maps words to rows of numbers, computed when a word is first seen.

    ``compute`` gives the rows of a list of new words. The table empties itself
    between calls once it holds more than ``size`` words, so memory stays bounded
    however many different words the texts have.
    """

    def __init__(self, compute: Callable[[list[bytes]], object], width: int, dtype, size: int = 200_000):
        super().__init__()
        self.compute, self.size, self.new = compute, size, []
        self.rows = np.zeros((4096, width), dtype)

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = i = len(self)
        return i

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """One row for each word."""
        if len(self) > self.size:
            self.clear()
        known = len(self)
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            while len(self.rows) < len(self):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            self.rows[known : len(self)] = self.compute(self.new)
            self.new = []
        return self.rows[found]


def stored(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``divisor``: a split that no partitioning changes."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def bounded_sample(df: DataFrame, key: str, rows: int, by: str | None = None) -> DataFrame:
    """About ``rows`` rows at most, chosen by a hash of ``key``: the same under any partitioning.

    With ``by``, a column of few different values, each value gets an equal part of the rows, and what a rare one
    doesn't need goes to the others. Rare values thus stay in the sample however large the table is.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1_000_000))
    if by is None:
        n = df.count()
        return df if n <= rows else df.where(place < int(1_000_000 * rows / n))
    counts = sorted((n, value) for value, n in df.where(F.col(by).isNotNull()).groupBy(by).count().collect())
    chosen = F.lit(False)
    for i, (n, value) in enumerate(counts):
        taken = min(n, rows / (len(counts) - i))
        rows -= taken
        chosen = F.when(F.col(by) == value, place < int(1_000_000 * taken / n)).otherwise(chosen)
    return df.where(chosen)


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Rows that follow each other with equal keys: the first ``keys`` columns, whole numbers without nulls.

    A run that crosses batches comes in several parts, so a key may have any number of rows.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([np.asarray(batch.column(k)) for k in range(keys)])
        starts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield tuple(values[:, start].tolist()), batch.slice(start, end - start)


def ordered_digests(rows: DataFrame, keys: list[str], separator: str) -> DataFrame:
    """SHA-256 of each key's values, joined by ``separator``; columns: the keys, then sha256.

    ``rows`` holds the keys (whole numbers without nulls) and then one column of values without
    nulls. The rows of a key come together, in order. The digest is fed
    row by row, so no key has to fit into memory.
    """
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(key: tuple[int, ...], state) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, state.hexdigest())], [*keys, "sha256"])

        current, state = None, None
        for key, part in runs(batches, len(keys)):
            if key != current:
                if state:
                    yield out(current, state)
                current, state = key, hashlib.sha256()
            else:
                state.update(between)
            state.update(between.join([str(v).encode() for v in part.column(len(keys)).to_pylist()]))
        if state:
            yield out(current, state)

    return rows.mapInArrow(digest, ", ".join([*(f"`{k}` long" for k in keys), "sha256 string"]))
