"""Near-duplicate detection by SimHash fingerprints and Golay-code keys.

Two documents are linked if their 64-bit fingerprints differ in at most three bits.
Candidates meet through shared keys. Of four 16-bit blocks, one is free of errors.
The other 48 bits form two halves, and one of these has at most one error. The half is decoded with the binary Golay
code: every 23-bit word lies within three bits of exactly one codeword. A word at
distance three also gets the five codewords at distance four. Two words that
differ in one bit then always share a codeword, so a key is an exact block and a
codeword's index. Every meeting is checked by counting the differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.text import stored
from cadenza.operators.components import components

SHINGLE = 3
SEED = 42
MAX_DISTANCE = 3
#: In larger buckets not every pair is compared.
LARGE_BUCKET = 1024

#: Generator polynomial of the [23, 12] binary Golay code.
_GENERATOR = 0b101011100011


def simhash(text: bytes | None) -> int:
    """Fingerprint of one text; bits set in over half of the shingle hashes are 1."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-SHINGLE].tolist()] if len(words) > SHINGLE else [0]
    stops = (ends[SHINGLE - 1 :] - 1).tolist() if len(words) >= SHINGLE else [len(joined)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, stops)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int32) * 2 > len(bits)).tobytes(), "big", signed=True)


@F.arrow_udf(T.LongType())
def _simhash(texts: pa.Array) -> pa.Array:
    return pa.array([simhash(t) for t in texts.to_pylist()], pa.int64())


def fingerprint(text: Column | str) -> Column:
    """SimHash of a text column as a long; a text without words, or a null one, gets 0."""
    return _simhash((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator; 0 for codewords."""
    out = words.copy()
    for bit in range(22, 10, -1):
        out ^= np.where(out >> bit & 1, _GENERATOR << (bit - 11), 0)
    return out


def _error_patterns() -> np.ndarray:
    """By syndrome: the errors that lead to the codewords of a word, -1 where it has fewer than six."""
    table = np.full((2048, 6), -1, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in c) for c in combinations(range(23), weight)], np.int64)
        for s, e in zip(_syndromes(patterns).tolist(), patterns.tolist()):
            free = np.flatnonzero(table[s] < 0)
            if weight < 4 or int(table[s, 0]).bit_count() == 3:
                table[s, free[0]] = e
    return table


def keys_of(prints: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions in ``prints``, keys) of all keys of unsigned fingerprints."""
    where, keys = [], []
    for block in range(4):
        exact = prints >> np.uint64(16 * block) & np.uint64(0xFFFF)
        low = prints & np.uint64((1 << 16 * block) - 1)
        rest = low | (prints >> np.uint64(16 * block + 16) << np.uint64(16 * block) if block < 3 else np.uint64(0))
        for half in range(2):
            word = (rest >> np.uint64(24 * half) & np.uint64(0x7FFFFF)).astype(np.int64)
            errors = patterns[_syndromes(word)]
            at, column = np.nonzero(errors >= 0)
            codeword = (word[at] ^ errors[at, column]) >> 11
            where.append(at)
            keys.append((exact[at].astype(np.int64) << 12 | codeword) << 3 | (2 * block + half))
    return np.concatenate(where), np.concatenate(keys)


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    patterns = _error_patterns()
    for batch in batches:
        prints = np.asarray(batch.column(0))
        for first in range(0, len(prints), 20_000):
            part = prints[first : first + 20_000]
            at, keys = keys_of(part.view(np.uint64), patterns)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[at])], ["key", "fingerprint"])


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, root) with the same components as the links (a, b), one per node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _close(group: np.ndarray, prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links between close fingerprints of equal group; ``group`` is sorted."""
    last = np.searchsorted(group, group, "right") - 1
    at, shift, found, n = np.arange(len(group)), 1, [], 0
    while len(at := at[at + shift <= last[at]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= MAX_DISTANCE]
        found.append((prints[near], prints[near + shift]))
        shift, n = shift + 1, n + len(near)
        if n > 1 << 20:
            found = [forest(*map(np.concatenate, zip(*found)))]
            n = 0
    return found


def _link_large(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close pairs of one large bucket of different fingerprints.

    Such a bucket is mostly one group of near copies. Neighbours in four sort orders tie most
    of it together; only what lies outside the largest component is compared with all the rest.
    """
    found = []
    for block in range(4):
        turned = np.sort(own << np.uint64(16 * block) | own >> np.uint64(64 - 16 * block) if block else own)
        turned = turned >> np.uint64(16 * block) | turned << np.uint64(64 - 16 * block) if block else turned
        for shift in range(1, 9):
            near = np.bitwise_count(turned[:-shift] ^ turned[shift:]) <= MAX_DISTANCE
            found.append((turned[:-shift][near], turned[shift:][near]))
    nodes, roots = found[0] = forest(*map(np.concatenate, zip(*found)))
    del found[1:]
    root = own.copy()
    root[np.searchsorted(own, nodes)] = roots
    names, counts = np.unique(root, return_counts=True)
    for n, one in enumerate(own[root != names[counts.argmax()]]):
        near = own[np.bitwise_count(own ^ one) <= MAX_DISTANCE]
        found.append((near, np.full(len(near), one)))
        if n % 1000 == 999:
            found = [forest(*map(np.concatenate, zip(*found)))]
    return forest(*map(np.concatenate, zip(*found)))


def link_buckets(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within all buckets; ``keys`` is sorted. Their components are those of all close pairs."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    large = np.repeat(sizes > LARGE_BUCKET, sizes)
    found = _close(keys[~large], prints[~large])
    for start, size in zip(starts[sizes > LARGE_BUCKET].tolist(), sizes[sizes > LARGE_BUCKET].tolist()):
        found.append(_link_large(np.unique(prints[start : start + size])))
    return forest(*map(np.concatenate, zip(*found))) if found else (prints[:0], prints[:0])


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of whole buckets; a bucket that goes on in the next batch waits for it."""
    kept: list[tuple[np.ndarray, np.ndarray]] = []

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = link_buckets(keys, prints.view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for batch in batches:
        keys, prints = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield links(*(np.concatenate(x) for x in zip(*kept, (keys[:cut], prints[:cut]))))
            kept = []
        elif kept and kept[-1][0][-1] != keys[0]:
            yield links(*(np.concatenate(x) for x in zip(*kept)))
            kept = []
        kept.append((keys[cut:], prints[cut:]))
    if kept:
        yield links(*(np.concatenate(x) for x in zip(*kept)))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Columns node and root for the different fingerprints that are linked to others."""
    keys = prints.select("fingerprint").distinct().mapInArrow(_emit_keys, "key long, fingerprint long")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = keys.repartition(parts, "key").sortWithinPartitions("key")
    return components(buckets.mapInArrow(_link, "a long, b long"))


def groups(prints: DataFrame) -> DataFrame:
    """Adds component_id, the smallest doc_id that can be reached, to doc_id and fingerprint.

    ``prints`` is read several times, so it should be stored. Equal fingerprints are linked too. Repeated rows
    stay, and null ids count only where a group has no other.
    """
    rooted = prints.select("doc_id", "fingerprint").join(
        linked_fingerprints(prints).withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, nulls last.

    All columns are kept. Equal ids within a group are ordered by text, and repeated rows count as copies.
    """
    columns = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]
    id_at, text_at = docs.columns.index("doc_id"), docs.columns.index("text")
    rows = docs.select(*columns).withColumn("fingerprint", fingerprint(f"c{text_at}"))
    links = linked_fingerprints(stored(rows.select("fingerprint").distinct()))
    rooted = rows.join(links.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    order = Window.partitionBy(F.coalesce("root", "fingerprint")).orderBy(F.asc_nulls_last(f"c{id_at}"), f"c{text_at}")
    first = rooted.withColumn("place", F.row_number().over(order)).where("place = 1")
    return first.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)))
