"""Removes every passage of ``LENGTH`` bytes that already occurred earlier in the corpus.

All suffixes of a corpus cannot be sorted in one place, so they are dealt into
buckets and sorted one bucket at a time:

1. A suffix goes to the bucket of the smallest ``GRAM``-byte hash within its first
   ``LENGTH`` bytes. Equal passages therefore share a bucket, and neighbouring suffixes mostly
   do too, so a bucket gets short segments of text instead of single suffixes.
2. A bucket with one segment is done, unless the segment may repeat itself. Of segments that are equal as a whole, the
   earliest stands for all, and the others are repeats.
3. The segments left in a bucket are sorted by suffix. Suffixes that agree in their
   first bytes are ordered by the ranks of a difference-cover sample, which were
   computed beforehand. For any two suffixes, one of the first ``PERIOD`` offsets leads
   both into the sample, so a tie of any length takes one comparison, and memory is
   bounded by the bucket. Suffixes next to each other that share ``LENGTH`` bytes
   are repeats of the earliest one.
4. A bucket with more than ``BLOCK`` bytes, such as that of a line which many documents
   share, is dealt out anew. Passages that hold the bucket's hash at about the same place share most of
   their bytes there, their core. Each run of such passages goes to the bucket of its core. Runs that are equal as a
   whole are repeats of the earliest, and the others are sorted as before. What still doesn't fit
   differs in a few bytes at its ends only; the earliest place of such passages is found by an aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.text import stored

LENGTH = 100
GRAM = 24
#: The difference cover: any two remainders modulo PERIOD differ by a difference of two members.
PERIOD, COVER = 7, (0, 1, 3)
#: Bytes of text after which no further bucket joins a sort. Larger buckets are not sorted.
BLOCK = 1 << 19
#: Passages of a large bucket stay together if their places around the bucket's hash differ by less than this.
SPREAD = 20

_BASE = 0x100000001B3


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM (16 + 8) bytes from each position on."""
    h, power, n = data.astype(np.uint64) + np.uint64(1), _BASE, 1
    while n < 16:
        eight = (h, power) if n == 8 else None
        h = h[:-n] * np.uint64(power) + h[n:]
        power, n = power * power % 2**64, 2 * n
    size = len(data) - GRAM + 1
    h = h[:size] * np.uint64(eight[1]) + eight[0][16 : 16 + size]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x9E3779B97F4A7C15)
    return h ^ h >> np.uint64(32)


def _window_minimum(h: np.ndarray, width: int) -> np.ndarray:
    n = 1
    while 2 * n <= width:
        h, n = np.minimum(h[:-n], h[n:]), 2 * n
    return np.minimum(h[: len(h) - (width - n)], h[width - n :]) if n < width else h


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The runs of passage starts that share a bucket.

    Returns, for each run: bucket, number of the text, first start, end (exclusive), a
    hash of the bytes that its passages cover, and whether the bucket's hash occurs more
    than once there, without which no passage of the run can repeat another.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data, offsets = b"".join(texts), np.cumsum(sizes) - sizes
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    grams, width = _gram_hashes(np.frombuffer(data, np.uint8)), LENGTH - GRAM + 1
    low = _window_minimum(grams, width)
    new = np.concatenate([[True], low[1:] != low[:-1]])
    long_enough = sizes >= LENGTH
    new[offsets[long_enough]] = True
    at = np.flatnonzero(new)
    doc = np.searchsorted(offsets, at, "right") - 1
    last = (offsets + sizes - LENGTH + 1)[doc]
    end = np.minimum(np.append(at[1:], len(low)), last)
    at, doc, end = (x[end > at] for x in (at, doc, end))
    digest = xxhash.xxh64_digest
    content = b"".join([digest(data[a:b]) for a, b in zip(at.tolist(), (end + LENGTH - 1).tolist())])
    view, bucket = np.lib.stride_tricks.sliding_window_view(grams, width), low[at]
    first = at + (view[at] == bucket[:, None]).argmax(axis=1)
    final = end - 1 + width - 1 - (view[end - 1, ::-1] == bucket[:, None]).argmax(axis=1)
    content = np.frombuffer(content, np.int64)
    return bucket.view(np.int64), doc, at - offsets[doc], end - offsets[doc], content, first != final


def _repeated(order: np.ndarray, same: list[np.ndarray], place: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """In sorted order: whether a row starts a group of ``same``, and whether it repeats that group's first place."""
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[order][1:] != x[order][:-1] for x in same], axis=0)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return new, np.any([x[order] != x[first] for x in place], axis=0)


#: What is known of a segment before its bucket is complete.
NOTHING, REPEATS_EARLIER, MAY_REPEAT_ITSELF = 0, 1, 2
_SEGMENT = ["bucket", "content", "doc_id", "start", "end", "known"]


def _emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of all texts. What repeats within a batch is marked, and no longer tied to its bucket."""
    for batch in batches:
        ids, texts = np.asarray(batch.column(0)), batch.column(1).to_pylist()
        found, first, size = [], 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= 1 << 20 or i == len(texts) - 1:
                bucket, doc, start, end, content, folded = segments(texts[first : i + 1])
                found.append((bucket, content, ids[first + doc], start, end, folded))
                first, size = i + 1, 0
        if not found:
            continue
        bucket, content, doc, start, end, folded = map(np.concatenate, zip(*found))
        order = np.lexsort((start, doc, content, bucket))
        _, again = _repeated(order, [bucket, content], [doc, start])
        known = np.where(folded, MAY_REPEAT_ITSELF, NOTHING)
        known[order[again]] = REPEATS_EARLIER
        bucket = np.where(known == REPEATS_EARLIER, doc * 1_000_003 + start, bucket)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (bucket, content, doc, start, end, known)], _SEGMENT)


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted segments: the repeated ones, with no bucket, and those that need suffix sorting."""
    before: list[np.ndarray] | None = None  # the first segment of the last content, and whether it was passed on

    def out(rows: list[np.ndarray], repeated: np.ndarray) -> pa.RecordBatch:
        bucket, _, doc, start, end, _ = rows
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket, mask=repeated), *(pa.array(x) for x in (doc, start, end))], ["bucket", "doc_id", "start", "end"]
        )

    waiting = False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [np.asarray(c) for c in batch.columns]
        sure = rows[5] == REPEATS_EARLIER
        if sure.any():
            yield out([x[sure] for x in rows], np.ones(int(sure.sum()), bool))
            rows = [x[~sure] for x in rows]
        if before is not None:
            rows = [np.concatenate([a, b]) for a, b in zip(before, rows)]
        if not len(rows[0]):
            continue
        new, again = _repeated(np.arange(len(rows[0])), rows[:2], rows[2:4])
        if again.any():
            yield out([x[again] for x in rows], np.ones(int(again.sum()), bool))
        heads = np.flatnonzero(new)
        bucket = rows[0][heads]
        near = np.zeros(len(heads), bool)
        near[1:] = bucket[1:] == bucket[:-1]
        near[:-1] |= near[1:].copy()
        near |= rows[5][heads] == MAY_REPEAT_ITSELF
        passed, last = near.copy(), near[-1]
        if waiting:  # the first head was passed on with the batch before
            passed[0], last = False, last or len(heads) == 1
        if passed.any():
            yield out([x[heads[passed]] for x in rows], np.zeros(int(passed.sum()), bool))
        before, waiting = [x[heads[-1:]] for x in rows], bool(last)


def cores(piece: bytes, bucket: int) -> list[tuple[int, int, int]]:
    """Runs of passage starts in a segment of ``bucket`` that share a core: first start, end and the core's hash.

    Equal passages are in runs with equal hashes, wherever they occur.
    """
    places = np.flatnonzero(_gram_hashes(np.frombuffer(piece, np.uint8)) == np.uint64(bucket % 2**64))
    starts = np.arange(len(piece) - LENGTH + 1)
    place = places[np.searchsorted(places, starts)]  # where a passage first holds the bucket's hash
    band = (place - starts) // SPREAD
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (band[1:] != band[:-1])]))
    found = []
    for first, end in zip(new.tolist(), [*new[1:].tolist(), len(starts)]):
        nearest = int(band[first]) * SPREAD
        farthest = min(nearest + SPREAD - 1, LENGTH - GRAM)
        core = piece[place[first] - nearest : place[first] - farthest + LENGTH]
        found.append((first, end, xxhash.xxh64_intdigest(core, nearest) - (1 << 63)))
    return found


_PIECES = {"bucket": pa.int64(), "doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "bytes": pa.binary()}


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each segment listed for a text; large buckets are dealt out by cores.

    A run whose bytes this task has met earlier in the corpus is a repeat, and comes without bytes.
    """
    met: dict[bytes, tuple[int, int]] = {}
    digest = xxhash.xxh3_128_digest

    def out(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(_PIECES.values())], list(_PIECES))

    for batch in batches:
        rows: list[tuple] = []
        for doc, text, parts in zip(*(c.to_pylist() for c in batch.columns)):
            for p in parts:
                bucket, start, end = p["bucket"], p["start"], p["end"]
                piece = text[start : end + LENGTH - 1]
                if not p["large"]:
                    rows.append((bucket, doc, start, end, piece))
                    continue
                for first, last, core in cores(piece, bucket):
                    own, place = piece[first : last + LENGTH - 1], (doc, start + first)
                    name = digest(own)
                    if met.get(name, place) < place:
                        rows.append((doc, *place, start + last, None))
                    else:
                        met[name] = place
                        rows.append((core, *place, start + last, own))
            if len(rows) >= 20_000:
                yield out(rows)
                rows = []
            if len(met) > 200_000:
                met.clear()
        yield out(rows)


def _sort_pieces(block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeated runs of whole buckets, from pieces sorted by bucket, bytes and place.

    A bucket with more than ``block`` bytes of different pieces gives the hash of each passage instead, unless this
    task has met the passage at an earlier place.
    """
    digest = xxhash.xxh3_128_digest

    def out(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "passage": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds.values())], list(kinds))

    def passages(pieces: list[tuple[int, int, bytes]], met: dict[bytes, tuple[int, int]]) -> Iterator[tuple]:
        for doc, start, own in pieces:
            for i in range(len(own) - LENGTH + 1):
                name, place = digest(own[i : i + LENGTH]), (doc, start + i)
                if met.get(name, place) < place:
                    yield *place, start + i + 1, None
                else:
                    met[name] = place
                    yield *place, start + i + 1, name
            if len(met) > 200_000:
                met.clear()

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorter = _Sorter(block)
        current, kept, size, before, met = None, [], 0, None, {}
        for batch in batches:
            rows: list[tuple] = []
            for bucket, doc, start, end, own in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current:
                    rows += [(*r, None) for r in sorter.add(kept)]
                    current, kept, size, before, met = bucket, [], 0, None, {}
                if own is None or own == before:
                    rows.append((doc, start, end, None))
                    continue
                before = own
                kept.append((doc, start, own))
                size += len(own)
                if size > block:
                    rows += passages(kept, met)
                    kept = []
                if len(rows) >= 20_000:
                    yield out(rows)
                    rows = []
            yield out(rows)
        yield out([(*r, None) for r in [*sorter.add(kept), *sorter.sort()]])

    return sort


def _meeting_offsets() -> np.ndarray:
    """By two remainders: the least offset that leads both into the cover."""
    r = range(PERIOD)
    return np.array([[min(d for d in r if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER) for b in r] for a in r])


def cover_ranks(first: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the sampled suffixes by at least ``depth`` bytes; 0 elsewhere.

    ``first`` holds the first PERIOD bytes from each position on, as a number. Ranks of a
    length double it: a sampled position plus a multiple of PERIOD is sampled too.
    """
    n = len(first)
    sample = np.flatnonzero(np.isin(np.arange(n) % PERIOD, COVER))
    ranks = np.zeros(n + 2 * depth, np.int64)
    value, length = first[sample], PERIOD
    while True:
        names, own = np.unique(value, return_inverse=True)
        ranks[sample] = own + 1
        if length >= depth or len(names) == len(sample):
            return ranks
        value = (ranks[sample] << 32) | ranks[sample + length]
        length *= 2


def suffix_order(text: bytes, starts: np.ndarray) -> np.ndarray:
    """``starts`` in the order of the suffixes there, compared over LENGTH bytes at least."""
    data = np.frombuffer(text + bytes(PERIOD), np.uint8).astype(np.int64)
    first = np.zeros(len(text), np.int64)
    for k in range(PERIOD):
        first = first << 8 | data[k : k + len(text)]
    ranks, offsets = cover_ranks(first, LENGTH), _meeting_offsets()
    starts = starts[np.argsort(first[starts], kind="stable")]
    key = first[starts]
    group = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]])) << 32
    remainder = starts % PERIOD
    place = np.zeros(len(starts), np.int64)  # how many suffixes are smaller
    members = [np.flatnonzero(remainder == r) for r in range(PERIOD)]
    for r, own in enumerate(members):
        own = own[np.argsort(group[own] | ranks[starts[own] + offsets[r].max()])]
        for other, theirs in enumerate(members):
            d = offsets[r, other]
            place[theirs] += np.searchsorted(group[own] | ranks[starts[own] + d], group[theirs] | ranks[starts[theirs] + d])
    return starts[np.argsort(place, kind="stable")]


def repeats(parts: list[bytes], docs: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages that occur earlier: number of the part, first start and end (exclusive) within it.

    Part i starts at ``positions[i]`` of document ``docs[i]``.
    """
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    text, offsets = b"".join(parts), np.cumsum(sizes) - sizes
    counts = sizes - LENGTH + 1
    part = np.repeat(np.arange(len(parts)), counts)
    inner = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts)
    order = suffix_order(text, offsets[part] + inner)
    words = np.frombuffer(text + bytes(8), np.uint8).astype(np.uint64)
    for k in (1, 2, 4):
        words = words[:-k] << np.uint64(8 * k) | words[k:]
    same = np.ones(len(order) - 1, bool)
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        w = words[order + k]
        same &= w[1:] == w[:-1]
    heads = np.flatnonzero(np.concatenate([[True], ~same]))
    place = np.lexsort((positions, docs))
    rank = np.zeros(len(parts), np.int64)
    ordered = np.stack([docs[place], positions[place]])
    rank[place] = np.cumsum(np.concatenate([[0], (ordered[:, 1:] != ordered[:, :-1]).any(axis=0)]))
    owner = np.searchsorted(offsets, order, "right") - 1
    when = rank[owner] << 32 | (order - offsets[owner])
    earliest = np.repeat(np.minimum.reduceat(when, heads), np.diff(np.append(heads, len(order))))
    marked = np.zeros(len(text) + 2, np.int8)
    marked[order[when != earliest] + 1] = 1
    edges = np.diff(marked)
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(offsets, begin, "right") - 1
    return owner, begin - offsets[owner], end - offsets[owner]


class _Sorter:
    """Sorts whole buckets, some at a time; each piece has a document, a start and bytes."""

    def __init__(self, block: int):
        self.kept: list[tuple[int, int, bytes]] = []
        self.size, self.block = 0, block

    def add(self, pieces: list[tuple[int, int, bytes]]) -> list[tuple[int, int, int]]:
        """Take in a bucket; returns the repeated runs (document, start, end) of earlier ones if these are enough to sort."""
        found = self.sort() if self.size >= self.block else []
        self.kept += pieces
        self.size += sum(len(p[2]) for p in pieces)
        return found

    def sort(self) -> list[tuple[int, int, int]]:
        if not self.kept:
            return []
        docs, positions, parts = zip(*self.kept)
        self.kept, self.size = [], 0
        docs, positions = np.array(docs), np.array(positions)
        part, start, end = repeats(list(parts), docs, positions)
        return list(zip(docs[part].tolist(), (positions[part] + start).tolist(), (positions[part] + end).tolist()))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the runs of each text and cut them out."""
    for batch in batches:
        kept, spans = [], []
        for text, parts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            own: list[dict] = []
            for start, end in sorted((p["start"], p["end"] + LENGTH - 1) for p in parts or ()):
                if own and start <= own[-1]["end"]:
                    own[-1]["end"] = max(end, own[-1]["end"])
                else:
                    own.append({"start": start, "end": end})
            edges = [0, *(x for s in own for x in (s["start"], s["end"])), len(text)]
            kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]))
            spans.append(own)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(kept, pa.binary()),
                pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
            ],
            ["doc_id", "kept", "removed"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Columns doc_id, kept (the UTF-8 bytes left) and removed (the runs cut out, as byte positions).

    A byte goes if it lies in a passage of LENGTH bytes that also starts earlier: in a
    document with a smaller id, or before in the same one. Passages are compared as
    they were before any removal. Null texts count as empty and null ids as the smallest. Repeated
    rows give the same result each, as one document; further columns are not read.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    )
    found = texts.mapInArrow(
        _emit_segments, "bucket long, content long, doc_id long, start long, end long, known long"
    )
    sorted_segments = found.repartition(parts, "bucket").sortWithinPartitions("bucket", "content", "doc_id", "start")
    runs = stored(sorted_segments.mapInArrow(_resolve, "bucket long, doc_id long, start long, end long"))

    def listed(rows: DataFrame) -> DataFrame:
        columns = F.struct(*(c for c in rows.columns if c != "doc_id"))
        return rows.groupBy("doc_id").agg(F.collect_list(columns).alias("runs"))

    waiting = runs.where("bucket IS NOT NULL")
    sizes = waiting.groupBy("bucket").agg(F.sum(F.col("end") - F.col("start") + LENGTH - 1).alias("size"))
    large = stored(sizes.where(F.col("size") > BLOCK).select("bucket", F.lit(True).alias("large")))
    any_large = not large.isEmpty()
    waiting = waiting.join(large, "bucket", "left") if any_large else waiting.withColumn("large", F.lit(False))
    unsorted = texts.join(listed(waiting.na.fill(False, ["large"])).hint("merge"), "doc_id", "left").where("runs IS NOT NULL")
    pieces = unsorted.mapInArrow(_cut_segments, "bucket long, doc_id long, start long, end long, bytes binary")
    ordered = pieces.repartition(parts, "bucket").sortWithinPartitions("bucket", "bytes", "doc_id", "start")
    repeated = ordered.mapInArrow(_sort_pieces(BLOCK), "doc_id long, start long, end long, passage binary")
    if any_large:
        # One plan without a stored step in between, so that the texts are shuffled once for both joins.
        single = F.when(F.col("passage").isNull(), F.struct("doc_id", "start"))
        place = F.row_number().over(Window.partitionBy("passage", single).orderBy("doc_id", "start"))
        repeated = repeated.withColumn("place", place).where("passage IS NULL OR place > 1")
    repeated = repeated.select("doc_id", "start", "end")
    gone = listed(runs.where("bucket IS NULL").drop("bucket").union(repeated))
    schema = "doc_id long, kept binary, removed array<struct<start:long,end:long>>"
    return texts.join(gone.hint("merge"), "doc_id", "left").mapInArrow(_remove, schema).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(-(1 << 63)))
    )
