"""Document fingerprints from chains of content words that follow common words.

Every common word (an anchor) and the content words after it form one signature,
and so does the start of the text. A content word that no such chain reaches starts
a chain of its own. Every word therefore counts, also in tables, lists and languages
without anchors, and a change in one place leaves the chains elsewhere as they are.
The likeness of two documents is the Jaccard similarity of their sets.

Near copies in a corpus are found without comparing all pairs. Sets can only be alike
if their sizes are, and if they share one of their rarest signatures. So they meet by
size range and rare signature, and each pair that meets is then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.text import WordTable, stored, words_of
from cadenza.operators.components import components

#: Very common English, German, French and Spanish words.
ANCHORS = frozenset(
    (
        "a an and are as at be but by for from had has have he in is it its of on or that the their this to was were "
        "which with "
        "auf das dem den der des die ein eine für ist mit nicht sich und von war zu "
        "au avec ce dans du en est et il la le les par pas pour qui sur un une "
        "al como con del el era las lo los más no por que se su y"
    )
    .encode()
    .split()
)
#: Content words in a signature.
CHAIN = 2

#: Signatures are counted together by so many first bits. The counts only affect speed.
COUNTED_BITS = 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _codes(words: list[bytes]) -> np.ndarray:
    return np.array([(xxhash.xxh64_intdigest(w), w in ANCHORS) for w in words], np.uint64)


class Fingerprinter:
    """Signature sets of texts, as ascending big-endian 32-bit hashes."""

    def __init__(self):
        self.words = WordTable(_codes, 2, np.uint64)

    def signatures(self, text: bytes | None) -> bytes:
        words = words_of(text)
        if not words:  # no letter or digit: the text as it is
            return xxhash.xxh32_digest(text) if text else b""
        code, anchor = self.words.look_up(words).T
        content = np.flatnonzero(anchor == 0)
        padded = np.concatenate([code[content], np.zeros(CHAIN, np.uint64)])  # chains end with the text
        heads = np.flatnonzero(anchor)
        after = np.concatenate([[0], np.searchsorted(content, heads)])
        missed = np.ones(len(padded), bool)
        for k in range(CHAIN):
            missed[after + k] = False
        alone = np.flatnonzero(missed[: len(content)])
        after = np.concatenate([after, alone])
        value = np.concatenate([[_MIX], code[heads], np.full(len(alone), _MIX)])
        for k in range(CHAIN):
            value = (value ^ (value >> np.uint64(29))) * _MIX + padded[after + k]
        value = (value ^ (value >> np.uint64(32))) * _MIX
        return np.unique(value >> np.uint64(32)).astype(">u4").tobytes()


@F.arrow_udf(T.BinaryType())
def _fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    own = Fingerprinter()
    for batch in batches:
        yield pa.array([own.signatures(t) for t in batch.to_pylist()], pa.binary())


@F.arrow_udf(T.DoubleType())
def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([jaccard(a, b) for a, b in zip(left.to_pylist(), right.to_pylist())], pa.float64())


def jaccard(a: bytes, b: bytes) -> float:
    """Jaccard similarity of two signature sets; two empty ones are equal."""
    if a == b:
        return 1.0
    x, y = np.frombuffer(a, ">u4"), np.frombuffer(b, ">u4")
    both = np.sort(np.concatenate([x, y]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


def fingerprint(text: Column | str) -> Column:
    """The signature set of a text column; a null text counts as empty."""
    return _fingerprint((F.col(text) if isinstance(text, str) else text).cast("binary"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Jaccard similarity of two fingerprint columns, 0 to 1."""
    return _likeness(a, b)


def _count_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    for batch in batches:
        for own in batch.column(0).to_pylist():
            counts[np.frombuffer(own, ">u4") >> (32 - COUNTED_BITS)] += 1
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["part", "n"])


def _emit_rare(counts: np.ndarray, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rarest signatures of each set, of which two sets as alike as ``threshold`` share at least one.

    A set is at home in the range of its size, and visits the next range. ``rest`` is how many of its
    signatures are not rarer than this one.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                sets = [np.frombuffer(own, ">u4").astype(np.int64) for own in part.column(1).to_pylist()]
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                taken = np.where(sizes > 0, sizes - np.ceil(threshold * sizes - 1e-9).astype(np.int64) + 1, 0)
                rare = [own[np.lexsort((own, counts[own >> (32 - COUNTED_BITS)]))][:k] for own, k in zip(sets, taken)]
                at = np.repeat(np.arange(len(sets)), taken)
                rest = sizes[at] - (np.arange(len(at)) - np.repeat(np.cumsum(taken) - taken, taken))
                span = np.floor(np.log(np.maximum(sizes, 1)) / -math.log(threshold) + 1e-9).astype(np.int64)[at]
                ids, signature = part.column(0).take(pa.array(at)), np.concatenate(rare)
                for home in (True, False):
                    columns = [ids, *map(pa.array, (span + (not home), signature, sizes[at], rest, np.full(len(at), home)))]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "span", "signature", "size", "rest", "home"])

    return emit


def _linked_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Columns a and b: each pair of different sets that are at least ``threshold`` alike, once."""
    counted = sets.select("fingerprint").mapInArrow(_count_signatures, "part long, n long")
    table = counted.groupBy("part").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[table["part"].to_numpy()] = table["n"].to_numpy()
    schema = "id binary, span long, signature long, size long, rest long, home boolean"
    keys = sets.select("id", "fingerprint").mapInArrow(_emit_rare(counts, threshold), schema)
    a, b = keys.alias("a"), keys.alias("b")
    share = threshold / (1 + threshold)
    met = a.join(
        b,
        (F.col("a.span") == F.col("b.span"))
        & (F.col("a.signature") == F.col("b.signature"))
        & F.col("b.home")
        & (~F.col("a.home") | (F.col("a.id") < F.col("b.id")))
        & (F.least("a.rest", "b.rest") >= share * (F.col("a.size") + F.col("b.size")) - 1e-6),
    )
    pairs = met.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("fingerprint").alias(f"{side}_set")), side)
    return pairs.where(likeness("a_set", "b_set") >= threshold).select("a", "b")


def near_copies(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Columns doc_id, class_id and n_links, one row for each row of ``prints`` (doc_id, fingerprint).

    Two documents are linked if their likeness is at least ``threshold``, between 0 and 1. ``n_links`` counts
    the other documents linked to this one, and ``class_id`` is the smallest doc_id that links lead to. Repeated
    rows count as copies, and null ids only where a class has no other. All links are counted, so the
    work grows with their number; exact copies are compared as one.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1, not {threshold}")
    own_id = F.unhex(F.md5("fingerprint"))
    sets = stored(prints.groupBy("fingerprint").agg(F.count("*").alias("copies")).withColumn("id", own_id))
    links = stored(_linked_sets(sets, threshold))
    both = links.union(links.select("b", "a")).toDF("id", "other")
    others = both.join(sets.select(F.col("id").alias("other"), "copies"), "other").groupBy("id").agg(F.sum("copies").alias("near"))
    known = sets.select("id", "copies").join(others, "id", "left").join(components(links).withColumnRenamed("node", "id"), "id", "left")
    n_links = F.col("copies") - 1 + F.coalesce("near", F.lit(0))
    known = known.select("id", F.coalesce("root", "id").alias("root"), n_links.alias("n_links"))
    rooted = prints.select("doc_id", own_id.alias("id")).join(known, "id")
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rooted.join(smallest, "root").select("doc_id", "class_id", "n_links")


def compare_in_order(rows: DataFrame) -> DataFrame:
    """Fingerprints of each row's text and its edited text, and how like the first stays to two others.

    ``rows`` has the columns text and edited, neither null, and further ones, which are kept. Added are fingerprint,
    edited_fingerprint, near_edited (likeness of the two) and near_next (likeness to the next row's text; null
    after the last row of a partition). Rows are taken in the order in which they lie, so each text is read once.
    """
    kept = [c for c in rows.columns if c not in ("text", "edited")]
    added = ["fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, waiting = Fingerprinter(), None

        def out(batch: pa.RecordBatch, prints: list[bytes], others: list[bytes], following: bytes | None) -> pa.RecordBatch:
            near = [jaccard(a, b) for a, b in zip(prints, others)]
            ahead = [None if b is None else jaccard(a, b) for a, b in zip(prints, [*prints[1:], following])]
            columns = pa.array(prints, pa.binary()), pa.array(others, pa.binary()), pa.array(near), pa.array(ahead, pa.float64())
            return pa.RecordBatch.from_arrays([*batch.columns, *columns], [*kept, *added])

        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                prints, others = ([own.signatures(t.as_py()) for t in part.column(c)] for c in (0, 1))
                if waiting:
                    yield out(*waiting, prints[0])
                waiting = part.select(kept), prints, others
        if waiting:
            yield out(*waiting, None)

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    texts = (F.col(c).cast("binary").alias(c) for c in ("text", "edited"))
    return rows.select(*texts, *kept).mapInArrow(
        compare, f"{schema}, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
    )
