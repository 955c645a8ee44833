"""Links between embeddings that point in almost the same direction.

Two vectors that are alike have nearly equal projections on any line. Whether a pair is alike
is therefore decided by counting. On each of many random lines the projections are sorted, and the pair
collides where one lies within a window around the other. Pairs with enough collisions
are verified by their cosine. The window, the count and the number of cells below are worked out from the
threshold, so that a pair just at it is missed about once in a thousand times.

Not every pair can be counted. Every vector has its home in the cell of the line on which it lies furthest out, and
looks for partners in the cells of all lines on which it lies far out itself. A pair meets once for
each of its two vectors. The number of lines grows with the square root of the largest group, so that
cells stay small. A cell that holds a large group of near copies all the same is dealt out
in blocks, and tasks return counts and a few links that tie the group together instead of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import ceil, comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.text import runs, stored
from cadenza.operators.components import components

#: Lines on which collisions are counted, and half a window in standard deviations of a pair at the threshold.
LINES, WINDOW = 24, 2.0
#: Share of the pairs at the threshold that may be missed, by the count and by the choice of cells.
MISSED = 0.0005
#: Vectors at home in a cell before it is split; more if the corpus has more than HOT_CELLS times as many vectors.
BLOCK, HOT_CELLS = 4096, 10_000
#: Pairs compared at a time.
PAIRS = 1 << 20


@lru_cache
def _lines(size: int, number: int, seed: int) -> np.ndarray:
    """Random lines for vectors of ``size`` numbers, one in each column; the same in every task."""
    return np.random.default_rng([seed, size]).standard_normal((number, size)).T


def least_count(lines: int = LINES, window: float = WINDOW, missed: float = MISSED) -> int:
    """The largest count that all but a share ``missed`` of the pairs at the threshold reach."""
    p = erf(window / sqrt(2))
    below = 0.0
    for count in range(lines + 1):
        below += comb(lines, count) * p**count * (1 - p) ** (lines - count)
        if below > missed:
            return count
    return lines


def cells_to_visit(cells: int, threshold: float, missed: float = MISSED) -> int:
    """How many cells a vector visits so as to find the home of all but a share ``missed`` at the threshold.

    Worked out on random pairs: their projections on a random line are normal, with the threshold as correlation.
    """
    rng = np.random.default_rng(cells)
    ranks = []
    for _ in range(20):
        one = rng.standard_normal((1000, cells), np.float32)
        other = threshold * one + sqrt(1 - threshold**2) * rng.standard_normal(one.shape, np.float32)
        home = other.argmax(axis=1)
        ranks.append((one > one[np.arange(len(one)), home][:, None]).sum(axis=1))
    return int(np.quantile(np.concatenate(ranks), 1 - missed)) + 1


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of length 1, one in each row."""
    values = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


_PLACED = ["space", "cell", "home_part", "visit_part", "visits"]


def _place(cells: int, visits: int, hot: dict[tuple[int, int], tuple[int, int]]) -> Callable:
    """Send every vector home and to the cells that it visits.

    ``hot`` gives, for large cells, the parts that homes and visitors are split into. Each
    part of the one meets each part of the other.
    """

    def out(batch: pa.RecordBatch, at: np.ndarray, *placed: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in placed]
        return pa.RecordBatch.from_arrays(
            [*columns, *(batch.column(k).take(pa.array(at)) for k in (1, 2, 3))], [*_PLACED, "node", "copies", "embedding"]
        )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (space,), part in runs(batches, 1):
            for first in range(0, part.num_rows, 1000):
                batch = part.slice(first, 1000)
                vectors = _matrix(batch.column(3))
                far = vectors @ _lines(vectors.shape[1], cells, 1)
                visited = np.argpartition(-far, visits - 1, axis=1)[:, :visits] if visits < cells else np.tile(np.arange(cells), (len(far), 1))
                number = np.asarray(batch.column(1))
                for is_visit, found in ((0, far.argmax(axis=1)[:, None]), (1, visited)):
                    at, cell = np.repeat(np.arange(len(far)), found.shape[1]), found.ravel()
                    split = np.array([hot.get((space, c), (1, 1)) for c in range(cells)])[cell]
                    own, copies = split[:, is_visit], split[:, 1 - is_visit]
                    again = np.repeat(np.arange(len(at)), copies)
                    other = np.arange(len(again)) - np.repeat(np.cumsum(copies) - copies, copies)
                    fixed = (number[at] % own)[again]
                    parts = (other, fixed) if is_visit else (fixed, other)
                    n = len(again)
                    yield out(batch, at[again], np.full(n, space), cell[again], *parts, np.full(n, is_visit))

    return place


class _Cell:
    """The vectors at home in a cell, sorted along each line, and how they hang together so far."""

    def __init__(self, parts: list[pa.RecordBatch]):
        table = pa.Table.from_batches(parts).combine_chunks()
        self.nodes, self.copies = (table.column(c).to_numpy() for c in ("node", "copies"))
        self.vectors = _matrix(table.column("embedding").chunk(0))
        projected = self.vectors @ _lines(self.vectors.shape[1], LINES, 2)
        self.sorted = np.sort(projected, axis=0)
        self.ranks = np.empty(projected.shape, np.uint32)
        np.put_along_axis(self.ranks, projected.argsort(axis=0), np.arange(len(projected), dtype=np.uint32)[:, None], axis=0)
        self.ranks = np.ascontiguousarray(self.ranks.T)
        self.root = np.arange(len(self.nodes))

    def links(self, vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Which visitors (rows) are linked to which vectors at home (columns)."""
        projected = vectors @ _lines(vectors.shape[1], LINES, 2)
        half = WINDOW * sqrt(2 - 2 * threshold)
        count = np.zeros((len(vectors), len(self.nodes)), np.uint8)
        for ranks, line, own in zip(self.ranks, self.sorted.T, projected.T):
            low = np.searchsorted(line, own - half).astype(np.uint32)[:, None]
            high = np.searchsorted(line, own + half, "right").astype(np.uint32)[:, None]
            count += ranks - low < high - low  # numbers below low wrap round
        passed = count >= least_count()
        rows, columns = np.flatnonzero(passed.any(axis=1)), np.flatnonzero(passed.any(axis=0))
        if len(rows):
            passed[np.ix_(rows, columns)] &= vectors[rows] @ self.vectors[columns].T >= threshold
        return passed

    def join(self, links: np.ndarray) -> np.ndarray:
        """Tie together what a visitor is linked to; returns one such vector for each visitor."""
        none = len(self.root)
        while True:
            least = np.where(links, self.root, none).min(axis=1)
            new = np.where(links, least[:, None], none).min(axis=0)
            lower = new < self.root
            if not lower.any():
                return least
            np.minimum.at(self.root, self.root[lower], new[lower])
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]


def _compare(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many vectors each visitor is linked to, and links that keep what hangs together in one piece."""

    def out(nodes: np.ndarray, links: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (nodes, links, other)], ["node", "links", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, homes, cell = None, [], None

        def ties() -> Iterator[pa.RecordBatch]:
            if cell:
                tied = np.flatnonzero(cell.root != np.arange(len(cell.root)))
                yield out(cell.nodes[tied], np.zeros(len(tied), np.int64), cell.nodes[cell.root[tied]])

        for (*key, is_visit), part in runs(batches, len(_PLACED)):
            if key != current:
                yield from ties()
                current, homes, cell = key, [], None
            if not is_visit:
                homes.append(part)
                continue
            if not homes:  # nobody is at home
                continue
            cell = cell or _Cell(homes)
            step = max(1, PAIRS // len(cell.nodes))
            for first in range(0, part.num_rows, step):
                visitors = part.slice(first, step)
                nodes = visitors.column("node").to_numpy()
                links = cell.links(_matrix(visitors.column("embedding")), threshold)
                links &= nodes[:, None] != cell.nodes
                some = np.flatnonzero(links.any(axis=1))
                if len(some):
                    links = links[some]
                    yield out(nodes[some], links @ cell.copies, cell.nodes[cell.join(links)])
        yield from ties()

    return compare


def link_embeddings(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Columns vec_id, n_links, component_id and kept, one row for each row of ``vectors``.

    Vectors (vec_id, embedding, label) are linked if their labels are equal and their cosine is at least
    ``threshold``, between 0 and 1. n_links counts the other vectors linked to this one, component_id is the smallest
    vec_id that links lead to, and kept marks the vector with that id. No wrong link is found,
    and about one in a thousand of those just at the threshold is missed.

    Vectors that are null, zero or of different lengths, that hold nulls or numbers that are not finite, or that have no
    label, are linked to nothing. Repeated rows count as copies, and null ids only where a component has
    no other. Further columns are not read.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1, not {threshold}")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    names = F.xxhash64("label", "embedding").alias("a"), F.xxhash64("embedding", "label").alias("b")
    rows = vectors.select("vec_id", F.when(usable, F.struct("label", "embedding")).alias("v")).select("vec_id", "v.label", "v.embedding")
    named = rows.select("vec_id", *(F.when(F.col("label").isNotNull(), n).alias(c) for n, c in zip(names, "ab")), "label", "embedding")
    space = F.xxhash64("label", F.size("embedding"))
    distinct = named.where("a IS NOT NULL").groupBy("a", "b").agg(
        F.any_value(space).alias("space"), F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.any_value("embedding").alias("embedding")
    )
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = distinct.repartition(parts, "a").sortWithinPartitions("space")
    distinct = stored(placed.withColumn("node", F.monotonically_increasing_id()))
    total, largest = distinct.groupBy("space").count().agg(F.sum("count"), F.max("count")).first()
    cells = 1 << max(0, round(np.log2(sqrt(largest or 1) / 2)))
    visits = min(cells, cells_to_visit(cells, threshold))
    given = distinct.select("space", "node", "copies", "embedding")
    schema = ", ".join([*(f"{c} long" for c in _PLACED), "node long", "copies long", f"embedding {given.schema['embedding'].dataType.simpleString()}"])
    block = max(BLOCK, ceil((total or 0) / HOT_CELLS))
    sizes = given.mapInArrow(_place(cells, visits, {}), schema).groupBy("space", "cell").agg(
        F.count_if(F.col("visits") == 0).alias("homes"), F.count_if(F.col("visits") == 1).alias("visitors")
    )
    hot = {(r.space, r.cell): (ceil(r.homes / block), ceil(r.visitors / block / 8)) for r in sizes.where(F.col("homes") > block).collect()}
    met = given.mapInArrow(_place(cells, visits, hot), schema).repartition(parts, *_PLACED[:-1]).sortWithinPartitions(*_PLACED)
    found = stored(met.mapInArrow(_compare(threshold), "node long, links long, other long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        distinct.select("a", "b", "node", "copies", "least")
        .join(links, "node", "left")
        .join(components(found.select("node", "other")), "node", "left")
        .select("a", "b", "least", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("root"))
    )
    least = known.groupBy("root").agg(F.min("least").alias("component_id"))
    answers = known.join(least, "root").select("a", "b", "n_links", "component_id")
    out = named.select("vec_id", "a", "b").join(answers, ["a", "b"], "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
