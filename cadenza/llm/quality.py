"""Document quality from text statistics, by regularised quadratic discriminant analysis.

Each text gives a vector of transformed statistics. Each class is a Gaussian
whose covariance is shrunk towards its diagonal. The score is the logistic of the
difference of the two log densities, taken from Mahalanobis distances under
Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.text import words_of

#: Bytes counted together for one share each.
_GROUPS = {
    "capitals": range(65, 91),
    "digits": range(48, 58),
    "spaces": (9, 32),
    "line ends": (10,),
    "sentence marks": b".!?",
    "commas": b",;:",
    "bars": b"|",
    "symbols": b"#$%&*+/<=>@\\^_`{}~[]",
    "brackets and quotes": b"\"'()-",
}
_MASK = np.zeros((256, len(_GROUPS)))
for _column, _members in enumerate(_GROUPS.values()):
    _MASK[list(_members), _column] = 1
N_STATISTICS = len(_GROUPS) + 6


def statistics(text: bytes | None) -> np.ndarray:
    """Square roots of shares, then log lengths, of one text; a null text counts as empty."""
    text = text or b""
    words = text.split()
    n, folded = max(len(words), 1), words_of(text)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _MASK / max(len(text), 1)
    more = [
        sum(map(eq, words, words[1:])) / n,  # a word straight after itself
        1 - len(folded) / n if len(folded) < n else 0.0,  # words without any letter or digit
        max(0, len(words) - len(set(words))) / n / np.log(n + 2),  # repeats, more of which long texts have
    ]
    lengths = [np.log1p(len(text)), np.log1p(len(words)), np.log1p(len(text) / n)]
    return np.concatenate([np.sqrt(np.concatenate([shares, more])), lengths])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    found = [statistics(t) for t in texts.to_pylist()]
    flat = np.concatenate(found) if found else np.zeros(0)
    return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * N_STATISTICS, flat)


def text_statistics(text: Column | str) -> Column:
    """The statistics of a text column as an array of doubles."""
    return _statistics((F.col(text) if isinstance(text, str) else text).cast("binary"))


@dataclass(frozen=True)
class QualityModel:
    """Per class (0 and 1): mean, inverse Cholesky factor and log-density constant."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [
            c - 0.5 * np.square((x - m) @ f.T).sum(axis=1) for m, f, c in zip(self.means, self.factors, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class: count, sums and sums of products, one row for each number."""
    d = N_STATISTICS + 1
    total = np.zeros((2, d, d))
    for batch in batches:
        x = np.ones((batch.num_rows, d))
        x[:, 1:] = np.asarray(batch.column(1).flatten()).reshape(-1, d - 1)
        labels = np.asarray(batch.column(0))
        for k in (0, 1):
            total[k] += x[labels == k].T @ x[labels == k]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"]
    )


def train(labelled: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit on columns label (0 or 1) and statistics; rows with a null in either are left out.

    The class sums are gathered over all rows, in one pass. With no row of a class, that class
    gets the other's Gaussian, so that every score is 0.5.
    """
    usable = labelled.where(F.col("label").isin(0, 1) & F.col("statistics").isNotNull())
    cells = usable.select(F.col("label").cast("long"), "statistics").mapInArrow(_moments, "cell long, value double")
    total = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
    for cell, value in cells.groupBy("cell").agg(F.sum("value")).collect():
        total.flat[cell] = value
    counts = total[:, 0, 0]
    means, factors, constants = [], [], []
    for k in (0, 1):
        k = k if counts[k] else 1 - k
        n = max(counts[k], 1)
        mean = total[k, 0, 1:] / n
        cov = total[k, 1:, 1:] / n - np.outer(mean, mean)
        cov = (1 - shrinkage) * cov + np.diag(shrinkage * np.diag(cov) + 1e-3)
        low = np.linalg.cholesky(cov)
        means.append(mean)
        factors.append(np.linalg.inv(low))
        constants.append(np.log(n / max(counts.sum(), 1)) - np.log(np.diag(low)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(constants))


def scorer(model: QualityModel) -> Callable[[Column | str], Column]:
    """A function from a column of statistics to the probability of class 1."""

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(model.score(np.asarray(values.flatten()).reshape(-1, N_STATISTICS)))

    return score
