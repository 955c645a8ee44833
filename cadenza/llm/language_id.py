"""Language identification by known words, backing off to shorter character n-grams.

A model holds, per language, log frequencies of words and of character n-grams
learnt from labelled documents. A text's score for a language is the sum over
its words: a known word counts with its own log frequency, an unknown one with
the mean of its longest known n-grams, trying shorter ones only where no longer
one is known.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.text import ALPHABETIC, WordTable, bounded_sample, stored, words_of

UNDETERMINED = "und"
LONGEST_GRAM = 5


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language: one row for each word and each n-gram."""

    languages: list[str]
    words: dict[bytes, np.ndarray]
    grams: dict[bytes, np.ndarray]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts.setdefault(lang, Counter()).update(words_of(text, ALPHABETIC))
        rows = [(lang, w, n) for lang, c in counts.items() for w, n in c.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.binary(), pa.int64()))],
            ["lang", "entry", "n"],
        )


def grams_of(word: bytes, n: int) -> list[str]:
    """Character n-grams of a word with its two ends marked."""
    marked = f"<{word.decode(errors='replace')}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def _log_frequencies(counts: dict[bytes, np.ndarray]) -> dict[bytes, np.ndarray]:
    """Smoothed log frequencies by language."""
    if not counts:
        return {}
    n = np.array(list(counts.values()), float) + 0.5
    return dict(zip(counts, np.log(n / n.sum(axis=0)).astype(np.float32)))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[tuple[str, str], int] = {}
        for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            for size in range(1, LONGEST_GRAM + 1):
                for gram in grams_of(word, size):
                    counts[lang, gram] = counts.get((lang, gram), 0) + n
        langs, grams = zip(*counts) if counts else ((), ())
        keys = pa.array([g.encode(errors="replace") for g in grams], pa.binary())
        columns = pa.array(langs, pa.string()), keys, pa.array(list(counts.values()), pa.int64())
        yield pa.RecordBatch.from_arrays(list(columns), ["lang", "entry", "n"])


def _commonest(counted: DataFrame, languages: list[str], most: int) -> dict[bytes, np.ndarray]:
    """Counts by language of the entries that are among the commonest of some language, ``most`` in all at most."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "entry"))
    share = most // max(1, len(languages))
    kept = counted.withColumn("place", place).where(F.col("place") <= share).select("entry").distinct()
    columns = [F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)) for x in languages]
    if not languages:
        return {}
    rows = counted.join(kept, "entry").groupBy("entry").agg(*columns).collect()
    return {bytes(r[0]): np.array(r[1:], float) for r in sorted(rows)}


def train(
    labelled: DataFrame, max_documents: int = 20_000, max_words: int = 50_000, max_grams: int = 60_000
) -> LanguageModel:
    """Learn from columns doc_id, text and lang; rows without either text or lang are left out.

    ``max_documents`` bounds the sample it learns from, ``max_words`` and ``max_grams`` the entries the model
    keeps. Each language has its part in all three, so that rare ones are learnt too. N-grams are counted over all
    words of the sample. Repeated rows count as often as they occur; without any row, every text is undetermined.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    texts = bounded_sample(usable.select("doc_id", "lang", "text"), "doc_id", max_documents, by="lang")
    counted = texts.select("lang", F.col("text").cast("binary")).mapInArrow(_word_counts, "lang string, entry binary, n long")
    words = stored(counted.groupBy("lang", "entry").agg(F.sum("n").alias("n")))
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    grams = words.mapInArrow(_gram_counts, "lang string, entry binary, n long").groupBy("lang", "entry").agg(F.sum("n").alias("n"))
    found = (_log_frequencies(_commonest(*c)) for c in ((words, languages, max_words), (stored(grams), languages, max_grams)))
    return LanguageModel(languages, *found)


class _Scorer:
    def __init__(self, model: LanguageModel):
        self.model = model
        self.flat = np.zeros(len(model.languages), np.float32)
        self.table = WordTable(lambda new: [self.word_scores(w) for w in new], len(model.languages), np.float32)

    def word_scores(self, word: bytes) -> np.ndarray:
        if (own := self.model.words.get(word)) is not None:
            return own
        grams = self.model.grams
        for n in range(LONGEST_GRAM, 0, -1):
            known = [s for g in grams_of(word, n) if (s := grams.get(g.encode(errors="replace"))) is not None]
            if known:
                return np.mean(known, axis=0)
        return self.flat

    def predict(self, text: bytes | None) -> tuple[str, float]:
        words = words_of(text, ALPHABETIC)
        if not words or not self.model.languages or not any(c.isalpha() for w in words for c in w.decode(errors="replace")):
            return UNDETERMINED, 0.0
        total = self.table.look_up(words).sum(axis=0, dtype=float)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def predictor(model: LanguageModel) -> Callable[[Column | str], Column]:
    """A function from a text column to a struct: lang, score (the share of the best language).

    A null text, or one without a letter, is undetermined with score 0. Ties go to
    the first language in name order.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        for batch in batches:
            found = [scorer.predict(t) for t in batch.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang", "score"],
            )

    return lambda text: predict((F.col(text) if isinstance(text, str) else text).cast("binary"))
