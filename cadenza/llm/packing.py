"""Packs tokenised documents into training sequences without reordering them.

Documents are laid end to end in the order in which they are read. Dynamic
programming chooses where to cut that stream into sequences of at most
``capacity`` tokens. It minimises padding plus a penalty for each cut that does
not fall between two documents: a small one at the end of a sentence, a larger
one elsewhere. The best earlier cut within reach comes from a monotone queue, so
the work is linear in the number of possible cuts.
"""

from __future__ import annotations

import os
import struct
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
END_OF_DOCUMENT = 1
#: Penalties in tokens of padding.
SENTENCE_CUT, WORD_CUT = 1, 4
#: Where no sentence ends for so many tokens, cuts between words are possible.
LONGEST_GAP = 16
#: Tokens planned at a time; what follows the last full sequence is carried on.
PLANNED = 1 << 20

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


#: What may follow a word without changing its ids. Special tokens, which start with "<", are left whole.
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "<")


def _byte_alphabet() -> dict[int, str]:
    """The characters by which byte-level tokenizers spell bytes: printable ones stand for themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + n) for n, b in enumerate(others)}


class WordTokenizer:
    """Token ids of whole texts, with the ids of known words kept.

    A tokenizer that ignores white space and case gives a text the ids of its words in
    turn, so each different word is encoded once, and punctuation after a word apart
    from it. Other new words are encoded many at a time, with a separator between them
    that has one id. Other tokenizers encode the whole text.
    """

    SEPARATOR = "\x01"

    def __init__(self, path: str, size: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.size = Tokenizer.from_file(path), size
        self.model, self.alphabet = self.tokenizer.model, _byte_alphabet()
        self.known: dict[bytes, bytes] = {}
        mark, *probe = self._encode([self.SEPARATOR, "an  End.\nof", "an", "end", ".", "of"])
        self.by_word = len(mark) == 4 and probe[0] == b"".join(probe[1:])
        self.mark = int.from_bytes(mark[:4], "little")
        samples = ["understanding", "señoríamößà"]
        self.direct = [self._of_letters(w.encode()) for w in samples] == self._encode(samples)
        self.sentence_ends = np.array(sorted({e.ids[-1] for e in self._batch(["a.", "a!", "a?"])}), np.uint32)

    def _batch(self, texts: list[str]):
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._batch(texts)]

    def _of_letters(self, word: bytes) -> bytes:
        """Ids of a word of small Latin letters, which needs no normalising."""
        spelt = word.decode() if word.isascii() else word.decode("latin-1").translate(self.alphabet)
        ids = [t.id for t in self.model.tokenize(spelt)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: set[bytes]) -> None:
        """Keep the ids of new words."""
        ended = []
        for word in words:
            if word[-1] in _MARKS and b"<" not in word:
                stem = word.rstrip(_MARKS)
                if stem and stem.decode().lower()[-1].isalnum():
                    ended.append((word, stem, word[len(stem) :]))
        single = words.difference(w for w, _, _ in ended).union(*(e[1:] for e in ended)) - self.known.keys()
        if self.direct:
            letters = [w for w in single if _is_plain(w)]
            self.known.update(zip(letters, map(self._of_letters, letters)))
            single.difference_update(letters)
        self._learn_together(list(single))
        for word, stem, marks in ended:
            self.known[word] = self.known[stem] + self.known[marks]

    def _learn_together(self, words: list[bytes]) -> None:
        mark = self.SEPARATOR.encode()
        for word in [w for w in words if mark in w]:
            self.known[word] = self._encode([word.decode()])[0]
        words = [w for w in words if mark not in w]
        between = b" %b " % mark
        for first in range(0, len(words), 1000):
            part = words[first : first + 1000]
            ids = np.array(self._batch([between.join(part).decode()])[0].ids, "<u4")
            ends = [*(4 * np.flatnonzero(ids == self.mark)).tolist(), 4 * len(ids)]
            data, start = ids.tobytes(), 0
            for word, end in zip(part, ends, strict=True):
                self.known[word] = data[start:end]
                start = end + 4

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if not self.by_word:
            return self._encode([t.decode() for t in texts])
        if len(self.known) > self.size:
            self.known.clear()
        split = [(t if b"<" in t else t.lower()).split() for t in texts]
        self._learn(set().union(*split) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def _is_plain(word: bytes) -> bool:
    """Whether a word has only small letters of the Latin-1 range, each one character."""
    if word.isascii():
        return word.isalpha() and word.islower()
    text = word.decode()
    return text.isalpha() and max(text) <= "\xff" and text == text.lower() and "\xaa" not in text and "\xba" not in text


@lru_cache(1)
def shared_tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker, which runs many tasks."""
    return WordTokenizer(path)


def cut_points(
    ids: np.ndarray, ends: np.ndarray, sentence_ends: np.ndarray, gap: int = LONGEST_GAP
) -> tuple[np.ndarray, np.ndarray]:
    """Possible cuts of a stream of ids, at most ``gap`` apart, and their penalties; ``ends`` are the document ends."""
    penalty = np.full(len(ids) + 1, -1, np.int32)
    penalty[np.flatnonzero(np.isin(ids, sentence_ends)) + 1] = SENTENCE_CUT
    penalty[ends] = 0
    penalty[[0, -1]] = 0
    at = np.flatnonzero(penalty >= 0)
    gaps = np.flatnonzero(np.diff(at) > gap)
    for a, b in zip(at[gaps].tolist(), at[gaps + 1].tolist()):
        penalty[a + gap : b : gap] = WORD_CUT
    at = np.flatnonzero(penalty >= 0)
    return at, penalty[at]


def plan(
    at: np.ndarray, penalty: np.ndarray, capacity: int = CAPACITY, rest: Callable[[int], float] | None = None
) -> list[int]:
    """The cheapest cuts from the first to the last possible one, both included.

    cost(j) = penalty(j) + min over i within reach of cost(i) + capacity - (at[j] - at[i]),
    where the minimum of cost(i) + at[i] is the head of a queue kept in ascending order.
    ``rest`` gives what the last sequence costs by its length; by default its padding.
    """
    at, penalty = at.tolist(), penalty.tolist()
    queue, back, values = deque([(at[0], at[0], 0)]), [0] * len(at), [at[0]]
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - capacity:
            queue.popleft()
        value, _, back[j] = queue[0]
        value += capacity + penalty[j]  # cost(j) + at[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
        values.append(value)
    last = len(at) - 1
    if rest and last:
        near = range(bisect_left(at, at[last] - capacity), last)
        back[last] = min(near, key=lambda i: values[i] - at[i] + rest(at[last] - at[i]))
    cuts = [last]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [at[k] for k in reversed(cuts)]


@lru_cache(CAPACITY)
def last_lengths(tokens: int, capacity: int = CAPACITY) -> tuple[int, list[int]]:
    """Cost and lengths of the sequences that take the last ``tokens``, fewer than fill one.

    A sequence as long as a power of two needs no padding, so as many leading
    powers are cut off as cost less, at a word cut each, than the padding they save.
    """
    best, powers, left = (capacity - tokens, [tokens]), [], tokens
    while left:
        powers.append(1 << (left.bit_length() - 1))
        left -= powers[-1]
        lengths = [*powers, left] if left else powers.copy()
        best = min(best, ((len(lengths) - 1) * WORD_CUT + (capacity - left if left else 0), lengths))
    return best


class _Stream:
    """Documents waiting to be packed, and the sequences made of them."""

    def __init__(self, sentence_ends: np.ndarray, capacity: int, first_sequence: int):
        self.sentence_ends, self.capacity, self.sequence = sentence_ends, capacity, first_sequence
        self.docs: list[tuple[int, int, int, bytes]] = []  # id, ids of it before, all its ids, ids
        self.waiting = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append((doc_id, 0, len(ids) // 4, ids))
        self.waiting += len(ids) // 4

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pieces of all finished sequences; the unfinished one waits unless it is the ``last`` call."""
        ends = np.cumsum([0, *(len(d[3]) // 4 for d in self.docs)])
        data = b"".join(d[3] for d in self.docs)
        ids = np.frombuffer(data, "<u4")
        gap = min(LONGEST_GAP, self.capacity)
        cost = (lambda n: last_lengths(n, self.capacity)[0]) if last else (lambda n: 0)
        cuts = plan(*cut_points(ids, ends, self.sentence_ends, gap), self.capacity, cost) if len(ids) else [0]
        if len(cuts) > 1:
            end = cuts.pop()
            if last:
                cuts += np.cumsum([cuts[-1], *last_lengths(end - cuts[-1], self.capacity)[1]]).tolist()[1:]
        cuts = np.array(cuts)
        edges = np.union1d(cuts, ends[ends <= cuts[-1]])
        starts, lengths = edges[:-1], np.diff(edges)
        doc = np.searchsorted(ends, starts, "right") - 1
        seq = np.searchsorted(cuts, starts, "right") - 1
        before, total = (np.array([d[k] for d in self.docs] or [0], np.int64) for k in (1, 2))
        out = pa.RecordBatch.from_arrays(
            [
                pa.array([self.docs[k][0] for k in doc.tolist()], pa.int64()),
                pa.array(before[doc] + starts - ends[doc], pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array([data[4 * a : 4 * (a + n)] for a, n in zip(starts.tolist(), lengths.tolist())], pa.binary()),
                pa.array(total[doc], pa.int64()),
                pa.array(self.sequence + seq, pa.int64()),
                pa.array(starts - cuts[seq], pa.int64()),
            ],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        self.sequence += len(cuts) - 1
        done = int(cuts[-1])
        rest = []
        for k in range(int(np.searchsorted(ends, done, "right")) - 1, len(self.docs)):
            doc_id, start, size, own = self.docs[k]
            skip = max(0, done - int(ends[k]))
            rest.append((doc_id, start + skip, size, own[4 * skip :]))
        self.docs, self.waiting = rest, len(ids) - done
        return out


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack columns doc_id and text; returns one row for each piece of a document (``SCHEMA``).

    ``capacity`` is a power of two. Each document is its text's ids and then
    ``END_OF_DOCUMENT``; a null or empty text has that one id alone. Every id lies in
    exactly one piece. Each input split is packed on its own, so nothing is
    shuffled, and a task that runs again makes the same sequences. Rows with equal
    or null ids are documents of their own; further columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        stream = _Stream(tokenizer.sentence_ends, capacity, TaskContext.get().partitionId() << 40)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                encoded = tokenizer.encode([t or b"" for t in part.column(1).to_pylist()])
                for doc_id, ids in zip(part.column(0).to_pylist(), encoded):
                    stream.add(doc_id, ids + end)
                    if stream.waiting >= PLANNED:
                        yield stream.pack(last=False)
        yield stream.pack(last=True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SCHEMA)
