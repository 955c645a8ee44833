"""Toxicity scores from a small bidirectional gated recurrent network.

A word enters as a hashed embedding of its own and the mean embedding of its
character trigrams, so that unseen forms of a toxic word are recognised. Two gated recurrent
layers read a window of words in both directions, attention pools their states,
and a logistic output scores the window. Windows overlap and cover the
whole text; a document is as toxic as its worst window.

The network is trained in numpy. Labels belong to documents, so training first
takes every window by its document's label, and then, of toxic documents, only the
windows that the network itself finds worst.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.text import WordTable, bounded_sample, words_of

#: Words in a window, and words from one window to the next in training and in scoring.
WINDOW, TRAINING_STRIDE, STRIDE = 32, 24, 12
HIDDEN = 8
WORD_ROWS, WORD_SIZE = 8192, 8
GRAM_ROWS, GRAM_SIZE = 4096, 12
#: Longer documents are not used for training, which holds its sample in memory.
LONGEST_TRAINING_TEXT = 20_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character trigrams of words with marked ends, one after another, and how many each has."""
    data = np.frombuffer(b"".join([b"<%b>" % w for w in words]) + b"\0", np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    first = np.repeat(np.cumsum(sizes) - sizes, np.maximum(sizes - 2, 1))
    counts = np.maximum(sizes - 2, 1)
    at = first + np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
    mixed = (data[at] << 16 | data[at + 1] << 8 | data[at + 2]) * np.uint32(2654435761)
    return (mixed >> np.uint32(16)).astype(np.int64) % GRAM_ROWS, counts


def windows(n_words: int, stride: int = STRIDE) -> np.ndarray:
    """Starts of the overlapping windows over a text of so many words; at least one."""
    return np.arange(0, max(1, n_words - (WINDOW - stride)), stride)


class Network:
    """Parameters, forward pass and gradients."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        size = WORD_SIZE + GRAM_SIZE
        shapes = {
            "word": (WORD_ROWS, WORD_SIZE),
            "gram": (GRAM_ROWS, GRAM_SIZE),
            "input": (size, 6 * HIDDEN),
            "forward": (HIDDEN, 3 * HIDDEN),
            "backward": (HIDDEN, 3 * HIDDEN),
            "attention": (2 * HIDDEN,),
            "output": (2 * HIDDEN,),
        }
        self.p = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
        self.p["bias"] = np.zeros(6 * HIDDEN, np.float32)
        self.p["last"] = np.zeros(1, np.float32)
        #: Slope and offset that turn a document's worst window into a probability.
        self.scale = np.array([1.0, 0.0])

    def inputs(self, hashes: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Input of each word, from its own hash and its trigrams."""
        mean = np.add.reduceat(self.p["gram"][grams], np.cumsum(counts) - counts) / counts[:, None].astype(np.float32)
        return np.concatenate([self.p["word"][hashes], mean], axis=1)

    def gates(self, words: list[bytes]) -> np.ndarray:
        """What both layers' gates get from each word."""
        hashes = np.array([crc32(w) % WORD_ROWS for w in words])
        return self.inputs(hashes, *_grams(words)) @ self.p["input"] + self.p["bias"]

    def _layer(self, gates: np.ndarray, u: np.ndarray, keep: list | None) -> np.ndarray:
        """Hidden states of one direction; ``gates`` has steps, windows and three gates."""
        steps, n, _ = gates.shape
        h, out, k = np.zeros((n, HIDDEN), np.float32), np.empty((steps, n, HIDDEN), np.float32), HIDDEN
        for t in range(steps):
            g = h @ u
            zr = _sigmoid(gates[t, :, : 2 * k] + g[:, : 2 * k])
            z, r = zr[:, :k], zr[:, k:]
            new = np.tanh(gates[t, :, 2 * k :] + r * g[:, 2 * k :])
            if keep is not None:
                keep.append((h, z, r, new, g[:, 2 * k :]))
            h = out[t] = new + z * (h - new)
        return out

    def forward(self, gates: np.ndarray, lengths: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logit of each window; ``gates`` has steps, windows and both layers' gates."""
        k, there, back = 3 * HIDDEN, *((None, None) if keep is None else ([], []))
        ahead = self._layer(gates[:, :, :k], self.p["forward"], there)
        behind = self._layer(gates[::-1, :, k:], self.p["backward"], back)[::-1]
        states = np.concatenate([ahead, behind], axis=2)
        weight = states @ self.p["attention"]
        weight[np.arange(len(gates))[:, None] >= lengths] = -30
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep |= {"there": there, "back": back, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["output"] + self.p["last"]

    def _layer_gradient(self, d_out: np.ndarray, u: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
        d_gates = np.empty((*d_out.shape[:2], 3 * HIDDEN), np.float32)
        du, dh = np.zeros_like(u), np.zeros_like(d_out[0])
        for t in range(len(d_out) - 1, -1, -1):
            h, z, r, new, g = kept[t]
            dh = dh + d_out[t]
            d_new = dh * (1 - z) * (1 - new * new)
            dz = dh * (h - new) * z * (1 - z)
            dr = d_new * g * r * (1 - r)
            d_gates[t] = np.concatenate([dz, dr, d_new], axis=1)
            dg = np.concatenate([dz, dr, d_new * r], axis=1)
            du += h.T @ dg
            dh = dh * z + dg @ u.T
        return d_gates, du

    def gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss by parameter, and by input; ``x`` has steps, windows and inputs."""
        kept: dict = {}
        p = self.p
        logits = self.forward(x @ p["input"] + p["bias"], lengths, kept)
        dy = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        states, weight = kept["states"], kept["weight"]
        d_pooled = dy[:, None] * p["output"]
        d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * p["attention"]
        ahead, du = self._layer_gradient(d_states[:, :, :HIDDEN], p["forward"], kept["there"])
        behind, db = self._layer_gradient(d_states[::-1, :, HIDDEN:], p["backward"], kept["back"])
        d_gates = np.concatenate([ahead, behind[::-1]], axis=2)
        flat = d_gates.reshape(-1, 6 * HIDDEN)
        found = {
            "input": x.reshape(len(flat), -1).T @ flat,
            "bias": flat.sum(axis=0),
            "forward": du,
            "backward": db,
            "attention": np.einsum("tn,tnh->h", d_score, states),
            "output": kept["pooled"].T @ dy,
            "last": dy.sum(keepdims=True),
        }
        return found, d_gates @ p["input"].T


class _Trainer:
    """Windows of a labelled sample, and Adam steps over them."""

    def __init__(self, texts: list[bytes], labels: np.ndarray, seed: int):
        self.net, self.rng, self.labels = Network(seed), np.random.default_rng(seed), labels.astype(np.float32)
        numbers: dict[bytes, int] = {b"": 0}
        docs = [np.array([numbers.setdefault(w, len(numbers)) for w in words_of(t)], np.int64) for t in texts]
        starts = [windows(len(d), TRAINING_STRIDE) for d in docs]
        self.doc = np.repeat(np.arange(len(docs)), [len(s) for s in starts])
        self.words = np.zeros((len(self.doc), WINDOW), np.int64)
        self.lengths = np.zeros(len(self.doc), np.int64)
        for i, (d, s) in enumerate((d, s) for d, at in zip(docs, starts) for s in at.tolist()):
            part = d[s : s + WINDOW]
            self.words[i, : len(part)], self.lengths[i] = part, len(part)
        self.hashes = np.array([crc32(w) % WORD_ROWS for w in numbers])
        self.grams, self.n_grams = _grams(list(numbers))
        self.first_gram = np.cumsum(self.n_grams) - self.n_grams
        self.moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.net.p.items()}
        self.steps = 0

    def _inputs(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs of given words, the trigrams of all of them, and whose each is."""
        counts = self.n_grams[words]
        owner = np.repeat(np.arange(len(words)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        grams = self.grams[self.first_gram[words][owner] + place]
        return self.net.inputs(self.hashes[words], grams, counts), grams, owner

    def step(self, rows: np.ndarray, rate: float) -> None:
        words, place = np.unique(self.words[rows].T, return_inverse=True)
        x, grams, owner = self._inputs(words)
        place = place.reshape(WINDOW, len(rows))
        found, dx = self.net.gradients(x[place], self.lengths[rows], self.labels[self.doc[rows]])
        own = np.zeros_like(x)
        np.add.at(own, place, dx)
        found["word"], found["gram"] = np.zeros_like(self.net.p["word"]), np.zeros_like(self.net.p["gram"])
        np.add.at(found["word"], self.hashes[words], own[:, :WORD_SIZE])
        np.add.at(found["gram"], grams, (own[:, WORD_SIZE:] / self.n_grams[words][:, None])[owner])
        self.steps += 1
        for k, g in found.items():
            m, v = self.moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            size = rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            self.net.p[k] -= size * m / (np.sqrt(v) + 1e-8)

    def logits(self) -> np.ndarray:
        """Of every window."""
        gates = np.concatenate(
            [
                self._inputs(part)[0] @ self.net.p["input"] + self.net.p["bias"]
                for part in np.array_split(np.arange(len(self.n_grams)), len(self.n_grams) // 20_000 + 1)
            ]
        )
        parts = np.array_split(np.arange(len(self.doc)), len(self.doc) // 4096 + 1)
        return np.concatenate([self.net.forward(gates[self.words[rows].T], self.lengths[rows]) for rows in parts])

    def chosen(self, logits: np.ndarray | None, most: int) -> np.ndarray:
        """Windows to learn from, toxic and clean ones balanced one to three."""
        toxic = self.labels[self.doc] == 1
        if logits is None:
            good, bad = np.flatnonzero(~toxic), np.flatnonzero(toxic)
        else:  # the worst window of each document, and any others of clean ones
            order = np.lexsort((logits, self.doc))
            worst = order[np.flatnonzero(np.diff(np.append(self.doc, -1)))]
            bad = worst[toxic[worst]]
            good = np.concatenate([worst[~toxic[worst]], self.rng.permutation(np.flatnonzero(~toxic))[: most // 4]])
        bad = self.rng.permutation(np.tile(bad, 1 + most // (4 * max(1, len(bad)))))[: most // 4]
        return self.rng.permutation(np.concatenate([bad, self.rng.permutation(good)[: most - len(bad)]]))


def train(labelled: DataFrame, max_documents: int = 6_000, epochs: int = 5, seed: int = 0) -> Network:
    """Learn from columns doc_id, text and label (0 or 1); rows with a null in any are left out.

    ``max_documents`` bounds the sample of labelled rows that the training reads.
    """
    usable = labelled.where(F.col("label").isin(0, 1) & (F.octet_length("text") <= LONGEST_TRAINING_TEXT))
    sample = bounded_sample(usable.select("doc_id", "text", "label"), "doc_id", max_documents)
    rows = sorted((r[0], bytes(r[1]), r[2]) for r in sample.select("doc_id", F.col("text").cast("binary"), "label").collect())
    labels = np.array([r[2] for r in rows])
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: every score is the share of the one class
        net = Network(seed)
        net.scale = np.array([0.0, 4.0 if labels.any() else -4.0])
        return net
    own = _Trainer([r[1] for r in rows], labels, seed)
    for epoch in range(epochs):
        picked = own.chosen(own.logits() if epoch > 1 else None, 20_000)
        for first in range(0, len(picked), 256):
            own.step(picked[first : first + 256], 0.01 if epoch < epochs - 2 else 0.003)
    worst = np.full(len(labels), -np.inf)
    np.maximum.at(worst, own.doc, own.logits())
    own.net.scale = _fit_scale(worst, labels)
    return own.net


def _fit_scale(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression of labels on one number, lightly regularised, by Newton's method."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):
        p = _sigmoid(design @ beta)
        curve = design.T @ (design * (p * (1 - p))[:, None]) + np.eye(2)
        beta -= np.linalg.solve(curve, design.T @ (p - y) + beta)
    return beta


def _scores(net: Network, table: WordTable, texts: list[bytes | None]) -> np.ndarray:
    """Probability of each text. Texts are taken together up to some ten thousand words."""
    worst, docs, words = np.full(len(texts), -np.inf), [], []
    for i, text in enumerate(texts):
        own = words_of(text)
        docs.append((i, len(words), len(own)))
        words += own
        if len(words) >= 1 << 15 or i == len(texts) - 1:
            _score_windows(net, table.look_up([*words, b""]), docs, worst)
            docs, words = [], []
    return _sigmoid(worst * net.scale[0] + net.scale[1])


def _score_windows(net: Network, gates: np.ndarray, docs: list[tuple[int, int, int]], worst: np.ndarray) -> None:
    """Raise each document's worst logit; its (number, first word, words) index ``gates``, which end with a blank."""
    own = [windows(n) for _, _, n in docs]
    owners = np.repeat([i for i, _, _ in docs], [len(s) for s in own])
    starts = np.concatenate([first + s for s, (_, first, _) in zip(own, docs)])
    lengths = np.concatenate([np.minimum(n - s, WINDOW) for s, (_, _, n) in zip(own, docs)])
    for rows in np.array_split(np.arange(len(starts)), len(starts) // 2048 + 1):
        place = starts[rows] + np.arange(WINDOW)[:, None]
        place[np.arange(WINDOW)[:, None] >= lengths[rows]] = len(gates) - 1
        np.maximum.at(worst, owners[rows], net.forward(gates[place], lengths[rows]))


def scorer(net: Network) -> Callable[[Column | str], Column]:
    """A function from a text column to its toxicity, 0 to 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(net.gates, 6 * HIDDEN, np.float32, 150_000)
        for batch in batches:
            yield pa.array(_scores(net, table, batch.to_pylist()), pa.float64())

    return lambda text: score((F.col(text) if isinstance(text, str) else text).cast("binary"))
