"""Language identification with a small convolutional network over bytes.

The network reads fixed windows of raw UTF-8 bytes. Filters two, three and four
bytes wide slide over a window, each keeps its strongest response (max pooling),
and a softmax layer turns the pooled responses into language probabilities. A
document's prediction averages all of its windows, so every byte counts.

A filter over bytes is a sum of table entries, one per tap. Tables for pairs of
neighbouring bytes are added up once per worker, so applying the network is a
handful of lookups per byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sqlharbor.llm.optimizer import Adam
from sqlharbor.llm.words import groups

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"
CHUNK = 256  # windows evaluated together: a few MB of responses


def cut_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-padded windows of all texts, the text each belongs to, and its filled bytes."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], dtype=np.int64)
    data = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    owner = np.repeat(np.arange(len(texts)), counts)
    filled = np.full(len(owner), WINDOW, dtype=np.float64)
    if len(texts):
        filled[np.cumsum(counts) - 1] = [max(1, len(t) - (n - 1) * WINDOW)
                                         for t, n in zip(texts, counts.tolist())]
    return np.frombuffer(data, dtype=np.uint8).reshape(-1, WINDOW), owner, filled


@dataclass
class ByteConvNet:
    """Weights: per width a table (tap, byte, filter), then the softmax layer."""

    labels: list[str]
    taps: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> tuple[np.ndarray, ...]:
        def pair(a, b):
            return (a[:, None, :] + b[None, :, :]).reshape(65536, -1)
        two, three, four = self.taps
        return (pair(two[0], two[1]), pair(three[0], three[1]), three[2],
                pair(four[0], four[1]), pair(four[2], four[3]))

    def responses(self, x: np.ndarray, tables: tuple[np.ndarray, ...]) -> list[np.ndarray]:
        """Filter responses at every position, one array (window, position, filter) per width."""
        p2, p3, s3, p4, q4 = tables
        pairs = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
        three = p3.take(pairs[:, :-1], axis=0)
        three += s3.take(x[:, 2:], axis=0)
        four = p4.take(pairs[:, :-2], axis=0)
        four += q4.take(pairs[:, 2:], axis=0)
        return [p2.take(pairs, axis=0), three, four]

    def log_probs(self, x: np.ndarray, tables: tuple[np.ndarray, ...]) -> np.ndarray:
        pooled = np.concatenate([strongest(r) for r in self.responses(x, tables)], axis=1)
        return log_softmax(np.maximum(pooled, 0) @ self.dense + self.bias)

    def predict(self, texts: Sequence[bytes], tables: tuple[np.ndarray, ...]
                ) -> tuple[list[str], np.ndarray]:
        """The likeliest label of each text and its probability, over all its windows."""
        x, owner, filled = cut_windows(texts)
        total = np.zeros((len(texts), len(self.labels)))
        for at in range(0, len(x), CHUNK):
            part = slice(at, at + CHUNK)
            np.add.at(total, owner[part],
                      self.log_probs(x[part], tables) * filled[part, None])
        weight = np.bincount(owner, filled, len(texts))
        probs = np.exp(log_softmax(total / np.maximum(weight, 1)[:, None]))
        best = probs.argmax(axis=1)
        return [self.labels[i] for i in best], probs[np.arange(len(texts)), best]


def strongest(r: np.ndarray) -> np.ndarray:
    """Maximum over positions, by halving: far faster than reducing eight filters at a time."""
    while r.shape[1] > 1:
        half = (r.shape[1] + 1) // 2
        r = np.maximum(r[:, :half], r[:, -half:])
    return r[:, 0]


def log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def train(windows: np.ndarray, labels: Sequence[str], epochs: int = 6, batch: int = 128,
          rate: float = 0.02, seed: int = 7) -> ByteConvNet:
    """Fit the network by Adam on labelled windows.

    Max pooling sends a filter's gradient to its strongest position only, so
    one step touches a few table entries per window.
    """
    names = sorted(set(labels))
    y = np.array([names.index(v) for v in labels])
    rng = np.random.default_rng(seed)
    net = ByteConvNet(names,
                      [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32),
                      np.zeros(len(names), dtype=np.float32))
    adam = Adam([*net.taps, net.dense, net.bias], rate)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            x, n = windows[rows], np.arange(len(rows))
            found = net.responses(x, net.pair_tables())
            peaks = [r.argmax(axis=1) for r in found]
            pooled = np.concatenate([r.max(axis=1) for r in found], axis=1)
            active = np.maximum(pooled, 0)
            slope = np.exp(log_softmax(active @ net.dense + net.bias))
            slope[n, y[rows]] -= 1
            slope /= len(rows)
            back = (slope @ net.dense.T) * (pooled > 0)
            grads = []
            for k, (width, peak) in enumerate(zip(WIDTHS, peaks)):
                g = np.zeros_like(net.taps[k])
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for tap in range(width):
                    np.add.at(g[tap], (x[n[:, None], peak + tap], np.arange(FILTERS)[None, :]),
                              part)
                grads.append(g)
            adam.update([*grads, active.T @ slope, slope.sum(axis=0)])
    return net


def sample_windows(docs: DataFrame, text: str, label: str, docs_per_label: int,
                   windows_per_doc: int, max_labels: int) -> tuple[np.ndarray, list[str]]:
    """Labelled windows from a bounded sample, chosen by a hash of the text.

    At most about ``max_labels * docs_per_label * windows_per_doc`` windows of
    256 bytes reach the driver.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(label).alias("label")).where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = (labelled.groupBy("label").count()
              .orderBy(F.desc("count"), "label").limit(max_labels).collect())
    if not counts:
        return np.zeros((0, WINDOW), np.uint8), []
    scale = 1 << 30
    chosen = F.lit(False)
    for row in counts:
        share = min(scale, scale * docs_per_label // row["count"])
        chosen = chosen | ((F.col("label") == row["label"])
                           & (F.pmod(F.xxhash64("text"), F.lit(scale)) < share))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [t.encode() for t in b.column(0).to_pylist()]
            x, owner, _ = cut_windows(texts)
            starts = np.searchsorted(owner, np.arange(len(texts)))
            sizes = np.bincount(owner, minlength=len(texts))
            keep = [s + i * n // min(n, windows_per_doc) for s, n in zip(starts, sizes)
                    for i in range(min(n, windows_per_doc))]
            yield pa.RecordBatch.from_arrays(
                [b.column(1).take(pa.array(owner[keep])),
                 pa.array([x[i].tobytes() for i in keep], pa.binary())], ["label", "window"])

    rows = sorted(labelled.where(chosen).mapInArrow(cut, "label string, window binary").collect())
    data = np.frombuffer(b"".join(r["window"] for r in rows), np.uint8).reshape(-1, WINDOW)
    return data, [r["label"] for r in rows]


def fit_language_model(docs: DataFrame, text: str = "text", label: str = "lang",
                       docs_per_label: int = 500, windows_per_doc: int = 3,
                       max_labels: int = 200) -> ByteConvNet | None:
    """Train on a bounded sample of labelled rows; None when no row has a label."""
    windows, labels = sample_windows(docs, text, label, docs_per_label, windows_per_doc,
                                     max_labels)
    return train(windows, labels) if labels else None


def identify_languages(docs: DataFrame, model: ByteConvNet | None, text: str = "text",
                       label_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """Add the predicted language of each whole text and its probability.

    Texts that are NULL or hold no letter get ``und`` with score 0, as do all
    texts when there was nothing to learn from. Every other column passes
    through; columns already named like the outputs are replaced.
    """
    kept = docs.drop(label_out, score_out)
    at = kept.columns.index(text)
    schema = T.StructType([*kept.schema.fields, T.StructField(label_out, T.StringType()),
                           T.StructField(score_out, T.DoubleType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.pair_tables() if model else ()
        for b in batches:
            texts = b.column(at).to_pylist()
            known = [i for i, t in enumerate(texts)
                     if model and t and any(map(str.isalpha, t))]
            labels, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for part in groups([len(texts[i]) for i in known]):
                own = known[part]
                names, scores[own] = model.predict([texts[i].encode() for i in own], tables)
                for i, name in zip(own, names):
                    labels[i] = name
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(labels, pa.string()), pa.array(scores)],
                [*b.schema.names, label_out, score_out])

    return kept.mapInArrow(apply, schema)
