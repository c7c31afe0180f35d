"""Quality classifier: attention-based multiple-instance learning over passages.

A label says whether a document is good, not which part of it is bad. So every
passage is encoded by itself, a gated attention network learns from the document
labels how much each passage matters, and the document is scored by the
attention-weighted sum of its passages. The whole text counts: it has as many passages
of ``PASSAGE_BYTES`` bytes as it needs, at any length, so a bad one weighs as much as it would
in a short text. Long texts are encoded in blocks, of which a few numbers for each passage are kept.

A passage is encoded as the shares of pairs of neighbouring byte classes (case,
digits, kinds of punctuation, ...) and the shares of distinct byte n-grams, which
fall where text repeats. Only the text is an input.

The network is small and is fitted on a bounded sample: at most ``limit`` labelled
documents, the first in the order of a hash of their ids, and of each at most ``passages``,
spread evenly over the text. Everything else, encoding and scoring, runs in Spark tasks. A null
or empty text is one passage without content and gets the score learnt for such passages. Repeated
rows get equal scores, and an empty table an empty result. Labels that are null
are left out; where a document has several, it is good only if all say so.
Without any usable label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.arrays import binary_rows, bound_batches, row_blocks, utf8_view

PASSAGE_BYTES = 1000
BLOCK_BYTES = 1000 * PASSAGE_BYTES
SAMPLE, SAMPLE_PASSAGES = 6000, 32
GRAM_BUCKETS = 2048

BYTE_CLASSES = [
    (b"abcdefghijklmnopqrstuvwxyz", 1), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), (b"0123456789", 3), (b" ", 4),
    (b"\n\r\t\v\f", 5), (b".,", 6), (b"!?", 7), (b"#$%&*@^~", 8), (b"'\"`", 9), (b"()[]{}<>", 10), (b"|/\\_=+", 11),
    (b":;-", 12),
]
CLASSES = 16
WIDTH = CLASSES * CLASSES + 2


def _byte_classes() -> np.ndarray:
    """Classes of bytes; 13 leads a longer character, 14 goes on with one, 0 is the rest."""
    table = np.zeros(256, np.int64)
    table[0xC0:], table[0x80:0xC0] = 13, 14
    for chars, name in BYTE_CLASSES:
        table[list(chars)] = name
    return table


CLASS_OF_BYTE = _byte_classes()


def passages_of(sizes: np.ndarray) -> np.ndarray:
    """How many passages texts of so many bytes have."""
    return np.maximum(1, -(-sizes // PASSAGE_BYTES))


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all passages, the text that each belongs to and its number within it."""
    counts = passages_of(np.diff(offsets))
    owner = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[owner] + number * PASSAGE_BYTES
    lengths = np.minimum(starts + PASSAGE_BYTES, offsets[owner + 1]) - starts
    base = offsets[0]
    data = data[base:offsets[-1]]
    n = len(starts)
    features = np.zeros((n, WIDTH), np.float32)
    if len(data) > 3:
        passage = np.repeat(np.arange(n), lengths)
        kind = CLASS_OF_BYTE[data]
        inside = passage[:-1] == passage[1:]
        pairs = (passage[:-1] * CLASSES + kind[:-1]) * CLASSES + kind[1:]
        size = np.maximum(lengths, 1)
        shares = np.bincount(pairs[inside], minlength=n * CLASSES * CLASSES).reshape(n, -1)[:, :CLASSES * CLASSES]
        features[:, :-2] = np.sqrt(shares / size[:, None])
        gram = data.astype(np.uint32)
        for column, step in ((-2, 1), (-1, 4)):  # 2 and then 6 bytes
            if len(gram) > step:
                gram = gram[:-step] * np.uint32(0x9E3779B1) + gram[step:]
                gram ^= gram >> np.uint32(15)
            whole = passage[:len(gram)] == passage[len(data) - len(gram):]
            seen = np.zeros(n * GRAM_BUCKETS, bool)
            seen[passage[:len(gram)][whole] * GRAM_BUCKETS + gram[whole] % GRAM_BUCKETS] = True
            features[:, column] = seen.reshape(n, -1).sum(axis=1) / np.minimum(size, GRAM_BUCKETS)
    return features, owner, number


def passage_blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """What :func:`encode_passages` gives, for about ``BLOCK_BYTES`` at a time."""
    for a, b in row_blocks(offsets, BLOCK_BYTES):
        for start in range(offsets[a], max(offsets[b], offsets[a] + 1), BLOCK_BYTES) if b == a + 1 else [None]:
            piece = offsets[a:b + 1] if start is None else np.array([start, min(start + BLOCK_BYTES, offsets[b])])
            features, text, number = encode_passages(data, piece)
            yield features, text + a, number + (0 if start is None else (start - offsets[a]) // PASSAGE_BYTES)


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the attention gates and the document score."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    def read(self, passages: np.ndarray) -> dict[str, np.ndarray]:
        """What the network makes of each passage by itself."""
        w = self.weights
        x = (passages - self.mean) / self.scale
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(hidden @ w["content"]), 1 / (1 + np.exp(-(hidden @ w["gate"])))
        return {"x": x, "hidden": hidden, "content": content, "gate": gate, "weight": (content * gate) @ w["attend"]}

    def judge(self, hidden: np.ndarray, weight: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of texts with so many passages each."""
        w, starts = self.weights, np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(counts)), counts)
        attention = np.exp(weight - np.maximum.reduceat(weight, starts)[owner])
        attention /= np.add.reduceat(attention, starts)[owner]
        document = np.add.reduceat(hidden * attention[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(document @ w["score"] + w["score_bias"], -30, 30)))
        return {"owner": owner, "starts": starts, "attention": attention, "document": document, "score": score}

    def gradients(self, passages: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, by the chain rule from the score back to the encoder."""
        w, f = self.weights, self.read(passages)
        f |= self.judge(f["hidden"], f["weight"], counts)
        off = (f["score"] - labels) / len(labels)
        d_document = off[:, None] * w["score"]
        along = (d_document[f["owner"]] * f["hidden"]).sum(axis=1)
        d_attend = f["attention"] * (along - np.add.reduceat(f["attention"] * along, f["starts"])[f["owner"]])
        gated = d_attend[:, None] * w["attend"]
        d_content = gated * f["gate"] * (1 - f["content"] ** 2)
        d_gate = gated * f["content"] * f["gate"] * (1 - f["gate"])
        d_hidden = f["attention"][:, None] * d_document[f["owner"]] + d_content @ w["content"].T + d_gate @ w["gate"].T
        d_encode = d_hidden * (1 - f["hidden"] ** 2)
        return {"encode": f["x"].T @ d_encode, "encode_bias": d_encode.sum(axis=0), "content": f["hidden"].T @ d_content,
                "gate": f["hidden"].T @ d_gate, "attend": (f["content"] * f["gate"]).T @ d_attend,
                "score": f["document"].T @ off, "score_bias": off.sum(keepdims=True)}


def fit(passages: np.ndarray, counts: np.ndarray, labels: np.ndarray, hidden: int = 24, gates: int = 12,
        epochs: int = 30, batch: int = 128, rate: float = 0.003, decay: float = 0.0005, seed: int = 7) -> AttentionModel:
    """Fit the model to bags of passages with Adam."""
    rng = np.random.default_rng(seed)
    width = passages.shape[1]
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    weights = {"encode": draw(width, hidden), "encode_bias": np.zeros(hidden), "content": draw(hidden, gates),
               "gate": draw(hidden, gates), "attend": draw(gates), "score": np.zeros(hidden), "score_bias": np.zeros(1)}
    if not len(labels):
        return AttentionModel(weights, np.zeros(width), np.ones(width))
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights["score_bias"][:] = np.log(share / (1 - share))
    mean = passages.mean(axis=0, dtype=np.float64)
    spread = np.einsum("ij,ij->j", passages, passages, dtype=np.float64) / len(passages) - mean**2
    model = AttentionModel(weights, mean, np.sqrt(np.maximum(spread, 0)) + 0.01)
    first = np.cumsum(counts) - counts
    moments, step = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in weights.items()}, 0
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // batch)):
            rows = np.concatenate([np.arange(first[i], first[i] + counts[i]) for i in some])
            step += 1
            for name, slope in model.gradients(passages[rows], counts[some], labels[some]).items():
                slope = slope + decay * weights[name]
                m, v = moments[name]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                weights[name] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = SAMPLE, passages: int = SAMPLE_PASSAGES) -> AttentionModel:
    """Fit a model on at most ``passages`` passages of at most ``limit`` labelled documents."""
    bound_batches(docs.sparkSession)
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    bags = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("text", "_label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_view(batch.column(0))
            total = passages_of(np.diff(offsets))
            bags = [[] for _ in total]
            for features, text, number in passage_blocks(data, offsets):
                spread = (number + 1) * passages // total[text] > number * passages // total[text]  # all, if there are few
                for i, row in zip(text[spread], features[spread]):
                    bags[i].append(row.tobytes())
            yield pa.RecordBatch.from_arrays([binary_rows([b"".join(bag) for bag in bags]), batch.column(1)], names=["passages", "label"])

    rows = bags.mapInArrow(run, "passages binary, label int").toArrow().sort_by([("passages", "ascending")])
    found = [np.frombuffer(p, np.float32).reshape(-1, WIDTH) for p in rows["passages"].to_pylist()]
    counts = np.array([len(p) for p in found], np.int64)
    sample = np.concatenate(found) if found else np.zeros((0, WIDTH), np.float32)
    return fit(sample, counts, rows["label"].to_numpy().astype(np.float64))


def score(docs: DataFrame, model: AttentionModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability that a document is good in ``column``.

    A column of that name is replaced.
    """
    bound_batches(docs.sparkSession)
    source = docs.drop(column)
    at, names = source.columns.index("text"), [*source.columns, column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_view(batch.column(at))
            parts = [model.read(features) for features, _, _ in passage_blocks(data, offsets)]
            if parts:
                hidden, weight = (np.concatenate([part[name] for part in parts]) for name in ("hidden", "weight"))
                scores = model.judge(hidden, weight, passages_of(np.diff(offsets)))["score"]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=names)

    return source.mapInArrow(run, T.StructType([*source.schema.fields, T.StructField(column, T.DoubleType())]))
