"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civix.llm.shared import bounded_sample

#: A document passes when its score is at least this.
GOOD = 0.7

#: Bytes of text whose lines are labelled at once.
BLOCK_BYTES = 1 << 20

_KINDS = np.zeros((256, 5), np.float32)  # upper-case letter, digit, everyday mark, other mark, letter
_KINDS[65:91, 0] = 1
_KINDS[48:58, 1] = 1
_KINDS[[ord(c) for c in ",.;:'\"-?()"], 2] = 1
_KINDS[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"], 3] = 1
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)], 4] = 1
#: A number per byte, spread over 32 bits; their sums tell neighbouring words apart.
_MARKS = (np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(2654435761) % np.uint64(1 << 32)


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and the number of lines of each text. An empty text is one empty line."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    newline = data == 10
    ends = np.flatnonzero(newline)
    starts = np.r_[0, ends[:-1] + 1]
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    lines = np.diff(np.r_[0, np.searchsorted(ends, text_ends, side="right")])
    size = (ends - starts).astype(float)
    kinds = np.add.reduceat(_KINDS[data], starts, axis=0)
    letter = data > 32
    word_starts = np.flatnonzero(letter & ~np.r_[False, letter[:-1]])
    words = repeats = np.zeros(len(ends))
    if len(word_starts):
        marks = np.add.reduceat(np.where(letter, _MARKS[data], 0), word_starts)
        line = np.searchsorted(ends, word_starts)
        words = np.bincount(line, minlength=len(ends)).astype(float)
        again = np.r_[False, (marks[1:] == marks[:-1]) & (line[1:] == line[:-1])]
        repeats = np.bincount(line, weights=again, minlength=len(ends))
    some, n = np.maximum(size, 1), np.maximum(words, 1)
    own = np.column_stack([size == 0, np.log1p(size) / 5, kinds[:, 0] / np.maximum(kinds[:, 4], 1), kinds[:, 1] / some,
                           kinds[:, 2] / n, np.minimum(kinds[:, 3] / n, 3), repeats / n, size / n / 10])
    first = np.zeros(len(ends), bool)
    first[np.r_[0, np.cumsum(lines)[:-1]]] = True
    before = np.where(first[:, None], 0, np.roll(own, 1, axis=0))
    after = np.where(np.r_[first[1:], True][:, None], 0, np.roll(own, -1, axis=0))
    return np.column_stack([np.ones(len(ends)), own, before, after]), size + 1, lines


@dataclass
class LineModel:
    """``weights`` score a line as good; ``links`` score each pair of neighbouring labels (0 bad, 1 good)."""

    weights: np.ndarray
    links: np.ndarray

    def marginals(self, features: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By forward-backward, the chance that each line is good, and the expected count of each pair of labels."""
        unary = np.column_stack([np.zeros(len(features)), features @ self.weights])
        unary = np.exp(unary - unary.max(axis=1, keepdims=True))
        links = np.exp(self.links)
        starts = np.cumsum(lines) - lines
        order = np.argsort(-lines, kind="stable")
        starts, ordered = starts[order], lines[order]
        active = [int(n) for n in np.searchsorted(-ordered, -np.arange(1, ordered[0] + 1), side="right")]
        forward, backward = np.ones_like(unary), np.ones_like(unary)
        for t, n in enumerate(active):
            at = starts[:n] + t
            here = unary[at] * (forward[at - 1] @ links) if t else unary[at]
            forward[at] = here / here.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[:active[t]] + t
            ahead = unary[at] * backward[at]
            back = ahead @ links.T
            both = forward[at - 1][:, :, None] * links * ahead[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[at - 1] = back / back.sum(axis=1, keepdims=True)
        joint = forward * backward
        return joint[:, 1] / joint.sum(axis=1), pairs


def fit_line_model(features: np.ndarray, lines: np.ndarray, good: np.ndarray, steps: int = 300) -> LineModel:
    """Maximise the likelihood of the documents' labels, which their lines take over, by gradient steps."""
    label = np.repeat(good, lines).astype(int)
    within = np.ones(len(label), bool)
    within[np.cumsum(lines) - lines] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (np.r_[0, label[:-1]][within], label[within]), 1)
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    point = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        chance, pairs = model.marginals(features, lines)
        slope = np.r_[features.T @ (label - chance), (seen - pairs).ravel()] / len(lines) - 1e-3 * point
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        point = point + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        model = LineModel(point[:-4], point[-4:].reshape(2, 2))
    return model


def train_quality_model(labelled: DataFrame, max_documents: int = 4_000) -> LineModel:
    """Learn from the columns text and quality (1 good, 0 bad) of at most about ``max_documents`` different labelled texts.

    Only line features of that bounded sample reach Spark's driver. Without labels every document scores 0.5.
    """
    sample = bounded_sample(labelled.where(F.col("quality").isNotNull()), ["text", "quality"], max_documents)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, quality in zip(batch.column(0), batch.column(1), strict=True):
                features, _, lines = line_features([(text.as_py() or "").encode()])
                yield pa.record_batch([pa.array([features.astype(np.float32).tobytes()]), pa.array([int(lines[0])]),
                                       pa.array([int(quality.as_py())])], names=["features", "lines", "quality"])

    rows = sample.select("text", "quality").mapInArrow(measure, "features binary, lines long, quality long").collect()
    width = line_features([b""])[0].shape[1]
    if not rows:
        return LineModel(np.zeros(width), np.zeros((2, 2)))
    features = np.concatenate([np.frombuffer(r.features, np.float32).reshape(-1, width) for r in rows]).astype(float)
    return fit_line_model(features, np.array([r.lines for r in rows]), np.array([r.quality for r in rows]))


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append((text.as_py() or "").encode())
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """All columns of ``docs`` with ``quality_score``: the length-weighted mean chance that a line is good.

    Whole texts are read. A null or empty text is one empty line and scores like such a line. An existing column
    named quality_score is replaced.
    """
    docs = docs.drop("quality_score")
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for texts in _blocks(batch.column(at)):
                features, sizes, lines = line_features(texts)
                chance, _ = model.marginals(features, lines)
                first = np.cumsum(lines) - lines
                scores.append(np.add.reduceat(chance * sizes, first) / np.add.reduceat(sizes, first))
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                  names=[*batch.schema.names, "quality_score"])

    return docs.mapInArrow(score, docs.withColumn("quality_score", F.lit(0.0)).schema)
