"""Text quality by the vote of similar labelled texts.

Texts are weighted counts of byte n-grams and of words said twice in a row,
reduced by latent semantic analysis. A bounded set of labelled texts is sent to every task, each document is compared
with all of them by cosine, and the labels of the nearest ones are averaged,
weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsledger.llm.columns import numbered, quoted
from opsledger.llm.ngrams import ngram_counts
from opsledger.llm.text_blocks import SpanHasher, TextBlock, space_separated_words, text_blocks

LENGTHS = (1, 3)
BITS = 12
DIMENSIONS = 64
SAMPLE_PER_LABEL = 2000
NEIGHBOURS = 15
_COMPARED_AT_ONCE = 1024


class QualityModel(NamedTuple):
    weights: np.ndarray  # inverse document frequency of each hashed n-gram
    axes: np.ndarray  # hashed n-grams to latent dimensions
    vectors: np.ndarray  # labelled texts, of length one
    labels: np.ndarray


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def text_features(block: TextBlock, hash_spans: SpanHasher) -> np.ndarray:
    """Damped frequencies for each text, whatever its length: n-grams, and in the last column repeated words."""
    counts = ngram_counts(block, LENGTHS, BITS)
    length = np.maximum(1, np.diff(block.bounds))[:, None]
    starts, ends, text = space_separated_words(block)
    hashes = hash_spans(block.data, starts, ends)
    repeated = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    words = np.maximum(1, np.bincount(text, minlength=len(length)))
    share = np.bincount(text[1:], repeated, minlength=len(length)) / words
    return np.sqrt(np.column_stack([counts / length, share]), dtype=np.float32)


def fit_latent_neighbours(features: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> QualityModel:
    """Learn the latent space of ``features`` and keep their vectors as the voters."""
    frequency = (features > 0).mean(0)
    weights = np.log((1 + len(features)) / (1 + frequency * len(features))).astype(np.float32) + 1
    # Subspace iteration finds the leading axes without a second matrix of this size.
    axes = np.random.default_rng(0).standard_normal((features.shape[1], dimensions + 16), np.float32)
    for _ in range(8):
        axes, _ = np.linalg.qr(weights[:, None] * (features.T @ (features @ (weights[:, None] * axes))))
    _, _, turned = np.linalg.svd(features @ (weights[:, None] * axes), full_matrices=False)
    axes = np.ascontiguousarray(axes @ turned[:dimensions].T, np.float32)
    return QualityModel(weights, axes, _unit(features @ (weights[:, None] * axes)), labels.astype(np.float32))


def vote(model: QualityModel, features: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """The share of label 1 among the nearest labelled texts, weighted by similarity; 0 for an empty text."""
    vectors = _unit((features * model.weights) @ model.axes)
    scores = []
    for start in range(0, len(vectors), _COMPARED_AT_ONCE):
        cosines = vectors[start : start + _COMPARED_AT_ONCE] @ model.vectors.T
        count = min(neighbours, cosines.shape[1])
        nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        similarity = np.take_along_axis(cosines, nearest, 1).clip(1e-3) ** 8
        scores.append((similarity * model.labels[nearest]).sum(1) / similarity.sum(1))
    return np.where(features.any(1), np.concatenate(scores), 0)


def train(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel | None:
    """Learn from about ``per_label`` documents of each value of ``quality`` in ``labels``.

    Labels without a value or a document are left out; without any the result is
    None. The driver gets vectors of fixed size.
    """
    labels = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    counts = {row["quality"]: row["count"] for row in labels.groupBy("quality").count().collect()}
    if not counts:
        return None
    rate = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, int(1e6 * per_label / n) + 1)))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.element_at(rate, F.col("quality")))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_spans = SpanHasher()
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows = text_features(block, hash_spans).astype(np.float16)
                column = batch.column(0).slice(block.first, len(rows))
                yield pa.RecordBatch.from_arrays([column, pa.array(x.tobytes() for x in rows)], ["quality", "row"])

    # The sample has a bounded number of short rows, so every task can have all of it.
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    schema = "quality int, row binary"
    rows = sorted(texts.select(F.col("quality").cast("int"), "text").mapInArrow(features, schema).collect())
    if not rows:
        return None
    matrix = np.frombuffer(b"".join(row["row"] for row in rows), np.float16).reshape(len(rows), -1)
    return fit_latent_neighbours(matrix.astype(np.float32), np.array([row["quality"] for row in rows]))


def score(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``documents`` with ``score``, from 0 to 1, higher for better texts.

    A null text counts as empty. Without a model every score is 0.5. A column that is
    called score already, in upper or lower case, is replaced.
    """
    fields = [field for field in documents.schema if field.name.lower() != "score"]
    kept = [field.name for field in fields]
    documents = documents.select(*map(quoted, kept))
    if model is None:
        return documents.withColumn("score", F.lit(0.5))

    def vote_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_spans = SpanHasher()
        for batch in batches:
            text = batch.column(kept.index("text"))
            scores = [vote(model, text_features(block, hash_spans)) for block in text_blocks(text)]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*kept, "score"])

    return numbered(documents).mapInArrow(vote_all, StructType(fields).add("score", "double"))
