"""Language identification with string kernels.

Two texts are as similar as the n-grams of one to three bytes that occur in both.
A bounded set of landmark texts approximates this kernel (Nystroem), and ridge
regression on it learns one score per language. The kernel is linear in the
n-grams present, so landmarks and weights fold into one matrix, and a batch of
texts is scored by one matrix product.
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
from opsledger.llm.ngrams import ngram_presence
from opsledger.llm.text_blocks import text_blocks

UNDETERMINED = "und"
LENGTHS = (1, 2, 3)
BITS = 13
SAMPLE_PER_LANGUAGE = 400
SAMPLE = 10_000
LANDMARKS = 512
RIDGE = 1e-2
HAS_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # one row per hashed n-gram, one column per language


def _normalised(present: np.ndarray) -> np.ndarray:
    return present / np.sqrt(np.maximum(1, present.sum(1, keepdims=True)), dtype=np.float32)


def fit_kernel_ridge(present: np.ndarray, languages: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn one-versus-rest scores from rows of n-gram presence and their languages."""
    names = sorted(set(languages))
    targets = np.array([[language == name for name in names] for language in languages], np.float64)
    rows = _normalised(present)
    chosen = rows[np.random.default_rng(0).permutation(len(rows))[:landmarks]]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = (rows @ chosen.T) @ root
    weights = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ targets)
    return LanguageModel(names, (chosen.T @ (root @ weights)).astype(np.float32))


def train(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``per_language`` documents of each language, ``sample`` in all.

    Rows without a language or without any letter are left out. The driver gets
    bit vectors of fixed size, so its memory is bounded whatever the texts' lengths.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER))
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    per_language = min(per_language, sample / len(counts))
    rates = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, int(1e6 * per_language / n) + 1)))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < F.element_at(rates, F.col("lang")))

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                bits = np.packbits(ngram_presence(block, LENGTHS, BITS), axis=1)
                languages = batch.column(0).slice(block.first, len(bits))
                yield pa.RecordBatch.from_arrays([languages, pa.array(map(bytes, bits))], ["lang", "bits"])

    rows = drawn.select("lang", "text").mapInArrow(presence, "lang string, bits binary").collect()
    rows.sort()
    bits = np.frombuffer(b"".join(row["bits"] for row in rows), np.uint8).reshape(len(rows), -1)
    return fit_kernel_ridge(np.unpackbits(bits, axis=1), [row["lang"] for row in rows])


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) for every whole text; other columns but ``text`` are kept.

    Columns that have these names already, in upper or lower case, are replaced.

    Texts that are null or hold no letter, and all texts if nothing was learned,
    are ``und`` with score 0.
    """
    kept = [field for field in documents.schema if field.name.lower() not in ("text", "lang_pred", "score")]
    others = [field.name for field in kept]
    letters = F.coalesce(F.col("text").rlike(HAS_LETTER), F.lit(False))
    prepared = documents.select(*map(quoted, others), F.when(letters, F.col("text")).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for block in text_blocks(batch.column(len(others))):
                if not model.languages:
                    names += [UNDETERMINED] * (len(block.bounds) - 1)
                    scores += [0.0] * (len(block.bounds) - 1)
                    continue
                found = _normalised(ngram_presence(block, LENGTHS, BITS)) @ model.weights
                empty = np.diff(block.bounds) == 0
                names += np.where(empty, UNDETERMINED, np.array(model.languages, object)[found.argmax(1)]).tolist()
                scores += np.where(empty, 0, found.max(1).clip(0, 1)).tolist()
            columns = [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*others, "lang_pred", "score"])

    schema = StructType(kept).add("lang_pred", "string").add("score", "double")
    return numbered(prepared).mapInArrow(score, schema)
