"""Text quality by regularised quadratic discriminant analysis.

Each class of documents is a normal distribution of a few transformed text
statistics, with its covariance shrunk towards a diagonal one.  A document's
score compares its log-densities under both classes, each a Mahalanobis
distance through the class's Cholesky factor, computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.llm.hashes import word_hashes
from pricelake.llm.storage import quoted
from pricelake.llm.text_blocks import runs_of, text_blocks

BYTES = np.arange(256)
WHITE = np.isin(BYTES, [9, 10, 11, 12, 13, 32])
UPPER = (BYTES >= 65) & (BYTES <= 90)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
LETTER = UPPER | ((BYTES >= 97) & (BYTES <= 122)) | (BYTES >= 0xC3)
CHARACTER = (BYTES & 0xC0) != 0x80
SIGN = CHARACTER & ~(WHITE | DIGIT | LETTER)
FEATURES = 9


def statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Transformed statistics of every text of a block, one row each."""
    texts = len(bounds) - 1
    starts, ends, owner = runs_of(~WHITE[data], bounds)
    names = word_hashes(data, starts, ~WHITE[data])
    words = np.bincount(owner, minlength=texts)
    in_text = np.repeat(np.arange(texts), np.diff(bounds))

    def count(kind: np.ndarray) -> np.ndarray:
        return np.bincount(in_text[kind[data]], minlength=texts)

    order = np.lexsort((names, owner))
    new = np.append(True, (names[order][1:] != names[order][:-1]) | (owner[order][1:] != owner[order][:-1]))[: len(order)]
    distinct = np.bincount(owner[order][new], minlength=texts)
    again = np.flatnonzero((names[1:] == names[:-1]) & (owner[1:] == owner[:-1]))
    closing = np.bincount(owner[SIGN[data[ends - 1]]], minlength=texts)
    alone = np.bincount(owner[(ends - starts == 1) & SIGN[data[starts]]], minlength=texts)
    characters, some = np.maximum(count(CHARACTER), 1), np.maximum(words, 1)
    return np.stack(
        [
            np.log1p(words),
            np.log((count(CHARACTER & ~WHITE) + 5) / (words + 1)),
            np.sqrt(count(UPPER) / characters),
            np.sqrt(count(DIGIT) / characters),
            np.sqrt(count(SIGN) / characters),
            np.sqrt(closing / some),
            np.sqrt(alone / some),
            # Long texts repeat more words; this ratio is steadier than distinct to all.
            np.log1p(distinct) / np.log1p(some),
            np.sqrt(np.bincount(owner[again], minlength=texts) / some),
        ],
        axis=1,
    )


@dataclass
class QualityModel:
    """For each class (0: low, 1: high quality) its mean, inverse Cholesky factor and constant."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        away = features[None] - self.means[:, None]
        squares = (np.einsum("cij,cnj->cni", self.whiteners, away) ** 2).sum(axis=2)
        low, high = self.constants[:, None] - squares / 2
        return 1 / (1 + np.exp(np.clip(low - high, -700, 700)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its ``features``; a NULL text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            found = pa.FixedSizeListArray.from_arrays(pa.array(statistics(data, bounds).ravel()), FEATURES)
            yield pa.RecordBatch.from_arrays([rows.column("row"), found.cast(pa.list_(pa.float64()))], names=["row", "features"])

    others = [F.col(quoted(c)) for c in docs.columns if c not in ("text", "features")]
    rows = docs.select(F.struct(*others, F.lit(0).alias("_")).alias("row"), "text")
    row = rows.schema["row"].dataType
    found = rows.mapInArrow(measure, StructType([rows.schema["row"], *StructType.fromDDL("features array<double>").fields]))
    return found.select(*[F.col(f"row.{quoted(c)}") for c in row.names[:-1]], "features")


def train(labelled: DataFrame, shrinkage: float = 0.1, floor: float = 1e-4) -> QualityModel | None:
    """Learn from ``features`` and ``quality`` (0 or 1) of all given rows.

    Rows with NULLs are left out.  None if a class has fewer than two rows.
    """
    pairs = [(i, j) for i in range(FEATURES) for j in range(i + 1)]
    at = [F.col("features")[i] for i in range(FEATURES)]
    rows = labelled.where("features is not null and quality in (0, 1)").groupBy("quality")
    sums = {r[0]: r[1:] for r in rows.agg(F.count("*"), *map(F.avg, at), *[F.avg(at[i] * at[j]) for i, j in pairs]).collect()}
    if len(sums) < 2 or min(s[0] for s in sums.values()) < 2:
        return None
    counts = np.array([sums[c][0] for c in (0, 1)], float)
    means = np.array([sums[c][1 : FEATURES + 1] for c in (0, 1)])
    covariances = np.zeros((2, FEATURES, FEATURES))
    for c in (0, 1):
        for (i, j), product in zip(pairs, sums[c][FEATURES + 1 :]):
            covariances[c, i, j] = covariances[c, j, i] = product - means[c, i] * means[c, j]
        spread = np.diag(np.diag(covariances[c]))
        covariances[c] = (1 - shrinkage) * covariances[c] + shrinkage * spread + floor * np.eye(FEATURES)
    factors = np.linalg.cholesky(covariances)
    constants = np.log(counts / counts.sum()) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return QualityModel(means, np.linalg.inv(factors), constants)


def predict(measured: DataFrame, model: QualityModel | None, threshold: float = 0.7) -> DataFrame:
    """Replace ``features`` by ``score`` (probability of high quality) and ``predicted`` (1 from ``threshold`` on).

    Without a model every score is 0.5.
    """

    @F.arrow_udf(StructType.fromDDL("score double").fields[0].dataType)
    def score(features: pa.Array) -> pa.Array:
        values = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
        return pa.array(model.scores(values) if model else np.full(len(values), 0.5))

    scored = measured.withColumn("score", score("features")).drop("features")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
