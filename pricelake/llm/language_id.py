"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams.  A multinomial
logistic regression is trained on them with follow-the-regularised-leader,
whose L1 penalty keeps most weights at zero and whose L2 penalty bounds the
rest, and a temperature fitted on rows kept aside turns its scores into
calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.llm.storage import quoted
from pricelake.llm.text_blocks import code_points, text_blocks

SIZE_BITS = 14
SIZE = 1 << SIZE_BITS
FACTORS = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
UNDETERMINED = "und"
#: Texts counted at once; each takes 128 KB, however short it is.
ROWS = 32


def letters_only(text: str) -> np.ndarray:
    """Code points of a text in which every character but letters is a blank."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    distinct, which = np.unique(points, return_inverse=True)
    return np.array([p if chr(p).isalpha() else 32 for p in distinct], np.uint32)[which]


def gram_counts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each hashed 1-, 2- and 3-gram of letters stands in each text, and whether it has a letter."""
    text, _, bounds = code_points(data, bounds)
    points = letters_only(text).astype(np.uint64)
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    letter = points != 32
    name = np.zeros(len(points), np.uint64)
    counts = np.zeros(texts * SIZE, np.int64)
    for n, factor in enumerate(FACTORS):
        # Grams reach back from each character and hold no two blanks in a row.
        back = np.concatenate([np.full(min(n, len(points)), 32, np.uint64), points[: max(len(points) - n, 0)]])
        name = (name + back + np.uint64(n + 1)) * factor
        whole = np.arange(len(points)) - n >= bounds[owner]
        used = np.flatnonzero(whole & (letter | np.append(False, letter)[:-1]))
        counts += np.bincount(owner[used] * SIZE + (name[used] >> np.uint64(64 - SIZE_BITS)).astype(np.int64), minlength=len(counts))
    return counts.reshape(texts, SIZE), np.bincount(owner[letter], minlength=texts) > 0


@dataclass
class LanguageModel:
    """Languages in order, the weight of each n-gram in documents, class weights and the temperature."""

    languages: list[str]
    inverse_frequency: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        found = np.log1p(counts, dtype=np.float32) * self.inverse_frequency
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return softmax(vectors @ self.weights / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    found = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return found / found.sum(axis=-1, keepdims=True)


def follow_the_leader(
    vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int, rate: float, l1: float, l2: float
) -> np.ndarray:
    """Weights of a multinomial logistic regression after ``epochs`` passes over the rows.

    A row is the places and the values of a vector's numbers other than zero.
    """
    z = np.zeros((SIZE, classes))
    n = np.zeros_like(z)
    weights = np.zeros_like(z)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for row in order.permutation(len(vectors)):
            at, values = vectors[row][0], vectors[row][1][:, None]
            error = softmax(values[:, 0] @ weights[at])
            error[labels[row]] -= 1
            gradient = values * error
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * weights[at]
            n[at] = grown
            shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
            weights[at] = -shrunk / ((1 + np.sqrt(grown)) / rate + l2)
    return weights.astype(np.float32)


def fitted_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    choices = np.geomspace(0.02, 20, 200)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train(
    labelled: DataFrame, texts_per_language: int = 500, epochs: int = 3, rate: float = 5.0, l1: float = 0.002, l2: float = 0.01
) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the given rows.

    Document frequencies come from all rows, the weights from
    ``texts_per_language`` distinct texts of each language, those with the
    smallest hashes, or all texts of a language that has fewer.  Every language
    is therefore learnt, however rare it is, and copies of a text count once.  A
    fifth of each language's texts only sets the temperature.  Rows with NULLs
    are left out.  Without labelled rows the model knows no language.
    """
    digest = F.xxhash64(F.lit("sample"), "text")
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    per_language = labelled.groupBy("lang").agg(F.count("*"), F.approx_count_distinct(digest, 0.02)).collect()
    per_language.sort(key=lambda row: row[0])
    languages, total = [r[0] for r in per_language], sum(r[1] for r in per_language)
    if not total:
        return LanguageModel([], np.zeros(SIZE, np.float32), np.zeros((SIZE, 0), np.float32))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SIZE, np.int64)
        for _, data, bounds in text_blocks(batches, most_rows=ROWS):
            found += (gram_counts(data, bounds)[0] > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIZE)), pa.array(found)], names=["gram", "texts"])

    def first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for rows in batches:
            keys = zip(rows.column("label").to_pylist(), rows.column("digest").to_pylist())
            new = [i for i, key in enumerate(keys) if key not in seen and not seen.add(key)]
            yield rows.take(pa.array(new, pa.int64()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(first_copies(batches), most_rows=ROWS):
            counts = np.minimum(gram_counts(data, bounds)[0], 65535)
            grams = [np.stack([at, c[at]]).astype(np.uint16).tobytes() for c in counts for at in [np.flatnonzero(c)]]
            yield pa.RecordBatch.from_arrays(
                [rows.column("label"), rows.column("digest"), pa.array(grams, pa.binary())], names=["label", "digest", "grams"]
            )

    texts = np.zeros(SIZE)
    grams = labelled.select("text").mapInArrow(frequencies, "gram long, texts long").groupBy("gram").agg(F.sum("texts"))
    for gram, n in grams.collect():
        texts[gram] = n
    # Half as many again as needed, since the numbers of distinct texts are estimates; the surplus goes below.
    shares = [min(1.0, (1.5 * texts_per_language + 50) / max(distinct, 1)) for _, _, distinct in per_language]
    highest = [min(int(share * 2**64) - 2**63, 2**63 - 1) for share in shares]
    wanted = labelled.sparkSession.createDataFrame(list(zip(languages, range(len(languages)), highest)), "lang string, label int, highest long")
    drawn = labelled.withColumn("digest", digest).join(F.broadcast(wanted), "lang").where("digest <= highest")
    sample = drawn.select("label", "digest", "text").mapInArrow(count, "label int, digest long, grams binary")
    sample = sample.dropDuplicates(["label", "digest"]).toArrow().sort_by([("label", "ascending"), ("digest", "ascending")])
    labels = sample["label"].to_numpy()
    place = np.arange(len(labels)) - np.searchsorted(labels, labels)
    model = LanguageModel(languages, np.log((1 + total) / (1 + texts)).astype(np.float32) + 1, np.zeros((SIZE, 0), np.float32))
    used = np.flatnonzero(place < texts_per_language)
    labels, aside = labels[used], place[used] % 5 == 4
    vectors = []
    for grams in sample["grams"].take(pa.array(used)):
        at, counts = np.frombuffer(grams.as_buffer(), np.uint16).reshape(2, -1)
        values = np.log1p(counts, dtype=np.float32) * model.inverse_frequency[at]
        vectors.append((at, values / max(np.linalg.norm(values), 1e-9)))
    learnt = [vectors[i] for i in np.flatnonzero(~aside)]
    model.weights = follow_the_leader(learnt, labels[~aside], len(languages), epochs, rate, l1, l2)
    if aside.any():
        scores = np.stack([vectors[i][1] @ model.weights[vectors[i][0]] for i in np.flatnonzero(aside)])
        model.temperature = fitted_temperature(scores, labels[aside])
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` from the whole ``text`` alone.

    A text that is NULL or has no letter gets ``und`` and the score 0, and so
    does every text if the model knows no language.  Other columns stay;
    columns of these two names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for rows, data, bounds in text_blocks(batches, most_rows=ROWS):
            counts, lettered = gram_counts(data, bounds)
            best, score = np.full(len(rows), len(names) - 1), np.zeros(len(rows))
            if len(names) > 1:
                found = model.probabilities(model.vectors(counts))
                best = np.where(lettered, found.argmax(axis=1), best)
                score = np.where(lettered, found.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), pa.array(names[best], pa.string()), pa.array(score.astype(np.float64))],
                names=["row", "lang_pred", "score"],
            )

    others = [F.col(quoted(c)) for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*others).alias("row"), "text")
    row = rows.schema["row"].dataType
    found = rows.mapInArrow(classify, StructType().add("row", row).add("lang_pred", "string").add("score", "double"))
    return found.select(*[F.col(f"row.{quoted(c)}") for c in row.names], "lang_pred", "score")
