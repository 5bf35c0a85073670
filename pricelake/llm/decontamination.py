"""Find documents that hold passages of evaluation benchmarks.

Spaced seeds are fixed masks over a few neighbouring words that ignore some of
them, so a changed word does not hide a passage.  Every masked window of the
benchmark is hashed and joined with the windows of the documents; around each
hit the two texts are then compared word by word.  Items shorter than a window
are looked up whole.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.hashes import word_hashes
from pricelake.llm.text_blocks import code_points, ragged_ranges, runs_of, text_blocks

#: Words that count (1) and words that are ignored (0) in a window.  Whichever words are changed, one of these
#: fits a passage of 10 to 25 words of which 10 or more, and four fifths, are equal.
MASKS = ("11101011", "1101000111", "111111", "11110011")
#: Items of fewer words are looked up whole.
SPAN = 10
FILTER_BITS = 22
#: Scripts written without blanks: Thai and Lao, Burmese, Khmer, Japanese syllables, Chinese characters.
UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF),
    (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9D), (0x20000, 0x323AF),
)
#: For each code point: 1 if it belongs to words, 2 if it is a word of its own, else 0.
KINDS = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x323B0)] + [False], np.uint8)
for low, high in UNSPACED:
    KINDS[low : high + 1] *= 2
FOUND = "key long, item long, words int, equal int, first_word int"


def words_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and where each text's words start."""
    _, points, bounds = code_points(data, bounds)
    kinds = KINDS[np.minimum(points, len(KINDS) - 1)]
    inside, alone = kinds > 0, kinds == 2
    starts, _, _ = runs_of(inside, bounds)
    if alone.any():
        starts = np.union1d(starts, np.flatnonzero(inside & (alone | np.append(False, alone[:-1]))))
    return word_hashes(points, starts, inside), np.searchsorted(starts, bounds)


def masked_windows(words: np.ndarray, bounds: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all windows that lie within a text, and their masked hashes."""
    n = max(len(words) - len(mask) + 1, 0)
    found = np.full(n, int(mask, 2), np.uint64)
    for i, counts in enumerate(mask):
        if counts == "1":
            found = (found ^ (found >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    left = np.repeat(bounds[1:], np.diff(bounds))[:n] - np.arange(n)
    at = np.flatnonzero(left >= len(mask))
    return at, found[at]


class Windows:
    """Hashed windows of a part of the benchmark, ready to be looked up."""

    def __init__(self, windows: list[tuple[np.ndarray, np.ndarray]]):
        at, hashes = (np.concatenate(x) for x in zip(*windows))
        order = np.argsort(hashes, kind="stable")
        self.at, self.hashes = at[order], hashes[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, at: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places, in the document and in the benchmark, with equal windows."""
        maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.hashes, hashes[maybe], side="left")
        counts = np.searchsorted(self.hashes, hashes[maybe], side="right") - low
        return np.repeat(at[maybe], counts), self.at[ragged_ranges(low, counts)]


class Seeds:
    """The masked windows of a part of the benchmark, and its short items as whole windows by their length."""

    def __init__(self, items: pa.Table):
        data, bounds = next(((d, b) for _, d, b in text_blocks(items.to_batches(), most_bytes=1 << 40)), (None, None))
        self.keys = items.column("item").to_pylist()
        self.words, self.bounds = words_of(data, bounds)
        lengths = np.diff(self.bounds)
        windows = [masked_windows(self.words, self.bounds, m) for m in MASKS]
        long = [np.repeat(lengths >= SPAN, lengths)[at] for at, _ in windows]
        self.masked = Windows([(at[some], hashes[some]) for (at, hashes), some in zip(windows, long)])
        self.whole = {}
        for n in np.unique(lengths[(lengths > 0) & (lengths < SPAN)]).tolist():
            at, hashes = masked_windows(self.words, self.bounds, "1" * n)
            some = np.isin(at, self.bounds[:-1][lengths == n])
            self.whole[n] = Windows([(at[some], hashes[some])])


def best_overlap(equal: np.ndarray, least_share: float, least_words: int) -> tuple[int, int]:
    """The stretch of two aligned texts that is their common passage.

    It is the one whose equal words outweigh its changes most.  If that has
    fewer than ``least_words`` equal words, it is the one with the most equal
    words of all that have the least share of them.
    """
    cost = least_share / (1 - least_share)
    total = np.concatenate([[0.0], np.cumsum(np.where(equal, 1.0, -cost))])
    last = int(np.argmax(total - np.minimum.accumulate(total)))
    first = int(np.argmin(total[: last + 1]))
    if equal[first:last].sum() >= least_words:
        return first, last
    # For each end, the earliest start from which the total does not fall.
    starts = np.searchsorted(-np.minimum.accumulate(total), -total - 1e-6)
    same = np.concatenate([[0], np.cumsum(equal)])
    last = int(np.argmax(same - same[starts]))
    inner = np.flatnonzero(equal[starts[last] : last]) + starts[last]
    return (int(inner[0]), int(inner[-1]) + 1) if len(inner) else (0, 0)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    item: str = "item_id",
    least_words: int = 10,
    least_share: float = 0.8,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage.

    Columns: both keys (whole numbers), ``words`` (length of the passage),
    ``equal`` (words of it that are the same in both) and ``first_word`` (its
    place in the document).  A passage has ``least_words`` equal words or more,
    which are at least ``least_share`` of it.  Words are runs of letters and
    digits in lower case; in scripts without blanks each character is a word.
    An item of fewer than 10 words is found where a document holds all of it
    word for word; ``words`` tells how much that says.  Texts without words are
    never found.
    A document that repeats a passage gives one row for its longest match.

    The benchmark is sent to the tasks in parts of about ``block_bytes``, each
    compared with all documents, so it may have any size.
    """
    spark = docs.sparkSession
    text = F.lower("text").alias("text")
    items = benchmark.select(F.col(item).cast("long").alias("item"), text).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // block_bytes)
    rows = docs.select(F.col(key).cast("long").alias("key"), text)
    found = spark.createDataFrame([], FOUND)
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        if chosen.num_rows:
            seeds = spark.sparkContext.broadcast(Seeds(chosen.combine_chunks()))
            found = found.unionByName(rows.mapInArrow(search(seeds, least_words, least_share), FOUND))
    best = found.groupBy("key", "item").agg(F.max(F.struct("equal", "words", "first_word")).alias("best"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item), "best.words", "best.equal", "best.first_word")


def search(seeds, least_words: int, least_share: float):
    """A task that looks up all windows of its documents and compares the texts around the hits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = seeds.value
        for rows, data, bounds in text_blocks(batches):
            words, bounds = words_of(data, bounds)
            found = []
            for n, items in table.whole.items():
                at, place = items.hits(*masked_windows(words, bounds, "1" * n))
                owner = np.searchsorted(bounds, at, side="right") - 1
                item = np.searchsorted(table.bounds, place, side="right") - 1
                _, once = np.unique(owner * len(table.keys) + item, return_index=True)
                for doc, which, first in zip(owner[once].tolist(), item[once].tolist(), at[once].tolist()):
                    found.append((doc, table.keys[which], n, n, first - bounds[doc]))
            hits = [table.masked.hits(*masked_windows(words, bounds, mask)) for mask in MASKS]
            at, place = (np.concatenate(x) for x in zip(*hits))
            owner = np.searchsorted(bounds, at, side="right") - 1
            item = np.searchsorted(table.bounds, place, side="right") - 1
            # Hits on one diagonal belong to the same alignment of the two texts.
            for doc, which, shift in np.unique(np.stack([owner, item, at - place]), axis=1).T.tolist():
                low = max(table.bounds[which], bounds[doc] - shift)
                high = min(table.bounds[which + 1], bounds[doc + 1] - shift)
                equal = table.words[low:high] == words[low + shift : high + shift]
                enough = min(least_words, int(table.bounds[which + 1] - table.bounds[which]))
                if equal.sum() < enough:
                    continue
                first, last = best_overlap(equal, least_share, enough)
                same = int(equal[first:last].sum())
                if same >= enough:
                    found.append((doc, table.keys[which], last - first, same, low + shift + first - bounds[doc]))
            doc, *others = zip(*found) if found else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("key").take(pa.array(doc, pa.int64())), *(pa.array(x, k) for x, k in zip(others, kinds))],
                names=["key", "item", "words", "equal", "first_word"],
            )

    return run
