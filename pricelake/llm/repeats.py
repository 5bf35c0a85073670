"""Remove long byte strings that occur more than once in a corpus.

This is the part of a suffix array that de-duplication needs: which suffixes
share their first ``length`` bytes with another one.  As in bucket-pointer
refinement, suffixes first fall into buckets by a short prefix (a q-gram), and
a bucket is refined by the identifiers that the buckets at later offsets have
got: two suffixes agree in 2n bytes if they agree in n bytes and so do the
suffixes n bytes later.  Identifiers are hashes, so a text refines all of its
suffixes by itself, and only buckets are compared across the corpus.

Neighbouring suffixes share most of their bytes.  A run of suffixes that have
the same least q-gram in their first ``length`` bytes is therefore kept as
one row.  Rows whose q-gram is unique in the corpus drop out at once, runs that
occur as a whole elsewhere are settled at once, and only the rest is refined,
first in pieces of eight suffixes and then suffix by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pricelake.llm.storage import discard, hashable, quoted, written
from pricelake.llm.text_blocks import ragged_ranges, runs_of, text_blocks

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
RUNS = "a long, b long, start int, size int, place int, core long, whole long"
RUN_COLUMNS = [column.split()[0] for column in RUNS.split(", ")]
#: Keys with over a thousandth of all rows, of which there can't be more than a thousand, aren't shuffled.
FREQUENT = 1000
PLACE_BITS = np.uint64(31)
PLACES = np.uint64((1 << 31) - 1)


def later(values: np.ndarray, offset: int) -> np.ndarray:
    """The values ``offset`` places on; beyond the end they do not matter."""
    return np.concatenate([values[offset:], np.zeros(min(offset, len(values)), values.dtype)])


def refined(names: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Identifiers of longer prefixes from those of a prefix and of what follows it."""
    found = (names ^ (names >> np.uint64(29))) * MULTIPLIER + following
    return found ^ (found >> np.uint64(32))


class Suffixes:
    """Bucket identifiers of all suffixes of a block of texts, at depths that are asked for in ascending order.

    Only the identifiers of the last power of two are held, so a long text takes little memory.
    """

    def __init__(self, data: np.ndarray):
        self.depth = 1
        self.last = refined(data.astype(np.uint64) + np.uint64(1), np.uint64(0))

    def names(self, depth: int) -> np.ndarray:
        """Identifiers of the buckets of equal first ``depth`` bytes."""
        if depth < self.depth:
            raise ValueError("depths must ascend")
        while 2 * self.depth <= depth:
            self.last = refined(self.last, later(self.last, self.depth))
            self.depth *= 2
        return self.last if depth == self.depth else refined(self.last, later(self.last, depth - self.depth))


def runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with the same least q-gram: text, start, size, place and bucket of the q-gram, whole."""
    gram = max(length // 5, 1)
    suffixes = Suffixes(data)
    grams = suffixes.names(gram)
    least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(data), dtype=np.uint64)
    width, reach = length - gram + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least, later(least, reach) | (np.arange(len(data)) >= len(data) - reach) * ~np.uint64(0))
        reach *= 2
    if reach < width:
        step = width - reach
        least = np.minimum(least, later(least, step) | (np.arange(len(data)) >= len(data) - step) * ~np.uint64(0))
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    starts = ragged_ranges(bounds[:-1], counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = (least[starts] & PLACES).astype(np.int64)
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]))[: len(starts)])
    sizes = np.diff(np.append(new, len(starts)))
    first = starts[new]
    names = suffixes.names(length)
    whole = refined(refined(names[first], names[first + sizes - 1]), sizes.astype(np.uint64))
    base = bounds[owner[new]]
    return owner[new], first - base, sizes, place[new] - base, grams[place[new]], whole


def of_common_keys(rows: DataFrame, names: list[str], counts: DataFrame) -> DataFrame:
    """The rows whose key occurs more than once by ``counts``, a written table of keys and their numbers of rows, ``n``.

    A key may hold a third of all rows.  At most ``FREQUENT`` keys can hold more
    than that part of the rows each; these go to all tasks, and their rows stay
    where they are.
    """
    common = counts.where("n > 1").select(*names, "n")
    least = (common.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    frequent = F.broadcast(common.where(F.col("n") > least).drop("n"))
    others = common.where(F.col("n") <= least).drop("n")
    return rows.join(frequent, names, "left_semi").unionByName(rows.join(frequent, names, "left_anti").join(others, names, "left_semi"))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """For every row with repeats, named by ``a`` and ``b``: ``starts`` and ``sizes`` of repeated runs of suffixes."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            owner, first, sizes, place, grams, whole = runs(data, bounds, length)
            owner = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("a").take(owner), rows.column("b").take(owner), pa.array(first.astype(np.int32)),
                    pa.array(sizes.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(grams.view(np.int64)),
                    pa.array(whole.view(np.int64)),
                ],
                names=RUN_COLUMNS,
            )

    def refine(step: int):
        """Cut runs into pieces of up to ``step`` suffixes, in line with their least q-grams.

        All suffixes of a piece contain its ``core``, so a core that occurs once rules them out.
        """

        def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, bounds in text_blocks(batches):
                suffixes = Suffixes(data)
                cores, names = suffixes.names(length - step + 1), suffixes.names(length)
                found = rows.column("runs")
                owner = np.repeat(np.arange(len(rows)), found.value_lengths().to_numpy())
                start, size, place = (x.to_numpy().astype(np.int64) for x in found.flatten().flatten())
                far, near = place - start, place - start - size + 1
                counts = far // step - near // step + 1
                part = ragged_ranges(near // step, counts) * step
                owner, far, near, place = (np.repeat(x, counts) for x in (owner, far, near, place))
                far, near = np.minimum(far, part + step - 1), np.maximum(near, part)
                base = bounds[owner] + place
                whole = refined(refined(names[base - far], names[base - near]), (far - near).astype(np.uint64))
                owner = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("a").take(owner), rows.column("b").take(owner), pa.array((place - far).astype(np.int32)),
                        pa.array((far - near + 1).astype(np.int32)), pa.array(place.astype(np.int32)),
                        pa.array(cores[base - part].view(np.int64)), pa.array(whole.view(np.int64)),
                    ],
                    names=RUN_COLUMNS,
                )

        return pieces

    found = written(docs.mapInArrow(find_runs, RUNS), "runs")
    settled = []
    for step in (8, 1, 0):
        cores = written(found.groupBy("core").agg(F.count("*").alias("n")).where("n > 1"), "cores")
        shared = written(of_common_keys(found, ["core"], cores), "shared-runs")
        discard(found, cores)
        buckets = shared.groupBy("core", "whole")
        buckets = written(buckets.agg(F.count("*").alias("n"), F.min(F.struct("a", "b", "start", "size", "place")).alias("run")), "buckets")
        settled.append(of_common_keys(shared, ["core", "whole"], buckets).select("a", "b", "start", "size"))
        if step:
            mixed = written(buckets.groupBy("core").agg(F.count("*").alias("n")).where("n > 1"), "mixed-cores")
            open_runs = of_common_keys(buckets, ["core"], mixed).select("run.*").groupBy("a", "b")
            open_runs = open_runs.agg(F.collect_list(F.struct("start", "size", "place")).alias("runs"))
            found = written(docs.join(open_runs, ["a", "b"]).mapInArrow(refine(step), RUNS), "runs")
    # Equal rows of the table have equal names; their runs are the same and count once here.
    spans = reduce(DataFrame.unionByName, settled).distinct().groupBy("a", "b")
    return written(spans.agg(F.collect_list(F.struct("start", "size")).alias("spans")), "spans")


@F.arrow_udf(StringType())
def readable(kept: pa.Array) -> pa.Array:
    """Kept bytes as text, without characters of which a part was removed."""
    return pa.array([data and data.decode("utf-8", "ignore") for data in kept.to_pylist()], pa.string())


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Drop every byte of ``text`` that lies in a string of ``length`` bytes found at another place too.

    Other places are those in any text, the same one included, and may overlap.
    Strings are judged on the texts as given, and never cross texts.  Adds
    ``removed``, the removed byte ranges (``start``, ``stop``; merged, in
    order), and ``kept``, the remaining bytes; all other columns stay, and
    columns of these names are replaced.  A NULL text counts as empty, texts
    shorter than ``length`` stay whole, and repeated rows are texts of their own.
    """
    others = [c for c in docs.columns if c not in ("removed", "kept")]
    parts = [F.col("text").isNull(), *[hashable(docs, c) for c in others]]
    rows = docs.select(
        F.struct(*[F.col(quoted(c)) for c in others]).alias("row"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64(*parts).alias("a"),
        F.xxhash64(F.lit(1), *parts).alias("b"),
    )
    spans = repeated_spans(rows.select("text", "a", "b"), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            found = rows.column("spans")
            owner = np.repeat(np.arange(len(rows)), found.value_lengths().fill_null(0).to_numpy())
            start, size = (x.to_numpy().astype(np.int64) for x in found.flatten().flatten())
            start = start + bounds[owner]
            # A text's last byte opens no new range in the next text.
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + size - 1 + length, -1)
            gone = np.cumsum(depth)[:-1] > 0
            first, last, _ = runs_of(gone, bounds)
            cuts = np.searchsorted(first, bounds).astype(np.int32)
            base = np.repeat(bounds[:-1], np.diff(cuts))
            ranges = pa.StructArray.from_arrays(
                [pa.array((first - base).astype(np.int32)), pa.array((last - base).astype(np.int32))], ["start", "stop"]
            )
            left = np.append(0, np.cumsum(~gone))[bounds]
            kept = data[~gone].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("row"),
                    pa.ListArray.from_arrays(pa.array(cuts), ranges),
                    pa.array([kept[a:b] for a, b in zip(left[:-1], left[1:])], pa.binary()),
                ],
                names=["row", "removed", "kept"],
            )

    row = rows.schema["row"].dataType
    schema = StructType.fromDDL("removed array<struct<start: int, stop: int>>, kept binary")
    cut_rows = rows.join(spans, ["a", "b"], "left").select("row", "text", "spans").mapInArrow(
        cut, StructType([*StructType().add("row", row).fields, *schema.fields])
    )
    return cut_rows.select(*[F.col(f"row.{quoted(c)}") for c in row.names], "removed", "kept")
