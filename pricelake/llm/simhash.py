"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints that differ in few bits lie at nearly the same distance from
any third one.  Each fingerprint therefore carries a table of its distances to
fixed reference fingerprints, and a pair is compared in full only if no
distance in their tables differs by more than the allowed number of bits.
Pairs come from buckets of fingerprints that agree in some of their bit
ranges, which every pair within the allowed distance does.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.graph import components, merge_labels
from pricelake.llm.storage import written
from pricelake.llm.text_blocks import runs_of, text_blocks

SEED = 42
#: Reference fingerprints: multiples of the golden ratio's bits, well spread over all 64-bit numbers.
PIVOTS = [(i * 0x9E3779B97F4A7C15) % (1 << 64) for i in range(1, 9)]
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def block_fingerprints(data: np.ndarray, bounds: np.ndarray, shingle: int) -> np.ndarray:
    """The fingerprints of a block of UTF-8 texts."""
    texts = len(bounds) - 1
    inside = ~WHITE[data]
    starts, ends, owner = runs_of(inside, bounds)
    # One blank after each word, whatever stood there before.
    lengths = ends - starts
    joined = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    target = np.ones(len(joined), bool)
    target[ends] = False
    joined[target] = LOWER[data[inside]]
    words = np.bincount(owner, minlength=texts)
    last = np.repeat(np.cumsum(words) - 1, words)
    word = np.arange(len(starts))
    first = last - np.repeat(words, words) + 1
    # A shingle starts at each word that has enough after it, and at the first word of a short text.
    at = np.flatnonzero((word + shingle - 1 <= last) | (word == first))
    to = ends[np.minimum(at + shingle - 1, last[at])]
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(starts[at].tolist(), to.tolist())), np.uint64, len(at))
    counts = np.bincount(owner[at], minlength=texts)
    found = np.zeros((texts, 64), bool)
    some = np.flatnonzero(counts)
    if len(some):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(counts) - counts)[some], axis=0, dtype=np.int32)
        found[some] = 2 * ones > counts[some, None]
    return np.packbits(found, axis=1, bitorder="little").view("<i8").ravel()


def fingerprints(docs: DataFrame, key: str = "doc_id", shingle: int = 4) -> DataFrame:
    """The SimHash ``fingerprint`` (a signed long) of every whole text, beside its key.

    Words are runs of other than ASCII white space, with A-Z in lower case.  A
    text of fewer words than a shingle is one shingle; one without words, or
    NULL, has the fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            prints = pa.array(block_fingerprints(data, bounds, shingle))
            yield pa.RecordBatch.from_arrays([rows.column(0), prints], names=["key", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("key"), "text")
    return rows.mapInArrow(hashed, "key long, fingerprint long")


def signed(number: int) -> int:
    """A 64-bit number as Spark's long holds it."""
    return number - (1 << 64) if number >> 63 else number


def near_links(prints: DataFrame, most_bits: int, tile: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most ``most_bits`` apart into the right components.

    ``prints`` has one column of distinct fingerprints.  The 64 bits are cut
    into ``most_bits + 2`` ranges; a near pair agrees in two of them at least,
    so each fingerprint goes to one bucket for each two ranges.  A bucket of
    more than ``tile`` fingerprints is dealt out to cells that hold every two
    of its parts together.  A cell gives a link to the smallest member of each
    of its components, not all of its pairs.
    """
    print_ = F.col("fingerprint")
    edges = [64 * i // (most_bits + 2) for i in range(most_bits + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    buckets = [
        F.struct(F.lit(i).alias("ranges"), print_.bitwiseAND(F.lit(signed(a | b))).alias("bits"))
        for i, (a, b) in enumerate(combinations(masks, 2))
    ]
    distances = F.lit(0).cast("long")
    for i, pivot in enumerate(PIVOTS):
        distance = F.bit_count(print_.bitwiseXOR(F.lit(signed(pivot)))).cast("long")
        distances = distances.bitwiseOR(F.shiftleft(distance, 8 * i))
    rows = prints.select("fingerprint", distances.alias("distances"))
    rows = rows.select("*", F.explode(F.array(*buckets)).alias("bucket")).select("fingerprint", "distances", "bucket.*")
    parts = rows.groupBy("ranges", "bits").count().where(F.col("count") > tile)
    parts = parts.select("ranges", "bits", F.ceil(F.col("count") / (tile // 2)).cast("int").alias("parts"))
    rows = rows.join(parts, ["ranges", "bits"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other)
    )
    rows = rows.select("ranges", "bits", F.explode(cells).alias("cell"), "fingerprint", "distances")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, prints, tables in whole_cells(batches):
            labels = np.arange(len(prints))
            at, step = labels, 1
            while len(at):
                at = at[at + step < len(prints)]
                at = at[cell[at] == cell[at + step]]
                far = tables[at].astype(np.int8) - tables[at + step].astype(np.int8)
                near = at[np.abs(far).max(axis=1, initial=0) <= most_bits]
                near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= most_bits]
                merge_labels(labels, near, near + step)
                step += 1
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints[linked].view(np.int64)), pa.array(prints[labels[linked]].view(np.int64))], names=["a", "b"]
            )

    by_cell = rows.repartition("ranges", "bits", "cell").sortWithinPartitions("ranges", "bits", "cell")
    return by_cell.mapInArrow(link, "a long, b long").distinct()


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted rows in ranges that never cut a cell: cell numbers, fingerprints, distance tables."""
    held: list[np.ndarray] = []

    def rows(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        new = np.append(True, (found[1:, :3] != found[:-1, :3]).any(axis=1))
        tables = np.ascontiguousarray(found[:, 4]).view(np.uint8).reshape(-1, 8)
        return np.cumsum(new), np.ascontiguousarray(found[:, 3]).view(np.uint64), tables

    for batch in batches:
        new = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], axis=1)
        if not len(new):
            continue
        found = np.concatenate([*held, new])
        cut = np.flatnonzero((found[:, :3] != found[-1, :3]).any(axis=1))
        cut = cut[-1] + 1 if len(cut) else 0
        if cut:
            yield rows(found[:cut])
        held = [found[cut:]]
    if held:
        yield rows(held[0])


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest key it is linked with.

    Documents are linked if their fingerprints differ in at most ``most_bits``
    bits, and through other documents.  Texts without words are linked with
    each other like any others.  ``key`` is a whole number; rows with a NULL key
    take part and belong to the component's smallest key that is not NULL.
    Repeated rows are kept.  An empty table gives an empty result.
    """
    rows = written(fingerprints(docs, key, shingle), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("key").alias("least"))
    links = near_links(distinct.select("fingerprint"), most_bits)
    groups = distinct.join(components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = written(groups.withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint-groups")
    smallest = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    named = groups.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
