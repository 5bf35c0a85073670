"""Ranked full-text search by the best position algorithm.

Each query term has an impact list: the documents that hold it, those to which
it gives most first.  All lists of a query are read from the top, and every
document met is scored in full at once by direct access to the other lists,
which also tells its position in each of them.  As long as all positions from the
top of a list have been seen, through reads or direct accesses, no unseen
document can get more from that term than the first unseen position holds.  The
sum of these is the most an unseen document can score, and reading stops as soon
as it is strictly below the lowest score of the best ``k`` documents.

Spark deals the documents out in shards of bounded size, which are searched
independently; each task keeps its best documents of every query from shard to
shard, so that later shards are left earlier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.hashes import word_hashes
from pricelake.llm.storage import discard, written
from pricelake.llm.text_blocks import ragged_ranges, runs_of, text_blocks, utf8_arrays

#: Bytes of terms: digits, letters, and all bytes of other characters.
IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Each shard's tables have about this many places, one for each document and term.
PLACES = 1 << 23
NO_KEY = np.iinfo(np.int64).max


def term_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term of a block of texts, and the number of the text that each stands in."""
    inside = IN_TERM[data]
    starts, _, owner = runs_of(inside, bounds)
    return word_hashes(LOWER[data], starts, inside), owner


@dataclass
class Queries:
    """Queries as numbers of terms, with how often each occurs in the query."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def parsed(texts: pa.Array) -> Queries:
    data, bounds = utf8_arrays(texts)
    names, owner = term_hashes(data, bounds)
    vocabulary, number = np.unique(names, return_inverse=True)
    of_query = np.split(number, np.searchsorted(owner, np.arange(1, len(texts))))
    terms, repeats = zip(*(np.unique(n, return_counts=True) for n in of_query))
    return Queries(vocabulary, list(terms), list(repeats))


class Shard:
    """The impact lists of some documents, with direct access by document."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int, terms: int):
        order = np.lexsort((-impact, term))
        self.docs, self.impacts = doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(terms + 1))
        self.impact = np.zeros((terms, documents), np.int32)
        self.impact[term, doc] = impact
        #: Where a document stands in a list, counted over all lists; -1 where it is missing.
        self.position = np.full((terms, documents), -1, np.int32)
        self.position[term[order], self.docs] = np.arange(len(order))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int, first_read: int = 16) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them all that score at least ``least``, the ``k`` best and their equals."""
        starts, ends = self.starts[terms], self.starts[terms + 1]
        # A position after each list's end is never seen.
        offsets = np.cumsum(ends - starts + 1) - (ends - starts + 1)
        seen = np.zeros(int((ends - starts + 1).sum()), bool)
        unseen = np.zeros(len(terms), np.int64)
        scored = np.zeros(self.impact.shape[1], bool)
        docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        depth, step, threshold = 0, first_read, least
        while True:
            read = np.clip(ends - starts - depth, 0, step)
            new = np.unique(self.docs[ragged_ranges(starts + depth, read)])
            new = new[~scored[new]]
            scored[new] = True
            docs.append(new)
            scores.append(weights @ self.impact[terms[:, None], new].astype(np.int64))
            positions = self.position[terms[:, None], new]
            which, at = np.nonzero(positions >= 0)
            seen[offsets[which] + positions[which, at] - starts[which]] = True
            bound = 0
            for i, (offset, size) in enumerate(zip(offsets.tolist(), (ends - starts).tolist())):
                unseen[i] += int(np.argmin(seen[offset + unseen[i] : offset + size + 1]))
                if unseen[i] < size:
                    bound += int(weights[i]) * int(self.impacts[starts[i] + unseen[i]])
            found = np.concatenate(scores)
            if len(found) >= k:
                threshold = max(least, int(np.partition(found, -k)[-k]))
            if bound < threshold or not bound:
                return np.concatenate(docs), found
            depth, step = depth + step, 2 * step


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For each document with a term: its key, number of terms, and how often it holds each term of the vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for rows, data, bounds in text_blocks(batches):
            names, owner = term_hashes(data, bounds)
            sizes = np.bincount(owner, minlength=len(rows))
            at = np.minimum(np.searchsorted(vocabulary, names), len(vocabulary) - 1)
            wanted = vocabulary[at] == names
            place, times = np.unique(owner[wanted] * len(vocabulary) + at[wanted], return_counts=True)
            ends = np.searchsorted(place, np.arange(len(rows) + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (place % len(vocabulary), times)]
            found = pa.RecordBatch.from_arrays([rows.column("key"), pa.array(sizes), *lists], names=["key", "n", "terms", "times"])
            yield found.filter(pa.array(sizes > 0))

    return docs.mapInArrow(count, "key long, n long, terms array<int>, times array<int>")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", query: str = "item_id", block_bytes: int = 1 << 20) -> DataFrame:
    """The ``k`` best documents of every query: columns ``query``, ``rank``, ``key``, ``score``.

    Terms are runs of ASCII letters, digits and other characters beyond ASCII, with A to Z
    in lower case, in the whole ``text``.  A document's score adds up, over the
    query's terms with their repeats, a whole-number form of BM25 (k1 = 1.2,
    b = 0.25).  Only documents that score above 0 are ranked, so there may be fewer than
    ``k``; equal scores are in the order of the key, NULL last.  Keys must be whole
    numbers.  Rows that share a key are documents of their own, and so are
    queries unless they are equal in key and text.  NULL and empty texts are never found
    and find nothing; other columns are ignored; empty tables give an empty result.

    Queries go to the tasks in parts of about ``block_bytes``, each answered from
    all documents, so there may be any number of them.
    """
    spark = docs.sparkSession
    wanted = queries.select(F.col(query).cast("long").alias("query"), "text").where("text is not null").distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // block_bytes)
    rows = docs.select(F.col(key).cast("long").alias("key"), "text")
    found = spark.createDataFrame([], "part int, number int, query long, key long, score long")
    for part in range(parts):
        chosen = wanted.where(F.pmod(F.xxhash64("query", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        asked = parsed(chosen["text"]) if chosen.num_rows else None
        if asked is None or not len(asked.vocabulary):
            continue
        stored = written(postings(rows, asked.vocabulary), "postings")
        best = stored.mapInArrow(best_documents(stored, asked, k), "number int, key long, score long")
        names = spark.createDataFrame(list(enumerate(chosen["query"].to_pylist())), "number int, query long")
        found = found.unionByName(written(best.join(F.broadcast(names), "number"), "best").withColumn("part", F.lit(part)))
        discard(stored)
    order = Window.partitionBy("part", "number").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query), "rank", F.col("key").alias(key), "score")


def best_documents(stored: DataFrame, asked: Queries, k: int):
    """A task that finds the best documents of every query among those it gets."""
    documents, length = stored.agg(F.count("*"), F.sum("n")).first()
    holding = stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row for each query term
    weight = np.zeros(len(asked.vocabulary), np.int64)
    for term, n in holding:
        weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    weights = [repeats * weight[terms] for terms, repeats in zip(asked.terms, asked.repeats)]
    # Terms that no document holds have no weight.
    known = stored.sparkSession.sparkContext.broadcast(([(t[w > 0], w[w > 0]) for t, w in zip(asked.terms, weights)], len(weight)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, terms = known.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in queries]
        for rows in batches:
            for first in range(0, len(rows), max(PLACES // terms, 1)):
                some = rows.slice(first, max(PLACES // terms, 1))
                lists, times = some.column("terms"), some.column("times").flatten().to_numpy()
                doc = np.repeat(np.arange(len(some)), lists.value_lengths().to_numpy())
                long = 75 + 25 * some.column("n").to_numpy() * documents // length
                impact = 1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 12 * long[doc])
                shard = Shard(doc, lists.flatten().to_numpy(), impact, len(some), terms)
                keys, missing = some.column("key").fill_null(NO_KEY).to_numpy(), some.column("key").is_null().to_numpy(zero_copy_only=False)
                for i, (of_query, weights) in enumerate(queries):
                    if len(of_query):
                        at, scores = shard.best(of_query, weights, k, int(best[i][0][-1]) if len(best[i][0]) == k else 0)
                        merged = [np.concatenate(x) for x in zip(best[i], (scores, keys[at], missing[at]))]
                        order = np.lexsort((merged[2], merged[1], -merged[0]))[:k]
                        best[i] = tuple(x[order] for x in merged)
        for i, (scores, keys, missing) in enumerate(best):
            found = scores > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(int(found.sum()), i, np.int32)), pa.array(keys[found], mask=missing[found]), pa.array(scores[found])],
                names=["number", "key", "score"],
            )

    return run
