"""Ranked search against scoring every document.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from pricelake.llm import ranked_search
from pricelake.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    counts = [(key, c) for key, c in counts if c]
    n, length = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for key, c in counts:
            m = 75 + 25 * c.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t]
            )
            if score:
                scores.append((-score, math.inf if key is None else key))
        found += [(item, rank, None if key == math.inf else key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_equals_scoring_every_document(spark, monkeypatch):
    drawn = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Über", "ÜBER", "naïve", "日本語", "x_y", "A-b", "1.5"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(drawn.choices(words, weights, k=drawn.randrange(1, 80))) for _ in range(1200)]
    docs = list(enumerate(texts + texts[:300])) + [(9000 + i, texts[7]) for i in range(500)]  # many equal scores
    docs += [(None, texts[7]), (-1, None), (-2, ""), (-3, " .,"), (-4, "w3 " * 200_000)]
    items = [(i, " ".join(drawn.choices(words, k=n))) for i, n in enumerate((1, 2, 3, 5, 8, 20, 40))]
    items += [(50, texts[7]), (51, "unknown"), (52, ""), (53, None), (54, "w1 w1 W1 w40"), (54, "w1 w1 W1 w40")]
    given = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(map(tuple, search(given, asked).collect()), key=lambda row: row[:2])
    assert found == ranked(docs, items[:-1], 20)
    parts = sorted(map(tuple, search(given, asked, k=3, block_bytes=200).collect()), key=lambda row: row[:2])
    assert parts == ranked(docs, items[:-1], 3)


def test_stops_before_the_ends_of_the_lists():
    documents = 20_000
    impact = np.sort(np.random.default_rng(0).integers(1, 1_000_000, documents))[::-1]
    both = ranked_search.Shard(np.tile(np.arange(documents), 2), np.repeat([0, 1], documents), np.tile(impact, 2), documents, 2)
    docs, scores = both.best(np.array([0, 1]), np.array([3, 2]), k=20, least=0)
    assert len(docs) < 100
    assert set(np.argsort(-impact, kind="stable")[:20]) <= set(docs[np.argsort(-scores, kind="stable")][:20])


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 5, "x"), (1, "a b", 5, "x")], "doc_id int, text string, key int, number string")
    items = spark.createDataFrame([(1, "a a", "y")], "item_id int, text string, query string")
    assert [row["rank"] for row in search(docs, items).collect()] == [1, 2]
    assert search(docs.limit(0), items).collect() == search(docs, items.limit(0)).collect() == []
    assert search(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
