"""Near duplicates, repeated passages and benchmark leaks against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from pricelake.llm import decontamination, repeats, simhash
from pricelake.llm.graph import components

WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "ir", "olo", "ut")]


def sentence(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    long = sentence(1, 400)
    near = [(100 + i, long.replace(" ", "  ", i) + " " + WORDS[i], "en", "s") for i in range(30)]
    docs = odd_docs.unionByName(spark.createDataFrame(near, odd_docs.schema))
    rows = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    group = {p: {p} for _, p in rows}
    for _, a in rows:
        for _, b in rows:
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    want = [(k, p, min(i for i, q in rows if q in group[p] and i is not None)) for k, p in rows]
    got = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_large_buckets_are_split_without_losing_links(spark):
    prints = [(1 << i) | (1 << j) for i in range(20) for j in range(i)] + [2**40 - 1]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    roots = components(simhash.near_links(table, 4, tile=16)).collect()
    assert {r.root for r in roots} == {min(prints)} and len(roots) == len(prints) - 2


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 4)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 160)}


@pytest.mark.parametrize("frequent", [1000, 3])
def test_repeated_passages_equal_brute_force(spark, odd_docs, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    length, shared = 40, sentence(2, 30)
    texts = [sentence(3, 9) + shared + sentence(4, 9), shared[7:] + "é" + shared[:60], "ab" * 70, shared, shared[:39], "é" * 50]
    docs = odd_docs.unionByName(
        spark.createDataFrame([(100 + i, t, "en", "s") for i, t in enumerate(texts)], odd_docs.schema)
    )
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    counts = {}
    for _, data in rows:
        for i in range(len(data) - length + 1):
            counts[data[i : i + length]] = counts.get(data[i : i + length], 0) + 1
    want = []
    for key, data in rows:
        gone = {
            j for i in range(len(data) - length + 1) if counts[data[i : i + length]] > 1 for j in range(i, i + length)
        }
        starts = sorted(i for i in gone if i - 1 not in gone)
        want.append((key, starts, bytes(b for i, b in enumerate(data) if i not in gone)))
    found = repeats.remove_repeats(docs, length).collect()
    got = [(r.doc_id, [s.start for s in r.removed], bytes(r.kept)) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_repeated_passages_of_rows_with_maps_and_without_texts(spark):
    passage = sentence(2, 60)
    rows = [({"a": 1}, passage, None), ({"a": 1}, None, passage), (None, passage + sentence(3, 5), None)]
    docs = spark.createDataFrame(rows, "about map<string, int>, text string, note string")
    found = repeats.remove_repeats(docs.withColumn("core", F.lit("x")), 200).collect()
    assert sorted(len(r.kept) for r in found) == [0, 0, len(sentence(3, 5))] and all(r.core == "x" for r in found)


def test_leaks_are_found_despite_changed_words(spark, odd_docs):
    item = sentence(5, 40)
    changed = item.split()
    changed[12], changed[27] = "xxx", "yyy"
    texts = [
        sentence(6, 50) + ". " + item.upper() + "! " + sentence(7, 5),
        sentence(8, 20) + " " + " ".join(changed),
        sentence(9, 20) + " " + " ".join(item.split()[10:25]),
        sentence(10, 300),
        " ".join(item.split()[:6]),
    ]
    docs = odd_docs.unionByName(
        spark.createDataFrame([(100 + i, t, "en", "s") for i, t in enumerate(texts)], odd_docs.schema)
    )
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, sentence(11, 30))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.words, r.equal) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(100, 1): (40, 40), (101, 1): (40, 38), (102, 1): (15, 15)}
    assert decontamination.contaminated(docs, items, block_bytes=100).count() == 3
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_short_unspaced_and_changed_benchmark_items_are_found(spark):
    passages = {12: 2, 15: 3, 20: 4}
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in passages]
    items += [(1, "What is the capital of France?"), (2, "中国的首都是哪一座城市？"), (3, "日本の首都")]
    changed = [
        (n, " ".join("other" if i in places else f"w{n}x{i}" for i in range(n)))
        for n, changes in passages.items()
        for places in combinations(range(n), changes)
    ]
    texts = [(1, "He asked: what is the capital of France? Nobody knew."), (2, "老师问中国的首都是哪一座城市，没有人回答。"), (3, "東京は日本の首都です。")]
    docs = [(i, text, item) for i, (item, text) in enumerate(changed + texts)]
    docs += [(-1, "What is the capital of Spain?", None), (-2, "日本の人口", None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, want long")
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert pairs == {(r.doc_id, r.want) for r in docs.collect() if r.want is not None}
