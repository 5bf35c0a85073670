"""Each stage of the corpus pipeline on small tables.  All texts are made up for the tests."""

import random

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n=60):
    drawn = random.Random(seed)
    return " ".join("".join(drawn.choices("abcdefghijklmnoprstuvw", k=drawn.randrange(2, 9))) for _ in range(n))


def documents(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in texts], COLUMNS)


def with_benchmark(spark, tmp_dir, *items):
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    return tmp_dir


def ids(df):
    return sorted((row.doc_id is None, row.doc_id or 0) for row in df.collect())


def some(*numbers):
    return sorted((n is None, n or 0) for n in numbers)


def test_language_stage_drops_texts_without_letters(spark):
    texts = [(1, "the cat and the dog are here"), (2, "der Hund und die Katze sind hier"), (3, None), (4, "12 34"), (5, "")]
    given = [(i, t, {1: "en", 2: "de"}.get(i), "s", 0) for i, t in texts]
    assert ids(pipeline.identify_language(spark, spark.createDataFrame(given, COLUMNS), "")) == some(1, 2)
    assert ids(pipeline.identify_language(spark, documents(spark, texts), "")) == some(1, 2)


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    a, b, c, d = (words(i) for i in range(4))
    texts = [(5, a), (3, a), (9, a), (None, a), (7, b), (7, b), (7, c), (None, d), (None, d), (8, None), (6, "")]
    found = pipeline.drop_near_duplicates(spark, documents(spark, texts), "")
    assert found.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert ids(found) == some(3, 7, 7, None, 6)
    assert ids(pipeline.drop_near_duplicates(spark, found.limit(0), "")) == []


def test_passage_stage_cuts_what_is_repeated(spark):
    shared = words(9, 80)
    texts = [(1, words(1) + shared), (2, words(2) + shared), (3, words(3)), (4, None)]
    found = {row.doc_id: row for row in pipeline.cut_repeated_passages(spark, documents(spark, texts), "").collect()}
    assert found[3].text == words(3) and shared[5:300] not in found[1].text + found[2].text
    assert found[1].n_chars == len(found[1].text) <= len(words(1)) + 1


def test_leak_stage_drops_passages_but_not_common_words(spark, tmp_dir):
    item = words(5, 20)
    folder = with_benchmark(spark, tmp_dir, "Yes", "Paris", item)
    texts = [(1, "I said yes to the offer"), (2, "Paris is large"), (None, f"so {item} there"), (4, f"so {item} there"), (4, "a clean text"), (5, None)]
    assert ids(pipeline.drop_benchmark_leaks(spark, documents(spark, texts), folder)) == some(1, 2, 4, 5)


def test_all_stages_together(spark, tmp_dir):
    folder = with_benchmark(spark, tmp_dir, "Yes", words(5, 20))
    texts = [(i, words(i + 20)) for i in range(6)] + [(6, words(20)), (7, "so " + words(5, 20)), (8, None)]
    documents(spark, texts, "xx").write.parquet(f"{folder}/documents.parquet")
    found = pipeline.run(spark, folder)
    assert ids(found) == some(*range(6))
    assert all(len(row.token_ids) > 0 for row in found.collect())
