"""Prepare a document table for language-model training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)``, works
on every document that the step before it kept and returns a table with the
columns of ``documents``; the last one returns token ids in place of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import decontamination, language_id, repeats, simhash, tokenize
from pricelake.llm.jobs import byte_tokenizer, table
from pricelake.llm.storage import discard, quoted, written

ROW = "row key"
LEAKED_WORDS = 8


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents that are NULL or have no letter go.

    If no document has a ``lang`` to learn from, the column stays as it is.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict(docs, model)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``ROW``, a hash of all columns: ids may be missing or shared, and equal rows are one document."""
    return docs.withColumn(ROW, F.xxhash64(*[F.col(quoted(c)) for c in docs.columns]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, NULL last.

    Of rows that are equal in all columns one stays.
    """
    rows = with_row_key(docs)
    groups = simhash.near_duplicates(rows, ROW, shingle=4, most_bits=4).groupBy(ROW, "component_id").agg(F.count("*").alias("copies"))
    ids = rows.select(ROW, "doc_id").distinct().join(groups, ROW)
    ids = written(ids, "duplicate-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW)
    kept = ids.groupBy("component_id").agg(first)
    dropped = ids.join(kept, ROW, "left_anti").select(ROW)
    repeated = ids.where("copies > 1").select(ROW)
    rows = rows.join(dropped, ROW, "left_anti")
    # Only rows that have equals are shuffled with their texts.
    once = rows.join(repeated, ROW, "left_anti").unionByName(rows.join(repeated, ROW, "left_semi").dropDuplicates([ROW]))
    return once.select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur at several places from all of them."""
    found = repeats.remove_repeats(docs, length=200).withColumn("text", repeats.readable("kept"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage of at least ``LEAKED_WORDS`` words with a benchmark item.

    Shorter items, such as "Yes", stand in many documents that never saw the benchmark.
    """
    rows = with_row_key(docs)
    leaks = decontamination.contaminated(rows, table(spark, sf_dir, "benchmark"), ROW).where(F.col("equal") >= LEAKED_WORDS)
    return rows.join(leaks.select(ROW).distinct(), ROW, "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return tokenize.encode(docs, byte_tokenizer())


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        before, docs = docs, written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        discard(before)
    return docs
