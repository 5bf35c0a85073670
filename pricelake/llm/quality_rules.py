"""Rule-based quality filter with thresholds that adapt to each language and source.

Fixed cutoffs suit one kind of text and punish others.  Here every group of
documents of one language and source keeps quantile sketches of its metrics,
the sketches give the group's upper limits, and a join applies them.  Sketches
merge, so small groups borrow from their language and from the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.storage import written

WORD_BREAK = r"[\x20\x09-\x0D]+"
WINDOW = 5
METRICS = ("word_length", "symbol_share", "line_share", "repeat_share")
#: What a metric may exceed the group's middle by in any case.
SLACK = {"word_length": 1.0, "symbol_share": 0.1, "line_share": 0.25, "repeat_share": 0.1}


def measured(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by word, symbol, line and repetition counts of the whole text."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("_words", F.filter(F.split(text, WORD_BREAK), lambda word: word != ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_lines": F.size(lines).cast("long"),
            "_lines": lines,
            "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
        }
    ).drop("text", "_words")
    whole = F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))
    rows = rows.withColumn(
        "_windows",
        F.transform(
            F.slice("_hashes", F.lit(1), whole),
            lambda first, at: F.xxhash64(first, *[F.get("_hashes", at + k) for k in range(1, WINDOW)]),
        ),
    )
    rows = rows.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    named = F.transform("_windows", lambda name, at: F.struct(name.alias("name"), at.alias("at")))
    rows = rows.withColumn("_sorted", F.when(repeats, F.sort_array(named)))
    # Neighbours in sorted order show which windows have an equal.
    after = F.slice("_sorted", F.lit(2), F.size("_sorted"))
    equal_next = F.zip_with("_sorted", after, lambda one, other: F.coalesce(one["name"] == other["name"], F.lit(False)))
    rows = rows.withColumn("_equal_next", equal_next)
    places = F.transform(
        "_sorted",
        lambda one, i: F.when(F.get("_equal_next", i) | F.coalesce(F.get("_equal_next", i - 1), F.lit(False)), one["at"]),
    )
    rows = rows.withColumn("_places", F.sort_array(F.filter(places, lambda at: at.isNotNull())))
    # A window adds the words up to the next one's start, five at most.
    covered = F.zip_with(
        "_places",
        F.slice("_places", 2, F.size("_places")),
        lambda at, after: F.least(F.coalesce(after - at, F.lit(WINDOW)), F.lit(WINDOW)),
    )
    total = F.aggregate(covered, F.lit(0), lambda sum_, n: sum_ + n)
    rows = rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))
    return rows.drop("_lines", "_hashes", "_windows", "_sorted", "_equal_next", "_places")


def limits(rows: DataFrame, least_documents: int, reach: float) -> DataFrame:
    """Upper limits of all metrics for each language and source.

    The limit is the middle value plus ``reach`` times the distance to the 75th
    percentile, plus a fixed slack.  A group of fewer than ``least_documents``
    uses the merged sketches of its language, and a small language those of all
    documents.
    """
    groups = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col(m)).alias(m) for m in METRICS]
    )
    merged = [F.kll_merge_agg_double(F.col(m)).alias(m) for m in METRICS]
    languages = groups.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    corpus = groups.agg(*merged)
    fallback = languages.select(F.col("lang").alias("_lang"), F.struct("n", *METRICS).alias("_language"))
    groups = groups.join(fallback, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    # One row with the sketches of all documents.
    groups = groups.join(corpus.select(F.struct(*METRICS).alias("_corpus"), F.lit(True).alias("_all")), F.col("n").isNotNull() == F.col("_all"))
    found = []
    for metric in METRICS:
        sketch = (
            F.when(F.col("n") >= least_documents, F.col(metric))
            .when(F.col("_language.n") >= least_documents, F.col(f"_language.{metric}"))
            .otherwise(F.col(f"_corpus.{metric}"))
        )
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        found.append((middle + reach * (upper - middle) + SLACK[metric]).alias(f"most_{metric}"))
    return groups.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *found)


def judge(docs: DataFrame, least_documents: int = 200, reach: float = 6.0) -> DataFrame:
    """Replace ``text`` by its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words or with over a fifth of
    their words in repeated passages.  The others set the thresholds of their
    language and source (NULL is a group of its own) and are ``kept`` unless a
    metric exceeds one: characters a word, symbols a word, share of repeated
    lines, share of repeated words.  A NULL text has no words.  Repeated rows
    are kept, and the columns ``doc_id``, ``lang`` and ``source`` are needed.
    """
    rows = measured(docs.select("doc_id", "lang", "source", "text"))
    words = F.greatest("n_words", F.lit(1))
    rows = rows.withColumns(
        {
            "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
            "word_length": F.col("word_chars") / words,
            "symbol_share": F.col("n_symbols") / words,
            "line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / words,
        }
    )
    rows = written(rows, "document-metrics")
    most = limits(rows.where(~F.col("base_failed")), least_documents, reach)
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    within = reduce(Column.__and__, [F.col(m) <= F.col(f"most_{m}") for m in METRICS])
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(True))
    return rows.join(most, same_group, "left").withColumn("kept", kept).drop("_lang", "_source", *METRICS)
