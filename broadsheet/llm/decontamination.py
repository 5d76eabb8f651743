"""Detect benchmark contamination in training documents, using only DataFrame functions.

A benchmark has columns `item_id` and `text`. Items and documents with null or empty text have no words and match
nothing. Texts are searched in full, regardless of length. Duplicate items count once. Matches of an item with a null
id count towards the matched words, but the item is not listed. See `broadsheet.llm.tables` for document edge cases.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions import fill_nulls_with_zero
from broadsheet.llm.positional_index import document_lengths, find_phrases, postings
from broadsheet.llm.tables import join_by_size, without
from broadsheet.llm.words import words
from broadsheet.sources.scratch import materialize

WINDOW_WORDS = 10
SLOP = 2


@dataclass(frozen=True)
class ContaminationResult:
    """The result of searching a corpus for benchmark text."""

    # doc_id, n_words
    lengths: DataFrame
    # phrase_id, item_id: maps each distinct window to the items that contain it
    windows: DataFrame
    # phrase_id, doc_id, first_word, last_word, gaps
    matches: DataFrame

    def by_document(self) -> DataFrame:
        """Return contamination statistics with one row per document, including documents with no matches.

        `n_hit` counts the words covered by exact matches and `item_ids` is the sorted list of exactly matched items.
        Any exact match flags the document as `contaminated`. `n_near` and `near_item_ids` are the equivalents for
        proximity matches.
        """
        is_exact = F.col("exact")
        matches = self.matches.withColumn("exact", F.col("gaps") == 0).repartition(
            "doc_id"
        )
        preceding = (
            Window.partitionBy("doc_id", "exact")
            .orderBy("first_word")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        counted_up_to = F.greatest(
            F.max("last_word").over(preceding), F.col("first_word") - 1
        )
        new_word_counts = matches.withColumn(
            "words", F.greatest(F.col("last_word") - counted_up_to, F.lit(0))
        )
        coverage = new_word_counts.groupBy("doc_id").agg(
            F.sum(F.when(is_exact, F.col("words"))).alias("n_hit"),
            F.sum(F.when(~is_exact, F.col("words"))).alias("n_near"),
        )
        item_matches = join_by_size(
            matches.select("doc_id", "phrase_id", "exact").distinct(),
            self.windows,
            "phrase_id",
        )
        items = item_matches.groupBy("doc_id").agg(
            F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
                "item_ids"
            ),
            F.sort_array(F.collect_set(F.when(~is_exact, F.col("item_id")))).alias(
                "near_item_ids"
            ),
        )
        return self.lengths.join(
            coverage.join(items, "doc_id"), "doc_id", "left"
        ).select(
            "doc_id",
            "n_words",
            *fill_nulls_with_zero("n_hit", "n_near"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("item_ids", "near_item_ids")
            ),
            F.isnotnull("n_hit").alias("contaminated"),
        )


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return `item_id, words` for each distinct window of `window_words` words. A shorter item yields one window."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = items.withColumn("start", F.explode(starts))
    return windows.select(
        "item_id", F.slice("words", F.col("start"), window_words).alias("words")
    ).distinct()


def search_index(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> ContaminationResult:
    """Search materialized `postings` for benchmark windows, matching exactly or with up to `slop` inserted words."""
    windows = benchmark_windows(benchmark, window_words)
    windows_with_ids = (
        windows.select("words")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    phrases = materialize(windows_with_ids, "benchmark-windows")
    items = materialize(
        join_by_size(windows, phrases, "words").select("phrase_id", "item_id"),
        "benchmark-items",
    )
    return ContaminationResult(
        document_lengths(index),
        items,
        materialize(find_phrases(index, phrases, slop), "matches"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> ContaminationResult:
    """Index the documents on the benchmark's vocabulary, then search the index for the benchmark's windows."""
    vocabulary = benchmark.select(F.explode(words(F.col("text"))).alias("term"))
    return search_index(
        materialize(postings(documents, vocabulary), "postings"),
        benchmark,
        window_words,
        slop,
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the documents that contain any benchmark window, allowing up to `slop` inserted words in a match."""
    matches = find_contamination(documents, benchmark, window_words, slop).matches
    return without(documents, matches.select("doc_id").distinct())
