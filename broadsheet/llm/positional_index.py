"""A positional inverted index stored as a postings table, with phrase search by posting list intersection.

Posting lists are intersected by joining on document, term and position. No step collects a term's postings into one
group, so even the most frequent term's list is partitioned as evenly as the documents are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.llm.tables import join_by_size, select_document_texts
from broadsheet.llm.words import words
from broadsheet.sources.scratch import materialize
from broadsheet.sources.sizing import prefilter_by_keys
from broadsheet.sources.tables import constant_table

# Sentinel term indexed just after the last word of every document. It never equals a real word.
END_OF_TEXT = ""

# Positions are bucketed by 2 ** _POSITION_BUCKET_BITS words, which turns the proximity join into an equi-join.
_POSITION_BUCKET_BITS = 5
_CANDIDATE_KEY = ["phrase_id", "doc_id", "start"]


def postings(documents: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Return `term, doc_id, position` (zero-based) for every word and `END_OF_TEXT` sentinel of every document.

    Write the result to a table to reuse it across searches. If the phrases are known in advance, only their words
    need to be indexed; pass those as `vocabulary`, a table with a `term` column.
    """
    terms = F.concat(words(F.col("text")), F.array(F.lit(END_OF_TEXT)))
    postings_df = select_document_texts(documents).select(
        "doc_id", F.posexplode(terms).alias("position", "term")
    )
    if vocabulary is not None:
        sentinel_df = constant_table(
            documents.sparkSession, "term string", [(END_OF_TEXT,)]
        )
        postings_df = join_by_size(
            postings_df,
            vocabulary.select("term").distinct().union(sentinel_df),
            "term",
            "left_semi",
        )
    return postings_df.select("term", "doc_id", "position")


def document_lengths(index: DataFrame) -> DataFrame:
    """Return `doc_id, n_words` for every indexed document."""
    return index.filter(F.col("term") == END_OF_TEXT).select(
        "doc_id", F.col("position").cast("long").alias("n_words")
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find every occurrence of each phrase's `words` in order, allowing at most `slop` intervening words in total.

    `index` is a persisted table of `postings`, and `phrases` has a unique `phrase_id`. Returns `phrase_id, doc_id,
    first_word, last_word, gaps` for the shortest match from each start position. `gaps` is 0 for an exact match.
    An empty phrase matches nothing.

    Candidate start positions come from the posting list of the phrase's rarest word. The second rarest word filters
    out nearly all false positives before the longer posting lists of the remaining words are read.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    terms = materialize(_terms_by_rarity(index, phrases), "phrase-terms")
    rarest_terms = terms.filter("rarity = 1").select("term", "phrase_id", "offset")
    starts = join_by_size(index, rarest_terms, "term").withColumn(
        "start", F.col("position") - F.col("offset")
    )
    filtered_starts = _intersect_postings(
        starts.select(*_CANDIDATE_KEY),
        index,
        terms.filter("rarity = least(2, length)"),
        slop,
    )
    candidates = materialize(
        filtered_starts.select(*_CANDIDATE_KEY).distinct(), "phrase-starts"
    )

    candidate_doc_ids = materialize(
        candidates.select("doc_id").distinct(), "phrase-documents"
    )
    matched_postings = _intersect_postings(
        candidates, prefilter_by_keys(index, candidate_doc_ids), terms, slop
    )
    occurrences = matched_postings.groupBy(*_CANDIDATE_KEY, "length").agg(
        F.sort_array(F.collect_list(F.struct("offset", "shift"))).alias("places")
    )
    alignments = occurrences.withColumn(
        "lead", F.explode(F.sequence(F.lit(-slop), F.lit(0)))
    )
    alignments = alignments.withColumn(
        "end", _match_phrase(F.col("places"), F.col("lead"))
    )
    matches = alignments.filter("end.offset = length").select(
        "phrase_id",
        "doc_id",
        (F.col("start") + F.col("lead")).alias("first_word"),
        (F.col("start") + F.col("end.shift") + F.col("length") - 1).alias("last_word"),
        (F.col("end.shift") - F.col("lead")).alias("gaps"),
    )
    return matches.filter(F.col("gaps") <= slop).distinct()


def _terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase's terms with their `offset` in the phrase and `rarity` rank (1 = shortest posting list)."""
    terms = phrases.select(
        "phrase_id",
        F.size("words").alias("length"),
        F.posexplode("words").alias("offset", "term"),
    )
    term_counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        F.asc_nulls_first("postings"), "offset"
    )
    with_counts = join_by_size(
        terms, materialize(term_counts, "list-lengths"), "term", "left"
    )
    return with_counts.withColumn("rarity", F.row_number().over(rarity_window)).drop(
        "postings"
    )


def _intersect_postings(
    candidates: DataFrame, index: DataFrame, terms: DataFrame, slop: int
) -> DataFrame:
    """Return the postings of `terms` within `slop` of a candidate's `start + offset`, with the difference as `shift`."""
    expected_pos = F.col("start") + F.col("offset")
    buckets = F.sequence(
        F.shiftright(expected_pos - slop, _POSITION_BUCKET_BITS),
        F.shiftright(expected_pos + slop, _POSITION_BUCKET_BITS),
    )
    probes = join_by_size(candidates, terms.drop("rarity"), "phrase_id").withColumn(
        "stretch", F.explode(buckets)
    )
    term_postings = join_by_size(
        index, terms.select("term").distinct(), "term", "left_semi"
    )
    term_postings = term_postings.withColumn(
        "stretch", F.shiftright("position", _POSITION_BUCKET_BITS)
    )
    joined = probes.join(term_postings, ["doc_id", "stretch", "term"])
    return joined.withColumn("shift", F.col("position") - expected_pos).filter(
        F.abs("shift") <= slop
    )


def _match_phrase(occurrences: Column, start_shift: Column) -> Column:
    """Greedily match a phrase from its first word at `start_shift`, taking the earliest occurrence of each next word.

    Returns the `offset` of the first unmatched word and the `shift` of the last matched word.
    """

    def advance(acc: Column, occurrence: Column) -> Column:
        in_order = F.when(
            occurrence.offset == 0, occurrence.shift == acc.shift
        ).otherwise(occurrence.shift >= acc.shift)
        next_state = F.struct(
            (occurrence.offset + 1).alias("offset"), occurrence.shift.alias("shift")
        )
        return F.when(
            (occurrence.offset == acc.offset) & in_order, next_state
        ).otherwise(acc)

    return F.aggregate(
        occurrences,
        F.struct(F.lit(0).alias("offset"), start_shift.alias("shift")),
        advance,
    )
