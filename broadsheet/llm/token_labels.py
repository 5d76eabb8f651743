"""Derive token-level labels from document-level labels, for corpora without span annotations."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.crf import MARKED, PLAIN
from broadsheet.llm.tables import bounded_sample, select_document_texts
from broadsheet.llm.token_features import TOKEN_PATTERN
from broadsheet.operators.skew import skew_join
from broadsheet.sources.scratch import materialize

STEM_CHARS = 5
# A word or stem is a candidate cue if it is at least this many times as frequent in toxic documents as in clean ones.
MIN_TOXIC_RATIO = 10
# Toxic documents that share this many top-ranked candidate cues are treated as near-duplicates and counted once.
_MAX_CANDIDATE_CUES_PER_DOCUMENT = 3


def sample_labelled(
    documents: DataFrame, labels: DataFrame, max_documents: int, seed: int = 0
) -> DataFrame:
    """Sample up to `max_documents` documents per class of `labels.toxic`, returning `doc_id, toxic, words`.

    Null labels are ignored, and a document with conflicting labels is treated as toxic.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    toxic, clean = (
        bounded_sample(
            doc_labels.filter(F.col("toxic") == label),
            ["doc_id"],
            max_documents,
            total,
            seed,
        )
        for label, total in zip((True, False), doc_labels.agg(*_label_counts()).first())
    )
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )
    labelled = select_document_texts(documents).join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    return materialize(
        labelled.select("doc_id", "toxic", words.alias("words")), "labelled-words"
    )


def label_tokens(labelled: DataFrame) -> DataFrame:
    """Derive `doc_id, words, tags` from a materialized table of `doc_id, toxic, words`.

    Every word of a clean document is tagged 0. In toxic documents, words chosen by `_select_toxic_cues` are tagged 1.
    Other candidate cues, and words absent from all clean documents, get a null tag for the tagger to infer.
    """
    n_toxic, n_clean = labelled.agg(*_label_counts()).first()
    cue = F.explode(F.array_union("words", F.transform("words", _stem)))
    cues = labelled.select("doc_id", "toxic", cue.alias("cue"))
    ratio = (F.col("in_toxic") / max(n_toxic, 1)) / (
        (F.col("in_clean") + 0.5) / (n_clean + 1)
    )
    evidence = F.when(
        (ratio >= MIN_TOXIC_RATIO) & (F.col("in_toxic") > 1),
        F.col("in_toxic") * F.log(ratio),
    )
    counts = (
        cues.groupBy("cue")
        .agg(*_label_counts())
        .filter((ratio >= MIN_TOXIC_RATIO) | (F.col("in_clean") == 0))
    )
    uncertain_cues = materialize(
        counts.select("cue", "in_clean", evidence.alias("evidence")), "doubtful-cues"
    )

    candidates = skew_join(cues.filter("toxic"), uncertain_cues.dropna(), "cue")
    toxic_cues = _select_toxic_cues(
        candidates, (n_toxic + 1) / (n_toxic + n_clean + 2), uncertain_cues.count()
    )
    word = F.col("cue")
    word_forms = uncertain_cues.select(
        word.alias("word"), F.explode(F.array(word, _stem(word))).alias("cue")
    )
    tagged_forms = word_forms.join(
        toxic_cues.withColumn("mark", F.lit(MARKED)), "cue", "left"
    )
    word_tag = F.struct(F.max("mark").alias("tag")).alias("verdict")
    word_tags = materialize(tagged_forms.groupBy("word").agg(word_tag), "word-verdicts")

    tokens = labelled.filter("toxic").select(
        "doc_id", F.posexplode("words").alias("position", "word")
    )
    tokens = skew_join(tokens, word_tags, "word", "left")
    tag = F.when(F.isnull("verdict"), PLAIN).otherwise(F.col("verdict.tag"))
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("position", "word", tag.alias("tag")))
    )
    toxic_docs = tokens.groupBy("doc_id").agg(
        sorted_tokens["word"].alias("words"), sorted_tokens["tag"].alias("tags")
    )
    clean_tags = F.array_repeat(F.lit(PLAIN), F.size("words"))
    return toxic_docs.union(
        labelled.filter("NOT toxic").select("doc_id", "words", clean_tags)
    )


def _select_toxic_cues(
    candidates: DataFrame, toxic_prior: float, n_tests: int
) -> DataFrame:
    """Return each `cue` that ranks first in a near-duplicate group or is significantly associated with toxicity.

    The significance threshold is corrected for `n_tests` comparisons. Counting near-duplicate groups (`witness`)
    rather than documents prevents the ordinary words of a heavily duplicated toxic text from being selected.
    """
    cues_by_evidence = F.sort_array(
        F.collect_list(F.struct("evidence", "cue", "in_clean")), asc=False
    )
    ranked = candidates.groupBy("doc_id").agg(cues_by_evidence.alias("ranked"))
    signature = F.slice("ranked.cue", 1, _MAX_CANDIDATE_CUES_PER_DOCUMENT)
    exploded = ranked.select(F.xxhash64(signature).alias("witness"), F.inline("ranked"))
    group_cues = materialize(exploded.drop("evidence").distinct(), "witnesses")
    cue_counts = group_cues.groupBy("cue", "in_clean").agg(
        F.count("*").alias("witnesses")
    )
    total_count = F.col("witnesses") + F.col("in_clean")
    log_likelihood_ratio = sum(
        F.coalesce(
            F.col(count_col) * F.log(F.col(count_col) / total_count / prior), F.lit(0.0)
        )
        for count_col, prior in (
            ("witnesses", toxic_prior),
            ("in_clean", 1 - toxic_prior),
        )
    )
    signed_llr = (
        F.signum(F.col("witnesses") - total_count * toxic_prior) * log_likelihood_ratio
    )
    cue_scores = materialize(
        cue_counts.select("cue", signed_llr.alias("lean")), "weighed-cues"
    )
    top_cues = (
        skew_join(group_cues, cue_scores, "cue")
        .groupBy("witness")
        .agg(F.max(F.struct("lean", "cue")).alias("best"))
    )
    significant = cue_scores.filter(F.col("lean") >= math.log1p(n_tests))
    return significant.select("cue").union(top_cues.select("best.cue")).distinct()


def _label_counts() -> tuple[Column, Column]:
    return F.count_if("toxic").alias("in_toxic"), F.count_if(~F.col("toxic")).alias(
        "in_clean"
    )


def _stem(word: Column) -> Column:
    return F.when(
        F.length(word) > STEM_CHARS,
        F.concat(F.left(word, F.lit(STEM_CHARS)), F.lit("-")),
    ).otherwise(word)
