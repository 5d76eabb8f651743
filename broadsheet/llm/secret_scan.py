"""Detect credentials in text using only DataFrame functions.

A high-recall regex extracts candidates. A random forest trained on labelled findings then filters out the false
positives: hashes, ids, long words, paths and placeholders.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.llm.forest import Forest
from broadsheet.llm.tables import bounded_sample, select_document_texts
from broadsheet.sources.scratch import materialize

CANDIDATE_PATTERN = "|".join(
    [
        # a quoted value after = or :
        r"""(?<=[=:] ?["'])[^\s"']{6,}+(?=["'])""",
        # an unquoted value after =
        r"""(?<=\w=)[^\s"'&;,<>=]{8,}+=*""",
        # the password in a URL
        r"(?<=\w:)[^\s:/@]{6,}+(?=@)",
        # a long run of base64-style characters
        r"(?<![\w+/-])[\w+/-]{16,}+=*",
    ]
)

# Words that are common in identifiers, paths and placeholders but rare in randomly generated keys.
DICTIONARY = """
    access account admin api app application auth bar base build cache change client code config content data default
    demo dev docs dummy enter env error example fake file foo get handler here home host image index info insert key
    lib local main manager model module name none null object pass password path placeholder private project public
    redacted replace request resource response sample secret server service session set source src static string test
    the this todo token type user util value version web word xxx your
""".split()

CONTEXT_CHARS = 48
NEIGHBOUR_WORDS = 3

# A context word is a cue if its frequency under one label exceeds that under the other by this factor.
_MIN_CUE_RATIO = 4
_MIN_CUE_FINDINGS = 5
_MAX_CUES = 400
_CONTEXT_COLUMNS = ["candidate", "path", "before", "after"]


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the vocabularies used to compute its features."""

    forest: Forest
    dictionary: tuple[str, ...]
    # (context location, whether the words indicate a secret) -> cue words
    cues: Mapping[tuple[str, bool], list[str]]


def find_candidates(documents: DataFrame, path_column: str = "path") -> DataFrame:
    """Return `doc_id, path, start, end, candidate, before, after` for every potential secret in the documents.

    Offsets are zero-based character positions with an exclusive `end`. `before` and `after` hold the surrounding text,
    limited to the same line and stopping at adjacent candidates. `path_column` names the column with each document's
    source path; null paths are treated as empty.
    """
    texts = select_document_texts(
        documents,
        F.coalesce(F.col(path_column).cast("string"), F.lit("")).alias("path"),
    )
    matches = texts.withColumn(
        "found", F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    )
    # Pass each array through a generator so the optimizer does not re-evaluate the regex at every reference.
    matches = matches.select(
        "doc_id", "path", "text", F.explode(F.array("found")).alias("found")
    )
    matches = matches.filter(F.size("found") > 0)
    with_gaps = matches.select(
        "doc_id",
        "path",
        "found",
        F.explode(F.array(F.split("text", CANDIDATE_PATTERN))).alias("gaps"),
    )

    def build_candidate_struct(candidate: Column, index: Column) -> Column:
        text_before = F.col("gaps")[index]
        text_after = F.col("gaps")[index + 1]
        return F.struct(
            index.alias("number"),
            candidate.alias("candidate"),
            (F.length(text_before) + F.length(candidate)).alias("advance"),
            F.substring_index(
                F.right(text_before, F.lit(CONTEXT_CHARS)), "\n", -1
            ).alias("before"),
            F.substring_index(F.left(text_after, F.lit(CONTEXT_CHARS)), "\n", 1).alias(
                "after"
            ),
        )

    candidates = with_gaps.select(
        "doc_id", "path", F.inline(F.transform("found", build_candidate_struct))
    )
    end = F.sum("advance").over(Window.partitionBy("doc_id").orderBy("number"))
    start = end - F.length("candidate")
    return candidates.select(
        "doc_id",
        "path",
        start.alias("start"),
        end.alias("end"),
        "candidate",
        "before",
        "after",
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = 20_000,
    trees: int = 32,
    max_depth: int = 9,
    seed: int = 0,
) -> SecretModel:
    """Train on at most `max_findings` distinct findings with `candidate, path, before, after` and boolean `is_secret`.

    Findings without a candidate or a label are ignored. If none remain, there are no known false positives, so the
    model scores every candidate as 1.
    """
    labelled = findings.select(
        *_CONTEXT_COLUMNS, F.col("is_secret").cast("boolean")
    ).dropna(subset=["candidate", "is_secret"])
    distinct = materialize(labelled.fillna("").distinct(), "findings")
    sample = materialize(
        bounded_sample(
            distinct, _CONTEXT_COLUMNS, max_findings, distinct.count(), seed
        ),
        "training-findings",
    )
    cues = _learn_cues(sample)
    if sample.isEmpty():
        return SecretModel(Forest(("1D",)), tuple(dictionary), cues)
    features = _build_features(dictionary, cues)
    training_df = sample.withColumns(features).select(
        *features, F.col("is_secret").cast("double").alias("label")
    )
    forest = Forest.fit(
        materialize(training_df, "finding-features"),
        list(features),
        "label",
        trees,
        max_depth,
        seed,
    )
    return SecretModel(forest, tuple(dictionary), cues)


def score_candidates(
    candidates: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Add the model's `score` (0 to 1) and `is_secret` (`score >= threshold`) to the output of `find_candidates`."""
    unscored = candidates.drop("score", "is_secret")
    features = (
        feature.alias(name)
        for name, feature in _build_features(model.dictionary, model.cues).items()
    )
    # The generator ensures each feature is computed once, rather than at every tree split that reads it.
    featurized = unscored.select(
        F.struct("*").alias("row"), F.inline(F.array(F.struct(*features)))
    )
    scored = featurized.select("row.*", model.forest.probability().alias("score"))
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path_column: str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each document's full text and return `doc_id, path, start, end, preview, score, is_secret` per candidate.

    Rows where `is_secret` is false are those the model classified as false positives. `preview` shows only the first
    three characters of a candidate, so the report is safe to share. Null or empty texts and empty input produce no
    rows. See `broadsheet.llm.tables` for the handling of null and duplicate ids.
    """
    scored = score_candidates(find_candidates(documents, path_column), model, threshold)
    preview = F.concat(F.substring("candidate", 1, 3), F.lit("..."))
    return scored.select(
        "doc_id", "path", "start", "end", preview.alias("preview"), "score", "is_secret"
    )


def _context_words() -> dict[str, Column]:
    """Return the words in the path and those nearest the candidate on each side. camelCase is split into words."""

    def tokenize(column_name: str) -> Column:
        spaced = F.regexp_replace(column_name, "([a-z])([A-Z])", "$1 $2")
        return F.regexp_extract_all(F.lower(spaced), F.lit(r"\p{L}{2,}"), 0)

    return {
        "path": tokenize("path"),
        "before": F.slice(F.reverse(tokenize("before")), 1, NEIGHBOUR_WORDS),
        "after": F.slice(tokenize("after"), 1, NEIGHBOUR_WORDS),
    }


def _learn_cues(findings: DataFrame) -> dict[tuple[str, bool], list[str]]:
    """Return the most frequent context words that are strongly associated with one label."""
    n_positive, n_negative = findings.agg(
        F.count_if("is_secret"), F.count_if(~F.col("is_secret"))
    ).first()
    contexts = [
        F.struct(F.lit(location).alias("place"), words.alias("words"))
        for location, words in _context_words().items()
    ]
    occurrences = findings.select("is_secret", F.inline(F.array(*contexts)))
    occurrences = occurrences.withColumn("word", F.explode(F.array_distinct("words")))
    likelihood_ratio = (
        (F.count_if("is_secret") + 1)
        / (n_positive + 1)
        / ((F.count_if(~F.col("is_secret")) + 1) / (n_negative + 1))
    )
    word_stats = occurrences.groupBy("place", "word").agg(
        F.count("*").alias("findings"), likelihood_ratio.alias("leaning")
    )
    is_predictive = ~F.col("leaning").between(1 / _MIN_CUE_RATIO, _MIN_CUE_RATIO)
    predictive_words = word_stats.filter(
        (F.col("findings") >= _MIN_CUE_FINDINGS) & is_predictive
    )
    cues = {
        (location, indicates_secret): []
        for location in _context_words()
        for indicates_secret in (True, False)
    }
    for cue in (
        predictive_words.orderBy(F.desc("findings"), "place", "word")
        .limit(_MAX_CUES)
        .collect()
    ):
        cues[cue.place, cue.leaning > 1].append(cue.word)
    return cues


def _build_features(
    dictionary: Sequence[str], cues: Mapping[tuple[str, bool], list[str]]
) -> dict[str, Column]:
    """Build feature columns for length, character transitions, dictionary coverage, and path and context cues."""
    candidate = F.col("candidate")
    length = F.greatest(F.length(candidate), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    dictionary_pattern = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )
    features = {
        "n_chars": length,
        "distinct_chars": F.size(F.array_distinct(F.split(candidate, ""))),
        "digit_share": match_rate(r"\d"),
        "capital_share": match_rate("[A-Z]"),
        "hex_share": match_rate("[0-9a-fA-F]"),
        "letter_digit_transitions": match_rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "case_transitions": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": match_rate(
            r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"
        ),
        "vowel_transitions": match_rate(
            "(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"
        ),
        "repeated_chars": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower(candidate), dictionary_pattern, ""))
        / length,
        "assigned": F.col("before").rlike(r"""[=:] ?["']?$"""),
        "quoted": F.col("before").rlike("""["']$"""),
    }
    context_words = _context_words()
    for (location, indicates_secret), cue_words in cues.items():
        name = f"{location}_{'secret' if indicates_secret else 'harmless'}_cues"
        features[name] = F.size(
            F.filter(context_words[location], _make_isin_predicate(cue_words))
        )
    return {name: feature.cast("double") for name, feature in features.items()}


def _make_isin_predicate(words: list[str]):
    return lambda word: word.isin(words)
