"""Tag toxic spans with a linear-chain conditional random field (CRF), and score documents from its marginals."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from broadsheet.llm.crf import MARKED, UNKNOWN, ChainCRF
from broadsheet.llm.tables import bounded_sample, select_document_texts
from broadsheet.llm.token_features import Tokeniser, Tokens
from broadsheet.llm.token_labels import label_tokens, sample_labelled
from broadsheet.sources.scratch import materialize

THRESHOLD = 0.5
PASSAGE_WORDS = 32

# Target number of characters that a task tags at a time. Texts are never split, so a chunk may be larger.
_CHUNK_CHARS = 2**19
_CRF_SCHEMA = "keys array<long>, weights array<double>, bias double, bond double"
_SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]
)
_TAGGING_RESULT_TYPE = pa.struct(
    [
        ("peak", pa.float64()),
        ("toxic_tokens", pa.float64()),
        ("n_tokens", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression `weights` that score a document from `_document_features`.

    The default weights classify a document as toxic if any token's marginal probability exceeds 0.5.
    """

    tagger: ChainCRF
    weights: tuple[float, ...] = (-3.0, 6.0, 0.0, 0.0)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_documents: int = 6000
) -> ToxicityModel:
    """Train a model from document-level `labels` (`doc_id, toxic`), using up to `max_documents` documents per class.

    The tagger is trained on derived token labels. The weights are then fitted to the document labels, and determine
    how many toxic tokens make a text of a given length toxic. With no toxic labels, nothing is classified as toxic.
    """
    labelled = sample_labelled(documents, labels, max_documents)
    tagger = train_tagger(label_tokens(labelled))
    tagged = _apply_tagger(
        labelled.select("toxic", F.array_join("words", " ").alias("text")),
        tagger,
        THRESHOLD,
    )
    training_data = np.array(
        tagged.select(*_document_features(), F.col("toxic").cast("double")).collect()
    )
    prior = np.array(ToxicityModel.weights)
    weights = prior
    for _ in range(30 if len(training_data) else 0):
        features = training_data[:, :-1]
        targets = training_data[:, -1]
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + weights - prior
        )
        weights = weights - step / max(np.linalg.norm(step), 1)
    return ToxicityModel(tagger, tuple(weights.tolist()))


def train_tagger(
    sequences: DataFrame,
    max_passages: int = 12_000,
    penalty: float = 0.1,
    iterations: int = 50,
    seed: int = 0,
) -> ChainCRF:
    """Fit the CRF on `doc_id, words, tags`, where a word's tag is 1 if toxic, 0 if not, and null if unknown.

    Sequences are split into passages of `PASSAGE_WORDS` words. At most `max_passages` are sampled: up to a quarter
    with a toxic word, and up to three quarters without. If no word is tagged toxic, the tagger predicts none.
    Sequences with a null word, or with different numbers of words and tags, are ignored.
    """
    is_valid = (
        (F.size("words") > 0)
        & (F.size("words") == F.size("tags"))
        & ~F.exists("words", F.isnull)
    )
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(PASSAGE_WORDS))
    chunked = (
        sequences.select("doc_id", "words", "tags")
        .where(is_valid)
        .withColumn("start", F.explode(starts))
    )
    chunked = chunked.withColumns(
        {
            name: F.slice(name, F.col("start"), PASSAGE_WORDS)
            for name in ("words", "tags")
        }
    )
    passages = materialize(
        chunked.withColumn("toxic", F.array_contains("tags", MARKED).eqNullSafe(True)),
        "passages",
    )
    counts = dict(passages.groupBy("toxic").count().collect())

    toxic, clean = (
        bounded_sample(
            passages.where(F.col("toxic") == label),
            ["doc_id", "start"],
            size,
            counts.get(label, 0),
            seed,
        )
        for label, size in (
            (True, max_passages // 4),
            (False, max_passages - max_passages // 4),
        )
    )

    def fit_crf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokeniser = Tokeniser()
        parts = [
            (tokeniser([]), np.zeros(0, np.int8)),
            *(_tagged_tokens(batch, tokeniser) for batch in batches),
        ]
        features = np.hstack([tokens.features for tokens, _ in parts])
        has_previous = np.concatenate([tokens.follows for tokens, _ in parts])
        tags = np.concatenate([tags for _, tags in parts])
        parts.clear()
        crf = ChainCRF.fit(features, has_previous, tags, penalty, iterations)
        yield pa.RecordBatch.from_pylist(
            [asdict(crf) | {"keys": crf.keys.view(np.int64)}]
        )

    sample = (
        materialize(toxic.union(clean), "training-passages")
        .coalesce(1)
        .sortWithinPartitions("doc_id", "start")
    )
    ((keys, weights, bias, transition_weight),) = sample.mapInArrow(
        fit_crf, _CRF_SCHEMA
    ).collect()
    return ChainCRF(
        np.array(keys, np.int64).view(np.uint64),
        np.array(weights),
        bias,
        transition_weight,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id, score, peak, toxic_tokens, n_tokens, spans` per document, tagging each text as one sequence.

    `peak` is the maximum token marginal and `toxic_tokens` is the sum of the marginals. `score`, from 0 to 1, combines
    them with the token count and is capped at twice `peak`. `spans` lists each run of tokens at or above `threshold`,
    with its zero-based, end-exclusive character offsets and maximum marginal. Null and empty texts score 0. See
    `broadsheet.llm.tables` for input edge cases. Empty input returns no rows.
    """
    tagged = _apply_tagger(select_document_texts(documents), model.tagger, threshold)
    return tagged.select(
        "doc_id", _document_score(model).alias("score"), *_TAGGING_RESULT_TYPE.names
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, with all their columns. Scoring requires no shuffle."""
    tagged = _apply_tagger(
        select_document_texts(documents, F.struct("*").alias("document")),
        model.tagger,
        threshold,
    )
    return tagged.where(_document_score(model) < threshold).select("document.*")


def _document_score(model: ToxicityModel) -> Column:
    log_odds = sum(
        weight * feature for weight, feature in zip(model.weights, _document_features())
    )
    return F.least(1 / (1 + F.exp(-log_odds)), 2 * F.col("peak"))


def _document_features() -> list[Column]:
    return [F.lit(1.0), F.col("peak"), F.log1p("toxic_tokens"), F.log1p("n_tokens")]


def _apply_tagger(df: DataFrame, tagger: ChainCRF, threshold: float) -> DataFrame:
    """Replace `text` with the tagger's output columns. Invalid UTF-8 bytes are treated as word separators."""

    @F.arrow_udf(from_arrow_type(_TAGGING_RESULT_TYPE))
    def tag_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokeniser = Tokeniser()
        for batch in batches:
            chunks = _iter_text_chunks(batch)
            yield pa.concat_arrays(
                [
                    _summarise_tags(tokeniser(chunk), len(chunk), tagger, threshold)
                    for chunk in chunks
                ]
            )

    other_columns = df.drop("text").columns
    valid_text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return df.select(*other_columns, tag_texts(valid_text).alias("tagging")).select(
        *other_columns, "tagging.*"
    )


def _tagged_tokens(
    passages: pa.RecordBatch, tokeniser: Tokeniser
) -> tuple[Tokens, np.ndarray]:
    """Tokenise the passages and assign each token the tag of the input word that contains it."""
    word_lists = passages["words"].to_pylist()
    tokens = tokeniser([" ".join(words) for words in word_lists])
    word_starts = np.cumsum(
        [0, *(len(word) + 1 for words in word_lists for word in words)]
    )
    passage_starts = word_starts[np.cumsum([0, *map(len, word_lists)])]
    tags = (
        pc.list_flatten(passages["tags"]).fill_null(UNKNOWN).to_numpy().astype(np.int8)
    )
    return (
        tokens,
        tags[
            np.searchsorted(
                word_starts, passage_starts[tokens.text] + tokens.start, "right"
            )
            - 1
        ],
    )


def _iter_text_chunks(batch: pa.Array) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in batch:
        chunk.append(text.as_py())
        size += len(chunk[-1])
        if size >= _CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    yield chunk


def _summarise_tags(
    tokens: Tokens, n_texts: int, tagger: ChainCRF, threshold: float
) -> pa.Array:
    has_previous = tokens.follows
    marginals = tagger.marginals(tokens.features, has_previous)
    peaks = np.zeros(n_texts)
    np.maximum.at(peaks, tokens.text, marginals)
    is_toxic = marginals >= threshold
    continues_span = is_toxic & has_previous & np.roll(is_toxic, 1)
    spans = [[] for _ in range(n_texts)]
    for first, last in zip(
        np.flatnonzero(is_toxic & ~continues_span),
        np.flatnonzero(is_toxic & ~np.roll(continues_span, -1)),
    ):
        spans[tokens.text[first]].append(
            (tokens.start[first], tokens.end[last], marginals[first : last + 1].max())
        )
    marginal_sums = np.bincount(tokens.text, marginals, n_texts)
    token_counts = np.bincount(tokens.text, minlength=n_texts)
    return pa.array(
        list(zip(peaks, marginal_sums, token_counts, spans)), _TAGGING_RESULT_TYPE
    )
