"""Merge the recommenders' lists into one feed per user and paginate it.

A *feeds* table has one row per user, with the parallel arrays `news_ids` and `sources` in display order. It is
built once and all pages are served from it, so that pages never overlap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.paging import (
    PAGE_SIZE,
    first_position,
    page_of,
    page_slice,
    requested_page,
)
from broadsheet.operators.als import AlsSettings, reaction_ratings, train_als
from broadsheet.operators.collaborative import recommend_collaborative
from broadsheet.operators.content import recommend_content
from broadsheet.operators.feedback import filter_known_articles
from broadsheet.operators.lists import (
    articles_by_list,
    nest_recommendations,
    empty_article_ids,
)
from broadsheet.operators.popularity import popular_lists
from broadsheet.operators.skew import skew_join
from broadsheet.operators.tfidf import WHITESPACE, tfidf
from broadsheet.session import run_concurrently
from broadsheet.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    short_lived_shuffles,
)

COLLABORATIVE = "collaborative"
CONTENT = "content"
POPULAR = "popular"
# Recommenders, ordered from most to least personalized.
SOURCES = (COLLABORATIVE, CONTENT, POPULAR)


def run_recommenders(
    users: DataFrame,
    news: DataFrame,
    stats: DataFrame,
    reactions: DataFrame,
    sources: Sequence[str] = SOURCES,
    als: AlsSettings = AlsSettings(),
    quality: float | None = None,
    mode: str = WHITESPACE,
) -> dict[str, DataFrame]:
    """Run the recommenders in `sources` concurrently, each once for all `users`.

    `news` supplies the article text and `stats` the counters; they may be the same table. Setting `quality` makes the
    content search approximate, and `mode` selects the tokenization mode; see `tfidf.tokenize`.
    """

    def run_collaborative() -> DataFrame:
        model = train_als(reaction_ratings(reactions), als)
        return nest_recommendations(
            filter_to_catalogue(
                recommend_collaborative(users, reactions, model=model), news
            )
        )

    def run_content() -> DataFrame:
        return nest_recommendations(
            recommend_content(
                users, tfidf(news, mode).features, reactions, quality=quality
            )
        )

    spark = users.sparkSession
    recommenders = {
        COLLABORATIVE: lambda: materialize_and_clean_up(
            spark, run_collaborative, "collaborative-lists"
        ),
        CONTENT: lambda: materialize_and_clean_up(spark, run_content, "content-lists"),
        POPULAR: lambda: popular_lists(users, stats, reactions),
    }
    if not sources or not set(sources) <= set(recommenders):
        raise ValueError(f"sources must be some of {SOURCES}, got {tuple(sources)}")
    with short_lived_shuffles(spark):
        return dict(
            zip(
                sources,
                run_concurrently(spark, [recommenders[source] for source in sources]),
            )
        )


def filter_to_catalogue(candidates: DataFrame, news: DataFrame) -> DataFrame:
    """Drop candidates for deleted articles, which a model can still recommend if their reactions remain."""
    return filter_known_articles(materialize(candidates, "candidates"), news)


def merge_candidates(**lists: DataFrame) -> DataFrame:
    """Concatenate the named lists into feeds, keeping each article's first occurrence and that list as its source."""
    previous_lists = [empty_article_ids()]
    news_ids = []
    sources = []
    for source in lists:
        news_ids.append(F.array_except(source, F.concat(*previous_lists)))
        sources.append(F.array_repeat(F.lit(source), F.size(news_ids[-1])))
        previous_lists.append(F.col(source))
    feed_cols = [
        F.concat(*news_ids).alias("news_ids"),
        F.concat(*sources).alias("sources"),
    ]
    return articles_by_list(lists).select("user_id", *feed_cols)


def hybrid_feed(
    users: DataFrame,
    news: DataFrame,
    stats: DataFrame,
    reactions: DataFrame,
    sources: Sequence[str] = SOURCES,
    als: AlsSettings = AlsSettings(),
    quality: float | None = None,
    mode: str = WHITESPACE,
) -> DataFrame:
    """Build feeds for `users`, falling back to popular articles only when a user or the whole site has no ratings."""
    return merge_candidates(
        **run_recommenders(users, news, stats, reactions, sources, als, quality, mode)
    )


def paginate(
    feeds: DataFrame, page: int | None = None, per_page: int = PAGE_SIZE
) -> DataFrame:
    """Explode feeds into `user_id`, `news_id`, `source`, `position` and `page` rows, for one page or all pages."""
    if per_page < 1 or (page is not None and page < 1):
        raise ValueError(f"page and per_page count from 1, got {page} and {per_page}")
    entries = F.arrays_zip("news_ids", "sources")
    start_position = F.lit(1)
    if page is not None:
        entries = page_slice(entries, F.lit(page), per_page)
        start_position = first_position(F.lit(page), per_page)
    exploded = feeds.select(
        "user_id", F.posexplode(entries).alias("index", "entry")
    ).select(
        "user_id",
        F.col("entry.news_ids").alias("news_id"),
        F.col("entry.sources").alias("source"),
        (start_position + F.col("index")).cast("int").alias("position"),
    )
    return exploded.withColumn("page", page_of("position", per_page))


def validate_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated feed requests: `request_id`, `user_id`, numeric `page`, `extra_cols` and `reject_reason`."""
    deduplicated = requests.select(
        "request_id", "user_id", requested_page("page").alias("page"), *extra_cols
    ).distinct()
    reason = F.when(F.isnull("user_id"), "no_user").when(F.isnull("page"), "bad_page")
    return deduplicated.withColumn("reject_reason", reason)


def get_requested_pages(
    requests: DataFrame, feeds: DataFrame, per_page: int = PAGE_SIZE
) -> DataFrame:
    """Return `status` and `news_ids` for each feed request, along with the columns from `validate_requests`.

    `status` is the reject reason, `ok`, `no_news` for an empty feed, or `no_more` for a page past the end of the feed.
    `news_ids` is null for a rejected request.
    """
    joined = skew_join(
        validate_requests(requests), feeds, "user_id", "left", like=requests
    )
    full_feed = F.coalesce("news_ids", empty_article_ids())
    news_ids = F.when(
        F.isnull("reject_reason"), page_slice(full_feed, "page", per_page)
    )
    page_status = (
        F.when(F.size("news_ids") > 0, "ok")
        .when(F.col("page") == 1, "no_news")
        .otherwise("no_more")
    )
    responses = joined.withColumn("news_ids", news_ids).withColumn(
        "status", F.coalesce("reject_reason", page_status)
    )
    return responses.select(
        "request_id", "user_id", "page", "reject_reason", "status", "news_ids"
    )
