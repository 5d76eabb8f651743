"""User lookups and reading history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.reactions import HATE, LIKE, reaction_rating
from broadsheet.operators.lists import empty_article_ids
from broadsheet.operators.running import with_running_totals
from broadsheet.operators.skew import skew_join
from broadsheet.schemas import USER_NEWS_KEY

SEEN_CHUNK_SIZE = 1_000


def resolve_users(
    usernames: DataFrame, users: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add `user_id` to `usernames` by exact match on `username`: the lowest id if several match, null if none do."""
    user_lookup = users.groupBy("username").agg(F.min("user_id").alias("user_id"))
    return skew_join(usernames, user_lookup, "username", "left", like).select(
        *usernames.columns, "user_id"
    )


def get_distinct_users(requests: DataFrame) -> DataFrame:
    """Return the distinct logged-in users in `requests`."""
    return requests.select("user_id").filter(F.isnotnull("user_id")).distinct()


def user_history(reactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the reactions of the given distinct `users`, regardless of state."""
    return skew_join(reactions, users.select("user_id"), "user_id", "left_semi").select(
        *reactions.columns
    )


def with_article_category(
    history: DataFrame, news: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add each article's `category`. Rows for articles that no longer exist are dropped."""
    categories = news.select("news_id", "category")
    return skew_join(history, categories, "news_id", like=like).select(
        *history.columns, "category"
    )


def seen_items(reactions: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Return the user-article pairs to exclude from recommendations: any with a stored state or an accepted event."""
    stored_pairs = reactions.select(*USER_NEWS_KEY)
    return (
        stored_pairs
        if events is None
        else stored_pairs.union(events.select(*USER_NEWS_KEY)).distinct()
    )


def seen_chunks(reactions: DataFrame, chunk_size: int = SEEN_CHUNK_SIZE) -> DataFrame:
    """Split each user's seen articles, sorted ascending, into chunks of at most `chunk_size`.

    Returns `user_id`, a 1-based `chunk` and `seen_news`. Row size is bounded regardless of history length, which suits
    a cache or key-value store.
    """
    numbered = with_running_totals(
        reactions.select(*USER_NEWS_KEY, F.lit(1).alias("place")),
        ["user_id"],
        ["news_id"],
        ["place"],
    )
    return numbered.groupBy(
        "user_id", F.ceil(F.col("place") / chunk_size).alias("chunk")
    ).agg(F.sort_array(F.collect_list("news_id")).alias("seen_news"))


def seen_lists(users: DataFrame, reactions: DataFrame) -> DataFrame:
    """Return one row per user with all seen articles, sorted ascending, as `seen_news` and their `seen_count`.

    The sort is distributed across tasks in `seen_chunks`, and the final step only concatenates sorted chunks. Row
    size still grows with the history, so the recommenders never build this list.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "seen_news")))
    lists = (
        seen_chunks(reactions)
        .groupBy("user_id")
        .agg(F.flatten(sorted_chunks["seen_news"]).alias("seen_news"))
    )
    seen = F.coalesce("seen_news", empty_article_ids())
    return users.join(lists, "user_id", "left").select(
        "user_id",
        seen.alias("seen_news"),
        F.size(seen).cast("long").alias("seen_count"),
    )


def category_profiles(reactions: DataFrame, news: DataFrame) -> DataFrame:
    """Compute `seen`, `likes`, `hates`, `mean_rating` and the `share` of the user's history per user and category."""
    per_category = (
        with_article_category(reactions, news)
        .groupBy("user_id", "category")
        .agg(
            F.count("*").alias("seen"),
            F.count_if(F.col("react") == LIKE).alias("likes"),
            F.count_if(F.col("react") == HATE).alias("hates"),
            F.avg(reaction_rating("react")).alias("mean_rating"),
        )
    )
    return per_category.withColumn(
        "share", F.col("seen") / F.sum("seen").over(Window.partitionBy("user_id"))
    )


def find_orphan_reactions(
    reactions: DataFrame, users: DataFrame, news: DataFrame
) -> DataFrame:
    """Return reactions whose user or article no longer exists, flagged by `missing_user` and `missing_news`."""
    known_users = users.select("user_id", F.lit(True).alias("has_user"))
    known_articles = news.select("news_id", F.lit(True).alias("has_news"))
    joined = skew_join(
        skew_join(reactions, known_users, "user_id", "left"),
        known_articles,
        "news_id",
        "left",
        like=reactions,
    )
    return joined.select(
        *reactions.columns,
        F.isnull("has_user").alias("missing_user"),
        F.isnull("has_news").alias("missing_news"),
    ).filter(F.col("missing_user") | F.col("missing_news"))
