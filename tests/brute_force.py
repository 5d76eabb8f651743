"""Row-by-row Python reference implementations of the site's logic, used to verify the Spark jobs."""

import math
import re
from collections import Counter, defaultdict

import numpy as np

RATINGS = {"like": 1.0, "hate": -1.0, "click": 0.5}


def decode(
    raw: bytes, encodings=("utf-8", "gbk", "latin1")
) -> tuple[str | None, str | None]:
    for encoding in encodings:
        try:
            return (
                raw.decode(encoding).replace("\r\n", "\n").replace("\r", "\n"),
                encoding,
            )
        except UnicodeDecodeError:
            continue
    return None, None


def loadable_files(tables: dict) -> list[tuple[str, str, str, str]]:
    """Return (path, category, text, encoding) for each readable file directly inside a listed folder."""
    listed_folders = {folder for (folder,) in tables["corpus_folders"]}
    return [
        (
            path,
            "".join(char for char in path.split("/")[0] if not char.isdecimal()),
            *decode(raw),
        )
        for path, _, raw in tables["corpus_files"]
        if raw is not None and path.rpartition("/")[0] in listed_folders
    ]


def replay(tables: dict) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Replay the feedback log in order and return the final reactions, final counters and valid events."""
    state = {
        (user_id, news_id): react for user_id, news_id, react in tables["user_clicks"]
    }
    clicks = {row[0]: row[3] or 0 for row in tables["news"]}
    events = sorted(set(tables["feedback"]), key=lambda event: (event[1], event[0]))
    valid_events = [
        event
        for event in events
        if event[2] is not None and event[3] in clicks and event[4] in RATINGS
    ]
    for _, _, user_id, news_id, action in valid_events:
        clicks[news_id] += action == "click"
        if action != "click" or state.get((user_id, news_id), "none") == "none":
            state[user_id, news_id] = action
    reaction_counts = Counter((news_id, react) for (_, news_id), react in state.items())
    counters = [
        (key, total, reaction_counts[key, "like"], reaction_counts[key, "hate"])
        for key, total in clicks.items()
    ]
    return [(*pair, react) for pair, react in state.items()], counters, valid_events


def state_at(tables: dict, timestamp, event_id: float = math.inf) -> tuple[dict, dict]:
    """Return reactions by (user, article) and counters by article, as of the given timestamp and event ID."""
    events = [
        event
        for event in tables["feedback"]
        if (event[1], event[0]) <= (timestamp, event_id)
    ]
    reactions, counters, _ = replay(tables | {"feedback": events})
    return {row[:2]: row[2] for row in reactions}, {row[0]: row[1:] for row in counters}


def most_popular(counters: dict) -> list[tuple[int, float]]:
    """Return (article, score) for the 50 most popular articles."""
    scores = (
        (news_id, (clicks + likes) / 2)
        for news_id, (clicks, likes, *_) in counters.items()
    )
    return sorted(scores, key=lambda entry: (-entry[1], entry[0]))[:50]


def live_details(tables: dict) -> list[tuple]:
    """Return each article request with its `found` flag and the article card as of the request time."""
    articles = {row[0]: row[1:3] for row in tables["news"]}
    rows = []
    for request_id, timestamp, *pair in set(tables["detail_requests"]):
        reactions, counters = state_at(tables, timestamp)
        flags = [int(reactions.get(tuple(pair)) == react) for react in ("like", "hate")]
        card = (
            (*articles[pair[1]], *counters[pair[1]], *flags)
            if pair[1] in articles
            else (None,) * 7
        )
        rows.append((request_id, *pair, pair[1] in articles, *card))
    return rows


def murmur3(data: bytes, seed: int = 42) -> int:
    """Compute the signed MurmurHash3 x86-32 hash, using the algorithm's published constants."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return (state + 2**31) % 2**32 - 2**31


def term_counts(text: str | None) -> np.ndarray:
    tokens = re.split("[ \t-\r]", (text or "").lower())
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return np.bincount(
        [murmur3(token.encode()) % 1000 for token in tokens], minlength=1000
    )


def unit_vectors(texts: dict, idf_corpus: dict | None = None) -> dict:
    term_presence = [term_counts(text) > 0 for text in (idf_corpus or texts).values()]
    idf = np.log((len(term_presence) + 1) / (sum(term_presence) + 1))
    tfidf = {key: term_counts(text) * idf for key, text in texts.items()}
    return {
        key: vector / (np.linalg.norm(vector) or 1) for key, vector in tfidf.items()
    }


def top_matches(
    queries: dict,
    items: dict,
    k: int,
    positive_only: bool = False,
    excluded=frozenset(),
) -> list[tuple]:
    """Return (query, item, score, rank) for each query's top `k` items by scoring every pair."""
    matrix, rows = np.array(list(items.values())), []
    for query_id, vector in queries.items():
        scored = [
            (-round(score, 6), item_id, score)
            for item_id, score in zip(items, (matrix @ vector).tolist())
        ]
        candidates = [
            row
            for row in scored
            if (query_id, row[1]) not in excluded and (row[0] < 0 or not positive_only)
        ]
        rows += [
            (query_id, row[1], row[2], rank)
            for rank, row in enumerate(sorted(candidates)[:k], start=1)
        ]
    return rows


def user_profiles(user_ids, vectors: dict, reactions) -> dict:
    liked_vectors = defaultdict(list)
    for user_id, news_id, react in reactions:
        if react == "like" and news_id in vectors:
            liked_vectors[user_id].append(vectors[news_id])
    return {
        user_id: np.mean(liked_vectors[user_id], axis=0)
        for user_id in user_ids
        if user_id in liked_vectors
    }


def content_recommendations(user_ids, texts: dict, reactions) -> list[tuple]:
    vectors = unit_vectors(texts)
    return top_matches(
        user_profiles(user_ids, vectors, reactions),
        vectors,
        10,
        True,
        {row[:2] for row in reactions},
    )


def feeds(
    user_ids, texts: dict, counters, reactions, collaborative: dict
) -> list[tuple]:
    """Return (user, article, source, position, page) rows, given each user's collaborative recommendations.

    `counters` holds (article, clicks, likes).
    """
    popularity_ranking = sorted(
        (math.inf if None in row[1:3] else -row[1] - row[2], row[0]) for row in counters
    )
    seen_pairs = {row[:2] for row in reactions}
    content_recs = content_recommendations(user_ids, texts, reactions)
    rows = []
    for user_id in user_ids:
        feed = dict.fromkeys(collaborative.get(user_id, []), "collaborative")
        for news_id in (row[1] for row in content_recs if row[0] == user_id):
            feed.setdefault(news_id, "content")
        for news_id in (
            news_id
            for _, news_id in popularity_ranking[:50]
            if (user_id, news_id) not in seen_pairs
        ):
            feed.setdefault(news_id, "popular")
        rows += [
            (user_id, *entry, position, math.ceil(position / 6))
            for position, entry in enumerate(feed.items(), start=1)
        ]
    return rows


def ratings(reactions) -> list[tuple[int, int, float]]:
    return [
        (user_id, news_id, RATINGS.get(react, 0.0))
        for user_id, news_id, react in reactions
    ]


def solve_factors(rating_rows, fixed_factors: dict, reg: float = 0.1) -> dict:
    """Solve a ridge regression for each ID in the first column, holding the second column's factors fixed."""
    rows_by_id = defaultdict(list)
    for entity_id, fixed_id, rating in rating_rows:
        if fixed_id in fixed_factors:
            rows_by_id[entity_id].append([*fixed_factors[fixed_id], rating])
    factors = {}
    for entity_id, rows in rows_by_id.items():
        x = np.array(rows)[:, :-1]
        y = np.array(rows)[:, -1]
        factors[entity_id] = np.linalg.solve(
            x.T @ x + reg * len(rows) * np.eye(x.shape[1]), x.T @ y
        )
    return factors


def fit_als(
    rating_rows, rank: int = 10, iterations: int = 10, reg: float = 0.1
) -> tuple[dict, dict]:
    rng = np.random.default_rng(1)
    user_factors = {
        user_id: rng.normal(size=rank) / math.sqrt(rank)
        for user_id, _, _ in rating_rows
    }
    transposed_rows = [
        (news_id, user_id, rating) for user_id, news_id, rating in rating_rows
    ]
    for _ in range(iterations):
        item_factors = solve_factors(transposed_rows, user_factors, reg)
        user_factors = solve_factors(rating_rows, item_factors, reg)
    return user_factors, item_factors


def rmse(rating_rows, user_factors: dict, item_factors: dict) -> float:
    return math.sqrt(
        np.mean(
            [
                (rating - user_factors[user] @ item_factors[item]) ** 2
                for user, item, rating in rating_rows
            ]
        )
    )


def als_loss(
    rating_rows, user_factors: dict, item_factors: dict, reg: float = 0.1
) -> float:
    squared_norms = [
        user_factors[user] @ user_factors[user]
        + item_factors[item] @ item_factors[item]
        for user, item, _ in rating_rows
    ]
    return rmse(rating_rows, user_factors, item_factors) ** 2 + reg * float(
        np.mean(squared_norms)
    )
