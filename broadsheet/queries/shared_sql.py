"""Common table expressions (CTEs) shared by the queries' SQL statements, in the DuckDB dialect."""

RATING_EXPR = "CASE react WHEN 'like' THEN 1.0 WHEN 'hate' THEN -1.0 WHEN 'click' THEN 0.5 ELSE 0 END::FLOAT"

# accepted: valid feedback events, deduplicated.
ACCEPTED_CTE = """
accepted AS (
    SELECT DISTINCT * FROM feedback
    WHERE user_id IS NOT NULL AND action IN ('click', 'like', 'hate') AND news_id IN (SELECT news_id FROM news))"""

# counted: articles with like and hate counts aggregated from the stored reactions.
COUNTED_CTE = """
counted AS (
    SELECT news_id, category, content, click_count,
        (SELECT count(*) FROM user_clicks c WHERE c.news_id = n.news_id AND react = 'like') AS like_count,
        (SELECT count(*) FROM user_clicks c WHERE c.news_id = n.news_id AND react = 'hate') AS hate_count
    FROM news n)"""

# final_state, final_counters: reactions and counters after applying the full event log.
FINAL_STATE_CTE = f"""{ACCEPTED_CTE},
logged AS (
    SELECT user_id, news_id, last(action ORDER BY ts, event_id) FILTER (action <> 'click') AS opinion
    FROM accepted GROUP BY ALL),
final_state AS (
    SELECT user_id, news_id,
        CASE WHEN opinion IS NOT NULL THEN opinion
             WHEN l.user_id IS NOT NULL AND (c.user_id IS NULL OR react = 'none') THEN 'click'
             ELSE react END AS react
    FROM user_clicks c FULL JOIN logged l USING (user_id, news_id)),
final_counters AS (
    SELECT news_id,
        coalesce(click_count, 0)
            + (SELECT count(*) FROM accepted a WHERE a.news_id = n.news_id AND action = 'click') AS click_count,
        (SELECT count(*) FROM final_state s WHERE s.news_id = n.news_id AND react = 'like') AS like_count,
        (SELECT count(*) FROM final_state s WHERE s.news_id = n.news_id AND react = 'hate') AS hate_count
    FROM news n)"""

# after_call: each accepted event with its article's running counters, including that event.
AFTER_CALL_CTE = f"""{ACCEPTED_CTE}, {COUNTED_CTE},
replaced AS (
    SELECT event_id, coalesce(lag(action) OVER (PARTITION BY user_id, news_id ORDER BY ts, event_id), react) AS old
    FROM accepted LEFT JOIN user_clicks USING (user_id, news_id) WHERE action <> 'click'),
after_call AS (
    SELECT a.*,
        coalesce(click_count, 0) + (sum((action = 'click')::INT) OVER so_far)::BIGINT AS click_count,
        like_count + (sum((action = 'like')::INT - (old = 'like' IS TRUE)::INT) OVER so_far)::BIGINT AS like_count,
        hate_count + (sum((action = 'hate')::INT - (old = 'hate' IS TRUE)::INT) OVER so_far)::BIGINT AS hate_count
    FROM accepted a JOIN counted USING (news_id) LEFT JOIN replaced USING (event_id)
    WINDOW so_far AS (PARTITION BY news_id ORDER BY ts, event_id))"""


def popular(counters_table: str) -> str:
    """Build the `popular` CTE: the top 50 articles in `counters_table` by popularity score."""
    return f"""
popular AS (
    SELECT *, (0.5 * click_count + 0.5 * like_count)::DOUBLE AS score,
        row_number() OVER (ORDER BY click_count + like_count DESC NULLS LAST, news_id)::INT AS rank
    FROM {counters_table} QUALIFY rank <= 50)"""


def unseen_popular(counters_table: str, users_table: str, reactions_table: str) -> str:
    """Build the `unseen_popular` CTE: the `popular` articles each user has not seen, with consecutive positions."""
    return f"""{popular(counters_table)},
unseen_popular AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rank)::INT AS position
    FROM (SELECT DISTINCT user_id, unnest((SELECT list(news_id) FROM popular)) AS news_id FROM {users_table})
        JOIN popular USING (news_id) ANTI JOIN {reactions_table} USING (user_id, news_id))"""


# tokenized: the list of tokens for each article.
WHITESPACE_TOKENS_CTE = r"""
tokenized AS (
    SELECT news_id,
        CASE WHEN regexp_full_match(content, '[ \t-\r]+') THEN []
             ELSE string_split_regex(regexp_replace(lower(coalesce(content, '')), '[ \t-\r]+$', ''), '[ \t-\r]')
        END AS words
    FROM news)"""

HAN_BIGRAM_TOKENS_CTE = r"""
tokenized AS (
    SELECT news_id,
        flatten(list_transform(regexp_extract_all(coalesce(content, ''), '\p{Han}{2,}'),
            lambda run: list_transform(range(1, length(run)), lambda i: substr(run, i, 2)))) AS words
    FROM news)"""


def _mul32(value: str, factor: int) -> str:
    return f"(({value}) * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotl32(value: str, bits: int) -> str:
    return f"({_mul32(value, 2**bits)} | (({value}) >> {32 - bits}))"


def _folded(value: str, bits: int) -> str:
    return f"xor({value}, ({value}) >> {bits})"


# SQL implementation of MurmurHash3 x86-32 with seed 42. The magic numbers are the algorithm's published constants.
_MURMUR_WORD = " || ".join(
    ["'0x'", *(f"substr(digits, 8 * i + {offset}, 2)" for offset in (7, 5, 3, 1))]
)
_MURMUR_MIX_K1 = _mul32(
    _rotl32(_mul32(f"({_MURMUR_WORD})::UBIGINT", 0xCC9E2D51), 15), 0x1B873593
)
_MURMUR_MIX_H1 = _mul32(
    f"{_mul32(_rotl32('xor(h, word)', 13), 5)} + {0xE6546B64}::UBIGINT", 1
)
_MURMUR_FMIX = _folded(
    _mul32(_folded(_mul32(_folded("h", 16), 0x85EBCA6B), 13), 0xC2B2AE35), 16
)


def tfidf_ctes(tokenizer_cte: str = WHITESPACE_TOKENS_CTE) -> str:
    """Build the TF-IDF CTEs: `tokens`, `buckets`, `term_counts`, `bucket_weights`, `weights` and `units`."""
    return f"""{tokenizer_cte},
tokens AS (SELECT news_id, unnest(words) AS token FROM tokenized),
spelled AS (SELECT DISTINCT token, hex(encode(token)) || '00000000' AS digits, strlen(token) AS n FROM tokens),
scrambled AS (SELECT token, n, list_transform(range(n // 4 + 1), lambda i: {_MURMUR_MIX_K1}) AS words FROM spelled),
mixed AS (
    SELECT token,
        xor(xor(list_reduce([42::UBIGINT] || words[:-2], lambda h, word: {_MURMUR_MIX_H1}), words[-1]), n::UBIGINT) AS h
    FROM scrambled),
hashed AS (SELECT token, ({_MURMUR_FMIX}::BIGINT + 2147483648) % 4294967296 - 2147483648 AS h FROM mixed),
buckets AS (SELECT token, ((h % 1000 + 1000) % 1000)::INT AS bucket FROM hashed),
term_counts AS (SELECT news_id, bucket, count(*) AS term_count FROM tokens JOIN buckets USING (token) GROUP BY ALL),
bucket_weights AS (
    SELECT b.bucket::INT AS bucket, (SELECT count(*) FROM news) AS articles, count(news_id) AS doc_freq,
        ln(((SELECT count(*) FROM news) + 1) / (count(news_id) + 1)) AS idf
    FROM range(1000) b(bucket) LEFT JOIN term_counts USING (bucket) GROUP BY b.bucket),
weights AS (SELECT news_id, bucket, term_count * idf AS weight FROM term_counts JOIN bucket_weights USING (bucket)),
units AS (
    SELECT news_id, bucket, weight / sqrt(sum(weight * weight) OVER (PARTITION BY news_id)) AS weight
    FROM weights WHERE weight > 0)"""


def content_picks(
    reactions_table: str, tokenizer_cte: str = WHITESPACE_TOKENS_CTE
) -> str:
    """Build the `profiles` and `content_picks` CTEs: each user's profile and 10 most similar unseen articles."""
    return f"""{tfidf_ctes(tokenizer_cte)},
likes AS (
    SELECT user_id, news_id, count(*) OVER (PARTITION BY user_id) AS liked
    FROM {reactions_table} SEMI JOIN news USING (news_id) WHERE react = 'like'),
profiles AS (
    SELECT user_id, bucket, sum(weight / liked) AS profile_weight FROM likes JOIN units USING (news_id) GROUP BY ALL),
content_scores AS (
    SELECT user_id, news_id, sum(profile_weight * weight) AS score
    FROM profiles SEMI JOIN users USING (user_id) JOIN units USING (bucket) GROUP BY ALL),
content_picks AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, news_id)::INT AS rank
    FROM content_scores ANTI JOIN {reactions_table} USING (user_id, news_id) WHERE round(score, 6) > 0 QUALIFY rank <= 10)"""
