"""Test datasets for the site tables. All names, texts and corrupt files are synthetic."""

import random

from tests.support import timestamp_at_minute

# Small enough to compute expected results by hand.
SMALL_SITE = {
    "users": [(user_id, f"u{user_id}") for user_id in (1, 2, 3, 4)],
    "news": [
        (1, "体育", "team wins match", 0, 0),
        (2, "体育", "team loses match", 0, 0),
        (3, "经济", "bank raises rates", 0, 0),
        (4, "经济", "bank cuts rates rates", 0, 0),
        (5, "交通", "rail team opens line", 0, 0),
        (6, "艺术", "museum opens", 0, 0),
        (7, "环境", "river cleanup", 0, 0),
        (8, "教育", "school opens line", 0, 0),
    ],
    "feedback": [
        (event_id, timestamp_at_minute(event_id), *event)
        for event_id, event in enumerate(
            [
                *[
                    (1, 1, "click"),
                    (1, 1, "like"),
                    (1, 1, "click"),
                    (1, 3, "like"),
                    (1, 3, "hate"),
                ],
                *[
                    (2, 1, "like"),
                    (2, 3, "click"),
                    (2, 3, "click"),
                    (2, 4, "hate"),
                    (2, 4, "like"),
                ],
                *[
                    (3, 2, "click"),
                    (3, 5, "love"),
                    (None, 1, "click"),
                    (1, 99, "click"),
                ],
            ],
            start=1,
        )
    ],
    "user_clicks": [(3, 2, "none"), (3, 5, "none")],
}

CRAWLER_USER_ID = 1
HOT_ARTICLE_ID = 2**40


def _build_edge_case_site() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties, orphan keys, extreme ids, and skew on one user, article and text."""
    rng = random.Random(7)
    choice = rng.choice

    def maybe_replace(default, *alternatives):
        return choice(alternatives) if rng.random() < 0.2 else default

    def skewed_choice(hot_key, other_keys):
        return hot_key if rng.random() < 0.4 else choice(other_keys)

    def random_timestamp():
        return timestamp_at_minute(rng.randrange(60) * 200.5)

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    names = ["ann", "Ann", "ann ", "", None, "%'", "josé", "guest", "guest", "guest"]
    user_ids = [CRAWLER_USER_ID, -5, 2**35, 2**35 + 2**32, *range(10, 36)]
    users = [
        (user_id, names[n] if n < len(names) else f"reader{n}")
        for n, user_id in enumerate(user_ids)
    ]

    words = [
        "交通",
        "新闻报道",
        "𠀀𠀁中",
        "café",
        "Rail",
        "<b>",
        "🙂",
        "a b",
        *(f"w{i}" for i in range(30)),
    ]
    texts = [
        None,
        "",
        " \t",
        "﻿w1  W2 ",
        " w3\x0bw4\r\nw5",
        "今天交通新闻，天气。好",
        '"w6"\\ \x01',
        "w7 " * 4000,
        "字" * 100,
    ]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(40)]
    texts += [choice(["site notice w1 公告", "SITE NOTICE W1 公告"]) for _ in range(26)]
    rng.shuffle(texts)
    news_ids = [
        HOT_ARTICLE_ID,
        HOT_ARTICLE_ID + 2**32,
        -3,
        *range(100, 100 + 3 * (len(texts) - 3), 3),
    ]
    news = [
        (
            news_id,
            maybe_replace("体育", "体育 ", "经济", "", None),
            text,
            maybe_replace(choice(range(6)), 0, None),
            maybe_replace(0, 1, 3, None),
        )
        for news_id, text in zip(news_ids, texts, strict=True)
    ]

    reader_ids = [*user_ids[:-4], 999]
    viewer_ids = [*user_ids[:-2], 999, None]
    article_ids = [*news_ids, 7, 2**41]
    pairs = {(choice(reader_ids), choice(article_ids)) for _ in range(220)}
    pairs |= {(CRAWLER_USER_ID, news_id) for news_id in news_ids[:62]} | {
        (user_id, HOT_ARTICLE_ID) for user_id in reader_ids[::2]
    }
    states = ["click", "like", "like", "hate"]
    actions = ["click", "click", "like", "hate"]
    pages = [
        None,
        "1",
        "2",
        "003",
        "5",
        "9",
        "50",
        "9" * 30,
        "0",
        "00",
        "-1",
        "",
        "1.0",
        " 1",
        "1\n",
        "２",
    ]

    files = {
        "交通21/utf8.txt": "交通 新闻报道 w1".encode(),
        "交通21/gbk.txt": "交通 新闻报道\r\nw2".encode("gbk"),
        "交通21/10.txt": b"caf\xe9 w3",
        "交通21/2.txt": "交通".encode("big5"),
        "交通21/also utf8.txt": "医药".encode("gbk"),
        "交通21/cut.txt": "交通".encode("gbk")[:3],
        "交通21/unreadable.txt": None,
        "交通21/old/a.txt": b"w4",
        "交通21/old/deeper/b.txt": None,
        "3体９育/.hidden": b"\xef\xbb\xbfw5\rw6",
        "3体９育/_empty": b"",
        "3体９育/a%20b+[1].gz": "𠀀𠀁中 🙂 \x00 ".encode(),
        "3体９育/B.TXT": "w7 交通 ".encode() * 20_000,
        "3体９育/utf16": "交通".encode("utf-16"),
        "3体９育/private": b"\xaa\xa1",
        "3体９育/surrogate": b"\xed\xa0\x80",
        "交通22/utf8.txt": "交通 新闻报道 w1".encode(),
        "交通/unlisted.txt": b"w8",
        "in the root": b"w9",
    }
    vectors = [
        [rng.gauss(0, 1) * scale for _ in range(64)]
        for scale in rng.choices([0.1, 1, 3], k=50)
    ]
    vectors += [vectors[1]] * 24 + [[0.0] * 64] * 2
    vectors += [
        None,
        [],
        [1.0] * 63,
        *([invalid] + [1.0] * 63 for invalid in (None, float("nan"), float("inf"))),
    ]

    return {
        "users": users,
        "news": news,
        "user_clicks": [
            (*pair, maybe_replace(choice(states), "none", None, "LIKE", "hate "))
            for pair in sorted(pairs)
        ],
        "feedback": with_duplicates(
            [
                (
                    2**33 + i,
                    random_timestamp(),
                    skewed_choice(CRAWLER_USER_ID, viewer_ids),
                    skewed_choice(HOT_ARTICLE_ID, article_ids),
                    maybe_replace(choice(actions), "click", None, "none", " like", ""),
                )
                for i in range(700)
            ]
        ),
        "feed_requests": with_duplicates(
            [
                (
                    n,
                    random_timestamp(),
                    skewed_choice(CRAWLER_USER_ID, viewer_ids),
                    choice(pages),
                )
                for n in range(120)
            ]
        ),
        "detail_requests": with_duplicates(
            [
                (
                    n,
                    random_timestamp(),
                    skewed_choice(choice([None, CRAWLER_USER_ID]), viewer_ids),
                    skewed_choice(HOT_ARTICLE_ID, article_ids),
                )
                for n in range(150)
            ]
        ),
        "login_attempts": with_duplicates(
            [
                (
                    n,
                    random_timestamp(),
                    skewed_choice("guest", [*names, "ANN", "josé", "%"]),
                )
                for n in range(60)
            ]
        ),
        "corpus_folders": [("交通21",), ("交通22",), ("3体９育",), ("空0",)],
        "corpus_files": [
            (path, random_timestamp(), content) for path, content in files.items()
        ],
        "embeddings": list(enumerate(vectors, start=-5)),
    }


EDGE_CASE_SITE = _build_edge_case_site()


def wordy() -> dict:
    """Build a site with a few long articles of random Han characters, each liked by many users."""
    rng = random.Random(7)
    words = [
        "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(2))
        for _ in range(5000)
    ]
    return {
        "users": [(user_id, f"reader{user_id}") for user_id in range(300)],
        "news": [
            (news_id, "long", " ".join(rng.sample(words, 500)), news_id, 0)
            for news_id in range(60)
        ],
        "user_clicks": [
            (user_id, news_id, "like")
            for user_id in range(300)
            for news_id in rng.sample(range(60), 30)
        ],
    }
