"""Generate small versions of all input tables with frequent edge cases and skewed keys.

All data is synthetic, including the deliberately malformed texts and lines.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import DAY_MS, HOUR_MS, to_epoch_millis

PRODUCTS = [None, "", " P1", "p1", "Ünï", "😀", "＊", *(f"P{n}" for n in range(50))]
USERS = [None, "", "P1", "😀", "ｕ", *(f"U{n}" for n in range(45))]
RATINGS = [
    None,
    float("nan"),
    float("inf"),
    0.0,
    10.0,
    4.5,
    *[1.0, 2.0, 3.0, 4.0, 5.0, 5.0] * 12,
]
VOTES = [None, -3, 1, 2, 7, 900, *[0] * 12]
TEXTS = [
    None,
    "",
    " 　\x1f",
    "ok",
    "ok ",
    "OK",
    "!!!",
    "<b>Good</b><br>bad &amp; GOOD &lt;b&gt; &amp;amp; <3",
    "<SCRIPT>if (a<b) bad()</SCRIPT>plain<!-- bad > good --> &#39;&#x2605;&nbsp;",
    "this isn't a good brush at all",
    "This isn't a GOOD brush, <i>at all</i>!",
    "Очень good ブラシ déçue 123",
    "good " * 5000,
]
LISTS = [None, [], [None], ["a"], ["<b>One</b> &amp; two ", None, ""], list("abcdefg")]
TITLES = [None, "", " \t", " Brush\xa0", "x" * 50, "😀" * 51]
STORES = [
    None,
    "",
    " ",
    " loreal paris ",
    "LOREAL",
    "o'neil 3m",
    "ONeil 3M",
    "*",
    "Unknown Brand",
]
STORES += ["Crème Co", "CREME CO", "Cremes Co", "Xreme Co", "creme-co", "Reme Co"]
PRICES = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "12d",
    "$1",
    "0",
    "-1",
    " 7.5 ",
    "+.5e1",
    "3.",
]
DATES = [
    None,
    "",
    "soon",
    "2023-02-30",
    "1969-12-31",
    "2100-01-01",
    "2024-1-5",
    " 2024-01-05",
]
DATES += [
    "2024-10-03",
    "2024-10-02 23:59:59",
    "2020-02-29T08:15:00",
    "2025-03-09 02:30:00",
]
MALFORMED_LINES = [
    "",
    "  ",
    "[]",
    "null",
    "busy",
    '{"parent_asin": "P1", "te',
    '{"a": 1} and more',
]
FLAGS = [None, False, True, True, True]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    reviews = [_random_review(rng, 3 * n) for n in range(700)]
    tables = {
        "reviews": reviews,
        "product_meta": [{"meta_seq": n, **_random_listing(rng)} for n in range(150)],
        "meta_updates": [_random_update(rng, 5 * n) for n in range(60)] * 2,
        "review_bundles": [_random_bundle(rng, n) for n in range(60)],
        "review_lines": _lines(rng, reviews[:150]),
        "meta_lines": _lines(rng, [_random_listing(rng) for _ in range(60)]),
        "sentiment_labels": [
            _random_label(rng, rng.choice(reviews)) for _ in range(900)
        ],
        "moderation_verdicts": [
            {"review_seq": seq, "is_abusive": rng.choice([None, True, *[False] * 8])}
            for seq in range(0, 2100, 4)
        ],
        "sentiment_lexicon": [
            {"word": word, "polarity": polarity}
            for word, polarity in {"good": 2, "bad": -2, "ok": 0, "déçue": -3}.items()
        ],
        "brand_aliases": [
            {"alias_name": alias, "brand": brand}
            for alias, brand in {
                "Creme Co": "Crème Co",
                "Crème Co": "CC",
                "LOREAL": "L",
            }.items()
        ],
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        pq.write_table(pa.Table.from_pylist(shuffled), output_dir / f"{name}.parquet")


def _sample_skewed_key(rng: random.Random, keys: list, hot_key: str):
    return (
        hot_key if rng.random() < 1 / 3 else keys[int(len(keys) * rng.random() ** 2.5)]
    )


def _random_review(rng: random.Random, seq: int) -> dict:
    peak_day_ms = to_epoch_millis(
        rng.choice(["2021-03-13", "2024-10-03", "2024-12-30"])
    )
    event_time_ms = peak_day_ms + rng.choice(
        [0, 1, HOUR_MS // 2, 5 * HOUR_MS, 3 * DAY_MS, 3 * DAY_MS + 1, 7 * DAY_MS]
    )
    edge_case_timestamps = [
        None,
        -1,
        0,
        event_time_ms // 1000,
        event_time_ms * 1000,
        2**62,
        to_epoch_millis("2100-01-01") - 1,
    ]
    return {
        "review_seq": seq,
        "parent_asin": _sample_skewed_key(rng, PRODUCTS, "P0"),
        "user_id": _sample_skewed_key(rng, USERS, "U0"),
        "rating": rng.choice(RATINGS),
        "title": rng.choice(TEXTS[:9]),
        "text": (
            rng.choice(TEXTS)
            if rng.random() < 0.4
            else f"a good or a bad one, no {seq}"
        ),
        "images": rng.choice(LISTS),
        "timestamp": (
            rng.choice(edge_case_timestamps) if rng.random() < 0.1 else event_time_ms
        ),
        "helpful_vote": rng.choice(VOTES),
        "verified_purchase": rng.choice(FLAGS),
        "received_at": datetime(rng.choice([2023, 2025]), 1, 1, tzinfo=UTC)
        + timedelta(microseconds=rng.choice([0, 0, 1])),
    }


def _random_listing(rng: random.Random) -> dict:
    return {
        "parent_asin": (
            "P3"
            if rng.random() < 1 / 3
            else rng.choice([*PRODUCTS, "P0", "P0", "lone"])
        ),
        "main_category": rng.choice(
            [None, "Unknown", "*", "Hair", "Hair", "Hair", "hair"]
        ),
        "title": rng.choice(TITLES),
        "features": rng.choice(LISTS),
        "description": rng.choice(LISTS),
        "images": rng.choice(LISTS),
        "store": rng.choice(STORES),
        "price": rng.choice(PRICES),
        "rating_number": rng.choice(VOTES),
    }


def _random_update(rng: random.Random, update_id: int) -> dict:
    return {
        "update_id": update_id,
        "changed_at": datetime(2024, rng.randint(1, 3), 1, tzinfo=UTC),
        "is_deleted": rng.random() < 0.3,
        **_random_listing(rng),
    }


def _random_bundle(rng: random.Random, bundle_id: int) -> dict:
    base_length = rng.choice([1, 2, 3, 4, 15])

    def sample_array(values: list) -> list | None:
        length = rng.choice([None, 0, 2, *[base_length] * 7])
        return None if length is None else rng.choices(values, k=length)

    return {
        "bundle_id": bundle_id,
        "parent_asin": rng.choice(PRODUCTS[:9]),
        "user_id": sample_array(USERS[:20]),
        "user_rating": sample_array([None, *[1, 3, 5, 5, 5] * 5]),
        "review_text": sample_array(TEXTS[:6]),
        "date_reviewed": sample_array(DATES),
        "helpful_votes": sample_array(VOTES),
        "verified_purchases": sample_array(FLAGS),
    }


def _random_label(rng: random.Random, review: dict) -> dict:
    return {
        "review_seq": review["review_seq"] + rng.choice([0, 0, 0, 1]),
        "label": rng.choice(
            [None, "unsure", " Positive ", "positive", "NEGATIVE", "neutral"]
        ),
        "annotator": rng.choice([None, "a"]),
        "labeled_at": review["received_at"]
        + timedelta(hours=rng.choice([-1, 0, 168, 169])),
    }


def _lines(rng: random.Random, rows: list[dict]) -> list[dict]:
    def serialize_with_corruption(row: dict) -> str:
        if rng.random() < 0.1:
            return rng.choice(MALFORMED_LINES)
        mistyped_values = ["5", 5, 2.5, True, {"up": 1}, [1], "2024-05-31T08:15:00"]
        fields = {
            name: rng.choice(mistyped_values) if rng.random() < 0.1 else value
            for name, value in row.items()
            if name != "received_at" and rng.random() < 0.95
        }
        return (
            json.dumps(fields)
            .replace(": NaN", ': "NaN"')
            .replace(": Infinity", ': "Infinity"')
        )

    return [
        {
            "line_seq": n,
            "category": f"shelf {n % 2}",
            "file_name": f"part {n % 4}+.jsonl.gz",
            "raw_line": serialize_with_corruption(row),
        }
        for n, row in enumerate(rows)
    ]
