"""Builders for small test input tables. All data is synthetic."""

import gzip
import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

AS_OF = datetime(2025, 1, 1, tzinfo=UTC)
MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

REVIEW_SCHEMA = (
    "review_seq long, parent_asin string, user_id string, rating double, title string, "
    "text string, images array<string>, timestamp long, helpful_vote long, "
    "verified_purchase boolean, received_at timestamp"
)
META_SCHEMA = (
    "meta_seq long, parent_asin string, main_category string, title string, "
    "features array<string>, description array<string>, images array<string>, store string, "
    "price string, rating_number long"
)


def to_epoch_millis(iso_time: str) -> int:
    return round(
        datetime.fromisoformat(iso_time).replace(tzinfo=UTC).timestamp() * 1000
    )


def create_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Naive datetimes are treated as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_review(seq: int, product="A", user="u", **fields) -> dict:
    """Build a valid raw review with text unique to `seq`. `fields` override the defaults."""
    return {
        "review_seq": seq,
        "parent_asin": product,
        "user_id": user,
        "rating": 4.0,
        "text": f"text {seq}",
        "images": [],
        "timestamp": to_epoch_millis("2024-06-01"),
        "helpful_vote": 0,
        "verified_purchase": True,
        "received_at": datetime(2024, 12, 31),
        **fields,
    }


def reviews(spark, rows) -> DataFrame:
    return create_df(spark, REVIEW_SCHEMA, rows)


def create_listings_df(spark, products) -> DataFrame:
    """Create one listing per item, given either a product key or a dict of column values."""
    rows = [row if isinstance(row, dict) else {"parent_asin": row} for row in products]
    return create_df(
        spark, META_SCHEMA, [{"meta_seq": i, **row} for i, row in enumerate(rows)]
    )


def evaluate_expression(spark, column_fn, data_type: str, values) -> list:
    """Apply a single-column function to `values` and return the results in order."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn(df["value"])).toArrow().column(0).to_pylist()


def write_jsonl(path: Path, lines) -> str:
    """Write objects or raw strings as JSON Lines, gzipped if the path ends in `.gz`."""
    text = "".join(
        (line if isinstance(line, str) else json.dumps(line)) + "\n" for line in lines
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return str(path)
