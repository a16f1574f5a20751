"""Detect drift between a product's incoming and historical ratings with a two-sided CUSUM.

Each task pre-aggregates ratings by product and UTC arrival day, so a hot key sends only a few rows
to the stateful operator. The state is eight values per product, regardless of review count. A day
is evaluated once it is complete: when the product receives ratings for a later day or, for an
inactive product, when the watermark passes that day and triggers a timeout.

Serializing a key's state to Python costs far more than evaluating its days. Products are therefore
hashed into groups, each with one state row and one function call per batch.
"""

import json
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from truestars.columns import PRODUCT
from truestars.functions.times import DAY_MS
from truestars.operators.reviews import cast_reviews
from truestars.streaming.job import (
    StreamJob,
    append_batch,
    end_of_input_stream,
    read_appended,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A JSON object mapping each product in the group to its `Cusum` field values.
_STATE_SCHEMA = "products string"
_ALARM_COLUMNS = {
    PRODUCT: "string",
    "alarm_day": "int",
    "direction": "string",
    "rating_count": "long",
    "baseline": "double",
    "excess": "double",
}
_BATCHES_PER_SUM = 100

# The watermark and timeouts use one tick per day. Spark requires them to be positive, so this
# offset moves the origin to before the year 1.
_EPOCH_OFFSET_TICKS = 1_000_000


@dataclass(frozen=True)
class DriftRules:
    """CUSUM parameters: deviations from baseline beyond `slack` accumulate until above `limit`."""

    slack: float = 0.5
    limit: float = 5.0
    min_history: int = 10
    lowest_rating: float = 1.0
    highest_rating: float = 5.0


@dataclass
class Cusum:
    """Per-product state: historical totals, both cumulative sums and the latest day's totals."""

    earlier_ratings: int = 0
    earlier_stars: float = 0.0
    up: float = 0.0
    down: float = 0.0
    day: int | None = None
    is_open: bool = False
    ratings: int = 0
    stars: float = 0.0

    def add(
        self, day: int, count: int, rating_sum: float, rules: DriftRules
    ) -> Iterator[tuple]:
        """Add a day's rating totals. A newer day closes the previous one, yielding any alarm."""
        if self.day is None or day > self.day:
            yield from self.close_day(rules)
            self.day, self.is_open = day, True
        if day == self.day and self.is_open:
            self.ratings += count
            self.stars += rating_sum
        else:
            self.earlier_ratings += count
            self.earlier_stars += rating_sum

    def close_day(self, rules: DriftRules) -> Iterator[tuple]:
        """Yield any alarm for the open day, then add its totals to the history."""
        if self.is_open and self.earlier_ratings >= max(rules.min_history, 1):
            baseline = self.earlier_stars / self.earlier_ratings
            self.up = max(
                0.0, self.up + self.stars - self.ratings * (baseline + rules.slack)
            )
            self.down = max(
                0.0, self.down - self.stars + self.ratings * (baseline - rules.slack)
            )
            excess, direction = max((self.up, "up"), (self.down, "down"))
            if round(excess, 9) > rules.limit:
                yield self.day, direction, self.ratings, baseline, excess
                self.up = self.down = 0.0
        self.earlier_ratings += self.ratings
        self.earlier_stars += self.stars
        self.is_open, self.ratings, self.stars = False, 0, 0.0


def rating_alarms(
    reviews: DataFrame,
    folder: str,
    rules: DriftRules = DriftRules(),
    groups: int = 2048,
) -> StreamJob:
    """Append an alarm to `<folder>/table` for each product and day that sustained drift is found.

    Reviews should arrive in `received_at` order, in batches of any size, and `finish` closes the
    last day. A late rating for a closed day is added to the baseline but raises no alarm.
    Duplicates are counted, and out-of-range ratings are ignored.

    `groups` must not change once a stream has started. Allow one per few thousand products.
    """
    spark = reviews.sparkSession
    rating = col("user_rating")
    is_valid_rating = rating.between(rules.lowest_rating, rules.highest_rating)
    events = (
        cast_reviews(reviews)
        .select(
            when(is_valid_rating, col(PRODUCT)).alias(PRODUCT), rating, "received_at"
        )
        .unionByName(
            end_of_input_stream(spark, folder, "received_at"), allowMissingColumns=True
        )
        .dropna(subset="received_at")
        .select(
            PRODUCT, floor(unix_millis("received_at") / DAY_MS).alias("day"), rating
        )
    )
    # Spark drops rows behind the watermark, so only heartbeats (null product) get an event time.
    event_time = when(
        isnull(PRODUCT), timestamp_millis(col("day") + _EPOCH_OFFSET_TICKS)
    )
    group = when(isnotnull(PRODUCT), pmod(xxhash64(PRODUCT), lit(groups))).otherwise(-1)
    alarms = (
        events.mapInArrow(
            _daily_sums, f"{PRODUCT} string, day long, ratings long, stars double"
        )
        .withColumns({"clock": event_time, "group": group})
        .withWatermark("clock", "0 seconds")
        .groupBy("group")
        .applyInPandasWithState(
            lambda _, pdf_iter, state: _update_cusum_state(pdf_iter, state, rules),
            _alarm_schema("int"),
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("alarm_day", date_from_unix_date("alarm_day"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, f"{folder}/table", batch_id)

    return StreamJob(alarms, folder, write_batch, read_rating_alarms)


def read_rating_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alarms that a `rating_alarms` job has written to `folder`."""
    return read_appended(spark, f"{folder}/table", _alarm_schema("date"))


def _alarm_schema(day_type: str) -> str:
    return ", ".join(map(" ".join, {**_ALARM_COLUMNS, "alarm_day": day_type}.items()))


def _daily_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield rating counts and sums by product and day, plus heartbeat rows with the latest day."""
    while chunk := list(islice(filter(len, batches), _BATCHES_PER_SUM)):
        grouped = pa.Table.from_batches(chunk).group_by(
            [PRODUCT, "day"], use_threads=False
        )
        totals = grouped.aggregate([("user_rating", "count"), ("user_rating", "sum")])
        totals = totals.rename_columns([PRODUCT, "day", "ratings", "stars"])
        yield from totals.drop_null().to_batches()
        yield pa.RecordBatch.from_pylist(
            [{"day": totals["day"].to_numpy().max()}], totals.schema
        )


def _update_cusum_state(
    pdf_iter: Iterator[pd.DataFrame], state: GroupState, rules: DriftRules
) -> Iterator[pd.DataFrame]:
    """Update a group's state with a batch's daily totals (empty on timeout) and yield alarms."""
    daily_totals: dict[tuple[str, int], tuple[int, float]] = {}
    for pdf in pdf_iter:
        columns = (pdf[name].tolist() for name in (PRODUCT, "day", "ratings", "stars"))
        for product, day, count, rating_sum in zip(*columns):
            if isinstance(product, str):
                prev_count, prev_sum = daily_totals.get((product, day), (0, 0.0))
                daily_totals[product, day] = prev_count + count, prev_sum + rating_sum
    if not daily_totals and not state.exists:
        return
    stored = json.loads(state.get[0]) if state.exists else {}
    cusums = defaultdict(
        Cusum, {product: Cusum(*fields) for product, fields in stored.items()}
    )
    alarms = [
        (product, *alarm)
        for product, day in sorted(daily_totals)
        for alarm in cusums[product].add(day, *daily_totals[product, day], rules)
    ]
    watermark_day = state.getCurrentWatermarkMs() - _EPOCH_OFFSET_TICKS
    for product, cusum in cusums.items():
        if cusum.is_open and cusum.day < watermark_day:
            alarms += [(product, *alarm) for alarm in cusum.close_day(rules)]
    new_state = {
        product: list(vars(cusum).values()) for product, cusum in cusums.items()
    }
    state.update((json.dumps(new_state, separators=(",", ":")),))
    if open_days := [cusum.day for cusum in cusums.values() if cusum.is_open]:
        state.setTimeoutTimestamp(min(open_days) + _EPOCH_OFFSET_TICKS)
    if alarms:
        yield pd.DataFrame(alarms, columns=list(_ALARM_COLUMNS))
