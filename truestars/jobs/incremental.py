"""Incrementally update all product scores as deliveries of reviews arrive.

Each delivery is read once and compared with the stored deduplicated reviews on user and text.
The resulting inserts and deletes update per-product running totals. The vote cap and the outlier
flags depend on every product, so they are then recomputed from the narrow totals table.
"""

from datetime import datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    struct,
    unix_micros,
)

from truestars.columns import DELETED, PRODUCT, REVIEW_SEQ, USER
from truestars.jobs.product_totals import MICROS, ProductTotals
from truestars.operators.features import FEATURE_INPUTS
from truestars.operators.products import score_features
from truestars.operators.reviews import TEXT_DIGEST, deduplicate_reviews
from truestars.rules import DEFAULT_RULES, ScoringRules
from truestars.sources import files
from truestars.sources.dumps import require_new_positions
from truestars.sources.tables import read_back, write_table
from truestars.sources.upserts import BucketedTable, read_upserted
from truestars.sources.workspace import stage, temporary_stages

_DEDUP_KEY = [TEXT_DIGEST, USER]
_DEDUPED_REVIEWS_SCHEMA = (
    f"{REVIEW_SEQ} long, {TEXT_DIGEST} binary, {PRODUCT} string, {USER} string, "
    f"user_rating double, {MICROS} long, verified_purchases boolean, helpful_votes long"
)
_DELIVERY_MARKER_PREFIX = "_DELIVERY_"


def list_applied_deliveries(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the deliveries applied to the score store in `folder`, oldest first."""
    paths = sorted(files.matching(spark, f"{folder}/deliveries/[0-9]*"))
    return [unquote(path.rpartition("/")[2].partition("_")[2]) for path in paths]


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest published scores from the store in `folder`."""
    return read_upserted(spark, f"{folder}/scores")


class ScoreStore:
    """Manages the `kept_reviews`, `totals` and `scores` tables and the delivery log in a folder.

    A delivery's changes are saved in full to a write-ahead log before any table is modified. A run
    interrupted before that has no effect; one interrupted after it is completed by the next run.
    Only the scores depend on `catalog`, `as_of` and `rules`, so those may differ between runs. With
    `positions`, the scores also include each product's first and last `review_seq`.
    """

    def __init__(
        self,
        folder: str,
        catalog: DataFrame,
        as_of: datetime,
        rules: ScoringRules = DEFAULT_RULES,
        positions: bool = False,
    ):
        self._spark = catalog.sparkSession
        self._folder = folder
        self._changes = f"{folder}/changes"
        self._catalog = stage(catalog)
        self._as_of = as_of
        self._rules = rules
        self._positions = positions
        self._no_reviews = self._spark.createDataFrame([], _DEDUPED_REVIEWS_SCHEMA)
        self._kept = BucketedTable(
            f"{folder}/kept_reviews", self._no_reviews, [USER], [MICROS]
        )
        self._totals = ProductTotals(f"{folder}/totals", self._kept)

    def scores(self) -> DataFrame:
        """Return the latest published scores."""
        return read_scores(self._spark, self._folder)

    def apply(self, name: str, reviews: DataFrame) -> bool:
        """Merge raw `reviews` and rescore. Returns False if `name` was already applied.

        Rows loaded from dumps are rejected if they reuse the sequence numbers of stored reviews.
        """
        self._finish_begun()
        applied = list_applied_deliveries(self._spark, self._folder)
        if name in applied:
            return False
        deduped = deduplicate_reviews(reviews, [TEXT_DIGEST, *FEATURE_INPUTS])
        with temporary_stages(self._spark):
            reviews_with_micros = deduped.withColumn(
                MICROS, unix_micros("date_reviewed")
            )
            incoming = stage(reviews_with_micros.to(self._no_reviews.schema))
            if applied and "line_no" in reviews.columns:
                require_new_positions(self._kept.read(), incoming, _DEDUP_KEY)
            write_table(self._against_stored(incoming), self._changes)
        commit_id = f"{len(applied):08d}_{quote(name, safe='')}"
        files.touch(
            self._spark, f"{self._changes}/{_DELIVERY_MARKER_PREFIX}{commit_id}"
        )
        self._finish_begun()
        return True

    def _finish_begun(self) -> None:
        """Apply the write-ahead log to each table, unless its delivery is already committed."""
        for marker in files.matching(
            self._spark, f"{self._changes}/{_DELIVERY_MARKER_PREFIX}*"
        ):
            commit_id = marker.rpartition(f"/{_DELIVERY_MARKER_PREFIX}")[2]
            commit_path = f"{self._folder}/deliveries/{commit_id}"
            if not files.is_file(self._spark, commit_path):
                with temporary_stages(self._spark):
                    self._carry_out(commit_id)
                files.touch(self._spark, commit_path)

    def _carry_out(self, commit_id: str) -> None:
        changes = read_back(
            self._no_reviews.withColumn(DELETED, lit(False)), self._changes
        )
        inserts = changes.filter(~col(DELETED)).drop(DELETED)
        dedup_key = struct(*_DEDUP_KEY)
        deleted_keys = changes.filter(DELETED).select(dedup_key.alias("kind"))

        def merge_changes(stored: DataFrame) -> DataFrame:
            return stored.join(
                deleted_keys, dedup_key == col("kind"), "left_anti"
            ).unionByName(inserts)

        self._kept.revise(
            commit_id, changes.select(_DEDUP_KEY), merge_changes, mostly_new=True
        )
        self._totals.apply(commit_id, changes)

        catalog = self._catalog
        if self._positions:
            catalog = catalog.join(self._totals.positions(), PRODUCT)
        features = self._totals.features(self._as_of, self._rules)
        scored = score_features(features, catalog, self._rules)
        scores_table = BucketedTable(f"{self._folder}/scores", scored, [PRODUCT])
        scores_table.synchronize(commit_id, scored, [PRODUCT])

    def _against_stored(self, incoming: DataFrame) -> DataFrame:
        """Return inserts for reviews first in their dedup key, and deletes for those replaced."""
        stored = self._kept.around(incoming.select(_DEDUP_KEY), mostly_new=True)

        def to_change_struct(df: DataFrame, name: str, deleted: bool) -> DataFrame:
            change = struct(*incoming.columns, lit(deleted).alias(DELETED))
            return df.select(change.alias(name))

        new, old = col("new"), col("old")
        join_conditions = [new[key].eqNullSafe(old[key]) for key in _DEDUP_KEY]
        inserts = to_change_struct(incoming, "new", False)
        deletes = to_change_struct(stored, "old", True)
        joined = inserts.join(deletes, join_conditions, "left")
        upserts = joined.filter(old.isNull() | (new[REVIEW_SEQ] < old[REVIEW_SEQ]))
        return upserts.select(inline(array_compact(array(new, old))))
