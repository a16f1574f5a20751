"""Use moderator verdicts to flag unmoderated reviews for investigation."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, unix_millis

from truestars.columns import PRODUCT, REVIEW_SEQ, USER
from truestars.operators.reviews import cast_reviews
from truestars.operators.temporal import MatchWindow, nearest_join
from truestars.sources.workspace import stage

_REVIEW_TIME = "date_reviewed"


def find_reviews_near_known_abuse(
    reviews: DataFrame, verdicts: DataFrame, tolerance: timedelta = timedelta(days=3)
) -> DataFrame:
    """Match timestamped, unmoderated reviews to known abusive reviews by product and by account.

    Paid reviews come in campaigns, and accounts paid once are assumed to remain compromised.
    `product_abuse_seq` is therefore the product's nearest abusive review within `tolerance` in
    either direction, and `account_abuse_seq` is the account's latest one as of the review time.
    Timestamp ties resolve to the last in input order. Each `_gap_ms` column is the time since the
    match, negative if the match came later. Reviews with neither match are dropped, and the input
    is not deduplicated.
    """
    typed_reviews = cast_reviews(reviews).select(
        REVIEW_SEQ, PRODUCT, USER, _REVIEW_TIME
    )
    labels = verdicts.select(REVIEW_SEQ, "is_abusive")
    labelled = stage(
        typed_reviews.dropna(subset=_REVIEW_TIME).join(labels, REVIEW_SEQ, "left")
    )

    def match_abuse(
        df: DataFrame, prefix: str, key: str, window: MatchWindow
    ) -> DataFrame:
        seq_col = f"{prefix}_abuse_seq"
        abusive = (
            labelled.filter("is_abusive")
            .select(key, REVIEW_SEQ, _REVIEW_TIME)
            .toDF(key, seq_col, "then")
        )
        joined = nearest_join(
            df, abusive, [key], _REVIEW_TIME, "then", window, tie_break=[seq_col]
        )
        gap_ms = unix_millis(_REVIEW_TIME) - unix_millis("then")
        return joined.withColumn(f"{prefix}_gap_ms", gap_ms).drop("then")

    unmoderated = labelled.filter(isnull("is_abusive")).drop("is_abusive")
    by_product = stage(
        match_abuse(unmoderated, "product", PRODUCT, MatchWindow("either", tolerance))
    )
    with_matches = match_abuse(by_product, "account", USER, MatchWindow("backward"))
    return with_matches.dropna(
        how="all", subset=["product_abuse_seq", "account_abuse_seq"]
    )
