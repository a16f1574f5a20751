"""Check review sentiment against star ratings, using a lexicon or annotator labels."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    greatest,
    lit,
    lower,
    trim,
    when,
    zeroifnull,
)

from truestars.columns import PRODUCT, REVIEW_SEQ
from truestars.functions.markup import normalize_text
from truestars.functions.numbers import fraction_where
from truestars.functions.text import words
from truestars.operators.reviews import deduplicate_reviews, cast_reviews
from truestars.operators.skew import salted_join

POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS = ("positive", "neutral", "negative")
NEUTRAL_RATING = 3

# Lexicons up to this size are inlined in the query plan; larger ones are joined.
MAX_INLINE_WORDS = 2000


def polarity(value: Column | str, neutral_value: float = 0) -> Column:
    """Map a value above, at or below `neutral_value` to a sentiment. NULL stays NULL."""
    value = col(value) if isinstance(value, str) else value
    return (
        when(value > neutral_value, POSITIVE)
        .when(value == neutral_value, NEUTRAL)
        .when(value < neutral_value, NEGATIVE)
    )


def clean_label(label: Column | str) -> Column:
    """Trim spaces from an annotator label and lowercase it."""
    return lower(trim(label))


def contradicts(label: Column, rating: Column) -> Column:
    """Return whether a cleaned label and a finite rating have opposite polarities."""
    return ((label == POSITIVE) & (rating < NEUTRAL_RATING)) | (
        (label == NEGATIVE) & (rating > NEUTRAL_RATING)
    )


def with_words(reviews: DataFrame) -> DataFrame:
    """Cast reviews and add `words`, the case-normalized tokens of the full text without markup."""
    return cast_reviews(reviews).withColumn(
        "words", words(normalize_text("review_text"))
    )


def with_polarity_sum(
    tokenized: DataFrame, lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
) -> DataFrame:
    """Add `polarity_sum` over the `words` found in the lexicon, or NULL if none match."""
    entries = dict(lexicon.select("word", "polarity").take(max_inline_words + 1))
    if len(entries) <= max_inline_words:
        polarities = from_json(lit(json.dumps(entries)), "map<string,bigint>")
        matched_words = F.filter("words", lambda word: word.isin(*entries))
        initial_value = lit(None).cast("long")
        total = aggregate(
            matched_words,
            initial_value,
            lambda acc, word: zeroifnull(acc) + polarities[word],
        )
        return tokenized.withColumn("polarity_sum", total)

    occurrences = tokenized.select(REVIEW_SEQ, explode("words").alias("word"))
    matched_words = salted_join(occurrences, lexicon, ["word"], spread_by=[REVIEW_SEQ])
    totals = matched_words.groupBy(REVIEW_SEQ).agg(
        F.sum("polarity").alias("polarity_sum")
    )
    return tokenized.join(totals, REVIEW_SEQ, "left")


def lexicon_verdict() -> dict[str, Column]:
    """Return sentiment and consistency columns derived from `polarity_sum` and `user_rating`."""
    sentiment = polarity("polarity_sum")
    rating_polarity = polarity("user_rating", NEUTRAL_RATING)
    return {
        "sentiment_score": zeroifnull("polarity_sum"),
        "sentiment": sentiment,
        "rating_polarity": rating_polarity,
        "is_consistent": sentiment == rating_polarity,
    }


def compare_lexicon_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compare each deduplicated review's lexicon sentiment with the polarity of its rating."""
    reviews_with_polarity = with_polarity_sum(with_words(reviews), lexicon)
    deduped = deduplicate_reviews(
        reviews_with_polarity, [PRODUCT, "user_rating", "polarity_sum"]
    )
    return deduped.withColumns(lexicon_verdict()).drop("user_rating", "polarity_sum")


def get_majority_labels(labels: DataFrame) -> DataFrame:
    """Return each review's most frequent `label`, ignoring duplicate rows and omitting ties."""
    label = clean_label("label")
    votes = labels.distinct().groupBy(REVIEW_SEQ)
    votes = votes.agg(*[count_if(label == name).alias(name) for name in SENTIMENTS])
    majority_cases = [
        when(
            col(name) > greatest(*[other for other in SENTIMENTS if other != name]),
            name,
        )
        for name in SENTIMENTS
    ]
    return votes.select(REVIEW_SEQ, coalesce(*majority_cases).alias("label")).dropna()


def compute_label_consistency(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Count deduplicated reviews per product whose label matches or contradicts the rating."""
    rated_reviews = deduplicate_reviews(reviews, [PRODUCT, "user_rating"]).dropna()
    is_consistent = col("label") == polarity("user_rating", NEUTRAL_RATING)
    return (
        rated_reviews.join(get_majority_labels(labels), REVIEW_SEQ)
        .groupBy(PRODUCT)
        .agg(
            count("*").alias("labeled_count"),
            count_if(is_consistent).alias("consistent_count"),
            count_if(contradicts(col("label"), col("user_rating"))).alias(
                "opposed_count"
            ),
            fraction_where(is_consistent).alias("consistency"),
        )
    )
