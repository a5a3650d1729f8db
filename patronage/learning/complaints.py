"""Extraction of recurring complaints from review text.

A complaint is an n-gram that is frequent in bad reviews and much rarer in good ones. Comparing the two
needs no stop-word list or topic count, works for any whitespace-delimited language, and labels
each complaint in the customers' own words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.functions.numbers import zero_if_null, safe_divide
from patronage.functions.rules import CHURN_TIERS, is_bad_review
from patronage.functions.text import split_clauses, ngrams, tokens
from patronage.learning.review_text import MESSAGE
from patronage.models.staging import get_latest_reviews, parse_reviews
from patronage.operators.joins import null_safe_join
from patronage.scratch import materialize, materialize_as_parquet

MAX_NGRAM_SIZE = 5
# A subphrase is dropped if a longer phrase accounts for at least this share of its occurrences.
SUBPHRASE_SHARE_THRESHOLD = 0.8
# Guard against multiple comparisons: a lift must clear the minimum by this many standard errors.
Z_SCORE_THRESHOLD = 3


def get_commented_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return `order_id`, the message and `is_bad` for each order's latest review, if it has a score and a comment."""
    reviews = parse_reviews(
        get_latest_reviews(raw_reviews.drop("review_comment_title"))
    )
    commented_reviews = reviews.filter(F.col(MESSAGE) != "")
    return commented_reviews.select(
        "order_id", MESSAGE, is_bad_review(F.col("review_score")).alias("is_bad")
    ).dropna()


def find_complaints(
    reviews: DataFrame, min_share: float = 0.01, min_lift: float = 2.0
) -> DataFrame:
    """Return each `complaint` with its `lift`: the ratio of its rate in bad reviews to its rate in good ones.

    Among overlapping phrases, "was cracked" is kept, while the subphrase "cracked" and the more specific
    "the lid was cracked" are dropped.
    """
    count_exprs = (
        F.count_if("is_bad").alias("bad"),
        F.count_if(~F.col("is_bad")).alias("good"),
    )
    bad_total, good_total = reviews.agg(*count_exprs).first()
    bad_count = F.col("bad")
    smoothed_good_count = F.col("good") + 1
    lift = (
        safe_divide(bad_count, smoothed_good_count)
        * (good_total + 1)
        / max(bad_total, 1)
    )
    lift_lower_bound = lift / F.exp(
        Z_SCORE_THRESHOLD
        * F.sqrt(safe_divide(F.lit(1), bad_count) + 1 / smoothed_good_count)
    )
    # Short clauses repeat often, so group by clause to generate n-grams only once for each.
    by_clause = reviews.withColumn(
        "clause", F.explode(F.array_distinct(split_clauses(F.lower(MESSAGE))))
    ).groupBy("clause")
    candidates = materialize(
        by_clause.agg(*count_exprs)
        .withColumn("words", tokens(F.col("clause")))
        .withColumn(
            "phrase",
            F.explode(F.array_distinct(ngrams(F.col("words"), MAX_NGRAM_SIZE))),
        )
        .groupBy("phrase")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .filter((bad_count >= min_share * bad_total) & (lift_lower_bound >= min_lift))
        .select("phrase", "bad", lift.alias("lift"))
    )
    subphrases = candidates.select(
        F.col("phrase").alias("whole"),
        F.col("bad").alias("whole_bad"),
        F.explode(ngrams(F.split("phrase", " "), MAX_NGRAM_SIZE)).alias("part"),
    ).filter(F.col("part") != F.col("whole"))
    is_subphrase = F.col("phrase") == F.col("part")
    complete_phrases = candidates.join(
        subphrases,
        is_subphrase & (F.col("whole_bad") >= SUBPHRASE_SHARE_THRESHOLD * F.col("bad")),
        "left_anti",
    )
    specific_phrases = subphrases.join(complete_phrases, is_subphrase, "left_semi")
    general_phrases = complete_phrases.join(
        specific_phrases, F.col("phrase") == F.col("whole"), "left_anti"
    )
    return general_phrases.select(F.col("phrase").alias("complaint"), "lift")


def count_complaints_by_tier(
    reviews: DataFrame, orders: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Count the bad, commented reviews that mention each complaint, per churn tier."""
    reviews = materialize(reviews)
    complaints = materialize_as_parquet(find_complaints(reviews))
    customer_reviews = reviews.filter("is_bad").join(
        orders.select("order_id", CUSTOMER_UNIQUE_ID), "order_id"
    )
    bad_reviews = materialize(
        null_safe_join(customer_reviews, tiers, [CUSTOMER_UNIQUE_ID]).select(
            "churn_risk_tier", MESSAGE
        )
    )

    mentions = (
        _extract_review_phrases(bad_reviews)
        .withColumnRenamed("phrase", "complaint")
        .join(complaints, "complaint", "left_semi")
    )
    mention_counts = mentions.groupBy("complaint", "churn_risk_tier").agg(
        F.count("*").alias("reviews")
    )
    tier_totals = bad_reviews.groupBy("churn_risk_tier").agg(
        F.count("*").alias("bad_reviews")
    )
    return (
        complaints.withColumn("churn_risk_tier", F.explode(F.lit(list(CHURN_TIERS))))
        .join(mention_counts, ["complaint", "churn_risk_tier"], "left")
        .join(tier_totals, "churn_risk_tier")
        .select(
            "complaint",
            "churn_risk_tier",
            zero_if_null("reviews").alias("reviews"),
            "bad_reviews",
            safe_divide(zero_if_null("reviews"), "bad_reviews").alias("share"),
            "lift",
        )
    )


def _extract_review_phrases(reviews: DataFrame) -> DataFrame:
    """Explode each review into one row per distinct `phrase`. Phrases never cross clause boundaries."""
    clause_tokens = F.array_distinct(F.transform(split_clauses(F.col(MESSAGE)), tokens))
    phrases = F.flatten(
        F.transform(clause_tokens, lambda words: ngrams(words, MAX_NGRAM_SIZE))
    )
    return reviews.withColumn("phrase", F.explode(F.array_distinct(phrases))).drop(
        MESSAGE
    )
