"""Learn star ratings from review text in order to score tips, which have no rating."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.columns import PAIR_KEY
from starcast.functions.numeric import MAX_STARS, MIN_STARS, clamp
from starcast.functions.text import has_both_ids, is_non_empty
from starcast.sources.scratch import materialize

# Matches runs of letters, marks and digits in any script, or single symbols such as emoji.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def fit_text_model(
    reviews_df: DataFrame, n_hash_buckets: int = 2**16, l2_penalty: float = 2.0
) -> PipelineModel:
    """Fit a ridge regression of stars on hashed term frequencies of deduplicated, full-text reviews.

    Feature hashing needs no vocabulary, so the model has a fixed size and accepts unseen words.
    ``l2_penalty`` is relative to the summed squared error, so its effect shrinks as the number of
    reviews grows.
    """
    is_valid = is_non_empty(F.col("text")) & F.col("stars").between(
        MIN_STARS, MAX_STARS
    )
    train_df = (
        reviews_df.filter(is_valid).select("review_id", "text", "stars").distinct()
    )
    train_df = materialize(train_df, "reviews")
    n_examples = train_df.count()
    if not n_examples:
        raise ValueError(
            "cannot learn from text without a review that has text and stars"
        )
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=_WORD_PATTERN, gaps=False
        ),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=n_hash_buckets),
        Normalizer(inputCol="counts", outputCol="features"),
        LinearRegression(
            labelCol="stars",
            regParam=l2_penalty / n_examples,
            standardization=False,
            solver="l-bfgs",
            maxIter=30,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def score_tips(tips_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Average the predicted stars of each user-business pair's distinct tips.

    Returns ``(user_id, business_id, n_tips, text_stars)``.
    """
    distinct_tips_df = tips_df.filter(
        has_both_ids() & is_non_empty(F.col("text"))
    ).distinct()
    # Decimal sums are order-independent, so identical texts produce identical means.
    predicted_stars = clamp(F.col("prediction")).cast("decimal(13, 12)")
    return (
        model.transform(distinct_tips_df)
        .groupBy(PAIR_KEY)
        .agg(
            F.count("*").alias("n_tips"),
            F.avg(predicted_stars).cast("double").alias("text_stars"),
        )
    )
