"""Words that set bad reviews apart from good ones."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A letter with the letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Letters with their accents as one character where there is one; Spark has no function for it."""
    return texts.str.normalize("NFC")


def complaint_words(stg_reviews: DataFrame) -> DataFrame:
    """Per word: reviews that have it, how many of them are low (1 or 2), their share and its lift over all reviews.

    Only reviews with a message and a score of 1 to 5 count; repeated rows count once.
    Case and the way accents are encoded make no difference.
    """
    reviews = (
        stg_reviews.where("review_score BETWEEN 1 AND 5 AND review_comment_message IS NOT NULL")
        .select("review_id", "order_id", "review_score", "review_comment_message").distinct()
    )
    found = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD), F.lit(0)))
    words = F.array_distinct(F.split(composed(F.array_join(found, " ")), " "))
    stored = reviews.select((F.col("review_score") <= 2).alias("low"), words.alias("words")).checkpoint()
    everything = stored.agg((F.count_if("low") / F.count("*")).alias("low_of_all"))
    share = F.col("low_reviews") / F.col("reviews")
    return (
        stored.select("low", F.explode("words").alias("word")).where("word <> ''")
        .groupBy("word").agg(F.count("*").alias("reviews"), F.count_if("low").alias("low_reviews"))
        .crossJoin(F.broadcast(everything))
        .select("word", "reviews", "low_reviews", share.alias("low_share"), F.try_divide(share, "low_of_all").alias("lift"))
    )
