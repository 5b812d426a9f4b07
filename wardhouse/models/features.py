"""Encode a stay's categorical features as a sparse vector."""

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.clinical import age_years, null_if_negative
from wardhouse.functions.times import utc_date

FEATURE_TOKENS_COL = "traits"
_NO_LIMIT = (1 << 31) - 1


def feature_tokens(**categories: Column) -> Column:
    """Build an array of ``name=value`` tokens, treating null as its own category."""
    tokens = [
        F.concat_ws("=", F.lit(name), value) for name, value in categories.items()
    ]
    return F.array(tokens).alias(FEATURE_TOKENS_COL)


def age_band(timestamp_col: str, band_years: int = 15) -> Column:
    """Bucket the patient's age at ``timestamp_col``, capped at 90. Negative ages become null."""
    age = null_if_negative(age_years("birth_date", utc_date(timestamp_col)))
    return F.floor(F.when(age > 90, 90).otherwise(age) / band_years)


def build_feature_encoder() -> CountVectorizer:
    """Build a one-hot encoder for feature tokens. Tokens not seen in training are ignored."""
    return CountVectorizer(
        inputCol=FEATURE_TOKENS_COL, outputCol="features", vocabSize=_NO_LIMIT
    )
