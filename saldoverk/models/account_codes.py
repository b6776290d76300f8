"""Suggests a cost account for each split based on its text and amount.

The model is a decision list (Yarowsky, 1994). Each feature, such as a word in the memo, maps to its most
frequent account code, both within the split's own book and across all books. The split's highest-confidence
feature determines the prediction. Book-specific accounts and suppliers are thus learned where there is
enough data, and a new book falls back to the global rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    transform,
    xxhash64,
)

from saldoverk.functions.text import label
from saldoverk.sinks.versions import read_table, replace_table

# Range of account codes the model can suggest.
SUGGESTED_CODE_RANGE = (4000, 6999)

# Pseudocount of negative examples per feature, which lowers the confidence of rare features.
_CONFIDENCE_SMOOTHING = 2

_SPLIT_KEY = ["split_guid", "book_id"]


def _hash_words(text_col: str) -> Column:
    words = array_distinct(regexp_extract_all(lower(text_col), lit(r"\p{L}{2,}"), 0))
    return transform(words, lambda word: xxhash64(lit(text_col), word))


def _extract_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each row into hashed features (`clue`). No feature is derived from the row's own account."""
    base_features = array(
        xxhash64(lit("any")),
        xxhash64(lit("size"), expr("floor(log2(1 + abs(value)))")),
        xxhash64(lit("text"), label("description")),
    )
    features = df.select(
        "*",
        explode(
            concat(base_features, _hash_words("description"), _hash_words("memo"))
        ).alias("general"),
    )
    return features.select(
        *keep_cols,
        explode(array("general", xxhash64("book_id", "general"))).alias("clue"),
    )


@dataclass(frozen=True)
class AccountCodeModel:
    """Decision list whose `rules` hold the predicted `code` and `confidence` for each feature (`clue`)."""

    rules: DataFrame

    @classmethod
    def train(cls, postings: DataFrame) -> AccountCodeModel:
        """Train on postings that include the `description` and `memo` detail columns."""
        feature_counts = (
            _extract_features(postings, "code").groupBy("clue", "code").count()
        )
        return cls(
            feature_counts.groupBy("clue").agg(
                expr("min(struct(-count, code)).code AS code"),
                expr(
                    f"max(count) / (sum(count) + {_CONFIDENCE_SMOOTHING}) AS confidence"
                ),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AccountCodeModel:
        return cls(read_table(spark, path))

    def save(self, path: str) -> AccountCodeModel:
        """Save the model, overwriting any existing one, and return a model backed by the saved table."""
        return AccountCodeModel(replace_table(self.rules, path, "model"))

    def suggest(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return each split's `suggested_code` and `confidence`, both null only if the training set was empty."""
        best_rule = expr(
            "max(if(code IS NULL, NULL, struct(confidence, -code AS negated_code))) AS best"
        )
        return (
            _extract_features(df, *_SPLIT_KEY, *keep_cols)
            .join(self.rules, "clue", "left")
            .groupBy(*_SPLIT_KEY, *keep_cols)
            .agg(best_rule)
            .selectExpr(
                "book_id",
                "split_guid",
                *keep_cols,
                "-best.negated_code AS suggested_code",
                "best.confidence",
            )
        )


def accuracy(suggestions: DataFrame) -> DataFrame:
    """Return a single row with the count and accuracy of the suggestions that have an `actual_code`."""
    return suggestions.filter("actual_code IS NOT NULL").selectExpr(
        "count(*) AS test_rows", "avg(int(suggested_code <=> actual_code)) AS accuracy"
    )
