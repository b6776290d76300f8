"""Aggregate queries across all books."""

from pyspark.sql import DataFrame, SparkSession

from saldoverk.operators import portfolio
from saldoverk.operators.postings import all_postings
from saldoverk.plans.statements.queries import build_figures
from saldoverk.sources.books import read_books


def combined_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Sum all companies' statements per account and report the spread across companies."""
    return portfolio.combine_statements(build_figures(read_books(spark, folder)))


def amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute posting amount quantiles per account code, for setting review thresholds."""
    return portfolio.compute_amount_quantiles(all_postings(read_books(spark, folder)))


def monthly_activity_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of active books, vouchers and accounts per month, and of accounts per trailing year."""
    return portfolio.estimate_monthly_activity(all_postings(read_books(spark, folder)))


def frequent_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find descriptions that occur in at least 0.2% of transactions, as candidates for posting rules."""
    descriptions = portfolio.find_frequent_descriptions(
        read_books(spark, folder).transactions
    )
    return descriptions.withColumnRenamed("count", "estimated_count")


def account_pair_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules between accounts, for suggesting counter-accounts and detecting missing lines."""
    return portfolio.mine_account_pair_rules(all_postings(read_books(spark, folder)))
