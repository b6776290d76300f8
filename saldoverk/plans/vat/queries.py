"""VAT returns and checks for the current year. See the exports for the monthly VAT files."""

from pyspark.sql import DataFrame, SparkSession
from saldoverk.operators.periods import filter_current_year
from saldoverk.operators.postings import reported_postings
from saldoverk.sources.books import read_books
