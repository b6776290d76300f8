"""Convert raw documents to training token IDs: filter, deduplicate documents and passages, mix and tokenize.

Each stage is checkpointed as Parquet on shared storage and read back as the next stage's input, so executor
loss never recomputes an earlier stage. Every stage processes texts without truncation, accepts nulls in any
column and returns empty output for empty input. All stages except the last preserve the input columns,
regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from saldoverk.llm.corpus import WORD_PATTERN, read_corpus, settled, tokenizer_file
from saldoverk.llm.mixing import apply_mix
from saldoverk.llm.near_duplicates import drop_near_duplicates
from saldoverk.llm.quality_rules import apply_rules
from saldoverk.llm.queries import PIECE_MODEL, training_mix
from saldoverk.llm.repeated_passages import remove_repeated_passages
from saldoverk.llm.sentence_pieces import encode_documents


def _run_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform with passthrough columns temporarily renamed so its output cannot overwrite them."""
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule.

    Null and empty texts fail the minimum length, and there is no maximum. Thresholds are inclusive, and
    duplicate rows are either all kept or all dropped.
    """
    return _run_preserving_columns(docs, lambda df: apply_rules(df).filter("kept"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share at least 80% of their five-word shingles.

    Keeps the row with the smallest ID in each group (nulls last), once even if that row is duplicated.
    Null and empty texts never match other texts and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of every repeated 200-byte passage and recompute `n_chars`.

    Drops texts that are null, empty or have no words left. Duplicate rows also count as repeats.
    """

    def remove_passages(df: DataFrame) -> DataFrame:
        deduped_df = remove_repeated_passages(df, whole_characters=True).withColumn(
            "text", col("kept_bytes").cast("string")
        )
        return deduped_df.filter(col("text").rlike(WORD_PATTERN)).withColumn(
            "n_chars", length("text").cast("long")
        )

    return _run_preserving_columns(docs, remove_passages)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero, one or two times so that every source, including null, meets its target.

    Upsampled copies share an ID. Null and empty texts are dropped, duplicate rows count individually, and
    seeded sampling breaks ties between texts of equal length.
    """
    return apply_mix(docs, training_mix(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trips`, overwriting any columns with those names.

    Null and empty texts produce no token IDs, and duplicate rows produce identical ones.
    """
    return encode_documents(docs, tokenizer_file(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the corpus in `sf_dir`."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir))
    return docs
