"""Queries that run each operator with production parameters over a full table in a data directory."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    crc32,
    octet_length,
    sha2,
    size,
)

from saldoverk.llm.corpus import null_to_empty, read_corpus, settled, tokenizer_file
from saldoverk.llm.mixing import plan_mix, cyclic_weights
from saldoverk.llm.near_duplicates import near_duplicate_groups
from saldoverk.llm.quality_model import fit_quality_model, score_quality
from saldoverk.llm.quality_rules import STOP_WORDS, apply_rules, with_capitalised
from saldoverk.llm.repeated_passages import remove_repeated_passages
from saldoverk.llm.sentence_pieces import encode_documents
from saldoverk.llm.sharding import assign_shards
from saldoverk.llm.sketches import MinHash
from saldoverk.llm.token_counts import count_tokens
from saldoverk.llm.url_filter import (
    UrlRule,
    host_links,
    extract_host,
    host_reputation,
    classify_urls,
    host_contains_any,
)
from saldoverk.scratch import create_temp_folder

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
GOOD_SCORE = 0.7
SHARDS = 16

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Hostname terms that indicate gambling, pornography, pharmacy spam, advertising and link farms.
BLOCKED_HOST_TERMS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")

QUALITY_RULES_SQL = (
    files(__package__)
    .joinpath("quality_rules.sql")
    .read_text(encoding="utf-8")
    .replace(
        "$stop_words", ", ".join(f"'{word}'" for word in with_capitalised(STOP_WORDS))
    )
)


def _text_bytes() -> Column:
    return octet_length(null_to_empty()).cast("long").alias("n_bytes")


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to the original text."""
    encoded_docs = encode_documents(
        read_corpus(spark, sf_dir), tokenizer_file(PIECE_MODEL)
    )
    return encoded_docs.select("doc_id", "n_tokens", "token_ids", "round_trips")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is good, holding out a quarter of the ids for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus(spark, sf_dir)
    labels = (
        read_corpus(spark, sf_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    return score_quality(docs, fit_quality_model(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents at a word-bigram Jaccard threshold of 0.8 and flag the one to keep in each group."""
    groups = near_duplicate_groups(read_corpus(spark, sf_dir), MinHash(shingle_words=2))
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the rules it fails."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return apply_rules(read_corpus(spark, sf_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        read_corpus(spark, sf_dir), tokenizer_file(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        _text_bytes(),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards balanced by bytes. `slot` is its position within the shard."""
    docs = read_corpus(spark, sf_dir).withColumn("text_crc32", crc32(null_to_empty()))
    return assign_shards(
        docs, create_temp_folder(spark, "slot-map"), SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by URL. Hosts with a site-wide allow rule are trusted; those with a blocked term are blocked."""
    pages = read_corpus(spark, sf_dir, "pages")
    links = settled(host_links(pages))
    hosts = pages.select(extract_host("url").alias("host")).union(
        links.select("target")
    )
    has_blocked_term = host_contains_any("host", BLOCKED_HOST_TERMS)
    allowlist_conditions = [
        rule.covers_host()
        for rule in URL_RULES
        if (rule.verdict, rule.path) == ("allow", "/")
    ]
    trusted_hosts = hosts.filter(
        array_contains(array(*allowlist_conditions), True) & ~has_blocked_term
    )
    classified_pages = classify_urls(
        pages,
        URL_RULES,
        host_reputation(links, trusted_hosts, hosts.filter(has_blocked_term)),
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def training_mix(docs: DataFrame) -> DataFrame:
    """Plan a training mix with a budget of 1.5 times the corpus word count, using each document at most twice."""
    return plan_mix(docs, cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and its source's target."""
    return training_mix(read_corpus(spark, sf_dir)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of each document is covered by duplicate 200-byte passages, and hash the remainder."""
    return remove_repeated_passages(read_corpus(spark, sf_dir)).select(
        "doc_id",
        _text_bytes(),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
