"""Test text statistics against a pure-Python reference, and each rule on both sides of its threshold."""

import re
from collections import Counter

import duckdb

from saldoverk.llm.quality_rules import Threshold, apply_rules
from saldoverk.llm.queries import QUALITY_RULES_SQL, quality_rules
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    create_docs_df,
    sort_rows,
    make_docs,
    load_shared_table,
    split_words,
)
from tests.support.comparing import assert_results_equal, data_folder, rows_of

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def plain(n_words: int, n_stop_words: int = 2, width: int = 3) -> str:
    return " ".join(
        ["of"] * n_stop_words
        + [f"{number:0{width}}" for number in range(n_words - n_stop_words)]
    )


def test_counts_match_python_reference(spark):
    texts = [
        "a b c",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c a b C",
        "ab c d a bc d",
    ]
    texts += ["x\n \nx\n\nx\r\n \nx", "<#>|"]
    docs = EDGE_CASE_DOCS + make_docs(texts)
    result_df = apply_rules(with_conflicting_columns(create_docs_df(spark, docs)))
    assert rows_of(result_df, "doc_id", *COUNT_COLUMNS) == sort_rows(
        (doc.doc_id, *reference_counts(doc.text)) for doc in docs
    )
    assert_conflicting_columns_preserved(result_df, "kept", "n_words", "failed_rules")


def test_each_rule_passes_at_threshold_and_fails_just_beyond(spark):
    cases = {
        plain(50): [],
        plain(49): ["too_short"],
        plain(50) + " again" * 50: [],
        plain(49) + " again" * 51: ["repeated_phrases"],
        plain(100, width=2): [],
        plain(99, width=2) + " x": ["word_length"],
        plain(100, width=12) + "x" * 20: [],
        plain(100, width=12) + "x" * 21: ["word_length"],
        plain(100) + "#" * 10: [],
        plain(100) + "#" * 11: ["symbols"],
        plain(101): ["few_stop_words"],
        plain(60) + "\nmenu" * 3: [],
        plain(60) + "\nmenu" * 4: ["repeated_lines"],
        None: ["too_short"],
    }
    actual = rows_of(
        apply_rules(create_docs_df(spark, make_docs(cases))),
        "doc_id",
        "failed_rules",
        "base_failed",
        "kept",
    )
    assert [row[1:] for row in actual] == [
        (rules, rules in (["too_short"], ["repeated_phrases"]), not rules)
        for rules in cases.values()
    ]


def test_rules_and_stop_words_are_configurable(spark):
    docs_df = create_docs_df(spark, make_docs(["Och så vidare", "and so on"]))
    result_df = apply_rules(
        docs_df, [Threshold("foreign", "n_stop_words", least=1)], stop_words=["och"]
    )
    assert rows_of(result_df, "doc_id", "kept") == [(0, True), (1, False)]
    assert rows_of(apply_rules(docs_df, []), "kept") == [(True,), (True,)]


def test_filter_on_kept_evaluates_text_once_without_python_udfs_or_shuffle(
    spark, capsys
):
    filtered_df = apply_rules(create_docs_df(spark, [])).filter("kept")
    assert filtered_df.isEmpty()
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("xxhash64") == 1


def test_query_matches_reference_sql_and_labels(spark):
    data_dir = data_folder("sf0.01")
    result = quality_rules(spark, data_dir).toArrow()
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        assert_results_equal(result, conn.sql(QUALITY_RULES_SQL).to_arrow_table())
    kept_by_id = {
        row["doc_id"]: row["kept"] for row in result.to_pylist() if row["n_words"] >= 50
    }
    labels = load_shared_table("sf0.01", "labels")
    matches = [
        kept_by_id[row["doc_id"]] == row["quality"]
        for row in labels
        if row["doc_id"] in kept_by_id
    ]
    assert sum(matches) >= 0.99 * len(matches)
