"""Test that each injected defect is removed by the expected stage and that clean documents are retained."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import STAGES, run
from saldoverk.llm.corpus import settled, tokenizer_file
from saldoverk.llm.queries import PIECE_MODEL
from tests.llm.support import (
    EDGE_CASE_DOCS,
    Doc,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    create_docs_df,
    generate_prose,
)
from tests.support.comparing import rows_of


def test_each_stage_produces_expected_output(spark):
    passage = generate_prose(100, 55)
    clean = {doc_id: generate_prose(doc_id, 100) for doc_id in range(30)}
    low_quality = {
        30: "too short",
        31: "buy now " * 60,
        32: generate_prose(32, 100).replace(" ", " | "),
        33: None,
    }
    duplicates = {
        40: clean[3],
        41: clean[4].upper().replace("É", "é").replace("Ö", "ö") + " the the the",
    }
    with_passage = {
        doc_id: f"{generate_prose(doc_id, 100)}{doc_id}{passage}{doc_id % 10}"
        for doc_id in (50, 51)
    }
    texts = clean | low_quality | duplicates | with_passage
    stage_dfs = [
        create_docs_df(
            spark,
            [
                Doc(doc_id, text, source="abc"[doc_id % 3])
                for doc_id, text in texts.items()
            ],
        )
    ]
    for _, stage in STAGES:
        stage_dfs.append(settled(stage(spark, stage_dfs[-1], "")))
    _, filtered_df, deduplicated_df, trimmed_df, mixed_df, encoded_df = stage_dfs

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])
    assert (
        dict(rows_of(filtered_df, "doc_id", "text"))
        == clean | duplicates | with_passage
    )
    assert dict(rows_of(deduplicated_df, "doc_id", "text")) == clean | with_passage
    expected_texts = clean | {
        doc_id: text.replace(passage, "") for doc_id, text in with_passage.items()
    }
    assert rows_of(trimmed_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert Counter(source for (source,) in rows_of(mixed_df, "source")) == {
        "a": 22,
        "b": 9,
        "c": 17,
    }
    encode = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL)).encode
    assert rows_of(encoded_df, "doc_id", "token_ids") == [
        (doc_id, encode(expected_texts[doc_id]))
        for (doc_id,) in rows_of(mixed_df, "doc_id")
    ]


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(spark, name, stage):
    result_df = settled(
        stage(
            spark, with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS)), ""
        )
    )
    expected_counts = {
        "quality_rules": 10,
        "near_duplicates": 15,
        "repeated_passages": 9,
        "piece_encoding": 17,
    }
    assert (
        result_df.count() == expected_counts[name]
        if name in expected_counts
        else not result_df.isEmpty()
    )
    assert_conflicting_columns_preserved(
        result_df,
        *["token_ids", "n_tokens", "round_trips"] * (name == "piece_encoding"),
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    create_docs_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = run(spark, str(tmp_path))
    assert result_df.isEmpty() and "token_ids" in result_df.columns
