"""Test the SVM solver's optimality conditions and the classifier's accuracy on held-out documents."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from saldoverk.llm.quality_model import (
    fit_linear_svm,
    fit_quality_model,
    log_count_ratios,
    score_quality,
    text_features,
)
from saldoverk.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    create_docs_df,
    make_docs,
    generate_prose,
    load_shared_table,
)
from tests.support.comparing import assert_results_equal, data_folder, rows_of

LABELS_SCHEMA = "doc_id long, label int"


def junk(seed: int) -> str:
    return generate_prose(seed, 60).replace(" ", "$$$ ")


def test_coordinate_descent_closes_the_duality_gap():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 6))
    labels = np.sign(points[:, 0] + rng.normal(size=80))
    weights, duals = fit_linear_svm(
        [(np.arange(6), point) for point in points],
        labels,
        width=6,
        cost=0.5,
        epochs=500,
    )
    assert 0 <= duals.min() and duals.max() <= 0.5
    assert weights == pytest.approx((duals * labels) @ points)
    primal = (
        weights @ weights / 2
        + 0.5 * np.maximum(0, 1 - labels * (points @ weights)).sum()
    )
    assert primal == pytest.approx(duals.sum() - weights @ weights / 2, rel=0.01)


def test_log_count_ratios_use_all_labelled_texts_regardless_of_sample_size(spark):
    texts = [generate_prose(seed, 60) for seed in range(30)] + [
        junk(seed) for seed in range(30, 40)
    ]
    labels = [1] * 30 + [0] * 10
    model = fit_quality_model(
        create_docs_df(spark, make_docs(texts)),
        spark.createDataFrame(list(enumerate(labels)), LABELS_SCHEMA),
        12,
        1.0,
        max_rows=3,
    )
    counts = np.zeros((2, 1 << 12))
    for text, label in zip(texts, labels):
        counts[label, text_features(pa.array([text]), 12)[1]] += 1
    assert model.ratios == pytest.approx(
        log_count_ratios(counts, np.array([10, 30]), 1.0)
    )
    assert np.count_nonzero(model.weights) < np.count_nonzero(counts.sum(axis=0)) / 3


def test_training_and_scoring_handle_edge_case_rows_and_labels(spark):
    docs = EDGE_CASE_DOCS + make_docs(
        [generate_prose(seed, 60) for seed in range(30)]
        + [junk(seed) for seed in range(30, 50)]
    )
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(1, 49)]
    labels += [
        (None, 0),
        (1, None),
        (2, 0),
        (2, 1),
        (999, 0),
        (-1, 1),
        (-6, 1),
        (-9, 1),
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, docs))
    scored_df = score_quality(
        docs_df,
        fit_quality_model(
            docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_bytes=100_000
        ),
    )
    scores = rows_of(scored_df, "doc_id", "score")
    assert len(scores) == len(docs) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[49] < 0.3 and dict(scores)[0] > 0.7
    assert (
        dict(scores)[-1] == dict(scores)[-2]
        and len({score for doc_id, score in scores if doc_id == -9}) == 1
    )
    assert_conflicting_columns_preserved(scored_df, "score")


def test_model_handles_empty_and_single_class_training_data(spark):
    docs_df = create_docs_df(
        spark, make_docs([generate_prose(seed, 20) for seed in range(8)])
    )
    empty_df = create_docs_df(spark, [])
    positive_labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(8)], LABELS_SCHEMA
    )
    empty_model = fit_quality_model(empty_df, positive_labels_df)
    assert set(rows_of(score_quality(docs_df, empty_model), "score")) == {(0.5,)}
    assert score_quality(empty_df, empty_model).isEmpty()
    assert min(
        rows_of(
            score_quality(docs_df, fit_quality_model(docs_df, positive_labels_df)),
            "score",
        )
    ) > (0.7,)


def test_held_out_documents_are_classified_accurately_without_label_leakage(
    spark, tmp_path
):
    labels = load_shared_table("sf0.01", "labels")
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    result = quality_scores(spark, data_folder("sf0.01")).toArrow()
    rows_by_id = {row["doc_id"]: row for row in result.to_pylist()}
    assert all(
        rows_by_id[row["doc_id"]]["held_out"] == (row["doc_id"] in held_out)
        for row in labels
    )
    for class_label in (0, 1):
        correct = [
            rows_by_id[doc_id]["predicted"] == class_label
            for doc_id, label in held_out.items()
            if label == class_label
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0

    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(load_shared_table("sf0.01")[::-1]),
        tmp_path / "documents.parquet",
    )
    assert_results_equal(quality_scores(spark, str(tmp_path)), result)
