"""Tests for the byte-level quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.byte_network import ByteNetwork
from skyledger.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    with_quality_score,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import create_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def network() -> ByteNetwork:
    rng = np.random.default_rng(0)
    untrained_network = ByteNetwork.untrained(rng, filters=4, width=3, hidden=5)
    return ByteNetwork(
        *(rng.normal(0, 0.3, weight.shape) for weight in untrained_network)
    )


def test_gradient_matches_finite_differences(network):
    texts = pa.array(["", "short", random_text(1, 60), "é" * 64])
    labels = np.array([0, 1, 1, 0])
    rng = np.random.default_rng(1)

    def compute_loss(model):
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    for name, gradient in network.gradient(texts, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_detects_pattern_at_any_offset_but_not_across_documents(network):
    detector = network._replace(
        filters=np.zeros_like(network.filters), filter_bias=np.full(4, -2.5)
    )
    detector.filters[range(3), list(b"xyz")] = 1
    texts = [
        "." * offset + "xyz" + "." * (length - offset)
        for length in (0, 60, 61, 62, 125, 200)
        for offset in range(length + 1)
    ]
    (baseline_score,) = detector.probabilities(pa.array([""]))
    assert (
        np.abs(
            detector.probabilities(pa.array([*texts, "." * 100_000 + "xyz"]))
            - baseline_score
        )
        > 1e-4
    ).all()
    assert detector.probabilities(pa.array(["..xy", "z..x", "yz"])) == pytest.approx(
        baseline_score
    )


def test_held_out_accuracy_and_auc_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = queries.score_document_quality(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    positive_scores, negative_scores = (
        held_out_pdf.score[held_out_pdf.quality == label].to_numpy() for label in (1, 0)
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.95
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.98


def test_drops_low_quality_rows_and_keeps_others_unchanged(spark):
    # The low-quality text is synthetic.
    rows = [
        (doc_id, random_text(doc_id, 30).replace(" ", " " if doc_id % 2 else "### "))
        for doc_id in range(40)
    ]
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, doc_id % 2) for doc_id in range(20)] * 2
        + [(None, 1), (3, None), (77, 0)],
    )
    docs_df = make_documents_df(spark, rows * 2)
    model = fit_quality_model(docs_df, labels_df, steps=60)
    assert collect_sorted_rows(
        filter_by_quality_score(docs_df, model)
    ) == collect_sorted_rows(docs_df.where("doc_id % 2 = 1"))

    scores = collect_sorted_rows(
        with_quality_score(make_documents_df(spark, EDGE_CASE_ROWS), model),
        "doc_id",
        "score",
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[-5] == pytest.approx(dict(scores)[-4])
    assert filter_by_quality_score(make_documents_df(spark, []), model).collect() == []


def test_oversized_examples_do_not_dominate_sample_or_stall_training(spark):
    rows = [(doc_id, "###" if doc_id % 2 else "text") for doc_id in range(20)] + [
        (20, "text " * 400_000)
    ]
    docs_df = make_documents_df(spark, [*rows, (22, "text " * 7_000_000)])
    model = fit_quality_model(
        docs_df,
        create_df(
            spark, LABEL_SCHEMA, [(doc_id, 1 - doc_id % 2) for doc_id in range(23)]
        ),
        steps=200,
    )
    assert model.probabilities(pa.array(["###", "text"])).round().tolist() == [0, 1]


def test_empty_training_sample_yields_neutral_scores(spark):
    docs_df = make_documents_df(spark, [(1, "eleven byte")])
    labels_df = create_df(spark, LABEL_SCHEMA, [(1, 0)])
    for model in (
        fit_quality_model(docs_df, labels_df.limit(0)),
        fit_quality_model(docs_df, labels_df, sample_bytes=10),
    ):
        assert model.probabilities(pa.array(["", "text"])).tolist() == [0.5, 0.5]
