"""Tests for the toxicity classifier. The abusive texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from eigenlens.llm import queries, toxicity
from eigenlens.llm.boosting import Classifier, fit_isotonic
from tests.llm.corpus import (
    create_edge_case_documents,
    create_documents_df,
    match_results_to_texts,
    prose,
)
from tests.tables import collect_by_key, read_rows


def _create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = fit_isotonic(
        np.array([1.0, 2, 3, 4, 5, 5]), np.array([0.0, 1, 0, 0, 1, 1])
    )
    assert (knots.tolist(), probabilities.tolist()) == (
        [1, 3, 5],
        [0, pytest.approx(1 / 3), 1],
    )


def test_trees_learn_an_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (6000, 3))
    true_probabilities = np.where((features[:, 0] > 0) & (features[:, 1] > 0), 0.8, 0.1)
    model = Classifier.fit(
        features[:5000],
        (rng.random(6000) < true_probabilities)[:5000] * 1.0,
        np.arange(5000) % 3,
        3,
    )
    assert (
        np.abs(model.probabilities(features[5000:]) - true_probabilities[5000:]).mean()
        < 0.04
    )


@pytest.mark.parametrize(
    ("calm", "marked"),
    [
        ("you a b c d e f idiot", "a b c d e f you idiot"),
        ("what a d1gest", "what a stup1d"),
        ("so niiiice", "so duuuumb"),
        ("stop that", "STOP THAT"),
        ("stop that..", "stop that!!"),
    ],
)
def test_features_capture_targeting_obfuscation_and_emphasis(calm, marked):
    def featurize(texts):
        return toxicity.extract_features(
            pa.array(texts), pa.array([], pa.string()), np.zeros(0)
        )

    features = featurize(["you", calm, marked])
    assert (features[2] >= features[1]).all() and (features[2] > features[1]).any()
    assert (features[1] == featurize([calm, "you"])[0]).all()


def test_learns_new_toxic_terms_from_labels(spark):
    texts = [
        prose(i, 60) + f" grobnak{i % 3} snarfle" * (i % 4 == 0) for i in range(240)
    ]
    docs, rows = create_edge_case_documents(spark, texts)
    labels_df = _create_labels_df(
        spark,
        [(i, int(i % 4 == 0)) for i in range(200)]
        + [(0, 1), (None, 1), (201, None), (999, 1)],
    )
    for text, row in match_results_to_texts(
        toxicity.score(docs, toxicity.train(docs, labels_df)), rows
    ):
        assert 0 <= row["score"] <= 1 and (row["score"] >= 0.7) == ("snarfle" in text)


def test_handles_empty_labels_and_documents(spark):
    model = toxicity.train(create_documents_df(spark, []), _create_labels_df(spark, []))
    assert [
        row.score
        for row in toxicity.score(
            create_documents_df(spark, ["idiot", None]), model
        ).collect()
    ] == [0, 0]
    assert not toxicity.score(create_documents_df(spark, []), model).collect()


def test_held_out_accuracy_on_stored_documents(spark, data_dir):
    scores = collect_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    held_out_rows = [
        row
        for row in read_rows(data_dir, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    predictions_by_label = [
        [
            scores[row["doc_id"]]["predicted"]
            for row in held_out_rows
            if row["toxic"] == label
        ]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) <= 0.02
        and np.mean(predictions_by_label[1]) >= 0.7
    )
