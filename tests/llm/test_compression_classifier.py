import numpy as np
import pytest
import zstandard

from changemill.llm.compression_classifier import (
    Calibration,
    CompressionClassifier,
    fit_logistic_curve,
    train_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_other_columns,
    generate_text,
    collect_records,
)

LABEL_SCHEMA = "doc_id long, label int"

# The last two transforms produce synthetic low-quality text: symbols after every word, and all caps.
TEXT_TRANSFORMS = [
    str,
    str,
    str,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.upper().replace(" ", "!! "),
]
ROWS = [
    (x, TEXT_TRANSFORMS[x % 5](generate_text(x, 40 + 7 * x % 600))) for x in range(400)
]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(x, int(x % 5 < 3)) for x in range(300)]
    labels += [(0, 1), (None, 0), (301, None), (302, 7), (9001, 0), (9002, 0)]
    return train_classifier(
        make_documents_df(spark, ROWS + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        max_examples=280,
    )


def test_classifies_unlabelled_documents(spark, classifier):
    accepted = collect_records(
        classifier.accepted(make_documents_df(spark, ROWS[300:]))
    )
    assert {row["doc_id"] for row in accepted} == {
        x for x in range(300, 400) if x % 5 < 3
    }
    assert preserves_other_columns(accepted)


def test_classifier_round_trips_through_json(classifier):
    assert CompressionClassifier.from_json(classifier.to_json()) == classifier


def test_scores_full_text(spark, classifier):
    rows = [
        (1, generate_text(1, 60_000)),
        (2, generate_text(1, 2000) + TEXT_TRANSFORMS[3](generate_text(2, 60_000))),
    ]
    assert dict(
        classifier.classify(make_documents_df(spark, rows))
        .select("doc_id", "predicted")
        .collect()
    ) == {1: 1, 2: 0}


def test_scores_all_edge_case_rows(spark, classifier):
    scored = collect_records(
        classifier.classify(
            make_documents_df(spark, EDGE_CASE_ROWS).selectExpr("*", "'old' AS score")
        )
    )
    assert len(scored) == len(EDGE_CASE_ROWS) and preserves_other_columns(scored)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in scored
    )
    assert [row["score"] for row in scored if row["doc_id"] in (9001, 9002, 9003)] == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("labels", "accepted"), [([], 5), ([(0, 1)], 5), ([(3, 0)], 0)]
)
def test_handles_empty_or_single_class_labels(spark, labels, accepted):
    docs = make_documents_df(spark, ROWS[:5])
    assert (
        train_classifier(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
        .accepted(docs)
        .count()
        == accepted
    )


def test_trains_dictionaries_for_small_classes(spark):
    rows = [(x, generate_text(x, 60)) for x in range(400)] + [
        (x, TEXT_TRANSFORMS[3](generate_text(x, 40))) for x in range(400, 450)
    ]
    labels = spark.createDataFrame([(x, int(x < 400)) for x, _ in rows], LABEL_SCHEMA)
    dictionaries = train_classifier(make_documents_df(spark, rows), labels).dictionaries
    # Raw-content dictionaries have no ID, so a nonzero ID means the dictionary was trained.
    assert all(
        zstandard.ZstdCompressionDict(data).dict_id()
        for data in (dictionaries.good, dictionaries.bad)
    )


def test_uses_raw_content_for_class_too_small_to_train_on(spark):
    rows = [(x, generate_text(x, 60)) for x in range(50)] + [
        (x, TEXT_TRANSFORMS[3](generate_text(x, 30))) for x in (50, 51)
    ]
    labels = spark.createDataFrame([(x, int(x < 50)) for x, _ in rows], LABEL_SCHEMA)
    dictionaries = train_classifier(make_documents_df(spark, rows), labels).dictionaries
    assert all(text.encode() in dictionaries.bad for _, text in rows[50:])


def test_logistic_fit_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    values = rng.normal(0, 0.05, 20_000)
    is_good = rng.random(len(values)) < 1 / (1 + np.exp(-40 * values - 1))
    assert fit_logistic_curve(values, is_good) == pytest.approx((40, 1), rel=0.06)


def test_calibration_tolerates_compression_noise_in_short_texts():
    rng = np.random.default_rng(0)
    sizes = np.exp(rng.uniform(2, 8, 5000)).round()
    is_good = rng.random(5000) < 0.9
    savings = np.where(is_good, 0.05, -0.1) * sizes + rng.normal(0, 3, 5000)
    calibration = Calibration.fit(savings, sizes, is_good)
    short_log_odds, long_log_odds = calibration.log_odds(
        np.array([-1, -100]), np.array([10, 1000])
    )
    assert calibration.prior_bytes > 0 and short_log_odds > 1 and long_log_odds < -3
