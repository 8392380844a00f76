"""Evaluate models on held-out flights against simple baselines, not by their coefficients."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tarmac.ml import evaluation, experiments
from tarmac.ml.convergence import fit_to_convergence
from tarmac.ml.features import NUMERIC_FEATURES, aggregate_examples
from tarmac.ml.forest import ForestModel, fit_forest, score_forest
from tarmac.ml.linear import LinearModel, fit_svm, score
from tarmac.ml.pipelines import try_load_model
from tarmac.ml.ranking import CANDIDATE_COLUMNS
from tarmac.ml.targets import CANCELLATION, DELAY, TARGETS
from tarmac.plans import train
from tarmac.queries import models, streams
from tarmac.queries.cleaning import CLEAN_FLIGHTS_SQL
from tarmac.runtime import create_summary_df
from tarmac.sources.dataset import flight_history
from tests.builders import column, flight, flights, collect_sorted_tuples
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def eligible(spark, data_dir):
    return {
        target: flight_history(spark, data_dir).where(target.is_eligible()).toPandas()
        for target in TARGETS
    }


@pytest.fixture(scope="module")
def two_carriers(spark):
    """Flights for two carriers, one always delayed and one never delayed, with no cancellations."""
    days = [f"2023-03-{day:02}" for day in range(1, 31)]
    delays = {"L": 9, "P": -9}
    return flights(
        spark,
        *(
            flight(day, OP_CARRIER=code, ARR_DELAY=delays[code])
            for day in days
            for code in delays
        ),
    )


def predict_carrier_baseline(train_pdf, test_pdf, label, threshold=0.5):
    """Predict 1 for carriers whose positive rate in the training set exceeds the threshold."""
    return (
        test_pdf.OP_CARRIER.map(train_pdf.groupby("OP_CARRIER")[label].mean())
        > threshold
    ).astype(int)


def count_correct_baseline_predictions(train_pdf, test_pdf):
    return (
        predict_carrier_baseline(train_pdf, test_pdf, "IS_DELAY") == test_pdf.IS_DELAY
    ).sum()


def assert_accuracy_near_carrier_baseline(
    train_pdf, test_pdf, prediction, label="IS_DELAY"
):
    test_pdf = test_pdf.dropna(subset=[prediction, label])
    assert len(test_pdf) >= 1000
    baseline_predictions = predict_carrier_baseline(train_pdf, test_pdf, "IS_DELAY")
    assert (test_pdf[prediction] == test_pdf[label]).mean() >= (
        baseline_predictions == test_pdf[label]
    ).mean() - 0.03


def assert_prediction_matches_margin_sign(
    scored_pdf, margin="MARGIN", prediction="PREDICTION"
):
    assert (
        scored_pdf[margin].isna()
        == scored_pdf[list(NUMERIC_FEATURES)].isna().any(axis=1)
    ).all()
    scored_pdf = scored_pdf.dropna(subset=[margin])
    carrier_dummies = pd.get_dummies(scored_pdf.OP_CARRIER, dummy_na=True)
    design_matrix = np.column_stack(
        [scored_pdf[list(NUMERIC_FEATURES)], carrier_dummies]
    ).astype(float)
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, scored_pdf[margin])[0],
        scored_pdf[margin],
        atol=1e-8,
    )
    assert (scored_pdf[prediction] == (scored_pdf[margin] > 0)).all()


def test_metrics_for_all_negative_predictions(spark):
    rows = [
        {"LABEL": 0, "PREDICTION": 0, "FLIGHTS": 3},
        {"LABEL": 1, "PREDICTION": 0, "FLIGHTS": 1},
    ]
    metrics = evaluation.evaluate(
        create_summary_df(spark, rows, "LABEL int, PREDICTION int, FLIGHTS long"),
        "test",
    )
    expected = {
        "ACCURACY": 0.75,
        "WEIGHTED_F1": 9 / 14,
        "MAJORITY_RATE": 0.75,
        "PRECISION": None,
        "RECALL": 0,
    }
    assert {name: metrics[name] for name in expected} == pytest.approx(expected)


def test_training_skips_untrainable_model_and_saves_trained_model(
    spark, two_carriers, tmp_path, job_log
):
    unsampled_targets = [replace(target, sample_fraction=1.0) for target in TARGETS]
    summary_df = train.train_models(two_carriers, str(tmp_path), unsampled_targets)
    assert collect_sorted_tuples(
        summary_df, "MODEL", "N_SAMPLE", "TRAINED", "ACCURACY"
    ) == [
        ("cancellation", 60, False, None),
        ("delay", 60, True, 1.0),
    ]
    assert "Skipped the cancellation model: all" in job_log.text
    assert 0 < job_log.text.count("delay model: prediction") <= train.PREVIEW_ROWS
    assert try_load_model(spark, train.model_path(str(tmp_path), DELAY))
    assert not try_load_model(spark, train.model_path(str(tmp_path), CANCELLATION))


def test_training_summary_is_consistent(spark, data_dir, eligible):
    summary_by_model = {
        row.MODEL: row for row in models.train_models_job(spark, data_dir).collect()
    }
    for target in TARGETS:
        row = summary_by_model[target.name]
        assert row.TRAINED and row.N_ELIGIBLE == len(eligible[target])
        expected_sizes = (row.N_ELIGIBLE * target.sample_fraction, row.N_SAMPLE / 5)
        for actual, expected in zip((row.N_SAMPLE, row.N_TEST), expected_sizes):
            assert abs(actual - expected) < 4 * expected**0.5
        assert row.TP + row.FP + row.FN + row.TN == row.N_TEST
        assert row.ACCURACY == pytest.approx((row.TP + row.TN) / row.N_TEST)


def test_models_round_trip_and_preserve_unscorable_rows(spark, two_carriers, tmp_path):
    examples = aggregate_examples(two_carriers, "IS_DELAY")
    linear = fit_svm(examples)
    forest = fit_forest(examples)
    replace(linear, intercept=99.0).save(spark, f"{tmp_path}/linear")
    linear.save(spark, f"{tmp_path}/linear")
    forest.save(spark, f"{tmp_path}/forest")
    unscorable_flight = flight(OP_CARRIER="z", DISTANCE=None)
    input_df = flights(
        spark,
        *(flight(OP_CARRIER=code) for code in (None, "L", "P", "new")),
        unscorable_flight,
    )

    assert LinearModel.load(spark, f"{tmp_path}/linear") == linear
    assert_same_rows(
        score_forest(input_df, ForestModel.load(spark, f"{tmp_path}/forest")),
        score_forest(input_df, forest),
    )
    for scored_df in (score(input_df, linear), score_forest(input_df, forest)):
        predictions = dict(collect_sorted_tuples(scored_df, "OP_CARRIER", "PREDICTION"))
        assert (predictions["L"], predictions["P"], predictions["z"]) == (1, 0, None)
        assert predictions[None] == predictions["new"] is not None
    assert set(column(score(input_df.drop("DISTANCE"), linear), "PREDICTION")) == {None}


# These corrupt model files are synthetic test data.
@pytest.mark.parametrize(
    "text",
    [
        "",
        "{",
        "[]",
        '{"coding": {"carriers": [], "numeric": []}, "weights": [1], "intercept": 0}',
    ],
)
def test_corrupt_model_is_logged_and_not_loaded(spark, tmp_path, job_log, text):
    (tmp_path / "model.txt").write_text(text)
    assert try_load_model(spark, str(tmp_path)) is None
    assert "No usable model" in job_log.text


def test_delay_model(spark, data_dir, eligible):
    scored_pdf = models.train_delay_model(spark, data_dir).toPandas()
    assert len(scored_pdf) == len(eligible[DELAY])
    assert_prediction_matches_margin_sign(scored_pdf)
    assert_accuracy_near_carrier_baseline(
        scored_pdf[scored_pdf.SPLIT == "train"],
        scored_pdf[scored_pdf.SPLIT == "test"],
        "PREDICTION",
    )


def test_cancellation_model(spark, data_dir, eligible):
    scored_pdf = models.train_cancellation_model(spark, data_dir).toPandas()
    assert len(scored_pdf) == len(eligible[CANCELLATION])
    assert_prediction_matches_margin_sign(scored_pdf)
    test_pdf = scored_pdf[scored_pdf.SPLIT == "test"]
    assert (test_pdf.PREDICTION == test_pdf.CANCELLED).mean() >= (
        test_pdf.CANCELLED == 0
    ).mean() - 0.01


def test_weighted_cancellation_model_balanced_accuracy(spark, data_dir, eligible):
    test_pdf = models.train_weighted_cancellation_model(spark, data_dir).toPandas()
    train_pdf = eligible[CANCELLATION].query("YEAR < YEAR.max()")
    assert len(test_pdf) + len(train_pdf) == len(eligible[CANCELLATION])
    assert_prediction_matches_margin_sign(test_pdf)

    def compute_balanced_accuracy(prediction):
        return (
            (prediction == test_pdf.CANCELLED).groupby(test_pdf.CANCELLED).mean().mean()
        )

    baseline_predictions = predict_carrier_baseline(
        train_pdf, test_pdf, "CANCELLED", train_pdf.CANCELLED.mean()
    )
    assert (
        compute_balanced_accuracy(test_pdf.PREDICTION)
        >= compute_balanced_accuracy(baseline_predictions) - 0.05
    )


def test_delay_forest(spark, data_dir, eligible):
    test_pdf = models.train_delay_forest(spark, data_dir).toPandas()
    assert (
        test_pdf.PROBABILITY.between(0, 1).all()
        and (test_pdf.PREDICTION == (test_pdf.PROBABILITY > 0.5)).all()
    )
    assert_accuracy_near_carrier_baseline(
        eligible[DELAY].query("YEAR < YEAR.max()"), test_pdf, "PREDICTION"
    )


def test_tuning_selects_most_accurate_reg_param(spark, data_dir, eligible):
    trials_pdf = models.tune_delay_model(spark, data_dir).toPandas()
    eligible_pdf = eligible[DELAY]
    n_correct = trials_pdf.groupby("REG_PARAM").N_CORRECT.sum()
    assert (
        len(trials_pdf) == 12
        and (trials_pdf.N_TRAIN + trials_pdf.N_TEST == len(eligible_pdf)).all()
    )
    assert (
        trials_pdf.IS_BEST
        == (trials_pdf.REG_PARAM == n_correct[n_correct == n_correct.max()].index.max())
    ).all()
    folds = eligible_pdf.groupby(eligible_pdf.DAYOFMONTH % 3)
    assert (trials_pdf.N_DELAYED == trials_pdf.FOLD.map(folds.IS_DELAY.sum())).all()
    n_baseline_correct = sum(
        count_correct_baseline_predictions(eligible_pdf.drop(test_pdf.index), test_pdf)
        for _, test_pdf in folds
    )
    assert n_correct.max() >= n_baseline_correct - 0.03 * len(eligible_pdf)


def test_backtest_trains_on_earlier_years_only(spark, data_dir, eligible):
    backtest_pdf = models.backtest_delay_model(spark, data_dir).toPandas()
    eligible_pdf = eligible[DELAY]
    holdout_pdf = eligible_pdf.query("YEAR > YEAR.min()")
    assert (
        backtest_pdf.N_TRAIN
        == backtest_pdf.YEAR.map(lambda year: (eligible_pdf.YEAR < year).sum())
    ).all()
    assert (
        backtest_pdf.set_index(["YEAR", "MONTH"]).N_TEST.to_dict()
        == holdout_pdf.groupby(["YEAR", "MONTH"]).size().to_dict()
    )
    n_baseline_correct = sum(
        count_correct_baseline_predictions(
            eligible_pdf[eligible_pdf.YEAR < year], test_pdf
        )
        for year, test_pdf in holdout_pdf.groupby("YEAR")
    )
    assert (
        backtest_pdf.ACCURACY * backtest_pdf.N_TEST
    ).sum() >= n_baseline_correct - 0.03 * len(holdout_pdf)


def test_experiments_handle_single_class_training_sets(spark, tmp_path):
    flights_df = flights(
        spark, flight("2022-01-01"), flight("2023-01-02", ARR_DELAY=5.0, CANCELLED=1)
    )
    assert collect_sorted_tuples(experiments.backtest(flights_df)) == [
        (2023, 1, 1, 1, 1, None, None, None)
    ]
    best_trials_df = experiments.cross_validate(flights_df)[0].where("IS_BEST")
    assert collect_sorted_tuples(best_trials_df, "REG_PARAM", "FOLD", "N_CORRECT") == [
        (1, 1, 1),
        (1, 2, 0),
    ]
    assert (
        experiments.compute_converged_weights(flights_df.where("YEAR = 2022")).count()
        == 0
    )
    for job in (train.train_balanced, train.train_forest):
        assert collect_sorted_tuples(
            job(flights_df, str(tmp_path)), "YEAR", "PREDICTION"
        ) == [(2023, None)]


def compute_svm_dual_bound(features, signed_labels, reg_param=0.1, num_steps=400):
    """Return a lower bound on the SVM objective: the dual objective at a feasible point found by gradient ascent."""
    signed_features = features * signed_labels[:, None]
    step_size = (
        reg_param / np.linalg.eigvalsh(features.T @ features / len(signed_labels))[-1]
    )

    def project_to_feasible_set(point):
        low, high = -100.0, 100.0
        for _ in range(50):
            mid = (low + high) / 2
            clipped = np.clip(point - mid * signed_labels, 0, 1)
            low, high = (
                (mid, high) if (clipped * signed_labels).sum() > 0 else (low, mid)
            )
        return clipped

    alpha = prev_alpha = np.zeros(len(signed_labels))
    for step in range(num_steps):
        lookahead = alpha + step / (step + 3) * (alpha - prev_alpha)
        weights = lookahead @ signed_features / len(signed_labels) / reg_param
        alpha, prev_alpha = (
            project_to_feasible_set(
                lookahead + step_size * (1 - signed_features @ weights)
            ),
            alpha,
        )
    return alpha.mean() - (
        (alpha @ signed_features / len(signed_labels)) ** 2
    ).sum() / (2 * reg_param)


def test_converged_objective_is_within_half_percent_of_minimum(
    spark, data_dir, eligible
):
    weights_pdf = (
        models.converged_delay_weights(spark, data_dir).toPandas().set_index("FEATURE")
    )
    eligible_pdf = eligible[DELAY]
    coefficients_pdf = weights_pdf.drop("INTERCEPT")
    features_pdf = (
        eligible_pdf[list(NUMERIC_FEATURES)]
        .join(pd.get_dummies(eligible_pdf.OP_CARRIER, "CARRIER", "="))
        .astype(float)
    )
    assert coefficients_pdf.FEATURE_MEAN.to_dict() == pytest.approx(
        features_pdf.mean().to_dict()
    )
    assert coefficients_pdf.FEATURE_STD.to_dict() == pytest.approx(
        features_pdf.std().to_dict()
    )

    scaled_features = ((features_pdf - features_pdf.mean()) / features_pdf.std())[
        coefficients_pdf.index
    ].to_numpy()
    signed_labels = eligible_pdf.IS_DELAY.to_numpy() * 2.0 - 1
    margins = (
        scaled_features @ coefficients_pdf.WEIGHT.to_numpy()
        + weights_pdf.WEIGHT["INTERCEPT"]
    )
    primal_objective = (
        np.maximum(1 - signed_labels * margins, 0).mean()
        + 0.05 * (coefficients_pdf.WEIGHT**2).sum()
    )
    assert primal_objective <= 1.005 * compute_svm_dual_bound(
        scaled_features, signed_labels
    )


def test_fit_converges_to_known_optimum_on_separable_data(two_carriers):
    model = fit_to_convergence(
        aggregate_examples(two_carriers, "IS_DELAY"), tolerance=1e-4
    )
    weights = {
        slot.name: weight for slot, weight in zip(model.coding.slots, model.weights)
    }
    # The minimum-norm solution with a margin of 1 for every flight gives both carrier indicators the same magnitude.
    expected_weight = 0.5 * (60 / 59) ** 0.5
    assert (weights["CARRIER=L"], weights["CARRIER=P"]) == pytest.approx(
        (expected_weight, -expected_weight), abs=0.01
    )
    assert weights["MONTH"] == weights["DISTANCE"] == 0


def test_fit_with_constant_features_predicts_majority_class(spark):
    model = fit_to_convergence(
        aggregate_examples(
            flights(spark, flight(), flight(), flight(ARR_DELAY=1.0)), "IS_DELAY"
        )
    )
    assert model.weights == (0,) * 5 and model.intercept == pytest.approx(-1, abs=0.01)


def test_fit_raises_when_not_converged_within_max_passes(two_carriers):
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_to_convergence(aggregate_examples(two_carriers, "IS_DELAY"), max_passes=1)


def test_scores_all_new_flights_and_ranks_by_delay_risk(
    spark, data_dir, duck, eligible
):
    scored_df = models.score_new_flights(spark, data_dir)
    input_cols = scored_df.columns[:-4]
    assert_same_rows(
        scored_df.select(input_cols),
        duck.sql(f"SELECT {', '.join(input_cols)} FROM ({CLEAN_FLIGHTS_SQL})"),
    )
    scored_pdf = scored_df.toPandas()
    for target in TARGETS:
        assert_prediction_matches_margin_sign(
            scored_pdf, target.margin, target.prediction
        )
    assert_accuracy_near_carrier_baseline(eligible[DELAY], scored_pdf, DELAY.prediction)

    candidates_pdf = (
        scored_pdf[[*CANDIDATE_COLUMNS, DELAY.margin]].dropna().drop_duplicates()
    )
    ranked_by_date = candidates_pdf.sort_values(
        [DELAY.margin, *CANDIDATE_COLUMNS], ascending=[False] + [True] * 6
    ).groupby("FL_DATE")
    assert [
        row[:-1]
        for row in collect_sorted_tuples(models.likely_delayed_flights(spark, data_dir))
    ] == [
        (day, rank, len(group), *row[1:-1])
        for day, group in ranked_by_date
        for rank, row in enumerate(group.head(10).itertuples(index=False), 1)
    ]


def test_streaming_delay_predictions_match_batch(
    spark, data_dir, duck, eligible, tmp_path
):
    scored_df = streams.stream_score_delay(spark, data_dir)
    events_df = scored_df.drop(DELAY.prediction)
    assert_same_rows(events_df, duck.sql(streams.DECODED_EVENTS_SQL))
    model = train.train_on_full_dataset(
        flight_history(spark, data_dir), str(tmp_path), DELAY
    )
    assert_same_rows(
        scored_df, score(events_df, model, prediction=DELAY.prediction).drop("MARGIN")
    )
    scored_pdf = scored_df.toPandas()
    assert_accuracy_near_carrier_baseline(
        eligible[DELAY], scored_pdf, DELAY.prediction, "IS_DELAY_ACTUAL"
    )

    monthly_stats_df = streams.speed_layer_job(spark, data_dir)
    count_cols = ["N_EVENTS", "N_PREDICTED", "N_PREDICTED_DELAYED"]
    assert_same_rows(
        monthly_stats_df.drop(*count_cols), duck.sql(streams.LIVE_MONTHLY_STATS_SQL)
    )
    assert (
        monthly_stats_df.toPandas()[count_cols].sum().tolist()
        == scored_pdf[DELAY.prediction].agg(["size", "count", "sum"]).tolist()
    )


def test_streaming_cancellation_scores(spark, data_dir, duck):
    scored_pdf = streams.stream_score_cancellation(spark, data_dir).toPandas()
    assert [(len(scored_pdf),)] == duck.sql(
        "SELECT count(*) FROM live_messages"
    ).fetchall()
    assert_prediction_matches_margin_sign(
        scored_pdf, prediction=CANCELLATION.prediction
    )
    labelled_pdf = scored_pdf[scored_pdf.CANCELLED.isin([0, 1])].dropna(
        subset=["MARGIN"]
    )
    assert (labelled_pdf.PREDICTED_CANCELLED == labelled_pdf.CANCELLED).mean() >= (
        labelled_pdf.CANCELLED == 0
    ).mean() - 0.01
