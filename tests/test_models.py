"""Test models for held-out performance, agreement with brute force, and data leakage."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from marketloom import Warehouse
from marketloom.models import bad_ticks, clustering, industry, volume
from marketloom.plans import models
from marketloom.sources.catalog import ENTITIES, RAW_BARS
from tests.builders import day, frame, prices, raw_bar, series
from tests.comparison import as_tuples, assert_matches_sql, assert_rows_equal


def standardise_features(features_pdf):
    log_features = np.log(features_pdf[list(clustering.CLUSTER_FEATURES)].to_numpy())
    return (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)


def within_cluster_sum_of_squares(points, labels):
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def test_clustering_matches_brute_force_optimum(spark, tiny_market):
    clusters_pdf = models.cluster_tickers(spark, tiny_market).toPandas()
    points = standardise_features(clusters_pdf)
    assignments = itertools.product(
        [0], range(2), range(3), *[range(4)] * (len(points) - 3)
    )
    min_cost = min(
        within_cluster_sum_of_squares(points, np.array(labels))
        for labels in assignments
    )
    assert within_cluster_sum_of_squares(
        points, clusters_pdf["cluster"].to_numpy()
    ) == pytest.approx(min_cost)


@pytest.mark.parametrize("market", ["large_market", "odd_market"])
def test_tickers_are_assigned_to_nearest_centroid(spark, request, market):
    data_dir = request.getfixturevalue(market)
    clusters_df = models.cluster_tickers(spark, data_dir)
    assert_matches_sql(
        clusters_df.drop("cluster"), models.TICKER_FEATURES_SQL, data_dir
    )
    clusters_pdf = clusters_df.toPandas()
    points = standardise_features(clusters_pdf)
    labels = clusters_pdf["cluster"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99


@pytest.mark.parametrize(
    "volumes",
    [[5, 5, 5], [5, 5, 9, 9], [10**6, 10**6 + 1, 10**6 + 2, 10**6 + 2, 10**15]],
)
def test_cluster_count_is_capped_at_distinct_point_count(spark, volumes):
    histories = [
        series(f"T{index}", adj_close=[1, 2] * 11, volume=[daily_volume] * 22)
        for index, daily_volume in enumerate(volumes)
    ]
    rows = (
        clustering.cluster_tickers(prices(spark, *histories))
        .select("avg_volume", "cluster")
        .distinct()
        .collect()
    )
    assert sorted(row.cluster for row in rows) == list(range(len(set(volumes))))


def test_clustering_raises_when_not_converged(spark, tiny_market, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    monkeypatch.setattr(clustering, "GRID_REACH", 0.0)
    with pytest.raises(RuntimeError, match="not converged"):
        models.cluster_tickers(spark, tiny_market)


def test_volume_forecast_beats_previous_day_baseline(spark, sample_market):
    forecast_df = models.forecast_volume(spark, sample_market)
    assert_matches_sql(
        forecast_df.drop("predicted_log_volume"),
        models.HELD_OUT_VOLUMES_SQL,
        sample_market,
    )
    pdf = forecast_df.toPandas()
    error = np.linalg.norm(pdf["predicted_log_volume"] - pdf["log_volume"])
    assert error < 0.95 * np.linalg.norm(pdf["prior_log_volume"] - pdf["log_volume"])


def test_surge_probabilities_beat_base_rate(spark, sample_market):
    predictions_df = models.predict_volume_surge(spark, sample_market)
    assert_matches_sql(
        predictions_df.drop("probability"), models.HELD_OUT_SURGES_SQL, sample_market
    )
    pdf = predictions_df.toPandas()
    assert pdf["probability"].between(0, 1).all()
    assert ((pdf["probability"] - pdf["surged"]) ** 2).mean() < 0.92 * pdf[
        "surged"
    ].var(ddof=0)


@pytest.mark.parametrize("model", [volume.forecast_volume, volume.predict_volume_surge])
def test_volume_model_has_no_same_day_leakage(spark, odd_market, model):
    prices_df = Warehouse(spark, odd_market).prices()
    perturbed_df = prices_df.withColumn(
        "volume", col("volume") * when(col("dt") >= "2025-10-15", 50).otherwise(1)
    )
    results = [
        model(df, "2025-10-01").where(col("dt") <= "2025-10-15")
        for df in (prices_df, perturbed_df)
    ]
    expected_df, actual_df = (
        result_df.select("ticker", "dt", result_df.columns[-1]) for result_df in results
    )
    assert_rows_equal(actual_df, as_tuples(expected_df))


@pytest.mark.parametrize("model", [volume.forecast_volume, volume.predict_volume_surge])
@pytest.mark.parametrize("cutoff", [0, 21, 30])
def test_volume_model_handles_small_or_empty_training_set(spark, model, cutoff):
    prices_df = prices(spark, series("A", volume=[100] * 35 + [10**18, 1, 5]))
    predictions = [row[-1] for row in model(prices_df, day(cutoff)).collect()]
    assert len(predictions) == 38 - max(cutoff, 20) and np.isfinite(predictions).all()


def test_industry_inference_beats_majority_class_baseline(spark, large_market):
    predictions_df = models.infer_industry(spark, large_market)
    assert_matches_sql(
        predictions_df.drop("predicted_industry"),
        models.COMPANIES_WITH_HISTORY_SQL,
        large_market,
    )
    pdf = predictions_df.toPandas()
    labelled_pdf = pdf.dropna(subset="industry")
    assert set(pdf["predicted_industry"]) <= set(labelled_pdf["industry"])
    baseline_accuracy = labelled_pdf["industry"].value_counts(normalize=True).max()
    assert (
        labelled_pdf["predicted_industry"] == labelled_pdf["industry"]
    ).mean() > baseline_accuracy + 0.4


def test_industry_inference_has_no_label_leakage(spark, odd_market):
    source = Warehouse(spark, odd_market)
    predictions = set()
    for label in ("Semi", "Banks", "Its own", None):
        industry_col = when(col("cik") == 5, label).otherwise(col("industry"))
        predictions_df = industry.infer_industry(
            source.prices(), source.read(ENTITIES).withColumn("industry", industry_col)
        )
        predictions.add(
            predictions_df.where(col("cik") == 5).first().predicted_industry
        )
    assert len(predictions) == 1 and None not in predictions


def test_industry_inference_falls_back_to_other_labels_without_date_overlap(spark):
    prices_df = prices(
        spark,
        series("A", adj_close=[1, 2, 1]),
        series("B", days=[10, 11, 12], adj_close=[1, 1, 1]),
    )
    entities_df = frame(spark, ENTITIES, [(1, "A", None, "Semi"), (2, "B")])
    predictions_df = industry.infer_industry(prices_df, entities_df, min_returns=2)
    assert_rows_equal(predictions_df, [(1, "A", "Semi", None), (2, "B", None, "Semi")])


@pytest.mark.parametrize(
    "newest",
    [
        ("unconfirmed_close", dict.fromkeys(["open", "high", "low", "close"], 100)),
        (
            "unconfirmed_close",
            dict.fromkeys(["open", "high", "low", "close", "adjclose"], 0.01),
        ),
        ("wild_adj_close", {"adjclose": 100}),
        (None, dict.fromkeys(["open", "high", "low", "close", "adjclose"], 0.25)),
    ],
    ids=["newest too high", "newest too low", "newest misadjusted", "newest split"],
)
def test_bad_tick_detection_flags_only_injected_errors(spark, newest):
    # Synthetic history with a crash and a stock split. Errors are injected only into the landed copy.
    rng, close, bars = random.Random(4), 50.0, []
    for offset in range(300):
        open_price = close * (0.5 if offset == 270 else 1)
        close = open_price * rng.uniform(0.98, 1.02) * (0.6 if offset == 280 else 1)
        high = max(open_price, close) * 1.004
        low = min(open_price, close) * 0.996
        daily_volume = rng.randrange(900, 1500) * (12 if offset == 280 else 1)
        bars.append(
            {
                "open": open_price,
                "high": high,
                "low": low,
                "close": close,
                "volume": daily_volume,
            }
        )
        bars[-1]["adjclose"] = close * (0.5 if offset < 270 else 1)
    stored_bars = [
        {"ticker": "A", "dt": day(index), "adj_close": bar["adjclose"], **bar}
        for index, bar in enumerate(bars[:200])
    ]
    injected_errors = {
        100: ("wild_open", {"open": 100}),
        210: ("wild_high", {"high": 10}),
        220: ("wild_low", {"low": 0.1}),
        230: ("wild_close", dict.fromkeys(["open", "high", "low", "close"], 2)),
        240: ("wild_volume", {"volume": 1000}),
        250: ("bad_volumes", {"volume": -1}),
        260: ("out_of_range", {"high": 0.97}),
        290: ("wild_adj_close", {"adjclose": 100}),
        299: newest,
    }
    for offset, (_, factors) in injected_errors.items():
        bars[offset] |= {
            name: bars[offset][name] * factor for name, factor in factors.items()
        }
    landed_bars = [
        raw_bar("a.parquet", 0, str(day(offset)), **bar)
        for offset, bar in enumerate(bars)
    ]

    flagged_df = bad_ticks.detect_bad_ticks(
        frame(spark, RAW_BARS, landed_bars * 2), prices(spark, stored_bars)
    )
    expected = [
        (day(offset), reason)
        for offset, (reason, _) in injected_errors.items()
        if reason
    ]
    assert_rows_equal(flagged_df.select("dt", "reason"), expected)


@pytest.mark.parametrize(
    "name", ["cluster_tickers", "forecast_volume", "infer_industry", "detect_bad_ticks"]
)
def test_models_return_no_rows_for_empty_input(spark, empty_market, name):
    assert_rows_equal(getattr(models, name)(spark, empty_market), [])
