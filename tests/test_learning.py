"""Validate the models against dense reference solutions, invariants and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.builders import (
    SESSION,
    lap,
    make_staged_laps,
    make_staged_samples,
    table,
    trace,
)
from tests.compare import collect_sorted_rows, run_sql, run_reference_query
from tracegap import keys
from tracegap.learning import (
    anomalies,
    corner_detection,
    lap_forecast,
    ratings,
    segment_types,
    wing_flap,
)
from tracegap.operators.solver import NotConvergedError
from tracegap.queries import inputs, learning


def reference_with_circuit(data_dir, name):
    calendar = run_sql(data_dir, "FROM session_calendar").to_pandas()
    return (
        run_reference_query(data_dir, name)
        .to_pandas()
        .merge(calendar, on=keys.SESSION_KEY, how="left")
    )


def test_ratings_match_dense_least_squares_solution(spark, data_dir):
    results = run_reference_query(data_dir, "official_gaps").to_pandas()
    drivers = pd.get_dummies(results.driver_code, dtype=float)
    sessions = pd.get_dummies(results.groupby(keys.SESSION_KEY).ngroup(), dtype=float)
    design = np.hstack([drivers, sessions])
    penalty = np.diag([1.0] * drivers.shape[1] + [0.0] * sessions.shape[1])
    target = 100 * np.log(results.lap_time_seconds)
    solution = np.linalg.solve(design.T @ design + penalty, design.T @ target)
    expected = dict(zip(drivers, 100 + solution))
    actual = collect_sorted_rows(learning.driver_pace_ratings(spark, data_dir))
    assert {code: index for code, _, index in actual} == pytest.approx(
        expected, abs=1e-7
    )
    assert {code: count for code, count, _ in actual} == drivers.sum().to_dict()


def test_ratings_raise_when_not_converged(spark):
    laps = make_staged_laps(spark, [lap("A", 1, 60.0), lap("B", 1, 61.0)])
    with pytest.raises(NotConvergedError):
        ratings.driver_pace_ratings(laps, max_iterations=0)


def test_track_evolution_matches_dense_ridge_solution(spark, data_dir):
    laps = run_reference_query(data_dir, "timed_laps").to_pandas()
    best_times = laps.groupby(keys.ENTRANT_KEY).lap_time_seconds.transform("min")
    is_dry = laps.compound.isin(["SOFT", "MEDIUM", "HARD"])
    laps = laps[is_dry & (laps.lap_time_seconds <= 1.07 * best_times)]
    laps = laps.dropna(subset=["lap_start_time_seconds", "tyre_life_laps"]).set_index(
        keys.ENTRANT_KEY
    )
    columns = [
        laps.lap_start_time_seconds / 3600,
        laps.tyre_life_laps,
        laps.compound == "MEDIUM",
    ]
    columns += [laps.compound == "HARD", 100 * np.log(laps.lap_time_seconds)]
    values = pd.DataFrame(np.column_stack(columns), laps.index)
    centred = values - values.groupby(keys.ENTRANT_KEY).transform("mean")

    fits = collect_sorted_rows(learning.track_evolution_fit(spark, data_dir))
    for fit, (season, rows) in zip(fits, centred.groupby("season"), strict=True):
        x = rows.to_numpy()[:, :4]
        y = rows.to_numpy()[:, 4]
        beta = np.linalg.solve(x.T @ x + 0.001 * np.eye(4), x.T @ y)
        rmse = np.sqrt(np.mean((y - x @ beta) ** 2))
        assert fit == pytest.approx((season, len(rows), *beta, rmse), abs=1e-9)


def test_loss_patterns_are_covariance_eigenvectors(spark, data_dir):
    poles = run_reference_query(data_dir, "pole_time").to_pandas()
    deltas = (
        reference_with_circuit(data_dir, "delta_to_pole")
        .merge(poles)
        .query("driver_code != pole_code")
    )
    grid_deltas = deltas.pivot_table(
        "delta_to_pole_seconds", ["circuit_id", *keys.ENTRANT_KEY], "grid_index"
    )
    circuits = grid_deltas[range(25, 501, 25)].dropna().groupby("circuit_id")

    actual = learning.loss_patterns(spark, data_dir).toPandas().sort_values("component")
    assert (
        set(actual.circuit_id)
        == {key for key, laps in circuits if len(laps) >= 4}
        != set()
    )
    for circuit, components in actual.groupby("circuit_id"):
        covariance = np.cov(
            np.diff(circuits.get_group(circuit), prepend=0), rowvar=False
        )
        variances = np.linalg.eigvalsh(covariance)[:-4:-1]
        loadings = np.stack(components.loadings)
        assert list(components.variance) == pytest.approx(variances)
        assert list(components.variance_share) == pytest.approx(
            variances / covariance.trace()
        )
        assert loadings @ covariance == pytest.approx(
            variances[:, None] * loadings, abs=1e-9
        )
        assert loadings @ loadings.T == pytest.approx(np.eye(3), abs=1e-9)
        assert (loadings.max(axis=1) >= -loadings.min(axis=1)).all()


def test_similar_laps_match_brute_force_nearest_neighbours(spark, data_dir):
    grid = reference_with_circuit(data_dir, "resample_to_grid")
    times = grid.pivot_table(
        "elapsed_seconds_at_grid", [*keys.ENTRANT_KEY, "circuit_id"], "grid_index"
    )
    times = times[range(10, 501, 10)].dropna().sort_index()
    profiles = times.div(times[500], axis=0)[times[500] > 0]

    expected = []
    for (*entrant, circuit), profile in profiles.iterrows():
        candidates = profiles.xs(circuit, level="circuit_id").drop(tuple(entrant))
        nearest = np.sort(np.linalg.norm(candidates - profile, axis=1))[:5]
        expected += [
            (*entrant, n + 1, pytest.approx(d, abs=1e-9)) for n, d in enumerate(nearest)
        ]
    actual = learning.similar_laps(spark, data_dir)
    assert (
        collect_sorted_rows(actual, *keys.ENTRANT_KEY, "place", "profile_distance")
        == expected
        != []
    )


def assert_valid_clusters(clustered):
    points = clustered[segment_types.SPEED_COLUMNS].to_numpy()
    clusters = clustered.groupby("segment_type")
    centroids = clusters[["centre_avg_kph", "centre_min_kph"]].first().to_numpy()
    assert list(clusters.groups) == list(
        range(1, min(5, len(np.unique(points, axis=0))) + 1)
    )
    assert centroids.tolist() == sorted(centroids.tolist())
    assert (
        np.abs(
            clusters[segment_types.SPEED_COLUMNS].mean().to_numpy() - centroids
        ).max()
        <= 0.5
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert sq_distances[
        range(len(points)), clustered.segment_type - 1
    ] == pytest.approx(sq_distances.min(axis=1))

    sorted_points = pd.DataFrame(sorted(points.tolist()))
    quintile_means = sorted_points.groupby(
        5 * np.arange(len(points)) // len(points)
    ).transform("mean")
    assert (
        sq_distances.min(axis=1).sum()
        <= 1.05 * ((sorted_points - quintile_means) ** 2).to_numpy().sum() + 1e-9
    )


@pytest.mark.parametrize(
    "points",
    [
        [(100, 90)] * 3,
        [(100, 90), (100, 90), (200, 10), (300, 5)],
        [(100, 90)] * 50 + [(101 + n, 90) for n in range(5)],
        [(100, n) for n in (0, 1, 20, 21, 40, 41, 60, 61, 80, 81)],
        [(n, n) for n in (0, 1, 50, 51, 100, 150, 200, 201)],
    ],
    ids=["one kind", "three kinds", "one dominant", "equal means", "uneven bands"],
)
def test_clustering_handles_degenerate_points(spark, points):
    df = spark.createDataFrame(
        pd.DataFrame(points, columns=segment_types.SPEED_COLUMNS, dtype=float)
    )
    centroids = segment_types.fit_centroids(df, 5)
    assert_valid_clusters(segment_types.assign_clusters(df, centroids).toPandas())


def test_forecasts_cover_held_out_season_and_match_or_beat_baseline(spark, data_dir):
    laps = reference_with_circuit(data_dir, "stage_laps").dropna(subset="lap_id")
    laps = laps.drop_duplicates(keys.LAP_KEY, keep=False).query("is_accurate == True")
    laps = laps.assign(ratio=laps.lap_time_seconds / laps.sector1_seconds).dropna(
        subset="ratio"
    )
    is_latest = laps.season == laps.season.max()
    training = laps[~is_latest]
    held_out = laps[is_latest].sort_values(keys.LAP_KEY)
    ratios = held_out.circuit_id.map(training.groupby("circuit_id").ratio.median())
    baseline = held_out.sector1_seconds * ratios.fillna(training.ratio.median())

    forecasts = (
        learning.predict_lap_time(spark, data_dir).toPandas().sort_values(keys.LAP_KEY)
    )
    assert (
        list(forecasts.baseline_seconds)
        == pytest.approx(list(baseline), abs=1e-9)
        != []
    )
    errors = forecasts[["predicted_seconds", "baseline_seconds"]].sub(
        forecasts.lap_time_seconds, axis=0
    )
    predicted_error, baseline_error = errors.abs().median()
    assert predicted_error <= baseline_error


def test_forecast_learns_driver_effect_from_few_laps(spark):
    def make_timed_lap(code, lap_number, seconds, season):
        return lap(
            code,
            lap_number,
            seconds,
            season=season,
            sector1_time_seconds=20.0,
            is_accurate=True,
        )

    lap_times = {"quick": 59.5, "slow": 60.5}
    laps = [
        make_timed_lap(code, n, seconds, 2024)
        for code, seconds in lap_times.items()
        for n in range(10)
    ]
    laps += [make_timed_lap(code, 1, 60.0, 2025) for code in lap_times]
    forecasts = lap_forecast.predict_lap_time(
        make_staged_laps(spark, laps), table(spark, "session_calendar", [])
    )
    predicted = dict(collect_sorted_rows(forecasts, "driver_code", "predicted_seconds"))
    assert 59.5 < predicted["quick"] < 59.99 and 60.01 < predicted["slow"] < 60.5


def test_forecast_does_not_leak_data_from_after_first_sector(spark, realistic_dir):
    laps = inputs.laps(spark, realistic_dir)
    calendar = inputs.load_calendar(spark, realistic_dir)
    factor = when(col("season") == laps.agg(F.max("season")).first()[0], 2).otherwise(1)
    future_columns = ["lap_time_seconds", "sector2_seconds", "sector3_seconds"]
    future_columns += ["speed_i2_kph", "speed_fl_kph", "speed_st_kph"]
    forecasts = [
        lap_forecast.predict_lap_time(df, calendar).toPandas().sort_values(keys.LAP_KEY)
        for df in (
            laps,
            laps.withColumns({name: col(name) * factor for name in future_columns}),
        )
    ]
    np.testing.assert_allclose(
        *[forecast.predicted_seconds for forecast in forecasts], rtol=1e-9
    )


def compute_auc(imputed):
    held_out = imputed.dropna(subset="drs_open")
    is_open = held_out.drs_open.astype(bool)
    ranks = held_out.open_probability.rank()
    return (ranks[is_open].mean() - (is_open.sum() + 1) / 2) / (~is_open).sum()


def test_drs_is_imputed_without_leaking_held_out_labels(spark, realistic_dir):
    samples = inputs.samples(spark, realistic_dir)
    calendar = inputs.load_calendar(spark, realistic_dir)
    is_latest = col("season") == samples.agg(F.max("season")).first()[0]

    def impute(samples, calendar):
        imputed = wing_flap.impute_drs(samples, calendar).toArrow().to_pandas()
        assert imputed.open_probability.between(0, 1).all()
        return imputed.sort_values([*keys.LAP_KEY, "sample_index"])

    imputed = impute(samples, calendar)
    trace_samples = run_reference_query(realistic_dir, "trace_samples").to_pandas()
    assert (
        len(imputed)
        == (
            trace_samples.drs.isna()
            | (trace_samples.season == trace_samples.season.max())
        ).sum()
    )
    assert compute_auc(imputed) >= 0.97
    assert compute_auc(impute(samples, calendar.where(~is_latest))) >= 0.9

    flipped_drs = when(is_latest, 19 - col("drs")).otherwise(col("drs"))
    flipped_imputed = impute(samples.withColumn("drs", flipped_drs), calendar)
    np.testing.assert_allclose(
        flipped_imputed.open_probability, imputed.open_probability, atol=1e-6
    )


def test_corners_are_detected_on_held_out_circuit(spark, realistic_dir):
    corners = inputs.load_corners(spark, realistic_dir)
    is_held_out = col("circuit_id") == 1
    samples = inputs.samples(spark, realistic_dir)
    calendar = inputs.load_calendar(spark, realistic_dir)
    detected = corner_detection.detect_corners(
        samples, calendar, corners.where(~is_held_out)
    ).where(is_held_out)
    mapped_corners = collect_sorted_rows(
        corners.where(is_held_out), "corner_number", "apex_m"
    )
    expected = [
        (number, pytest.approx(apex, abs=30), False) for number, apex in mapped_corners
    ]
    assert (
        collect_sorted_rows(detected, "corner_number", "apex_m", "is_mapped")
        == expected
    )


def test_corner_entry_and_exit_are_learned_from_brake_and_throttle(spark):
    rng = np.random.default_rng(4)
    samples = []
    corners = []
    distances = np.arange(5.0, 6000, 10)
    for circuit in range(1, 5):
        apexes = np.arange(410.0, 5600, 700)
        entries = apexes - rng.uniform(60, 220, 8)
        exits = apexes + rng.uniform(60, 220, 8)
        knots = np.column_stack([entries, apexes, exits])
        speeds = np.interp(distances, knots.ravel(), [280, 90, 280] * 8)
        for distance, speed, phase in zip(
            distances, speeds, np.searchsorted(knots.ravel(), distances) % 3
        ):
            pedals = {"brake": bool(phase == 1), "throttle": [100.0, 0.0, 50.0][phase]}
            samples += trace(
                "A",
                1,
                [(distance, distance / 50, speed)],
                round_number=circuit,
                **pedals,
            )
        corners += [
            dict(zip(("entry_m", "apex_m", "exit_m"), row), circuit_id=circuit)
            for row in knots
        ]
    calendar = [{**SESSION, "round_number": n, "circuit_id": n} for n in range(1, 5)]
    detected = corner_detection.detect_corners(
        make_staged_samples(spark, samples),
        table(spark, "session_calendar", calendar),
        table(spark, "corners", corners[:-8]),
    )
    predicted = np.array(
        collect_sorted_rows(
            detected.where("not is_mapped"), "entry_m", "apex_m", "exit_m"
        )
    )
    offsets = knots - knots[:, [1]]
    best_constant_error = np.abs(offsets - np.median(offsets, axis=0))[:, [0, 2]].mean()
    assert np.abs(predicted - knots)[:, [0, 2]].mean() < best_constant_error / 2


def test_anomaly_detection_returns_one_row_per_trace(spark, data_dir):
    findings = learning.anomalous_traces(spark, data_dir)
    assert (
        findings.count() == run_reference_query(data_dir, "sampling_profile").num_rows
    )


def test_injected_driver_mistakes_and_sensor_faults_are_detected(any_spark):
    rng = np.random.default_rng(9)
    distances = np.arange(10.0, 2000, 20)

    def simulate_lap(code, pace=1.0, anomaly_slice=slice(0), speed_factor=1.0):
        speeds = pace * (200 + 80 * np.sin(distances / 150)) + rng.normal(
            0, 2, len(distances)
        )
        speeds[anomaly_slice] *= speed_factor
        return trace(
            code, 1, zip(distances, (72 / speeds).cumsum(), speeds), throttle=60.0
        )

    samples = [
        row
        for n in range(40)
        for row in simulate_lap(f"ordinary {n}", rng.uniform(0.97, 1.03))
    ]
    samples += simulate_lap(
        "driver_mistake", anomaly_slice=slice(50, 56), speed_factor=0.6
    )
    samples += simulate_lap(
        "sensor_fault", anomaly_slice=slice(20, 21), speed_factor=3
    ) + simulate_lap("off_pace", 0.6)
    samples += trace("not_scored", 1, [(9000, 0, None)])
    samples += trace(
        "not_scored without a circuit", 1, [(10, 0, 100), (20, 1, 100)], season=1999
    )
    drift_overrides = {"driver_code": "driver_mistake with drift"}
    mistake_samples = [row for row in samples if row["driver_code"] == "driver_mistake"]
    samples += [
        {**row, **drift_overrides, "distance": 1.01 * row["distance"]}
        for row in mistake_samples
    ]
    scored = anomalies.anomalous_traces(
        make_staged_laps(any_spark, []),
        make_staged_samples(any_spark, samples),
        table(
            any_spark,
            "session_calendar",
            [{**SESSION, "session_id": 1, "circuit_id": 1}],
        ),
    )
    laps = scored.toPandas().set_index("driver_code")
    assert [code.split()[0] for code in laps.index] == list(laps.finding)
    scores = laps.anomaly_score
    assert scores.pop("driver_mistake with drift") == pytest.approx(
        scores["driver_mistake"]
    )
    assert set(scores.nlargest(2).index) == {"driver_mistake", "sensor_fault"}
    assert laps.worst_at_m["sensor_fault"] == distances[20]
    assert laps.worst_at_m["driver_mistake"] in distances[50:56]
