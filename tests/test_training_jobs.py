"""Test training jobs against NumPy for fixed initialization and against invariants for random initialization."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from millwatch import PI, PLC, ModelError
from millwatch.operators.machine_models import fit_per_machine
from millwatch.operators.scoring import score
from millwatch.operators.training import fit, fit_on_sample
from millwatch.plans import scoring, training
from millwatch.sources.registry import Registry
from millwatch.sources.tables import read_table
from tests import brute_force as plain
from tests.compare import assert_same_rows
from tests.plants import Plant, make_plc_payload


def history(plant) -> np.ndarray:
    return plain.to_matrix(plain.landed_vectors(plant.rows("plc_readings")))


def load_saved_model(spark, output_dir, name):
    return Registry(spark, f"{output_dir}/models").load(name)


def assert_valid_model(
    rows,
    points,
    k,
    columns=("cluster_no", "center", "n_points", "threshold"),
    max_gain=0.02,
):
    """Assert that cluster statistics are correct and another iteration barely reduces cost. Return the centers."""
    centers = [row.center for row in sorted(rows, key=lambda row: row.cluster_no)]
    expected = plain.clusters(points, centers)
    assert len(centers) == k
    assert_same_rows(
        [[row[name] for name in columns] for row in rows],
        [row[: len(columns)] for row in expected],
    )
    assert all(n_points > 0 for _, _, n_points, _ in expected)
    assert plain.cost(points, plain.update_centers(points, centers)) >= (
        1 - max_gain
    ) * plain.cost(points, centers)
    return centers


def count_anomalies_per_cluster(points, centers, threshold) -> list[int]:
    return [
        int((distances > 3 * threshold).sum())
        for distances in plain.cluster_distances(points, centers)
    ]


def test_training_from_documents(spark, plant, tmp_path):
    points = plain.document_vectors(plant.rows("plc_documents"))
    rows = training.train_plc_model(
        spark, plant.dir, output_dir=str(tmp_path)
    ).collect()
    centers = assert_valid_model(rows, points, 6)
    assert {row.n_trained for row in rows} == {len(points)}
    assert load_saved_model(spark, tmp_path, "plc_live").centers == centers
    (threshold_file,) = (tmp_path / "thresholds").glob("*.parquet")
    assert_same_rows(
        spark.read.parquet(str(threshold_file)),
        [(r.cluster_no, r.n_points, r.threshold) for r in rows],
    )


def test_retraining_replaces_only_target_model(spark, plant):
    points = plain.document_vectors(plant.rows("plc_documents"))
    centers, _ = plain.lloyd(points, plant.model("plc_live").centers, 20)
    other_models = plant.sql(
        """SELECT model_name, cluster_no, center, threshold
        FROM model_centers FULL JOIN model_thresholds USING (model_name, cluster_no) WHERE model_name != 'plc_live'"""
    )
    retrained = [
        ("plc_live", cluster_no, center, threshold)
        for cluster_no, center, _, threshold in plain.clusters(points, centers)
    ]
    assert_same_rows(
        training.retrain_and_replace_model(spark, plant.dir),
        other_models.fetchall() + retrained,
    )


def test_retraining_overflow_preserves_previous_model(spark, tmp_path):
    documents = [
        (i, f"{i}.json", make_plc_payload(1, [value] * 6))
        for i, value in enumerate([1e200, -1e200, 3e200])
    ]
    plant = Plant.build(tmp_path / "plant", plc_documents=documents)
    with pytest.raises(ModelError, match="too large"), np.errstate(over="ignore"):
        training.retrain_and_replace_model(spark, plant.dir, output_dir=str(tmp_path))
    assert load_saved_model(spark, tmp_path, "plc_live") == plant.model("plc_live")


def test_kmeans_with_fixed_initialization(spark, plant, tmp_path):
    points = history(plant)
    centers, n_iterations = plain.lloyd(points, plain.first_distinct(points, 6), 20)
    result = training.kmeans_from_fixed_start(
        spark, plant.dir, output_dir=str(tmp_path)
    )
    assert_same_rows(
        result, [(*row, n_iterations) for row in plain.clusters(points, centers)]
    )
    assert np.allclose(
        load_saved_model(spark, tmp_path, "plc_fixed_start").centers, centers
    )


def test_convergence_trace(spark, plant):
    points = history(plant)
    centers = plant.model("plc_fine").centers
    previous_labels = -1
    expected = []
    for iteration in range(1, 11):
        labels = plain.nearest(points, centers)[0]
        new_centers = plain.update_centers(points, centers)
        max_shift = float(np.linalg.norm(new_centers - centers, axis=1).max())
        expected.append(
            (
                iteration,
                plain.cost(points, centers),
                int((labels != previous_labels).sum()),
                max_shift,
            )
        )
        centers, previous_labels = new_centers, labels
    assert_same_rows(training.kmeans_convergence_trace(spark, plant.dir), expected)


def test_farthest_first_initialization(spark, plant):
    rows = plain.landed_vectors(plant.rows("plc_readings"))
    points, seeds = plain.to_matrix(rows), [(0, None)]
    while len(seeds) < 8:
        _, distances = plain.nearest(points, [points[i] for i, _ in seeds])
        seeds.append((distances.argmax(), float(distances.max())))
    clusters = plain.clusters(points, [points[i] for i, _ in seeds])
    expected = [
        (cluster_no, rows[i].reading_id, center, distance, n)
        for (i, distance), (cluster_no, center, n, _) in zip(seeds, clusters)
    ]
    assert_same_rows(training.farthest_first_centers(spark, plant.dir), expected)


def test_trimmed_retraining(spark, plant):
    points, centers = history(plant), plant.model("plc_live").centers

    def assign_and_flag_inliers():
        labels, distances = plain.nearest(points, centers)
        distances[distances < 1e-9] = 0
        mean_distances = {
            label: distances[labels == label].mean() for label in set(labels)
        }
        return (
            labels,
            distances,
            distances <= 3 * np.array([mean_distances[label] for label in labels]),
        )

    for _ in range(5):
        centers = plain.update_centers(
            points, centers, keep=assign_and_flag_inliers()[2]
        )
    labels, distances, is_inlier = assign_and_flag_inliers()
    expected = []
    for label, center in enumerate(centers.tolist()):
        inlier_distances = distances[(labels == label) & is_inlier]
        expected.append(
            (
                label,
                center,
                int((labels == label).sum()),
                len(inlier_distances),
                plain.mean_or_none(inlier_distances),
            )
        )
    assert_same_rows(training.trimmed_retrain(spark, plant.dir), expected)


def machine_models(plant, n_iterations):
    usable_readings = plain.landed_vectors(plant.rows("plc_readings"))
    deduplicated = {
        row.reading_id: row for row in usable_readings if row.machine_id is not None
    }
    for machine_id, rows in plain.group_by(
        deduplicated.values(), lambda row: row.machine_id
    ).items():
        points = plain.to_matrix(rows)
        centers, _ = plain.lloyd(
            points, plain.first_distinct(points, 3), n_iterations, tolerance=-1
        )
        yield from ((machine_id, *row) for row in plain.clusters(points, centers))


def test_per_machine_models(spark, plant):
    assert_same_rows(
        training.per_machine_kmeans(spark, plant.dir), machine_models(plant, 10)
    )


def test_per_machine_model_anomalies(spark, plant):
    models = plain.group_by(machine_models(plant, 10), lambda row: row[0])
    expected = set()
    for row in plain.landed_vectors(plant.rows("plc_readings")):
        if row.machine_id is not None:
            (cluster_no,), (distance,) = plain.nearest(
                [row.vector], [cluster[2] for cluster in models[row.machine_id]]
            )
            threshold = models[row.machine_id][cluster_no][4]
            if distance > max(3 * threshold, 1e-9):
                expected.add(
                    (
                        row.reading_id,
                        row.machine_id,
                        int(cluster_no),
                        float(distance),
                        threshold,
                    )
                )
    assert expected
    assert_same_rows(scoring.machine_model_anomalies(spark, plant.dir), expected)


@pytest.mark.parametrize("max_task_rows, max_broadcast_machines", [(200, 10), (0, 0)])
def test_machine_models_match_reference_above_task_row_limit(
    spark, awkward_plant, max_task_rows, max_broadcast_machines
):
    readings_df = read_table(spark, awkward_plant.dir, "plc_readings")
    result = fit_per_machine(
        readings_df, PLC.features, 3, 2, max_task_rows, max_broadcast_machines
    )
    assert_same_rows(result, machine_models(awkward_plant, 2))


def test_cluster_count_selection(spark, plant, tmp_path):
    points = history(plant)
    rows = training.choose_cluster_count(
        spark, plant.dir, output_dir=str(tmp_path)
    ).collect()
    by_k = plain.group_by(rows, lambda row: row.k)
    centers = {
        k: assert_valid_model(by_k[k], points, k, ("cluster_no", "center", "n_points"))
        for k in range(2, 11)
    }
    costs = {k: plain.cost(points, centers[k]) for k in centers}
    chosen_k = min(k for k in costs if costs[k] <= 1.25 * min(costs.values()))
    summaries = {(row.k, row.model_cost, row.is_chosen, row.n_trained) for row in rows}
    assert_same_rows(
        summaries, [(k, cost, k == chosen_k, len(points)) for k, cost in costs.items()]
    )
    assert (
        load_saved_model(spark, tmp_path, "plc_chosen_count").centers
        == centers[chosen_k]
    )


def test_selects_lowest_cost_initialization(spark, plant, tmp_path):
    points = history(plant)
    rows = training.train_best_of_starts(
        spark, plant.dir, output_dir=str(tmp_path)
    ).collect()
    runs = plain.group_by(rows, lambda row: row.start_no)
    assert sorted(runs) == [1, 2, 3, 4, 5]
    for run_rows in runs.values():
        centers = assert_valid_model(run_rows, points, 6)
        assert [row.n_anomalies for row in run_rows] == count_anomalies_per_cluster(
            points, centers, run_rows[0].threshold
        )
        assert run_rows[0].model_cost == pytest.approx(plain.cost(points, centers))
    best_rows = [row for row in rows if row.is_best]
    assert {row.model_cost for row in best_rows} == {
        min(row.model_cost for row in rows)
    }
    assert load_saved_model(spark, tmp_path, "plc_best_start").centers == [
        row.center for row in best_rows
    ]


def test_standardized_model_scoring_matches_training(spark, plant, tmp_path):
    raw = history(plant)
    points = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    rows = training.train_standardized_model(
        spark, plant.dir, output_dir=str(tmp_path)
    ).collect()
    centers = assert_valid_model(rows, points, 6)
    assert np.allclose(
        [rows[0].feature_means, rows[0].feature_stddevs],
        [raw.mean(axis=0), raw.std(axis=0)],
    )
    assert [row.n_anomalies for row in rows] == count_anomalies_per_cluster(
        points, centers, rows[0].threshold
    )

    model = load_saved_model(spark, tmp_path, "plc_standardized")
    scored_df = score(read_table(spark, plant.dir, "plc_readings"), model, PLC.features)
    assert scored_df.filter("is_anomaly").count() == sum(
        row.n_anomalies for row in rows
    )


def test_pi_model(spark, plant, tmp_path):
    points = plain.to_matrix(
        plain.landed_vectors(plant.rows("pi_readings"), PI.features)
    )
    rows = training.train_pi_model(spark, plant.dir, output_dir=str(tmp_path)).collect()
    centers = assert_valid_model(rows, points, 4)
    assert load_saved_model(spark, tmp_path, "pi_live").centers == centers


def test_training_on_sample(spark, plant):
    points = history(plant)
    rows = training.train_on_sample(spark, plant.dir).collect()
    assert_valid_model(rows, points, 6, max_gain=0.05)
    fraction = min(1, max(0.1, 5000 / len(points)))
    assert rows[0].n_readings == len(points)
    assert (
        abs(rows[0].n_sampled - fraction * len(points))
        <= 5 * (len(points) * fraction * (1 - fraction)) ** 0.5
    )


def test_centers_are_fitted_on_sample_despite_outliers(spark, monkeypatch):
    points_df = spark.range(0, 4000, 1, 2).selectExpr(
        "IF(id < 12, 1e6D, double(id % 2 * 100 + id % 97 / 10)) AS x"
    )
    fit_results = []

    def spy_fit(*args, **kwargs):
        fit_results.append(fit(*args, **kwargs))
        return fit_results[-1]

    monkeypatch.setattr("millwatch.operators.training.fit", spy_fit)
    fitted, n_sampled = fit_on_sample(points_df, 3, min_rows=0)
    assert n_sampled == fit_results[-1].n_points < 500 and fitted.n_points == 4000
    assert (
        np.array_equal(fitted.centers, fit_results[-1].centers)
        and fitted.max_shift > 0.01
    )
    assert plain.cost(points_df.collect(), fitted.next_centers) >= 0.95 * fitted.cost


def test_raises_when_no_sample_is_representative(spark):
    wide_df = spark.range(0, 2000, 1, 2).selectExpr(
        *(f"randn({axis}) AS x{axis}" for axis in range(20))
    )
    with pytest.raises(ModelError, match="larger fraction"):
        fit_on_sample(wide_df, 1, fraction=0.002, min_rows=0)


def test_training_converges_or_logs_warning(spark, monkeypatch, caplog):
    points_df = spark.range(0, 1000, 1, 2).selectExpr("double(id) AS x")
    assert (
        fit(points_df, 5, max_rounds=0).sure_saving > 0
        and "another would save" in caplog.text
    )
    monkeypatch.setattr("millwatch.operators.training._FIRST_ROUNDS", 0)
    fitted = fit(points_df, 5)
    assert fitted.sure_saving <= 0.002 * fitted.cost


def test_candidate_is_released_only_if_better_on_holdout(spark, plant, tmp_path):
    rows = training.retrain_validate_release(
        spark, plant.dir, output_dir=str(tmp_path)
    ).collect()
    for sensor, actual in ((PLC, rows[:2]), (PI, rows[2:])):
        stored = plant.model(f"{sensor.name}_live")
        timestamped = [
            r
            for r in plain.landed_vectors(
                plant.rows(f"{sensor.name}_readings"), sensor.features
            )
            if r.read_at
        ]
        points = plain.to_matrix(timestamped)
        is_test = np.array(
            [row.read_at >= datetime(2025, 3, 24) for row in timestamped]
        )
        centers, _ = plain.lloyd(points[~is_test], stored.centers, 20)
        models = [
            (stored.centers, stored.thresholds[0]),
            (centers, plain.clusters(points[~is_test], centers)[0][3]),
        ]
        metrics = []
        for model_centers, threshold in models:
            distances = plain.nearest(points, model_centers)[1]
            is_anomaly = distances > 3 * threshold
            test_mean = plain.mean_or_none(distances[is_test])
            metrics.append(
                (
                    threshold,
                    int(is_test.sum()),
                    test_mean,
                    int(is_anomaly[is_test].sum()),
                    int(is_anomaly.sum()),
                )
            )
        baseline, candidate = metrics
        is_better = bool(
            is_test.any() and candidate[2] < baseline[2] and candidate[3] <= baseline[3]
        )
        assert_same_rows(
            actual,
            [
                (stored.name, "stored", *baseline, not is_better),
                (stored.name, "candidate", *candidate, is_better),
            ],
        )
        assert np.allclose(
            load_saved_model(spark, tmp_path, stored.name).centers, models[is_better][0]
        )
        assert (
            spark.read.parquet(str(tmp_path / f"{sensor.name}_anomalies")).count()
            == metrics[is_better][4]
        )
    assert load_saved_model(spark, tmp_path, "plc_candidate") == plant.model(
        "plc_candidate"
    )


def test_holdout_split_defaults_to_march_24(spark, sample_plant):
    assert_holdout_results(
        training.holdout_validation(spark, sample_plant.dir).collect(),
        sample_plant,
        datetime(2025, 3, 24),
    )


def test_holdout_validation(spark, plant):
    split_time = datetime(2025, 3, 15)
    assert_holdout_results(
        training.holdout_validation(spark, plant.dir, test_from=split_time).collect(),
        plant,
        split_time,
    )


def assert_holdout_results(rows, plant, split_time):
    timestamped = [
        row for row in plain.landed_vectors(plant.rows("plc_readings")) if row.read_at
    ]
    train, test = (
        plain.to_matrix(
            row for row in timestamped if (row.read_at < split_time) == is_train
        )
        for is_train in (True, False)
    )
    centers = assert_valid_model(
        rows, train, 6, ("cluster_no", "center", "n_train", "threshold")
    )
    test_stats = [
        (row.cluster_no, row.center, row.n_test, row.test_mean_distance) for row in rows
    ]
    assert_same_rows(test_stats, plain.clusters(test, centers))
    assert [row.n_train_anomalies for row in rows] == count_anomalies_per_cluster(
        train, centers, rows[0].threshold
    )
    assert [row.n_test_anomalies for row in rows] == count_anomalies_per_cluster(
        test, centers, rows[0].threshold
    )
    assert {(row.total_train, row.total_test) for row in rows} == {
        (len(train), len(test))
    }
