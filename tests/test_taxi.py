"""Taxi trip preparation, profiles, samplers and encodings."""

from __future__ import annotations

import math
import threading

import pytest
from duck import assert_same_rows, duck_rows
from pyspark.sql import functions as F

from lakeworks.operators import ml, sampling
from lakeworks.plans import taxi

CASES = [
    (taxi.prepare_taxi_trips, taxi.PREPARE_TAXI_TRIPS_SQL),
    (taxi.index_trip_categories, taxi.INDEX_TRIP_CATEGORIES_SQL),
    (taxi.trip_discrete_histograms, taxi.TRIP_DISCRETE_HISTOGRAMS_SQL),
    (taxi.trip_log_histograms, taxi.TRIP_LOG_HISTOGRAMS_SQL),
    (taxi.duration_bin_counts, taxi.DURATION_BIN_COUNTS_SQL),
    (taxi.trip_scatter_density, taxi.TRIP_SCATTER_DENSITY_SQL),
    (taxi.trip_box_stats, taxi.TRIP_BOX_STATS_SQL),
    (taxi.pickup_hour_density, taxi.PICKUP_HOUR_DENSITY_SQL),
    (taxi.hour_weekday_duration_pivot, taxi.HOUR_WEEKDAY_DURATION_PIVOT_SQL),
    (taxi.trip_correlation_matrix, taxi.TRIP_CORRELATION_MATRIX_SQL),
    (taxi.trip_outlier_thresholds, taxi.TRIP_OUTLIER_THRESHOLDS_SQL),
    (taxi.zone_hour_summary, taxi.ZONE_HOUR_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_taxi_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), base, sql)


def test_summary_stats_within_rank_tolerance(spark, sf_dir):
    got = {(r.column_name, r.statistic): r.value for r in taxi.taxi_summary_stats(spark, sf_dir).collect()}
    for c in taxi.SUMMARY_COLUMNS:
        cols, rows = duck_rows(sf_dir, f"SELECT CAST({c} AS DOUBLE) FROM taxi_trips WHERE puYear = 2016 "
                                       f"AND puMonth IN (1,2,3,4) AND {c} IS NOT NULL ORDER BY 1")
        vals = [r[0] for r in rows]
        n = len(vals)
        assert got[(c, "count")] == n
        assert math.isclose(got[(c, "min")], vals[0]) and math.isclose(got[(c, "max")], vals[-1])
        mean = sum(vals) / n
        assert math.isclose(got[(c, "mean")], mean, rel_tol=1e-9, abs_tol=1e-9)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact = max(1, math.ceil(q * n))
            lo, hi = max(1, exact - math.ceil(0.01 * n)), min(n, exact + math.ceil(0.01 * n))
            assert vals[lo - 1] <= got[(c, name)] <= vals[hi - 1]


def test_samplers_are_repeatable_and_partition_free(spark, sf_dir):
    prepared = taxi.prepared_trips(spark, sf_dir)
    a = sampling.bernoulli_sample(prepared, 0.5, 1234)
    b = sampling.bernoulli_sample(prepared.repartition(7), 0.5, 1234)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = prepared.count()
    assert abs(a.count() - n / 2) < 0.05 * n
    assert a.exceptAll(prepared).count() == 0


def test_identical_rows_draw_on_their_own(spark):
    df = spark.range(2000).selectExpr("1 AS a", "'x' AS b").unionByName(
        spark.createDataFrame([(2, "y")], "a int, b string"))
    kept = sampling.bernoulli_sample(df, 0.5, 1234)
    n = kept.filter("a = 1").count()
    assert 850 < n < 1150
    again = sampling.bernoulli_sample(df.repartition(5), 0.5, 1234).filter("a = 1").count()
    assert again == n
    copies = sampling.sample_with_replacement(df, 1.0, 1234).filter("a = 1").count()
    assert 1800 < copies < 2200
    sides = sampling.split(df, (0.75, 0.25), 1234)
    assert sides.count() == 2001
    assert 1350 < sides.filter("side = 'train' AND a = 1").count() < 1650


def test_split_is_complete_and_disjoint(spark, sf_dir):
    prepared = taxi.prepared_trips(spark, sf_dir)
    sides = taxi.split_train_test(spark, sf_dir)
    assert sides.drop("side").exceptAll(prepared).count() == 0
    assert prepared.exceptAll(sides.drop("side")).count() == 0
    share = sides.filter("side = 'train'").count() / sides.count()
    assert abs(share - 0.75) < 0.03


def test_with_replacement_sample_draws_copies(spark, sf_dir):
    prepared = taxi.prepared_trips(spark, sf_dir)
    s = sampling.sample_with_replacement(prepared, 2.0, 7)
    n = prepared.count()
    assert abs(s.count() - 2 * n) < 0.1 * n
    assert s.distinct().exceptAll(prepared.distinct()).count() == 0


def test_one_hot_matches_index_table(spark, sf_dir):
    idx = {(r.feature, r.value): r.idx for r in taxi.index_trip_categories(spark, sf_dir).collect()}
    enc = taxi.one_hot_trip_categories(spark, sf_dir)
    prepared = taxi.prepared_trips(spark, sf_dir)
    row = prepared.select(*ml.CATEGORICAL, "tpepPickupDateTime").first()
    got = enc.filter(F.col("tpepPickupDateTime") == row["tpepPickupDateTime"]).first()
    for f in ml.CATEGORICAL:
        v = None if row[f] is None else str(row[f])
        assert got[f"{f}Idx"] == idx[(f, v)]
        k = idx[(f, None)]
        vec = got[f"{f}Enc"]
        assert len(vec) == k and (sum(vec) == 1.0 if got[f"{f}Idx"] < k else sum(vec) == 0.0)


def test_assembled_features_are_the_one_hot_lists_then_numbers(spark, odd_dir):
    prepared = taxi.prepared_trips(spark, odd_dir)
    widths = {r.feature: r.idx for r in taxi.index_trip_categories(spark, odd_dir).collect() if r.value is None}
    assembled = ml.assemble(prepared).select("features", *ml.CATEGORICAL, "passengerCount", "tripDistance")
    encoded = ml.encode(prepared, ml.CATEGORICAL)
    lookup = {}
    for r in encoded.select(*ml.CATEGORICAL, *[f"{c}Enc" for c in ml.CATEGORICAL]).collect():
        lookup[tuple(r[c] for c in ml.CATEGORICAL)] = [v for c in ml.CATEGORICAL for v in r[f"{c}Enc"]]
    total = sum(widths[c] for c in ml.CATEGORICAL) + 2
    rows = assembled.collect()
    assert rows
    for r in rows:
        assert len(r.features) == total
        assert r.features[-2:] == [float(r.passengerCount), r.tripDistance]
        assert r.features[:-2] == lookup[tuple(r[c] for c in ml.CATEGORICAL)]


def test_metrics_agree_with_spark_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (3.0, 3.5), (4.0, 4.0), (10.0, 8.0)], "y double, p double")
    m = ml.regression_metrics(df, "y", "p").first()
    for name, value in (("mse", m.mse), ("rmse", m.rmse), ("r2", m.r2), ("mae", m.mae)):
        expected = RegressionEvaluator(labelCol="y", predictionCol="p", metricName=name).evaluate(df)
        assert math.isclose(value, expected, rel_tol=1e-12), name
    flat = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "y double, p double")
    assert ml.regression_metrics(flat, "y", "p").first().r2 is None


def test_small_model_beats_the_mean(spark, sf_dir, tmp_path):
    settings = ml.BoostSettings(num_rounds=10, num_leaves=31)
    train_df, test_df = taxi._split(spark, sf_dir)
    model = ml.train(train_df, settings)
    scored = ml.score(model, test_df, "prediction")
    m = ml.regression_metrics(scored, ml.LABEL, "prediction").first()
    assert m.r2 > 0.5
    assert set(scored.columns) == set(test_df.columns) | {"prediction"}
    path = str(tmp_path / "m")
    model.write().save(path)
    from pyspark.ml import PipelineModel
    again = ml.regression_metrics(ml.score(PipelineModel.load(path), test_df, "prediction"), ml.LABEL,
                                  "prediction").first()
    assert abs(again.mse - m.mse) < 1e-9


def test_sampling_ignores_partitions_and_copies_count(spark):
    from lakeworks.operators import sampling
    df = spark.range(400).selectExpr("id % 50 AS v").union(spark.range(1000, 1400).toDF("v"))
    key = lambda d: sorted(tuple(r) for r in d.collect())
    once = sampling.sample_and_split(df.repartition(3), 0.5, (3, 1), 7)
    assert key(once) == key(sampling.sample_and_split(df.repartition(11), 0.5, (3, 1), 7))
    assert key(once.select("v")) == key(sampling.bernoulli_sample(df, 0.5, 7))


def test_saved_runs_and_models_outlast_the_session_folder(spark, sf_dir):
    from pyspark.ml import PipelineModel

    from lakeworks.operators import ml
    from lakeworks.plans import taxi
    from lakeworks.sources.tables import shared_dir
    quick = {"a": ml.BoostSettings(num_rounds=2, num_leaves=4), "b": ml.BoostSettings(num_rounds=3, num_leaves=4)}
    compared = {r["num_rounds"]: r for r in taxi.compare_model_runs(spark, sf_dir, quick).collect()}
    root = shared_dir(spark)
    first = taxi.record_model_run(spark, sf_dir, runs=quick).count()
    spark.sparkContext.setCheckpointDir(root)  # as the next application does
    assert shared_dir(spark) == root
    runs = taxi.record_model_run(spark, sf_dir, runs=quick)
    assert runs.count() == first + 2
    for run in runs.collect():
        assert run["mse"] == pytest.approx(compared[run["num_rounds"]]["mse"], rel=1e-9)
    assert '"features"' in runs.first()["output_schema"]
    assert PipelineModel.load(runs.first()["model_path"]).stages
    with pytest.raises(FileNotFoundError):
        taxi.batch_score_trips(spark, sf_dir, model_path=f"{root}/none")


def test_tuning_chooses_on_validation_rows(spark, sf_dir):
    grid = [ml.BoostSettings(0.3, leaves, rounds) for leaves in (2, 8) for rounds in (2, 5)]
    rows = taxi.tune_duration_model(spark, sf_dir, grid).collect()
    assert [(r["learning_rate"], r["num_leaves"], r["num_rounds"]) for r in rows] == [
        (s.learning_rate, s.num_leaves, s.num_rounds) for s in grid]
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["validation_rmse"] == min(r["validation_rmse"] for r in rows)
    assert all((r["test_rmse"] is None) != r["chosen"] and (r["test_r2"] is None) != r["chosen"] for r in rows)
    assert chosen[0]["test_r2"] > 0.3


def test_shared_fits_give_the_errors_of_separate_ones(spark, sf_dir):
    trips = taxi.sample_trips(spark, sf_dir, 0.3).checkpoint()
    fit_on, judge_on = trips.where("pickupHour < 18"), trips.where("pickupHour >= 18")
    grid = [ml.BoostSettings(0.2, 4, rounds) for rounds in (1, 3)]
    for settings, error in zip(grid, ml.validation_errors(fit_on, judge_on, grid)):
        scored = ml.score(ml.train(fit_on, settings), judge_on, "p")
        assert ml.regression_metrics(scored, ml.LABEL, "p").first()["rmse"] == pytest.approx(error, rel=1e-9)


def _made_up_trips(spark, n):
    """Trips made up for the test, with ``n`` different distances."""
    return spark.range(n).selectExpr(
        "'N' AS storeAndFwdFlag", "'Night' AS timeBins", "'1' AS vendorID", "'Monday' AS weekDayName",
        "cast(id % 2 AS int) AS pickupHour", "1 AS rateCodeId", "'1' AS paymentType", "1 AS passengerCount",
        "id / 100 AS tripDistance", "id / 50 + id % 7 + 10 * (id % 2) AS tripDuration")


def test_trees_are_fitted_on_few_groups_of_many_trips(spark):
    trips, settings = _made_up_trips(spark, 20000), ml.BoostSettings(0.5, 8, 5)
    marks = ml.numeric_marks(trips, settings)
    assert set(marks) == {"tripDistance"} and len(marks["tripDistance"]) == ml.MAX_BINS - 1
    groups = ml.feature_groups(trips, settings, marks).collect()
    assert len(groups) == 2 * len(marks["tripDistance"]) and sum(g[ml.WEIGHT] for g in groups) == 20000
    # The model reads the distances as they are, and errs as the grouped validation says.
    scored = ml.score(ml.train(trips, settings), trips, "p")
    found = ml.regression_metrics(scored, ml.LABEL, "p").first()
    assert found["r2"] > 0.95
    assert ml.validation_errors(trips, trips, [settings]) == [pytest.approx(found["rmse"], rel=1e-9)]


def test_nearest_mark(spark):
    values = spark.createDataFrame([(0.0,), (1.5,), (1.6,), (9.0,), (None,)], "v double")
    found = values.select(ml._nearest(F.col("v"), [1.0, 2.0, 4.0])).collect()
    assert [r[0] for r in found] == [1.0, 1.0, 2.0, 4.0, None]


def test_backtest_fits_on_earlier_months_only(spark, sf_dir):
    quick = ml.BoostSettings(0.3, 8, 5)
    found = {r["test_month"]: r for r in taxi.backtest_duration_model(spark, sf_dir, (2, 4), quick).collect()}
    assert set(found) == {2, 4}
    trips = taxi.prepared_trips(spark, sf_dir)
    for month, row in found.items():
        past, following = trips.where(F.col("puMonth") < month), trips.where(F.col("puMonth") == month)
        assert (row["n_train"], row["n_test"]) == (past.count(), following.count())
        mean = past.agg(F.avg(ml.LABEL)).first()[0]
        durations = [r[0] for r in following.select(ml.LABEL).collect()]
        assert row["baseline_rmse"] == pytest.approx((sum((d - mean) ** 2 for d in durations) / len(durations)) ** 0.5)
        assert row["rmse"] < row["baseline_rmse"] and row["r2"] > 0.3


def test_backtest_prepares_trips_once_for_all_months(spark, sf_dir, monkeypatch):
    plans = []

    def look(past, following, settings):
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in (past, following))
        return None, ml.regression_metrics(following.withColumn("p", F.lit(1.0)), ml.LABEL, "p")

    monkeypatch.setattr(taxi, "_fit_and_score", look)
    assert taxi.backtest_duration_model(spark, sf_dir, (2, 3)).count() == 2
    assert len(plans) == 4 and all("InMemoryTableScan" in plan for plan in plans)


def test_runs_are_fitted_side_by_side(spark, sf_dir, tmp_path, monkeypatch):
    both, fit = threading.Barrier(2, timeout=60), taxi._fit_and_score

    def wait_for_the_other(*args):
        both.wait()  # breaks if one run is fitted after the other
        return fit(*args)

    monkeypatch.setattr(taxi, "_fit_and_score", wait_for_the_other)
    quick = {"a": ml.BoostSettings(num_rounds=2, num_leaves=4),
             "b": ml.BoostSettings(num_rounds=1, num_leaves=4, categorical=["pickupHour"])}
    recorded = taxi.record_model_run(spark, sf_dir, str(tmp_path / "runs"), quick).collect()
    assert {r["num_rounds"]: r["input_schema"].count("name") for r in recorded} == {2: 9, 1: 3}
    compared = taxi.compare_model_runs(spark, sf_dir, quick).collect()
    assert [(r["run"], r["num_rounds"]) for r in compared] == [("a", 2), ("b", 1)]
    assert compared[0]["n_test"] == compared[1]["n_test"] > 0
