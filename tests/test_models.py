"""Estimates and models, against exact counts, dense linear algebra or held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from reportflow.analytics.failure_risk import predict_failure_risk
from reportflow.analytics.forecast import forecast_year
from reportflow.analytics.production_index import like_for_like
from reportflow.analytics.records import common_unreadable_values
from reportflow.analytics.series import SERIES_KEY, series_points
from reportflow.analytics.shapes import cluster_shapes
from reportflow.analytics.table_finder import propose_tables
from reportflow.operators.reshape import locate_tables
from reportflow.queries import audit, production
from reportflow.sources.datasets import read_production, read_table
from tests.builders import make_report_grid, sheet_rows
from tests.compare import assert_same_rows, make_df, load_table, collect_tuples


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def rates_by_series(spark, data_dir):
    """One row per series and one column per year, with NaN where the series did not produce."""
    points = (
        series_points(read_production(spark, data_dir))
        .where("volume_m3 > 0")
        .toPandas()
    )
    return points.pivot(
        index=SERIES_KEY, columns="production_year", values="volume_m3"
    ).astype(float)


def make_series_points(spark, **series):
    rows = [
        (year, name, "Operator", date(year, 1, 1), Decimal(rate))
        for name, rates in series.items()
        for year, rate in rates.items()
    ]
    stored = make_df(spark, "oil_production", rows)
    return series_points(stored.withColumn("source_name", lit("crude_oil")))


def test_common_unreadable_values_stand_out_from_a_long_tail(spark):
    volumes = (
        [""] * 5000 + ["n/a"] * 600 + ["nil"] * 250 + [f"{n}d" for n in range(54_150)]
    )
    volumes += [None, "1.5"] * 9000
    random.Random(0).shuffle(volumes)
    records = make_df(
        spark, "volume_m3 string, production_date string", [(v,) for v in volumes]
    )
    found = common_unreadable_values(records.repartition(4))
    assert set(collect_tuples(found, "column_name", "bad_total")) == {
        ("volume_m3", 60_000)
    }
    counts = dict(collect_tuples(found, "raw_value", "approx_count"))
    assert counts == pytest.approx({"": 5000, "n/a": 600}, abs=300)


def test_the_index_is_the_least_squares_fit(spark, any_dir):
    expected = []
    for source_name, rates in rates_by_series(spark, any_dir).groupby("source_name"):
        rates = rates.dropna(axis="columns", how="all")
        series, year = np.nonzero(rates.notna().to_numpy())
        design = np.hstack([np.eye(rates.shape[1])[year], np.eye(len(rates))[series]])
        effects = np.linalg.lstsq(
            design, np.log(rates.to_numpy()[series, year]), rcond=None
        )[0]
        index = np.exp(effects - effects[rates.columns.get_loc(2020)]).tolist()
        expected += [
            (source_name, *year, at) for year, at in zip(rates.count().items(), index)
        ]
    assert_same_rows(
        collect_tuples(production.like_for_like_index(spark, any_dir)), expected
    )


def test_the_index_covers_only_years_connected_to_the_base(spark):
    points = make_series_points(
        spark, a={2020: 8, 2021: 4}, b={2021: 100, 2023: 50}, c={1990: 1, 1991: 2}
    )
    index = collect_tuples(
        like_for_like(points, 2020), "production_year", "production_index"
    )
    assert dict(index) == pytest.approx({2020: 1, 2021: 0.5, 2023: 0.25})
    assert like_for_like(points, 2022).collect() == []


def test_the_forecast_beats_extending_the_last_two_years(spark, data_dir):
    rates = rates_by_series(spark, data_dir).dropna(subset=[2022, 2023, 2024])
    result = (
        production.production_forecast(spark, data_dir)
        .toPandas()
        .set_index(list(SERIES_KEY))
    )
    assert sorted(result.index) == sorted(rates.index)
    known = result.loc[rates.index, ["last_volume_m3", "actual_volume_m3"]].astype(
        float
    )
    np.testing.assert_array_equal(known, rates[[2024, 2025]])

    def median_error(forecast):
        return (forecast / rates[2025] - 1).abs().median()

    extended = rates[2024] * np.sqrt(rates[2024] / rates[2022])
    assert median_error(result.forecast_m3) < median_error(extended)


def test_the_held_out_year_affects_no_forecast(spark, data_dir):
    points = series_points(read_production(spark, data_dir))
    forecasts = (
        forecast_year(p, 2025) for p in (points, points.where("production_year < 2025"))
    )
    assert_same_rows(
        *(
            collect_tuples(forecast, *SERIES_KEY, "forecast_m3")
            for forecast in forecasts
        )
    )


@pytest.mark.parametrize("copies", [1, 30], ids=["few examples", "many examples"])
def test_a_slipped_unit_does_not_throw_the_forecast(spark, copies):
    steady = dict.fromkeys(range(2015, 2024), 10) | {2024: 10_000}
    forecast = forecast_year(
        make_series_points(spark, **{f"s{n}": steady for n in range(copies)}), 2025
    )
    assert collect_tuples(forecast, "forecast_m3") == [(pytest.approx(10),)] * copies


def test_the_correction_grows_smoothly_with_the_number_of_examples(spark):
    # Each of these series is one example, of a rise by a tenth after three steady years.
    example = {2010: 100, 2011: 100, 2012: 100, 2013: 110}
    for count in (0, 5, 99, 101):
        others = {f"s{n}": example for n in range(count)}
        points = make_series_points(
            spark, steady=dict.fromkeys(range(2022, 2025), 100), **others
        )
        expected = 100 * 1.1 ** (count / (count + 50))
        assert collect_tuples(forecast_year(points, 2025), "forecast_m3") == [
            (pytest.approx(expected),)
        ]


def test_many_equal_shapes_do_not_swallow_the_others(spark):
    years = range(2016, 2026)
    flat = {f"flat {n}": dict.fromkeys(years, n + 1) for n in range(160)}
    profiles = [
        {year: 1000 - loss * (year - 2016) for year in years} for loss in (40, 70, 100)
    ]
    falling = {f"falling {n}": profiles[n % 3] for n in range(40)}
    clusters = cluster_shapes(
        make_series_points(spark, **flat, **falling), years
    ).collect()
    assert sorted(Counter(row.cluster_id for row in clusters).values()) == [
        13,
        13,
        14,
        160,
    ]
    assert max(row.distance for row in clusters) < 1e-9


def test_shape_clusters_are_settled_and_tighter_than_a_split_by_rise(spark, data_dir):
    rates = rates_by_series(spark, data_dir)[list(range(2016, 2026))].dropna()
    shapes = np.log(rates.div(rates.median(axis=1), axis=0)).clip(-1, 1)
    result = (
        production.series_shape_clusters(spark, data_dir)
        .toPandas()
        .set_index(list(SERIES_KEY))
    )
    assert sorted(result.index) == sorted(rates.index) and set(result.cluster_id) == {
        0,
        1,
        2,
        3,
    }
    result = result.loc[rates.index]
    np.testing.assert_allclose(result.median_m3, rates.median(axis=1))

    means = shapes.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(shapes.to_numpy()[:, None] - means, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[range(len(result)), result.cluster_id]
    )
    assert np.mean(distances.argmin(axis=1) == result.cluster_id) >= 0.98
    quarters = pd.qcut(
        (shapes[2025] - shapes[2016]).rank(method="first"), 4, labels=False
    )
    spread = (shapes - shapes.groupby(quarters).transform("mean")).to_numpy()
    assert (result.distance**2).sum() <= (spread**2).sum()


@pytest.mark.parametrize("count", [0, 1, 6])
def test_fewer_distinct_shapes_than_clusters(spark, count):
    points = make_series_points(
        spark, **{f"s{n}": {2024: n + 1, 2025: n + 1} for n in range(count)}
    )
    clusters = cluster_shapes(points, range(2024, 2026))
    assert collect_tuples(clusters, "cluster_id", "distance") == [(0, 0.0)] * count


def test_failure_risk_is_the_optimum_of_its_objective(spark, any_dir):
    runs = load_table(any_dir, "etl_runs").sort_by("run_id").sort_by("started_at")
    histories = defaultdict(list)
    training = []
    held_out = []
    for run in runs.to_pylist():
        if run["started_at"] and run["status"] in ("success", "failed"):
            past, failed = histories[run["source_name"]], run["status"] == "failed"
            features = [sum(past[-1:]), sum(past) / max(len(past), 1)]
            part = training if run["started_at"].year < 2025 else held_out
            part.append((run["run_id"], run["source_name"], features, failed))
            past.append(failed)
    x = np.array([[1, *row[2]] for row in training])
    y = np.array([row[3] for row in training])
    weights, penalty = np.zeros(3), np.diag([0, 0.001, 0.001])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        curvature = (x.T * p * (1 - p)) @ x / len(x) + penalty
        weights -= np.linalg.solve(
            curvature, x.T @ (p - y) / len(x) + penalty @ weights
        )
    expected = [
        (
            run_id,
            source_name,
            *features,
            float(1 / (1 + np.exp(-weights @ [1, *features]))),
            failed,
        )
        for run_id, source_name, features, failed in held_out
    ]
    assert_same_rows(
        collect_tuples(audit.run_failure_risk(spark, any_dir)), expected, 1e-7
    )


def test_there_is_no_risk_to_learn_from_one_outcome(spark):
    runs = [
        (year, "feed", datetime(year, 1, 1), None, "success")
        for year in (2023, 2024, 2025)
    ]
    risk = predict_failure_risk(make_df(spark, "etl_runs", runs), datetime(2025, 1, 1))
    assert collect_tuples(risk, "run_id", "failure_probability") == [(2025, None)]


def test_tables_are_found_again_in_sheets_whose_title_is_taken_away(spark, data_dir):
    sheets, rows = (
        read_table(spark, data_dir, name) for name in ("sheets", "sheet_rows")
    )
    tables = locate_tables(sheets, rows)
    titles = (
        tables.status()
        .where("status = 'ok'")
        .selectExpr("doc_id", "title_row AS row_idx")
    )
    sound = titles.join(rows, ["doc_id", "row_idx"]).where(
        "string(cells) NOT LIKE '%.10 %'"
    )
    hidden = dict(
        random.Random(0).sample(sorted(collect_tuples(sound, "doc_id", "row_idx")), 90)
    )
    taken = make_df(spark, "doc_id bigint, row_idx int", hidden.items())

    proposals = propose_tables(
        sheets, rows.join(taken, ["doc_id", "row_idx"], "left_anti")
    )
    proposed = [row for row in proposals.collect() if row.doc_id in hidden]
    found = {row.doc_id for row in proposed if row.header_row == hidden[row.doc_id] + 1}
    assert len(found) >= 0.97 * len(hidden)
    places = {(row.doc_id, row.row_idx) for row in proposed}
    labelled = {
        at
        for at in collect_tuples(tables.labels(), "doc_id", "row_idx")
        if at[0] in hidden
    }
    assert len(places & labelled) >= 0.98 * len(places)
    assert len(places & labelled) >= 0.9 * len(labelled)


def test_decoy_titles_are_seen_through(spark, data_dir):
    data_rows = ([f"Stream {n}", 1.5, 2020, 3, 4, 5] for n in range(6))
    table = make_report_grid(*data_rows, years=range(2020, 2025))
    grids = {
        -1: [["Contents: Table S4.1, Table S4.2"], *table],
        -2: [
            ["Table S4.10 Stock changes"],
            [None, 2023, 2024],
            ["m3"],
            ["Tanks", 1, 2],
            *table,
        ],
        -3: [["Nothing to report"]],
    }
    sheets = make_df(spark, "sheets", [(doc_id, "crude_oil") for doc_id in grids])
    rows = make_df(
        spark,
        "sheet_rows",
        [row for item in grids.items() for row in sheet_rows(*item)],
    )
    proposals = propose_tables(
        read_table(spark, data_dir, "sheets").union(sheets),
        read_table(spark, data_dir, "sheet_rows").union(rows),
    )
    assert Counter(
        collect_tuples(proposals.where("doc_id < 0"), "doc_id", "problem", "header_row")
    ) == {
        (-1, "no_years", 3): 6,
        (-2, "decoy_title", 6): 6,
    }


@pytest.mark.parametrize("titled", [50, 0])
def test_the_only_table_of_an_untitled_sheet_is_proposed(spark, titled):
    grid = make_report_grid(["Light", 1.5, 2])[:-1]
    untitled = [[], ["Daily output"], *grid[2:]]
    sheets = make_df(spark, "sheets", [(n, "crude_oil") for n in range(-titled, 10)])
    made = [
        row
        for n in range(-titled, 10)
        for row in sheet_rows(n, grid if n < 0 else untitled)
    ]
    proposals = propose_tables(sheets, make_df(spark, "sheet_rows", made)).collect()
    found = sorted((row.doc_id, row.raw_label) for row in proposals)
    assert found == [(n, "Light") for n in range(10)]
    assert all(
        row.confidence > 0.9 if titled else row.confidence is None for row in proposals
    )
