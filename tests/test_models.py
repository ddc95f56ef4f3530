"""Tests for models and approximate aggregates: independently recomputed holdout metrics and edge-case inputs."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulhouse.dataset import Dataset
from haulhouse.functions.times import utc_midnight
from haulhouse.models.deliveries import (
    DEFAULT_CUTOFF_DATE,
    predict_lateness,
    predict_transit,
)
from haulhouse.models.segments import (
    FEATURE_COLUMNS,
    carrier_segments,
    segment_carriers,
)
from haulhouse.models.volume import forecast_volume
from haulhouse.reports.fleet import active_trucks_approx
from haulhouse.reports.performance import transit_percentiles_approx
from haulhouse.session import materialize_to_parquet
from tests.samples import carrier, lane, make_ping, make_shipment, write_extracts
from tests.support import collect_dict, get_data_dir, create_df, collect_tuples

FIRST_DAY = date(2025, 1, 1)
LAST_LEARNED = date(2026, 6, 2)


def build_staged_star(spark, extracts):
    star = Dataset(spark, extracts).star
    return replace(star, facts=materialize_to_parquet(star.facts))


@pytest.fixture(scope="module")
def star(spark):
    return build_staged_star(spark, get_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def facts(star):
    return star.facts.toArrow().to_pandas()


def test_lateness_model_meets_auc_threshold_and_is_calibrated(star):
    result = predict_lateness(star, DEFAULT_CUTOFF_DATE)
    predictions_pdf = result.rows.dropna(subset="was_late").toArrow().to_pandas()
    num_late = predictions_pdf.was_late.sum()
    num_on_time = (~predictions_pdf.was_late).sum()
    auc = (
        predictions_pdf.late_probability.rank()[predictions_pdf.was_late].sum()
        - num_late * (num_late + 1) / 2
    ) / (num_late * num_on_time)
    assert auc >= 0.65
    assert result.quality["auc"] == pytest.approx(auc, abs=0.005)
    assert predictions_pdf.late_probability.mean() == pytest.approx(
        predictions_pdf.was_late.mean(), abs=0.08
    )


def test_transit_model_outperforms_lane_standard_baseline(star, facts):
    result = predict_transit(star, DEFAULT_CUTOFF_DATE)
    labeled_pdf = facts[(facts.transit_hours > 0) & facts.std_transit_hours.notna()]
    train_pdf, holdout_pdf = (
        labeled_pdf[labeled_pdf.pickup_ts < utc_midnight(DEFAULT_CUTOFF_DATE)],
        labeled_pdf[labeled_pdf.pickup_ts >= utc_midnight(DEFAULT_CUTOFF_DATE)],
    )
    holdout_pdf = holdout_pdf.merge(
        result.rows.drop("transit_hours").toArrow().to_pandas()
    )
    baseline = (
        holdout_pdf.std_transit_hours
        + (train_pdf.transit_hours - train_pdf.std_transit_hours).mean()
    )
    mae, baseline_mae = (
        (predicted - holdout_pdf.transit_hours).abs().mean()
        for predicted in (holdout_pdf.predicted_hours, baseline)
    )
    assert mae <= 0.95 * baseline_mae
    assert result.quality == pytest.approx(
        {"mean_absolute_error": mae, "baseline_error": baseline_mae}
    )


@pytest.mark.parametrize(
    ("predict", "column", "most"),
    [
        (predict_lateness, "late_probability", 1),
        (predict_transit, "predicted_hours", np.inf),
    ],
)
def test_edge_case_rows_get_predictions_without_target_leakage(
    spark, awkward, predict, column, most
):
    star = build_staged_star(spark, awkward)
    is_holdout = F.col("pickup_ts") >= utc_midnight(DEFAULT_CUTOFF_DATE)
    masked_outcomes = {
        name: F.when(~is_holdout, F.col(name))
        for name in ("delivery_ts", "transit_hours", "on_time_flag")
    }
    predictions, masked_predictions = (
        collect_dict(
            predict(replace(star, facts=facts_df), DEFAULT_CUTOFF_DATE).rows,
            "shipment_id",
            column,
        )
        for facts_df in (star.facts, star.facts.withColumns(masked_outcomes))
    )
    assert len(predictions) == star.facts.filter(is_holdout).count()
    assert all(0 < value < most for value in predictions.values())
    assert masked_predictions == pytest.approx(predictions, rel=1e-4)


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    tables = {
        "raw_shipments": [make_shipment("new", DEFAULT_CUTOFF_DATE)],
        "raw_carriers": [carrier()],
        "raw_lanes": [lane()],
    }
    star = build_staged_star(spark, write_extracts(tmp_path, **tables))
    assert collect_tuples(predict_lateness(star, DEFAULT_CUTOFF_DATE).rows) == [
        ("new", 0.5, False)
    ]
    assert collect_tuples(predict_transit(star, DEFAULT_CUTOFF_DATE).rows) == [
        ("new", 4.0, 1.5)
    ]
    assert forecast_volume(star, FIRST_DAY, date(2026, 3, 31)).rows.isEmpty()


def test_forecast_outperforms_seasonal_naive_baseline_without_data_leakage(star, facts):
    result = forecast_volume(star, FIRST_DAY, LAST_LEARNED)
    forecast_pdf = result.rows.orderBy("origin_city", "date").toArrow().to_pandas()
    daily_counts = (
        facts.groupby(["origin_city", facts.pickup_ts.dt.date]).size().to_dict()
    )
    baseline_dates = [
        date.fromordinal(LAST_LEARNED.toordinal() - (LAST_LEARNED - day).days % 7)
        for day in forecast_pdf.date
    ]
    actual, baseline = (
        [daily_counts.get(key, 0) for key in zip(forecast_pdf.origin_city, days)]
        for days in (forecast_pdf.date, baseline_dates)
    )
    mse, baseline_mse = (
        np.mean(np.subtract(predicted, actual) ** 2)
        for predicted in (forecast_pdf.forecast_shipments, baseline)
    )
    assert forecast_pdf.actual_shipments.tolist() == actual
    assert mse < baseline_mse
    assert result.quality == pytest.approx(
        {"mean_squared_error": mse, "baseline_error": baseline_mse}
    )

    train_only_star = replace(
        star, facts=star.facts.filter(F.to_date("pickup_ts") <= LAST_LEARNED)
    )
    train_only_forecasts = collect_tuples(
        forecast_volume(train_only_star, FIRST_DAY, LAST_LEARNED).rows
    )
    assert [forecast for _, _, forecast, _ in train_only_forecasts] == pytest.approx(
        forecast_pdf.forecast_shipments.tolist()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact_and_carriers_are_assigned_to_nearest_centroid(
    spark, scale
):
    segments_pdf = carrier_segments(spark, get_data_dir(scale)).toArrow().to_pandas()
    features = segments_pdf[list(FEATURE_COLUMNS)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    sq_distances = (
        (
            scaled_features.to_numpy()[:, None]
            - scaled_features.groupby(segments_pdf.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[segments_pdf.index, segments_pdf.segment - 1]
    assert set(segments_pdf.segment) == {1, 2, 3, 4}
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9) >= 0.95
    assert assigned_sq_distances.sum() <= 0.65 * (scaled_features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("distinct", [0, 1, 2, 4])
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, distinct):
    margins = [0.0] * 40 * min(distinct, 1) + [n / 10 for n in range(distinct)]
    schema = "carrier_id string, margin_pct double, otd_pct double, cost_per_km double"
    features_df = create_df(
        spark, schema, [(f"C{n}", margin, 0.1, 1.0) for n, margin in enumerate(margins)]
    )
    segments = collect_dict(segment_carriers(features_df).rows, "carrier_id", "segment")
    assert (len(segments), set(segments.values())) == (
        len(margins),
        set(range(1, distinct + 1)),
    )


def test_models_handle_extreme_values(spark, tmp_path):
    # The oversized numbers are deliberately corrupt values.
    lanes = [
        lane("L0"),
        lane("L1", std_transit_hours="9" * 40),
        lane("L2", std_transit_hours=None, distance_km="-8"),
    ]
    rows = [
        make_shipment(
            f"{day}-{n}",
            day,
            lane_id=f"L{n}",
            carrier_id=f"C{n}",
            linehaul_cost_eur="9" * (1 + 150 * n),
        )
        for day in (FIRST_DAY, DEFAULT_CUTOFF_DATE)
        for n in range(3)
    ]
    carriers = [carrier(f"C{n}") for n in range(3)]
    extracts = write_extracts(
        tmp_path, raw_shipments=rows, raw_carriers=carriers, raw_lanes=lanes
    )
    assert all(
        0 < hours < 24
        for _, hours, _ in collect_tuples(
            predict_transit(
                build_staged_star(spark, extracts), DEFAULT_CUTOFF_DATE
            ).rows
        )
    )
    assert collect_tuples(carrier_segments(spark, extracts).dropna(), "carrier_id") == [
        ("C0",),
        ("C1",),
        ("C2",),
    ]


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, tmp_path):
    transit_seconds = {
        "L1": np.random.default_rng(1).integers(1, 15 * 3_600, 20_000),
        "L2": np.array([60, 60, 7_200]),
    }
    rows = [
        make_shipment(
            f"{lane_id}-{n}",
            lane_id=lane_id,
            delivery_ts=str(np.datetime64("2026-03-10T08:00:00") + duration),
        )
        for lane_id, durations in transit_seconds.items()
        for n, duration in enumerate([*durations, 0, -5])
    ]
    extracts = write_extracts(
        tmp_path,
        raw_shipments=rows,
        raw_carriers=[carrier()],
        raw_lanes=map(lane, transit_seconds),
    )
    estimates = collect_tuples(transit_percentiles_approx(spark, extracts))
    assert [row[:2] for row in estimates] == [("L1", 20_000), ("L2", 3)]
    for lane_id, _, _, *percentiles in estimates:
        hours = transit_seconds[lane_id] / 3_600
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert estimate in hours
            assert (
                np.mean(hours < estimate) - 0.005
                <= quantile
                <= np.mean(hours <= estimate) + 0.005
            )


def test_approx_distinct_trucks_are_within_tolerance_and_not_double_counted(
    spark, tmp_path
):
    fleet_sizes = {"large": 12_000, "small": 3}
    pings = [
        make_ping(f"{name}-{n}", minute, carrier_id=name)
        for name, size in fleet_sizes.items()
        for n in range(size)
        for minute in (0, 0, 60)
    ]
    pings += [make_ping(None), make_ping(carrier_id=None), make_ping(ts=None)]
    estimates = collect_tuples(
        active_trucks_approx(spark, write_extracts(tmp_path, raw_pings=pings))
    )
    assert [row[0] for row in estimates] == ["carrier"] * 2 + ["carrier_hour"] * 4 + [
        "fleet"
    ] + ["hour"] * 2
    for _, carrier_id, hour, ping_count, approx_truck_count in estimates:
        size = fleet_sizes.get(carrier_id, sum(fleet_sizes.values()))
        assert ping_count == size * {12: 2, 13: 1, None: 3}[hour and hour.hour]
        assert approx_truck_count == pytest.approx(size, rel=0.05)
