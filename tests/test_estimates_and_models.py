"""Test approximate aggregates against exact results, and models against holdout data."""

import math
from collections import Counter

import numpy as np
import pytest

from lakepub.functions.queries_sql import END_MONTH, DURATION_SECONDS
from lakepub.models import queries as models
from lakepub.models.conversion import ConversionModel
from lakepub.models.duration import DurationModel
from lakepub.models.segments import segment_entities
from lakepub.reports import queries as reports
from lakepub.sources.cohort import select_cohort
from lakepub.sources.queries_sql import COHORT
from lakepub.sources.tables import load_cohort
from tests.builders import make_lake_df
from tests.by_hand import read_table_rows
from tests.compare import assert_matches_sql, assert_rows_equal, run_duckdb_query

LATER_RECORDS = f"FROM ({COHORT}) WHERE started_at >= '2024-10-01'"


def test_approx_key_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_duckdb_query(
        data_dir,
        f"""SELECT coalesce(tier, 'all') AS tier, count(*) AS row_count,
            count(DISTINCT entity_id) AS entities, count(DISTINCT item_key) AS item_keys,
            count(DISTINCT item_key || '/' || {END_MONTH}) AS serving_keys
        FROM ({COHORT}) GROUP BY ROLLUP (tier)""",
    ).to_pylist()
    approx_by_tier = {
        row.tier: row for row in reports.approx_key_counts(spark, data_dir).collect()
    }
    assert_rows_equal(
        [row[:2] for row in approx_by_tier.values()],
        [(r["tier"], r["row_count"]) for r in exact_counts],
    )
    for row in exact_counts:
        for col_name in ("entities", "item_keys", "serving_keys"):
            assert approx_by_tier[row["tier"]][col_name] == pytest.approx(
                row[col_name], rel=0.05, abs=2
            )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"SELECT month(ended_at) AS end_month, {DURATION_SECONDS} / 3600 AS hours FROM ({COHORT})"
    durations_pdf = run_duckdb_query(data_dir, sql).to_pandas().dropna()
    quantiles = reports.approx_duration_quantiles(spark, data_dir).collect()
    expected_keys = [
        (month, pct)
        for month in set(durations_pdf.end_month)
        for pct in (1, 25, 50, 75, 99)
    ]
    assert_rows_equal([row[:2] for row in quantiles], expected_keys)
    for month, pct, row_count, estimate in quantiles:
        hours = durations_pdf.hours[durations_pdf.end_month == month]
        assert row_count == len(hours)
        assert (hours < estimate).sum() <= (pct / 100 + 0.005) * row_count + 1
        assert (hours <= estimate).sum() >= (pct / 100 - 0.005) * row_count - 1


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_hot_entities_are_detected_with_bounded_count_error(spark, data_root, scale):
    data_dir = str(data_root / scale)
    exact_counts = Counter(
        row["entity_id"] for row in read_table_rows(data_dir, "lake_records")
    )
    actual = reports.approx_hot_entities(spark, data_dir).collect()
    total = exact_counts.total()
    hot_entities = {
        entity_id for entity_id, count in exact_counts.items() if count >= total / 100
    }
    assert {row.entity_id for row in actual} >= hot_entities
    for entity_id, estimate, total_rows in actual:
        assert total_rows == total and exact_counts[entity_id] >= total / 200
        assert abs(estimate - exact_counts[entity_id]) <= math.ceil(total / 400)


def test_duration_model_beats_median_baseline_on_holdout(spark, sample_dir):
    scored_df = models.duration_model(spark, sample_dir)
    holdout_sql = f"SELECT row_id, started_at, {DURATION_SECONDS} / 3600 AS duration_hours {LATER_RECORDS}"
    assert_matches_sql(scored_df.drop("predicted_hours"), sample_dir, holdout_sql)
    labeled_pdf = scored_df.where("duration_hours > 0").toArrow().to_pandas()
    actual = np.log(labeled_pdf.duration_hours)
    predicted = np.log(labeled_pdf.predicted_hours)
    assert (actual - predicted).abs().mean() <= 0.6 * (
        actual - actual.median()
    ).abs().mean()


def test_conversion_model_auc_and_calibration_on_holdout(spark, sample_dir):
    scored_df = models.conversion_model(spark, sample_dir)
    holdout_sql = f"SELECT row_id, started_at, kind_group = 'convert' AS converted {LATER_RECORDS}"
    assert_matches_sql(scored_df.drop("probability"), sample_dir, holdout_sql)
    pdf = scored_df.toArrow().to_pandas()
    n_pos = pdf.converted.sum()
    n_neg = (~pdf.converted).sum()
    auc = (pdf.probability.rank()[pdf.converted].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.75
    assert pdf.probability.mean() == pytest.approx(pdf.converted.mean(), abs=0.04)


@pytest.mark.parametrize(
    "trained_on", ["true", "false", "kind = 'purchase' AND tier = 'A'"]
)
def test_model_scores_are_valid_and_unchanged_after_reload(
    spark, awkward_dir, tmp_path, trained_on
):
    cohort_df = load_cohort(spark, awkward_dir)
    input_df = cohort_df.select("entity_id", "kind", "tier", "measure", "started_at")
    duration_model = DurationModel.fit(cohort_df.where(trained_on))
    conversion_model = ConversionModel.fit(cohort_df.where(trained_on))
    scored_rows = conversion_model.score(
        duration_model.score(input_df).drop("kind")
    ).collect()
    assert all(
        0 < row.predicted_hours < math.inf and 0 <= row.probability <= 1
        for row in scored_rows
    )

    duration_model.save(f"{tmp_path}/duration")
    conversion_model.save(f"{tmp_path}/conversion")
    predicted_df = (
        DurationModel.load(f"{tmp_path}/duration").score(input_df).drop("kind")
    )
    assert_rows_equal(
        ConversionModel.load(spark, f"{tmp_path}/conversion").score(predicted_df),
        scored_rows,
    )


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    segments_df = models.entity_segments(spark, sample_dir)
    features_sql = f"""
        SELECT entity_id, coalesce(avg(measure) FILTER (isfinite(measure)), 0) AS mean_measure,
            count(*) FILTER (kind_group = 'convert') / count(*) AS convert_share
        FROM ({COHORT}) WHERE entity_id IS NOT NULL GROUP BY entity_id"""
    assert_matches_sql(segments_df.drop("segment"), sample_dir, features_sql)
    entities_pdf = segments_df.toArrow().to_pandas()
    features = entities_pdf[["mean_measure", "convert_share"]]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    residuals = z_scores - z_scores.groupby(entities_pdf.segment).transform("mean")
    assert set(entities_pdf.segment) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= (z_scores**2).sum().sum() / 4


@pytest.mark.parametrize("measures", [[], [1.0, 1.0], [1.0, 1.0, 5.0]])
def test_identical_entities_share_a_segment_on_small_inputs(spark, measures):
    records = [
        {"entity_id": entity_id, "measure": measure}
        for entity_id, measure in enumerate(measures)
    ]
    actual = segment_entities(select_cohort(make_lake_df(spark, *records))).collect()
    assert len(actual) == len(measures)
    assert len({row.segment for row in actual}) == len(set(measures))
