"""Queries that fit long-term patterns, detector settings and models to historical data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulseband.functions.bands import VERDICT_COLUMNS
from pulseband.functions.clock import bucket_start, in_time_range
from pulseband.models import (
    band_forecast,
    incidents,
    joint,
    nowcast,
    rhythms,
    smoothing,
    tuning,
)
from pulseband.operators import patterns, seasonal, series
from pulseband.operators.evaluation import with_ticket_flag
from pulseband.plans.backtests import seasonal_backtest
from pulseband.plans.defaults import AS_OF, TRAIN_UNTIL
from pulseband.plans.metrics import metric_series
from pulseband.runtime import materialize, new_scratch_folder
from pulseband.sources.readers import read_actions, read_catalog, read_feed, read_table
from pulseband.sources.tables import save

_BY_COUNTRY = ["country"]


def _save_fitted_table(
    fitted: DataFrame, out_dir: str | None, table_name: str
) -> DataFrame:
    return save(
        fitted,
        f"{out_dir or new_scratch_folder(fitted.sparkSession, 'fitted')}/{table_name}",
    )


def clipped_slot_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit long-term quartiles per country, metric and slot, clipping outliers caused by incidents."""
    return patterns.fit_clipped_slot_baseline(
        series.metric_series(read_actions(spark, data_dir), _BY_COUNTRY), _BY_COUNTRY
    )


def day_slot_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each value into additive time-of-day, date and residual components."""
    return patterns.decompose_by_day_and_slot(metric_series(spark, data_dir))


def level_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each country's traffic at its change points into date ranges with a constant level."""
    return patterns.find_level_segments(read_actions(spark, data_dir))


def fit_band_factor(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = TRAIN_UNTIL,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and save a seasonal band factor for each metric and hour of day."""
    return _save_fitted_table(
        tuning.fit_band_factor(metric_series(spark, data_dir), train_until),
        out_dir,
        "band_factors",
    )


def fitted_band_backtest(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = TRAIN_UNTIL,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the seasonal backtest on the holdout period, using fitted hourly band factors instead of the catalog's."""
    series_df = materialize(metric_series(spark, data_dir))
    factors = _save_fitted_table(
        tuning.fit_band_factor(series_df, train_until), out_dir, "band_factors"
    )
    verdicts = seasonal.backtest(
        series_df, tuning.build_hourly_settings(read_catalog(spark, data_dir), factors)
    )
    return verdicts.filter(in_time_range("bucket", train_until)).select(
        *VERDICT_COLUMNS
    )


def fit_growth_uplift(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and save an uplift per country and metric based on recent growth."""
    recent_actions = read_actions(spark, data_dir, *seasonal.time_range(as_of))
    uplifts = tuning.fit_growth_uplift(
        series.metric_series(recent_actions, _BY_COUNTRY), as_of, _BY_COUNTRY
    )
    return _save_fitted_table(uplifts, out_dir, "growth_uplifts")


def seasonal_smoothing_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast the next twelve hours per country and metric using exponential smoothing."""
    country_series = series.metric_series(
        read_actions(spark, data_dir, end=bucket_start(as_of)), _BY_COUNTRY
    )
    return smoothing.smoothing_forecast(country_series, as_of, _BY_COUNTRY)


def learned_band_forecast(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = TRAIN_UNTIL,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and save a model of each metric's level and spread, then evaluate the holdout period with the saved model."""
    features = materialize(
        band_forecast.build_band_features(metric_series(spark, data_dir))
    )
    model = _save_fitted_table(
        band_forecast.fit(features, train_until), out_dir, "band_model"
    )
    return band_forecast.predict(features, model, since=train_until)


def incident_classifier(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = TRAIN_UNTIL,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and save a classifier for ticketed incidents, then score the holdout period with the saved model."""
    features = incidents.build_incident_features(metric_series(spark, data_dir))
    examples = materialize(
        with_ticket_flag(features, read_table(spark, data_dir, "incident_tickets"))
    )
    model = _save_fitted_table(
        incidents.fit(examples, train_until), out_dir, "incident_model"
    )
    scored = incidents.predict(
        examples.filter(in_time_range("bucket", train_until)), model
    )
    return scored.select("metric", "bucket", "ticketed", "score")


def joint_anomaly_scores(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Compute a multivariate anomaly score for each bucket across all six metrics."""
    return joint.compute_joint_scores(seasonal_backtest(spark, data_dir), train_until)


def late_data_nowcast(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict each bucket's final row count from the data available at check time."""
    return nowcast.nowcast(read_actions(spark, data_dir), train_until)


def city_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four groups by hourly activity profile."""
    return rhythms.cluster_cities(read_feed(spark, data_dir))
