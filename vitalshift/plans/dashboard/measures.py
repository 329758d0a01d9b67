"""Dashboard tables and measures derived from regime-labelled daily rows."""

from pyspark.sql import DataFrame

from vitalshift.operators.resampling import bootstrap_mean_interval
from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.plans.cohorts.membership import with_cohort
from vitalshift.plans.dashboard.labels import BAND_PREFIXES, REGIME_LABELS
from vitalshift.plans.detection.signals import SIGNALS
from vitalshift.sources.catalog import DAY_KEY, SERIES_KEY

REGIME_KEY = [*SERIES_KEY, "regime"]


def get_band_columns(*statistics: str) -> list[str]:
    """Return the column names of the given statistics for the two signals with regime labels."""
    return [
        f"{BAND_PREFIXES[signal]}_{statistic}"
        for signal in REGIME_LABELS
        for statistic in statistics
    ]


def _unpivot_regime_values(labelled_df: DataFrame) -> DataFrame:
    """Unpivot to one row per subject, day and signal, with that signal's ``regime`` label."""
    stack_args = ", ".join(
        f"'{signal}', {REGIME_LABELS.get(signal, repr('Regime 1'))}, {signal}"
        for signal in SIGNALS
    )
    return labelled_df.selectExpr(
        *DAY_KEY, f"stack({len(SIGNALS)}, {stack_args}) AS (signal_name, regime, value)"
    )


def build_extract(bands_df: DataFrame) -> DataFrame:
    """Select the columns that the dashboard plots, sorted by subject and date."""
    return bands_df.orderBy(
        "subject_id", bands_df["activity_date"].asc_nulls_last()
    ).selectExpr(
        *DAY_KEY,
        *SIGNALS,
        *REGIME_LABELS.values(),
        *get_band_columns("mean", "sd", "upper", "lower"),
        "regime_sleep_mean",
        "regime_readiness_mean",
    )


def summarize_regimes(labelled_df: DataFrame) -> DataFrame:
    """Compute the date range and summary statistics per subject, signal and regime."""
    return aggregate_by_key(
        _unpivot_regime_values(labelled_df),
        REGIME_KEY,
        "min(activity_date) AS first_date",
        "max(activity_date) AS last_date",
        "count(*) AS n_days",
        "count(value) AS n_values",
        "avg(value) AS mean",
        "stddev_samp(value) AS sd",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )


def compute_mean_intervals(labelled_df: DataFrame) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the mean of each regime with at least two values."""
    regime_samples = aggregate_by_key(
        _unpivot_regime_values(labelled_df),
        REGIME_KEY,
        "count(value) AS n_values",
        "avg(value) AS mean",
        "collect_list(double(value)) AS sample",
    )
    intervals = regime_samples.filter("n_values >= 2").withColumn(
        "bounds", bootstrap_mean_interval("sample", REGIME_KEY)
    )
    return intervals.selectExpr(*REGIME_KEY, "n_values", "mean", "bounds.*")


def compute_first_regime_shifts(labelled_df: DataFrame) -> DataFrame:
    """Compute the first regime's mean minus the second's per subject. A positive shift is a decrease."""

    def mean_shift_sql(signal: str) -> str:
        return " - ".join(
            f"avg({signal}) FILTER (WHERE {REGIME_LABELS[signal]} = 'Regime {n}')"
            for n in (1, 2)
        )

    return aggregate_by_key(
        labelled_df,
        ["subject_id"],
        f"{mean_shift_sql('average_hrv')} AS hrv_shift",
        f"{mean_shift_sql('lowest_heart_rate')} AS rhr_shift",
    )


def aggregate_cohort_measures(bands_df: DataFrame, subjects: DataFrame) -> DataFrame:
    """Sum the signals and average the bands per cohort, date and pair of regime labels."""
    return aggregate_by_key(
        with_cohort(bands_df.filter("activity_date IS NOT NULL"), subjects),
        ["cohort", "activity_date", *REGIME_LABELS.values()],
        "count(*) AS n_subjects",
        "sum(average_hrv) AS hrv_sum",
        "sum(lowest_heart_rate) AS rhr_sum",
        "sum(sleep_efficiency) AS efficiency_sum",
        "sum(readiness_score) AS readiness_sum",
        *(
            f"avg({column}) AS {column}"
            for column in get_band_columns("mean", "upper", "lower")
        ),
    )
