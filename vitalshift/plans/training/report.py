"""End-to-end training-load analysis and its exports."""

from pyspark.sql import DataFrame

from vitalshift.operators.resampling import random_permutation_test
from vitalshift.plans.training import windows
from vitalshift.session import cached
from vitalshift.sources.store import Warehouse


def write_load_report(labelled_windows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Export rejected subjects, pre-transition windows, permutation tests and the summary; return the summary."""
    with cached(labelled_windows):
        valid_df = windows.valid_windows(labelled_windows)
        warehouse.export("rejected_subjects").write(
            windows.count_labels(labelled_windows).filter("NOT is_valid")
        )
        warehouse.export("pre_transition_features").write(
            windows.filter_transition_windows(valid_df)
        )
        test_results = random_permutation_test(
            windows.build_permutation_pools(valid_df), windows.TEST_KEY
        )
        warehouse.export("permutation_results").write(test_results)
        return warehouse.export("descriptive_summary").write(
            windows.describe_features(valid_df)
        )
