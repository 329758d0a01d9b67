"""Test mart business rules on small inputs with hand-computed expected results."""

import csv

import pytest

from tests import builders as make
from tests.builders import timestamp_at, day
from tests.compare import to_sorted_tuples
from vitalshift.plans.runs.mart import run_samples
from vitalshift.plans.telemetry import Telemetry


@pytest.mark.parametrize(("true_start", "position"), [(False, (1, 7)), (True, (3, 9))])
def test_run_location_uses_all_samples_but_output_keeps_only_moving_samples(
    spark, tmp_path, true_start, position
):
    route = {
        "latlng": [None, [3, 9], [1, 8], [2, 7]],
        "moving": [False, None, True],
        "heartrate": [90],
    }
    data_dir = make.write_tables(
        tmp_path,
        subjects=[],
        raw_heart_rate=[],
        raw_activities=[
            make.activity(f"{seconds}", timestamp_at(0), elapsed_time=seconds)
            for seconds in (299, 300)
        ],
        raw_streams=make.streams("299", **route) + make.streams("300", **route),
    )
    telemetry = Telemetry(spark, data_dir)
    samples_df = run_samples(telemetry.filled_tracks, telemetry.activities, true_start)
    assert to_sorted_tuples(
        samples_df, "activity_id", "sample_index", "first_lat", "first_lon"
    ) == [("300", 2, *position)]
