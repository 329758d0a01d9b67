"""Test the seeded random sampling used to generate the synthetic cohort."""

from statistics import NormalDist

import numpy as np
import pytest
from tests.compare import rows, to_sorted_tuples
from vitalshift.functions.numeric import seeded_normal

SERIES_KEY = ("subject_id", "signal_name")


def test_seeded_normal_is_standard_normal_and_uncorrelated_along_each_key_column(spark):
    keys_df = spark.range(60**3).selectExpr(
        "id", "id DIV 3600 AS a", "string(id DIV 60 % 60) AS b", "int(id % 60) AS c"
    )
    samples = (
        keys_df.selectExpr("id", f"{seeded_normal(42, 'a', 'b', 'c')} AS z")
        .toArrow()
        .sort_by("id")["z"]
        .to_numpy()
    )
    cdf_values = np.array(list(map(NormalDist().cdf, np.sort(samples))))
    assert np.abs(cdf_values - np.linspace(0, 1, len(samples))).max() < 2 / np.sqrt(
        len(samples)
    )
    for lag in (1, 60, 3600):
        assert abs(np.mean(samples[lag:] * samples[:-lag])) < 4 / np.sqrt(len(samples))
