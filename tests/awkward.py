"""A small synthetic dataset in which nearly every subject covers an edge case."""

from datetime import timedelta
from pathlib import Path
from random import Random

from tests import builders as make
from tests.builders import timestamp_at
from vitalshift.sources.exports import BODY_TYPES

LONG, CONSTANT, STEP, RAMP, GAPPY, UNLISTED, UNDATED = range(1, 8)
SHORT_SERIES_LENGTHS = {10 + length: length for length in (1, 2, 3, 4, 5, 6, 27, 28)}

# Day offsets from 2025-01-01 of Chicago's DST transitions, which skip and repeat an hour respectively.
SPRING_CHANGE, AUTUMN_CHANGE = 67, 305


def _make_noisy_night(rng: Random, day_offset: int, subject: int, level: int) -> dict:
    return make.sleep_record(
        day_offset,
        subject,
        average_hrv=rng.choice([None, *[60 + 15 * level + rng.randint(-6, 6)] * 20]),
        lowest_heart_rate=50 - 4 * level + rng.randint(-2, 2),
        efficiency=rng.randint(80, 90),
        average_breath=round(rng.gauss(14 + 2 * level, 0.4), 3),
        total_sleep_duration=rng.choice([None, *[rng.randint(20000, 30000)] * 9]),
        readiness={
            "score": 70 + 5 * level + rng.randint(-5, 5),
            "temperature_deviation": round(rng.gauss(0, 0.2), 2),
        },
    )


def _make_constant_night(day_offset: int, subject: int, value: int) -> dict:
    readiness = {"score": 2 * value}
    return make.sleep_record(
        day_offset,
        subject,
        average_hrv=value,
        lowest_heart_rate=50,
        efficiency=0,
        readiness=readiness,
    )


def _make_sleep_rows(rng: Random) -> list[dict]:
    rows = [_make_noisy_night(rng, day, LONG, day // 70 % 3) for day in range(320)]
    rows += [_make_constant_night(day, CONSTANT, 40) for day in range(45)]
    rows += [
        _make_constant_night(day, STEP, 0 if day < 30 else 20) for day in range(60)
    ]
    rows += [_make_constant_night(day, RAMP, day) for day in range(64)]
    rows += [
        _make_noisy_night(rng, day, GAPPY, day > 80)
        for day in range(160)
        if rng.random() < 0.55
    ]
    rows += [_make_noisy_night(rng, day, UNLISTED, day > 33) for day in range(75)]
    rows += [
        _make_noisy_night(rng, day, subject, day > 13)
        for subject, length in SHORT_SERIES_LENGTHS.items()
        for day in range(length)
    ]
    rows += [
        make.sleep_record(None, subject, average_hrv=99) for subject in (LONG, UNDATED)
    ]
    rows += [
        make.sleep_record(5, LONG, loaded=1, type="deleted"),
        make.sleep_record(400, LONG, id="n6", loaded=1, average_hrv="61.5"),
        make.sleep_record(7, LONG, id="a", total_sleep_duration=None, average_hrv=58),
        make.sleep_record(8, LONG, loaded=-1, average_hrv=1),
        make.raw_record(
            "n9", 9, '{"type": "long_sleep", "average_hrv": 6', LONG, loaded=1
        ),
    ]
    return rows + [rows[20]] * 300


def _make_activity_rows(rng: Random) -> list[dict]:
    rows = [
        make.activity(
            f"{index}",
            timestamp_at(rng.randrange(n_days), rng.choice([1, 12, 23])),
            subject,
            sport_type=rng.choice(["Run", "Ride", "run", "", None]),
            elapsed_time=rng.choice([None, 0, 600, 600, 1800, 5400]),
            distance=rng.choice([None, 0.0, 0.1, 0.2, 5000.3]),
            payload=rng.choice(
                [
                    {"kilojoules": 10.1},
                    {"start_date_local": f"{timestamp_at(rng.randrange(n_days))}Z"},
                    "{",
                ]
            ),
        )
        for subject, n_days in ((LONG, 320), (STEP, 20), (GAPPY, 160), (UNLISTED, 75))
        for index in range(n_days // 2)
    ]
    return [
        *rows,
        *rows[:20],
        make.activity("0", None, LONG, loaded=1),
        make.activity("1", timestamp_at(-9), STEP, loaded=1),
    ]


def _make_run_rows(rng: Random) -> tuple[list[dict], list[dict], list[dict]]:
    """Build runs spanning both DST transitions, their streams, and readings with sub-second times, duplicates and ties."""
    activities, streams, readings = [], [], []
    start_times = [
        timestamp_at(SPRING_CHANGE, 8, -60),
        timestamp_at(AUTUMN_CHANGE, 7, -60),
        timestamp_at(180, 9, 0.6),
        timestamp_at(180, 9, 20),
        None,
    ]
    for subject in (LONG, CONSTANT, STEP, RAMP, UNLISTED):
        for index, start in enumerate(start_times):
            activity_id = f"run{index}"
            activities.append(
                make.activity(
                    activity_id,
                    start,
                    subject,
                    elapsed_time=rng.choice([299, 300, 301, 900]),
                )
            )
            streams += make.streams(
                activity_id,
                subject,
                time=[None if i == 7 else 4 * i for i in range(50)],
                heartrate=(
                    [rng.choice([None, 120, 130.5]) for _ in range(45)]
                    if index == 3
                    else [None]
                ),
                moving=[rng.choice([True, True, False, None]) for _ in range(52)],
                latlng=[
                    rng.choice(
                        [None, [], [rng.random()], [rng.random(), -rng.random()]]
                    )
                    for _ in range(48)
                ],
                temp=[20] * rng.choice([0, 55]),
            )
            for shift_hours in (5, 6) if start else ():
                for _ in range(40):
                    offset = timedelta(
                        hours=-shift_hours,
                        seconds=rng.randrange(200) + rng.choice([0, 0, 0.3, 0.6, 0.9]),
                    )
                    source = rng.choice(
                        [make.WATCH_SOURCE] * 5 + ["Test's Wrist Watch", None]
                    )
                    value = rng.choice([None, 0, 118, 125.5, 140])
                    readings.append(
                        make.heart_rate_reading(start + offset, value, subject, source)
                    )
    streams += make.streams(
        "orphan",
        LONG,
        time=[0, 1],
        cadence=["80", "x", 2.5],
        altitude="null",
        distance="[1,",
    )
    streams += make.streams("run2", LONG, loaded=-1, heartrate=[99] * 70, temp=[1] * 90)
    return (
        activities,
        streams + streams[:9],
        readings + readings[::3] + [make.heart_rate_reading(None, 60, LONG)],
    )


def write_edge_case_tables(folder: Path) -> str:
    rng = Random(7)
    runs, streams, readings = _make_run_rows(rng)
    hrv, rhr = "average_hrv", "lowest_heart_rate"
    boundaries = {
        LONG: [
            (hrv, 69),
            (hrv, 69),
            (rhr, 139),
            (hrv, None),
            ("Average_HRV", 3),
            (None, 4),
        ],
        CONSTANT: [(hrv, 2), (rhr, 40)],
        STEP: [(hrv, 29), (rhr, 35), (rhr, 500)],
        RAMP: [(hrv, 30), (rhr, 30)],
        UNLISTED: [(hrv, 15), (rhr, 50)],
        UNDATED: [(hrv, 1), (hrv, 2)],
        12: [(hrv, 0), (rhr, 1)],
    }
    return make.write_tables(
        folder,
        subjects=[
            make.subject_row(LONG, 5, "America/Chicago"),
            make.subject_row(CONSTANT, None, "Home Time", cohort=None),
            make.subject_row(STEP, 6, "", cohort="unknown"),
            make.subject_row(RAMP, 5, None, watch_source=None, cohort=""),
        ],
        regime_boundaries=[
            make.boundary(*entry, subject)
            for subject in boundaries
            for entry in boundaries[subject]
        ],
        event_notes=[
            make.note(1, 29, "travel", "first", STEP),
            make.note(2, 29, None, 'second, "quoted"\nline', STEP),
            make.note(3, 29, "illness", "", STEP),
            make.note(4, None, "travel", subject=LONG),
            make.note(5, 69, "travel", subject=LONG),
            make.note(6, 33, None, subject=UNLISTED),
        ],
        raw_sleep=_make_sleep_rows(rng),
        raw_readiness=[
            make.raw_record(
                f"{day}{id_suffix}",
                day,
                {"score": rng.choice([None, 70, "71", 72.5])},
                LONG,
                rng.randrange(2),
            )
            for day in (None, *range(-3, 40))
            for id_suffix in "ab"
        ],
        raw_activities=_make_activity_rows(rng) + runs,
        raw_streams=streams,
        raw_heart_rate=readings,
        raw_body_composition=[
            make.measurement(
                timestamp,
                rng.choice([*BODY_TYPES, "other"]),
                rng.choice([None, 0.25, 70.1, 70.4]),
                subject,
            )
            for subject in (LONG, GAPPY)
            for timestamp in (
                None,
                *(
                    timestamp_at(rng.randrange(30), rng.choice([7, 21]))
                    for _ in range(120)
                ),
            )
        ],
        api_pages=[
            make.api_page(
                1,
                "sleep",
                {
                    "data": [
                        {"id": "n1", "day": "2025-02-30"},
                        {"id": "new", "day": "2025-1-5"},
                        {},
                    ]
                },
            ),
            make.api_page(
                2,
                "sleep",
                {"data": [{"id": "new", "day": "2025-01-05"}, None, 5, {"id": None}]},
                fetched=-1,
            ),
            make.api_page(
                3,
                "daily_readiness",
                {"data": [{"id": "1a"}, {"id": "1a", "day": "2025-01-02"}]},
            ),
            make.api_page(
                4,
                "activities",
                [{"id": 1, "start_date": "2027-01-01T00:00:00Z"}, {"id": 2}],
            ),
            make.api_page(
                5,
                "activities",
                [{"id": 1, "elapsed_time": "12.5", "distance": "far"}],
                subject=99,
            ),
            make.api_page(6, "activities", {"data": [{"id": 3}]}, subject=99),
            make.api_page(7, "sleep", [{"id": "bare"}]),
            make.api_page(8, "sleep", {"data": {"id": "lone"}}),
            make.api_page(9, "sleep", {"data": [{"id": "refused"}]}, status=None),
            make.api_page(10, "workouts", {"data": [{"id": "other"}]}),
        ],
        stream_responses=[
            make.stream_response(n, f"{n}", {"time": {"data": [0, 1]}, "odd": {}})
            for n in range(40)
        ],
        health_exports=[make.export(1, None), make.export(2, "<HealthData/>", STEP)],
    )
