"""Hand-built cases for each boundary of the rules.

Payloads, sites and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.tables import records, tables_folder
from wattlake.plans import point_jobs, sensor_jobs, stream_jobs


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def payload(d: int, hhmm: str, value) -> str:
    return f"2024-01-{d:02d} {hhmm}|{value}"


def by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


# Late tagging: W1, three-day threshold, 10 s grace. Values are powers of two
# so every daily sum shows which rows it took.
LATE_ROWS = [
    ("W1", payload(20, "12:00", 1)),
    ("W1", payload(18, "12:00", 2)),
    ("W1", payload(10, "12:00", 4)),
    ("W1", payload(10, "12:15", 8)),
    ("W1", payload(20, "12:15", 16)),
    ("W1", payload(17, "12:15", 32)),
    ("W1", payload(20, "12:30", 64)),
    ("W1", payload(17, "12:29", 128)),
]


@pytest.fixture(scope="module")
def late_tables():
    return tables_folder(records(LATE_ROWS))


def test_late_tagging(spark, late_tables):
    rows = by_key(sensor_jobs.late_tagged_water(spark, late_tables), "offset")
    assert [rows[(i,)].is_late for i in range(1, 9)] == [False, False, True, False, False, False, False, True]
    late = sensor_jobs.late_water_readings(spark, late_tables).collect()
    assert sorted((r.series, r.offset) for r in late) == [("W1_LATE", 3), ("W1_LATE", 8)]
    accepted = sensor_jobs.accepted_water_readings(spark, late_tables).count()
    assert accepted == 6


def test_late_and_closed_rows_stay_out_of_sums(spark, late_tables):
    sums = by_key(sensor_jobs.daily_sums(spark, late_tables), "day")
    assert sums[(day(20),)].value == Decimal("81.00")
    assert set(sums) == {(day(20),)}
    counted = by_key(sensor_jobs.counted_readings(spark, late_tables), "offset")
    assert {k[0] for k, r in counted.items() if r.counted} == {1, 5, 7}


def test_three_day_grace_counts_two_day_old_rows(spark, late_tables):
    residual = by_key(sensor_jobs.water_balance_three_day_grace(spark, late_tables), "day")
    # Row 2 (day 18, value 2) and row 6 (day 17, value 32) count; sub-meters are negated.
    assert residual[(day(18),)].residual == Decimal("-2.00")
    assert residual[(day(17),)].residual == Decimal("-32.00")
    assert residual[(day(20),)].residual == Decimal("-81.00")


# Window close and grace: HVAC1 has 10 s grace, TH1 none.
CLOSE_TIMES = ["01 10:00", "02 00:00", "01 23:00", "02 00:01", "01 23:30", "01 23:45", "03 00:15"]
CLOSE_VALUES = [1, 2, 4, 8, 16, 32, 64]


@pytest.fixture(scope="module")
def close_tables():
    rows = []
    for sensor in ("HVAC1", "TH1"):
        for when, value in zip(CLOSE_TIMES, CLOSE_VALUES):
            d, hhmm = when.split()
            rows.append((sensor, payload(int(d), hhmm, value)))
    hvac = records([r for r in rows if r[0] == "HVAC1"], start=1)
    th = records([r for r in rows if r[0] == "TH1"], start=101)
    return tables_folder(hvac + th)


def test_grace_decides_which_rows_count(spark, close_tables):
    sums = by_key(sensor_jobs.daily_sums(spark, close_tables), "day")
    assert {k[0]: r.value for k, r in sums.items()} == {
        day(1): Decimal("5.00"),
        day(2): Decimal("10.00"),
        day(3): Decimal("64.00"),
    }
    means = by_key(sensor_jobs.daily_means(spark, close_tables), "day")
    assert {k[0]: r.value for k, r in means.items()} == {day(1): 1.0, day(2): 5.0, day(3): 64.0}


def test_newest_day_stays_open(spark, close_tables):
    closed = sensor_jobs.closed_daily_values(spark, close_tables).collect()
    assert sorted((r.sensor, r.day) for r in closed) == [
        ("HVAC1", day(1)),
        ("HVAC1", day(2)),
        ("TH1", day(1)),
        ("TH1", day(2)),
    ]


def test_stream_closes_the_same_days(spark, close_tables):
    with_grace = stream_jobs.stream_daily_with_grace(spark, close_tables).collect()
    assert sorted((r.day, r.value) for r in with_grace) == [(day(1), 5.0), (day(2), 10.0)]
    no_grace = stream_jobs.stream_daily_no_grace(spark, close_tables).collect()
    assert sorted((r.day, r.value) for r in no_grace) == [(day(1), 1.0), (day(2), 5.0)]


# Cumulative meter: Wtot, no grace, with a reset and a reading for a closed day.
METER_ROWS = [
    ("Wtot", payload(1, "23:45", 100)),
    ("Wtot", payload(2, "23:45", 210)),
    ("Wtot", payload(3, "08:00", 250)),
    ("Wtot", payload(3, "23:45", 330)),
    ("Wtot", payload(2, "12:00", 999)),
    ("Wtot", payload(5, "23:45", 560)),
    ("Wtot", payload(6, "23:45", 20)),
]


@pytest.fixture(scope="module")
def meter_tables():
    return tables_folder(records(METER_ROWS))


def test_meter_deltas_and_daily_use(spark, meter_tables):
    deltas = by_key(sensor_jobs.meter_deltas(spark, meter_tables), "offset")
    assert {k[0]: r.delta for k, r in deltas.items()} == {
        1: Decimal("100.00"),
        2: Decimal("110.00"),
        3: Decimal("40.00"),
        4: Decimal("80.00"),
        6: Decimal("230.00"),
        7: Decimal("-540.00"),
    }
    use = by_key(sensor_jobs.daily_meter_use(spark, meter_tables), "day")
    assert [use[(day(d),)].value for d in (1, 2, 3, 5, 6)] == [
        Decimal("100.00"),
        Decimal("110.00"),
        Decimal("80.00"),
        Decimal("230.00"),
        Decimal("-540.00"),
    ]
    summed = by_key(sensor_jobs.daily_meter_use_summed(spark, meter_tables), "day")
    assert summed[(day(3),)].value == Decimal("120.00")
    resets = sensor_jobs.meter_resets(spark, meter_tables).collect()
    assert [(r.offset, r.previous_value, r.delta) for r in resets] == [
        (7, Decimal("560.00"), Decimal("-540.00"))
    ]


def test_stream_meter_deltas_match(spark, meter_tables):
    stream = by_key(stream_jobs.stream_meter_deltas(spark, meter_tables), "offset")
    batch = by_key(sensor_jobs.meter_deltas(spark, meter_tables), "offset")
    assert {k: r.delta for k, r in stream.items()} == {k: r.delta for k, r in batch.items()}


# Means and motion on one day.
def test_means_last_values_and_motion(spark):
    rows = []
    for sensor, values in [
        ("TH1", [10, 20, 30]),
        ("TH2", [12, 18, 33]),
        ("Mov1", [1, 0, 1, 1, 0]),
        ("Mov2", [0, 0, 1]),
        ("Mov3", [0, 0]),
    ]:
        rows += [(sensor, payload(2, f"{10 + i:02d}:00", v)) for i, v in enumerate(values)]
    folder = tables_folder(records(rows))
    means = by_key(sensor_jobs.daily_means(spark, folder), "sensor")
    assert means[("TH1",)].value == 20.0 and means[("TH2",)].value == 21.0
    last = by_key(sensor_jobs.daily_last_values(spark, folder), "sensor")
    assert last[("TH2",)].value == Decimal("33.00")
    counts = by_key(sensor_jobs.daily_motion_counts(spark, folder), "sensor")
    assert [counts[(s,)].value for s in ("Mov1", "Mov2", "Mov3")] == [3, 1, 0]
    coded = by_key(sensor_jobs.daily_motion_as_coded(spark, folder), "sensor")
    assert [coded[(s,)].value for s in ("Mov1", "Mov2", "Mov3")] == [1, 2, 1]


# Balances: meters read at 23:45.
BALANCE_ROWS = [
    ("Etot", payload(1, "23:45", 0)),
    ("HVAC1", payload(1, "12:00", 40)),
    ("HVAC1", payload(2, "10:00", 50.25)),
    ("HVAC1", payload(2, "10:15", 49.75)),
    ("HVAC2", payload(2, "10:00", 150)),
    ("MiAC1", payload(2, "10:00", 75.5)),
    ("MiAC2", payload(2, "10:00", 124.5)),
    ("Etot", payload(2, "23:45", 1000)),
    ("Wtot", payload(1, "23:45", 0)),
    ("W1", payload(2, "09:00", "0.40")),
    ("W1", payload(2, "09:15", "0.35")),
    ("Wtot", payload(2, "23:45", 110)),
]


@pytest.fixture(scope="module")
def balance_tables():
    return tables_folder(records(BALANCE_ROWS))


def test_energy_and_water_residuals(spark, balance_tables):
    energy = by_key(sensor_jobs.energy_balance(spark, balance_tables), "day")
    assert energy[(day(1),)].residual == Decimal("-40.00")
    assert energy[(day(2),)].residual == Decimal("550.00")
    water = by_key(sensor_jobs.water_balance(spark, balance_tables), "day")
    assert water[(day(1),)].residual == Decimal("0.00")
    assert water[(day(2),)].residual == Decimal("109.25")
    breakdown = by_key(sensor_jobs.site_daily_balance_breakdown(spark, balance_tables), "balance", "day")
    row = breakdown[("energy", day(2))]
    assert (row.main_use, row.sub_total, row.sub_meters) == (Decimal("1000.00"), Decimal("450.00"), 4)


def test_exported_lines(spark, balance_tables):
    raw = {r.line for r in point_jobs.export_raw_points(spark, balance_tables).collect()}
    assert "HVAC1,location=raw,site=s1 value=49.75 1704190500000" in raw
    daily = {r.line for r in point_jobs.export_daily_points(spark, balance_tables).collect()}
    assert "HVAC1,location=aggregated,site=s1 value=100.00 1704153600000" in daily
    assert "ETOT_REST,location=aggregated,site=s1 value=550.00 1704153600000" in daily
    assert "ETOT,location=aggregated,site=s1 value=0.00 1704067200000" in daily


def test_published_terms_read_back(spark, balance_tables):
    published = sensor_jobs.publish_daily_terms(spark, balance_tables)
    values = {(r.topic, r.sensor, r.value) for r in published.collect()}
    assert ("EtotRest", "HVAC1", "2024-01-02 00:00|-100.00") in values
    assert ("WtotRest", "Wtot", "2024-01-02 00:00|110.00") in values


# Malformed payloads, and odd but valid ones.
MALFORMED_ROWS = [
    ("HVAC1", "2024-01-02 10:00|1.5", "1.50", None),
    ("HVAC1", "2024-01-02 10:15|abc", None, "bad_value"),
    ("HVAC1", "2024-01-02 10:30", "-", "missing_value"),
    ("HVAC1", "bad|2.0", "-", "bad_timestamp"),
    ("HVAC1", "2024-02-30 10:00|2.0", "-", "bad_timestamp"),
    ("HVAC1", " 2024-01-02 10:45 | 2.5 \r", "2.50", None),
    ("HVAC1", "2024-01-02 11:00|1,5", None, "bad_value"),
    ("HVAC1", "2024-01-02 24:00|1", "-", "bad_timestamp"),
    ("HVAC1", "2024-01-02T11:00|1", "-", "bad_timestamp"),
    ("HVAC1", "2024-01-02 11:15|3.5|junk|more", "3.50", None),
    ("HVAC1", "2024-01-02 11:30|−3.5", None, "bad_value"),
    ("HVAC1", "2024-01-02 11:45|1.005", "1.01", None),
    ("HVAC1", "2024-01-02 12:00|-0.005", "-0.01", None),
    ("HVAC1", None, "-", "bad_timestamp"),
    ("HVAC1", "2024-01-02 12:15|", None, "bad_value"),
]


def test_malformed_reasons_and_values(spark):
    rows = records([(t, p) for t, p, _, _ in MALFORMED_ROWS])
    rows.append(("HVAC1", 0, 999, dt.datetime(2024, 1, 3), None, "2024-01-02 12:30|1"))
    rows.append(("HVAC1", 0, 998, dt.datetime(2024, 1, 3), "  ", "2024-01-02 12:30|1"))
    rows.append(rows[0])  # a replayed copy of the first record
    folder = tables_folder(rows)
    reasons = by_key(sensor_jobs.malformed_messages(spark, folder), "offset")
    expected = {i + 1: reason for i, (_, _, _, reason) in enumerate(MALFORMED_ROWS) if reason}
    expected.update({999: "missing_site", 998: "missing_site"})
    assert {k[0]: r.reason for k, r in reasons.items()} == expected
    readings = by_key(sensor_jobs.sensor_readings(spark, folder), "offset")
    want = {
        i + 1: (None if v is None else Decimal(v))
        for i, (_, _, v, _) in enumerate(MALFORMED_ROWS)
        if v != "-"
    }
    assert {k[0]: r.value for k, r in readings.items()} == want
    coerced = by_key(sensor_jobs.coerced_readings(spark, folder), "offset")
    assert coerced[(2,)].value == Decimal("0.00") and coerced[(2,)].coerced


# Line-protocol writes received by a store.
def test_store_view(spark):
    at = dt.datetime(2024, 1, 1)
    writes = [
        (1, at, "W1,location=raw,site=s1 value=0.4 1704067200000"),
        (2, at, "W1,site=s1,location=raw value=0.9 1704067200000"),
        (3, at, "W1,location=raw value=0.5 1704067200000"),
        (4, at, "ETOT_REST,location=aggregated,site=s1 value=-1.5E2 1704067200000"),
        (5, at, "ETOT_REST,location=aggregated,site=s1 value=-1.5E2 1704067200000"),
        (6, at, "W1,location=raw,site=s1 value=0.7"),
        (7, at, "xxxxxxxx"),
        (8, at, "W1,location=raw,site=s1,room=2 value=1 1704067200000"),
        (9, at, "W1,location=raw,site=s1 value=abc 1704067200000"),
    ]
    folder = tables_folder([], writes=writes)
    parsed = by_key(point_jobs.parsed_point_writes(spark, folder), "write_id")
    assert [parsed[(i,)].reason for i in range(1, 10)] == [None] * 5 + ["broken"] * 4
    assert parsed[(3,)].site is None and parsed[(4,)].value == -150.0
    latest = by_key(point_jobs.store_latest_points(spark, folder), "measurement", "site")
    assert latest[("W1", "s1")].value == 0.9 and latest[("W1", "s1")].writes == 2
    assert latest[("W1", None)].value == 0.5
    overwrites = point_jobs.point_overwrites(spark, folder).collect()
    assert [(r.measurement, r.first_value, r.last_value) for r in overwrites] == [("W1", 0.4, 0.9)]


def test_latest_exported_point_is_the_last_arrival(spark):
    rows = records([("W1", payload(3, "10:00", "0.40")), ("W1", payload(3, "10:00", "0.90"))])
    folder = tables_folder(rows)
    latest = point_jobs.latest_exported_points(spark, folder).where("location = 'raw'").collect()
    assert [(r.value, r.writes) for r in latest] == [(0.9, 2)]


def test_event_time_in_a_zone_with_daylight_saving(spark):
    rows = records(
        [
            ("TH1", "2024-03-31 02:30|20"),  # does not exist in Berlin: clocks jump 02:00 -> 03:00
            ("TH1", "2024-10-27 02:30|20"),  # occurs twice in Berlin: the earlier instant counts
            ("TH1", "2024-01-15 12:00|20"),
        ]
    )
    folder = tables_folder(rows)
    shifted = by_key(sensor_jobs.shifted_event_times(spark, folder, zone="Europe/Berlin", shift_hours=2), "offset")
    utc_ms = {
        1: int(dt.datetime(2024, 3, 31, 1, 30, tzinfo=dt.timezone.utc).timestamp() * 1000),
        2: int(dt.datetime(2024, 10, 27, 0, 30, tzinfo=dt.timezone.utc).timestamp() * 1000),
        3: int(dt.datetime(2024, 1, 15, 11, 0, tzinfo=dt.timezone.utc).timestamp() * 1000),
    }
    assert {k[0]: r.event_ms for k, r in shifted.items()} == {k: v + 7_200_000 for k, v in utc_ms.items()}
    default = by_key(sensor_jobs.shifted_event_times(spark, folder), "offset")
    assert default[(3,)].event_time == dt.datetime(2024, 1, 15, 14, 0)
