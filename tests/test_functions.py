from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratum.functions import (
    close_open_end,
    fill_sentinel,
    json_total,
    longer_than,
    month_of,
    newer_than,
    to_decimal,
)
from stratum.jobs import tables
from stratum.sources.source import read_source


def brute_total(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    values = list(obj.values())
    if any(isinstance(v, bool) or not isinstance(v, (int, float)) for v in values):
        return None
    return float(sum(values))


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


CASES = [
    ('{"1001": 301.27, "1002": 433.21, "1003": 502.22}', 1236.70),
    ("{}", 0.0),
    ('{"a": 1, "b": -2.5e1}', -24.0),
    ('{"a": "12"}', None),
    ('{"a": null}', None),
    ('{"a": true}', None),
    ('{"a": {"b": 1}}', None),
    ("[1, 2]", None),
    ("not json", None),
    ('{"a": "NaN"}', None),
    ('{"a": NaN}', None),
    ('{"a": 1} tail', None),
    ('{"a": 1}]', None),
    ('{"a": 1}] tail', None),
    (' {"a": 1}\n', 1.0),
    ('{"a": 1}, {"b": 2}', None),
    ("", None),
    ('{"a": 1', None),
    (None, None),
]


def test_json_total_small_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "id int, props string")
    got = dict(df.select("id", json_total("props").alias("t")).collect())
    for i, (_, want) in enumerate(CASES):
        assert close(got[i], want), (CASES[i], got[i])


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_json_amount_total_matches_brute_force(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = tables.json_amount_total(spark, folder).collect()
    events = read_source(spark, folder, "events").select("event_id", "props").collect()
    assert len(got) == len(events)
    want = sorted(((r.event_id, brute_total(r.props)) for r in events), key=lambda r: (r[0], r[1] is None, r[1] or 0))
    have = sorted(((r.event_id, r.total) for r in got), key=lambda r: (r[0], r[1] is None, r[1] or 0))
    assert all(a[0] == b[0] and close(a[1], b[1]) for a, b in zip(have, want))


def test_sentinels_keep_type_and_decimal_overflow_is_null(spark):
    df = spark.createDataFrame(
        [(None, Decimal("99999999.994")), (7, Decimal("99999999.995")), (None, Decimal("123.455"))],
        "k bigint, m decimal(19,4)",
    )
    out = to_decimal(fill_sentinel(df, {"k": -1}), {"m": (10, 2)})
    assert dict(out.dtypes) == {"k": "bigint", "m": "decimal(10,2)"}
    assert [tuple(r) for r in out.collect()] == [
        (-1, Decimal("99999999.99")),
        (7, None),
        (-1, Decimal("123.46")),
    ]


def test_open_end_stays_timestamp(spark):
    df = spark.createDataFrame([(None,), (dt.datetime(2020, 5, 1),)], "e timestamp_ntz")
    out = close_open_end(df, "e")
    assert out.dtypes == [("e", "timestamp_ntz")]
    assert [r.e for r in out.collect()] == [dt.datetime(2099, 12, 12), dt.datetime(2020, 5, 1)]


def test_lead_time_boundary(spark):
    start = dt.datetime(2021, 3, 1)
    df = spark.createDataFrame(
        [(start, start + dt.timedelta(days=14)), (start, start + dt.timedelta(days=14, seconds=1)),
         (start, start + dt.timedelta(days=13, hours=23, minutes=59, seconds=59))],
        "o timestamp_ntz, d timestamp_ntz",
    )
    assert [r.x for r in df.select(longer_than("o", "d", 14).alias("x")).collect()] == [False, True, False]


def test_month_key_and_mark_filter_are_wall_clock(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2022, 1, 1),), (dt.datetime(2022, 1, 1, 0, 0, 0, 1),), (dt.datetime(2021, 12, 31, 23, 59),)],
        "m timestamp_ntz",
    )
    assert [r.k for r in df.select(month_of("m").alias("k")).collect()] == ["2022-01", "2022-01", "2021-12"]
    kept = newer_than(df, dt.datetime(2022, 1, 1), "m").collect()
    assert [r.m for r in kept] == [dt.datetime(2022, 1, 1, 0, 0, 0, 1)]
    assert newer_than(df, None, "m").count() == 3


def test_pending_rows_null_mark_counts_all(spark, sf001):
    got = {r.table_name: r.pending_rows for r in tables.pending_rows_since_mark(spark, sf001, None).collect()}
    counts = {r.table_name: r.row_count for r in tables.high_water_mark_per_table(spark, sf001).collect()}
    assert got == counts


def test_upper_is_full_case_mapping(spark):
    df = spark.createDataFrame([("Straße",), ("Tandem ",)], "s string")
    assert [r.u for r in df.select(F.upper("s").alias("u")).collect()] == ["STRASSE", "TANDEM "]
