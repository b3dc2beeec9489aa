"""Generated-input checks of the row operators against plain Python versions.

Rows are drawn with NULL keys, NULL timestamps and exact repeats.  Each example runs
a small Spark job, so the number of examples is kept low.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from stratum.operators.latest import latest_per_key
from stratum.operators.reconcile import compare_rows
from stratum.operators.upsert import upsert

SETTINGS = settings(max_examples=15, deadline=None, derandomize=True)

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
stamps = st.one_of(st.none(), st.integers(min_value=0, max_value=4))


def _payload(k, ts) -> str:
    # Rows equal in key and timestamp are copies of one version.
    return f"{k}@{ts}"


@SETTINGS
@given(st.lists(st.tuples(keys, stamps), max_size=25))
def test_latest_per_key_keeps_the_newest_version(spark, pairs):
    rows = [(k, ts, _payload(k, ts)) for k, ts in pairs]
    df = spark.createDataFrame(rows, "k INT, ts INT, v STRING")
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], "ts").collect()), key=repr)
    newest: dict = {}
    for k, ts, v in rows:
        best = newest.get(k)
        if best is None or (ts is not None and (best[1] is None or ts > best[1])):
            newest[k] = (k, ts, v)
    assert got == sorted(newest.values(), key=repr)


@SETTINGS
@given(
    st.dictionaries(st.integers(0, 8), st.one_of(st.none(), st.integers(0, 3)), max_size=8),
    st.dictionaries(st.integers(0, 8), st.one_of(st.none(), st.integers(0, 3)), max_size=8),
    st.lists(st.one_of(st.none(), st.integers(0, 3)), max_size=2),
)
def test_upsert_updates_matches_inserts_new_and_keeps_the_rest(spark, target, source, null_key_values):
    t = spark.createDataFrame(list(target.items()), "k INT, n INT")
    s = spark.createDataFrame(list(source.items()) + [(None, n) for n in null_key_values], "k INT, n INT")
    merged = upsert(t, s, ["k"])
    expected = Counter({**target, **source}.items()) + Counter((None, n) for n in null_key_values)
    assert Counter(tuple(r) for r in merged.collect()) == expected
    # Merging the same source again changes no keyed row; NULL keys never match, so
    # their rows are inserted again.
    again = Counter(tuple(r) for r in upsert(merged, s, ["k"]).collect())
    assert again == expected + Counter((None, n) for n in null_key_values)


rows_strategy = st.lists(st.tuples(keys, st.one_of(st.none(), st.sampled_from(["a", "b"]))), max_size=15)


@SETTINGS
@given(rows_strategy, rows_strategy)
def test_compare_rows_is_the_multiset_difference(spark, left, right):
    schema = "k INT, v STRING"
    got = compare_rows(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).first()
    a, b = Counter(left), Counter(right)
    assert tuple(got) == (len(left), len(right), sum((a - b).values()), sum((b - a).values()))
