"""Row-for-row comparison against a brute-force multiset difference."""

from __future__ import annotations

from collections import Counter

from stratum.operators.reconcile import compare_rows

LEFT = [(1, "a"), (1, "a"), (1, "a"), (2, None), (None, None), (3, "c")]
RIGHT = [(1, "a"), (2, None), (2, None), (None, None), (4, "d")]


def test_compare_rows_matches_multiset_difference(spark):
    schema = "k INT, v STRING"
    got = compare_rows(spark.createDataFrame(LEFT, schema), spark.createDataFrame(RIGHT, schema), "a", "b").first()
    left, right = Counter(LEFT), Counter(RIGHT)
    assert got.asDict() == {
        "rows_a": len(LEFT),
        "rows_b": len(RIGHT),
        "only_in_a": sum((left - right).values()),
        "only_in_b": sum((right - left).values()),
    }


def test_compare_rows_of_empty_sides_is_zero(spark):
    empty = spark.createDataFrame([], "k INT, v STRING")
    assert tuple(compare_rows(empty, empty).first()) == (0, 0, 0, 0)
    one = spark.createDataFrame([(1, None)], "k INT, v STRING")
    assert tuple(compare_rows(empty, one).first()) == (0, 1, 0, 1)


def test_rows_that_differ_in_where_a_null_or_a_list_item_stands(spark):
    schema = "a STRING, b STRING, c ARRAY<STRING>"
    left = spark.createDataFrame([(None, "x", ["y"]), ("ab", "c", ["y", None])], schema)
    right = spark.createDataFrame([("x", None, ["y"]), ("a", "bc", ["y", None]), ("ab", "c", [None, "y"])], schema)
    assert tuple(compare_rows(left, right).first()) == (2, 3, 2, 3)
    assert tuple(compare_rows(left, left).first()) == (2, 2, 0, 0)


def test_only_digests_of_flat_rows_are_shuffled(spark):
    rows = spark.createDataFrame(LEFT, "k INT, v STRING")
    plan = compare_rows(rows, rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [__digest_0" in plan or "Aggregate [_groupingexpression" in plan


def test_only_rows_of_buckets_that_differ_are_shuffled(spark, capsys):
    def shuffles_rows(left, right, differing: int) -> bool:
        found = compare_rows(left, right)
        assert tuple(found.collect()[0]) == (500, 500, differing, differing)
        capsys.readouterr()
        found.explain()
        ran = capsys.readouterr().out.split("== Initial Plan ==")[0]
        return "hashpartitioning(__digest_0" in ran

    rows = spark.range(500).selectExpr("id", "id % 7 AS k")
    assert not shuffles_rows(rows, rows.repartition(3, "k"), 0)
    # The same keys in other rows: only the digests of whole rows tell them apart.
    assert shuffles_rows(rows, rows.selectExpr("id", "IF(id = 70, 1, k) AS k"), 1)


def test_rows_that_swap_their_repeats_differ(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,)], "k INT")
    right = spark.createDataFrame([(1,), (3,), (3,), (2,), (3,)], "k INT")
    assert tuple(compare_rows(left, right).first()) == (5, 5, 2, 2)
