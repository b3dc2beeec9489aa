"""Lake table writes: schema checks, widening appends and the merged-schema read."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow.dataset as ds
import pytest

from stratum.operators import deletions
from stratum.operators.marks import read_mark
from stratum.plans.layers import Lake, extract_incremental
from stratum.session import scratch_dir
from stratum.sources.lake import SchemaConflict, append_table, is_widened, newest_partition, overwrite_table, read_table, replace_months

TS = dt.datetime(2023, 1, 5)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="stratum-lake-") + "/t"


def test_widening_append_marks_table_and_old_rows_read_null(spark):
    path = _folder()
    base = spark.createDataFrame([(1, "a", TS, "2023-01"), (1, "a", TS, "2023-01")], "id BIGINT, v STRING, modifieddate TIMESTAMP_NTZ, month_key STRING")
    append_table(base, path)
    assert not is_widened(spark, path)
    with pytest.raises(SchemaConflict):
        append_table(base.withColumn("extra", base.id * 2), path)
    wide = spark.createDataFrame([(2, "b", TS, "2023-02", 7)], "id BIGINT, v STRING, modifieddate TIMESTAMP_NTZ, month_key STRING, extra BIGINT")
    append_table(wide, path, allow_new_columns=True)
    assert is_widened(spark, path)
    got = sorted(tuple(r) for r in read_table(spark, path).select("id", "v", "extra", "month_key").collect())
    assert got == [(1, "a", None, "2023-01"), (1, "a", None, "2023-01"), (2, "b", 7, "2023-02")]
    # An overwrite gives the table one schema again and drops the marker with the old files.
    overwrite_table(base, path, check=False)
    assert not is_widened(spark, path)
    assert read_table(spark, path).count() == 2


def test_plain_append_keeps_one_schema_and_month_key_text(spark):
    path = _folder()
    rows = spark.createDataFrame([(1, TS, "2023-01"), (2, TS, "2023-01")], "id BIGINT, modifieddate TIMESTAMP_NTZ, month_key STRING")
    append_table(rows, path)
    append_table(rows, path)
    df = read_table(spark, path)
    assert not is_widened(spark, path)
    assert dict(df.dtypes)["month_key"] == "string"
    assert df.count() == 4


ROWS = "id BIGINT, modifieddate TIMESTAMP_NTZ, month_key STRING"


def _ids(spark, path):
    return sorted((r.id, r.month_key) for r in read_table(spark, path).collect())


def test_a_stopped_write_is_invisible_and_replaced_by_the_next(spark):
    path = _folder()
    assert newest_partition(spark, path) is None and read_table(spark, path) is None
    first = [(1, dt.datetime(2023, 1, 5), "2023-01"), (2, dt.datetime(2023, 2, 7, 12), "2023-02"), (3, dt.datetime(2023, 2, 1), "2023-02")]
    append_table(spark.createDataFrame(first, ROWS), path)
    later = spark.createDataFrame([(4, dt.datetime(2023, 3, 1), "2023-03"), (5, dt.datetime(2023, 4, 1), "2023-04")], ROWS)
    later.where("id = 5").write.partitionBy("month_key").parquet(f"{path}/_load=1")
    assert newest_partition(spark, path) == "2023-02"
    for newest in (newest_partition(spark, path), None):
        assert read_mark(read_table(spark, path), newest_month=newest) == dt.datetime(2023, 2, 7, 12)
    assert _ids(spark, path) == [(1, "2023-01"), (2, "2023-02"), (3, "2023-02")]
    append_table(later, path)
    assert _ids(spark, path) == [(1, "2023-01"), (2, "2023-02"), (3, "2023-02"), (4, "2023-03"), (5, "2023-04")]


def test_replaced_months_leave_the_others_and_their_files_alone(spark):
    path = _folder()
    rows = spark.createDataFrame([(n, TS, f"2023-0{m}") for n, m in enumerate((1, 1, 2, 3))], ROWS)
    append_table(rows, path)
    append_table(rows, path)
    untouched = {f for f in read_table(spark, path).inputFiles() if "month_key=2023-03" in f}
    replace_months(spark.createDataFrame([(7, TS, "2023-01"), (8, TS, "2023-03")], ROWS), path, ["2023-01", "2023-02"])
    assert _ids(spark, path) == [(3, "2023-03"), (3, "2023-03"), (7, "2023-01"), (8, "2023-03")]
    assert untouched < set(read_table(spark, path).inputFiles())
    replace_months(rows.limit(0), path, ["2023-01", "2023-03"])
    assert _ids(spark, path) == [] and newest_partition(spark, path) is None
    append_table(rows, path)
    assert len(_ids(spark, path)) == 4
    overwrite_table(rows.limit(0), path)
    assert _ids(spark, path) == []


def test_rows_without_a_change_time_do_not_load_a_table_again(spark):
    class Source:
        def read(self, name):
            return spark.createDataFrame([(1, TS), (2, None), (3, TS)], "creditcardid BIGINT, modifieddate TIMESTAMP_NTZ")

    lake = Lake(_folder())
    assert extract_incremental(spark, Source(), lake, "sales_creditcard", TS).rows_written == 3
    assert extract_incremental(spark, Source(), lake, "sales_creditcard", TS).status == "no_new_rows"


def test_files_that_are_no_lake_table_are_read_but_not_appended_to(spark):
    path = _folder()
    rows = spark.createDataFrame([(1, TS, "2023-01")], ROWS)
    rows.write.partitionBy("month_key").parquet(path)
    assert _ids(spark, path) == [(1, "2023-01")]
    with pytest.raises(ValueError, match="not written as loads"):
        append_table(rows, path)


def test_tables_are_stored_with_entropy_coding(spark):
    path = _folder()
    overwrite_table(spark.createDataFrame([(1, "2023-01")], "id BIGINT, month_key STRING"), path)
    files = list(ds.dataset(path, format="parquet", ignore_prefixes=[".", "_S", "_r"]).get_fragments())
    assert {f.metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_marks_of_months_that_several_tasks_write(spark, monkeypatch):
    monkeypatch.setattr(deletions, "ROWS_PER_TASK", 2)
    path = _folder()
    rows = [(k, v, f"2023-0{1 + v % 2}") for k in (1, 2, 3, 4, None) for v in range(3)]
    overwrite_table(spark.createDataFrame([*rows, (2, 0, "2023-01")], "id BIGINT, v INT, month_key STRING"), path)

    def marked(left: list[int]) -> list[tuple]:
        deletions.mark_deleted(spark, path, spark.createDataFrame([(k,) for k in left], "id BIGINT"), ["id"], TS)
        stored = read_table(spark, path)
        assert stored.count() == 16
        return sorted((r.id, r.v) for r in stored.where("deleted_at is not null").collect())

    assert marked([1, 3]) == [(2, 0), (2, 0), (2, 1), (2, 2), (4, 0), (4, 1), (4, 2)]
    assert marked([1, 2, 3]) == [(4, 0), (4, 1), (4, 2)]


def test_row_ids_come_back_exactly_from_the_shuffle_by_month(spark):
    # Ids made up for the test: a usual one, and texts that only look like one.
    usual = "79e2329e-47e7-4b4d-98fc-ac625e51b86b"
    ids = [usual, usual.upper(), usual.replace("-", ""), usual + "00", usual[:-1], "-" + usual, "zz", "0", "", None]
    rows = spark.createDataFrame([(i, v, "2023-01") for i, v in enumerate(ids)], "id INT, rowguid STRING, month_key STRING")
    path = scratch_dir(spark, "row-ids")
    overwrite_table(rows, path)
    stored = read_table(spark, path)
    assert stored.columns == rows.columns
    assert {r.id: r.rowguid for r in stored.collect()} == dict(enumerate(ids))
