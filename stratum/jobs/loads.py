"""Full layer loads over a folder of source tables, into a fresh lake.

Each job builds its lake in a new folder under the session's checkpoint folder,
runs the layers it needs in order, and returns the report of the layer it is
about (or a query over the tables written).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.catalog import CURSOR, MONTH_KEY, TABLE_NAMES
from stratum.plans import layers
from stratum.plans.layers import Lake
from stratum.plans.runner import MART_NAMES, raise_if_failed, report_frame, run_gold_full, run_layer, run_layers
from stratum.session import scratch_dir
from stratum.sources.lake import overwrite_table, read_table
from stratum.sources.published import publish_layer
from stratum.sources.source import ParquetSource
from stratum.sources.views import register_layer, sql

# Price threshold of the product report: products at or above it qualify.
PRICE_AT_LEAST = 250
# Extracts of a sales database that no mart needs.
FURTHER_EXTRACTS = ("sales_specialoffer", "humanresources_employee", "sales_salespersonquotahistory", "sales_specialofferproduct")


def new_lake(spark: SparkSession) -> Lake:
    return Lake(scratch_dir(spark, "lake"))


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _full_until(spark: SparkSession, source_dir: str, last_layer: str, load_ts: dt.datetime):
    lake = new_lake(spark)
    source = ParquetSource(spark, source_dir)
    steps = {
        "landing": ("landing", TABLE_NAMES, lambda t: layers.extract_full(source, lake, t, load_ts)),
        "bronze": ("bronze", TABLE_NAMES, lambda t: layers.bronze_full(spark, lake, t, load_ts)),
        "silver": ("silver", TABLE_NAMES, lambda t: layers.silver_full(spark, lake, t, load_ts)),
        "gold": None,
    }
    reports = []
    for layer in layers.LAYERS:
        if steps[layer] is None:
            reports = run_gold_full(spark, lake, MART_NAMES, load_ts)
            raise_if_failed(reports)
        else:
            reports = run_layer(*steps[layer])
        if layer == last_layer:
            break
    return lake, reports


def full_extract_to_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy every source table whole into month-partitioned landing tables."""
    _, reports = _full_until(spark, source_dir, "landing", _now())
    return report_frame(spark, reports)


def full_load_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing, then bronze: each bronze table replaced by its restamped landing table."""
    _, reports = _full_until(spark, source_dir, "bronze", _now())
    return report_frame(spark, reports)


def full_transform_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing and bronze, then silver: each table through its cleansing rule."""
    _, reports = _full_until(spark, source_dir, "silver", _now())
    return report_frame(spark, reports)


def full_build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """All layers, reporting the seven gold marts written."""
    _, reports = _full_until(spark, source_dir, "gold", _now())
    return report_frame(spark, reports)


def run_all_layers_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing, bronze, silver and gold full loads in order; 43 report rows."""
    reports = run_layers(spark, ParquetSource(spark, source_dir), new_lake(spark), _now(), mode="full")
    return report_frame(spark, reports)


def publish_lake_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all sixteen extracts and build the marts, publish every table, and count each by name in another session.

    The marts read twelve of the tables; the other four are loaded after them.
    """
    lake, source = new_lake(spark), ParquetSource(spark, source_dir)
    run_layers(spark, source, lake, _now(), mode="full")
    run_layers(spark, source, lake, _now(), mode="full", tables=FURTHER_EXTRACTS, marts=())
    found = []
    for layer in layers.LAYERS:
        names = MART_NAMES if layer == "gold" else (*TABLE_NAMES, *FURTHER_EXTRACTS)
        found += [(layer, n) for n in publish_layer(spark, lake, layer, names)]
    other = spark.newSession()
    counts = [other.sql(f"SELECT '{layer}' AS layer, '{n}' AS table_name, count(*) AS row_count, max({CURSOR}) AS newest FROM {layer}.{n}").first() for layer, n in found]
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint, newest timestamp_ntz")


def landing_rows_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per table and month partition of a freshly extracted landing layer."""
    lake, _ = _full_until(spark, source_dir, "landing", _now())
    counts = [
        lake.require(spark, "landing", t).groupBy(MONTH_KEY).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), MONTH_KEY, "rows")
        for t in TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)


def register_layer_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the silver layer by name; count each view through SQL."""
    lake, _ = _full_until(spark, source_dir, "silver", _now())
    names = register_layer(spark, lake, "silver", TABLE_NAMES)
    counts = [spark.sql(f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}") for v in names]
    return reduce(DataFrame.unionByName, counts)


def sql_filter_over_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products at or above a list price, by SQL over a registered view, saved as a table."""
    products = ParquetSource(spark, source_dir).read("production_product")
    result = sql(
        spark,
        f"SELECT productid, name, listprice FROM product_catalog WHERE listprice >= {PRICE_AT_LEAST}",
        {"product_catalog": products},
    )
    target = f"{scratch_dir(spark, 'reports')}/products_at_or_above_price"
    overwrite_table(result, target, partition_by=(), check=False)
    saved = read_table(spark, target)
    return saved if saved is not None else spark.createDataFrame([], result.schema)
