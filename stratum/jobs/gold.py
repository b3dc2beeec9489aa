"""Gold mart jobs over a folder of source tables.

Each job cleanses the tables it reads with their silver rules, reduces every table
to its current versions, and builds one mart.  Nothing is written; the returned
frame is lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import marts
from stratum.sources.source import silver_from_source


def _build(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    m = marts.mart(name)
    return m.build(silver_from_source(spark, source_dir, m.reads))


def gold_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "gold_sales_by_country")


def gold_sales_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "gold_sales_per_customer")


def gold_sales_per_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "gold_sales_per_employee")


def gold_sales_per_city_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "gold_sales_per_city_country")


def gold_quantity_sales_per_ship_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "gold_quantity_sales_per_ship_method")


def gold_sales_per_card_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "gold_sales_per_card_type")


def gold_quantity_sales_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir, "gold_quantity_sales_per_product")
