"""Silver jobs: one source table through its cleansing rule, without writing.

Every input row gives one output row, repeats included, plus ``month_key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators.cleansing import cleanse
from stratum.sources.source import read_source


def _silver(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return cleanse(read_source(spark, source_dir, table), table)


def silver_humanresources_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees with id, national id, job title, gender and hire date; other personal data is dropped."""
    return _silver(spark, source_dir, "humanresources_employee")


def silver_sales_specialoffer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Special offers with their real type; a missing maximum quantity becomes 0."""
    return _silver(spark, source_dir, "sales_specialoffer")


def silver_sales_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with ids and territory; missing person and store ids become -1."""
    return _silver(spark, source_dir, "sales_customer")


def silver_sales_salesorderheader(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers with sentinels for missing salesperson, card and currency rate, and money as decimal(10,2)."""
    return _silver(spark, source_dir, "sales_salesorderheader")


def silver_sales_salesorderdetail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, all columns."""
    return _silver(spark, source_dir, "sales_salesorderdetail")


def silver_sales_salesperson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salespeople with sentinels for missing territory and quota and fixed-decimal amounts."""
    return _silver(spark, source_dir, "sales_salesperson")


def silver_sales_salesterritory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territories with their real name and group and sales amounts as decimal(10,2)."""
    return _silver(spark, source_dir, "sales_salesterritory")


def silver_person_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons projected to id, type and names as stored."""
    return _silver(spark, source_dir, "person_person")


def silver_person_stateprovince(spark: SparkSession, source_dir: str) -> DataFrame:
    """States and provinces with their real names."""
    return _silver(spark, source_dir, "person_stateprovince")


def silver_person_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses projected to id, state, first line, city and postal code."""
    return _silver(spark, source_dir, "person_address")


def silver_production_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with open sale end dates closed at 2099-12-12."""
    return _silver(spark, source_dir, "production_product")


def silver_sales_creditcard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit cards, all columns."""
    return _silver(spark, source_dir, "sales_creditcard")


def silver_person_countryregion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country regions, all columns."""
    return _silver(spark, source_dir, "person_countryregion")


def silver_purchasing_shipmethod(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ship methods, all columns."""
    return _silver(spark, source_dir, "purchasing_shipmethod")
