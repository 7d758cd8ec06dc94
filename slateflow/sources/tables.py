"""Scans of the stored tables.

Each reader takes the table's location and returns a DataFrame with the
declared schema. Nothing is read until an action runs, so filters and column
selections of the jobs reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slateflow.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def as_double_models(models: DataFrame) -> DataFrame:
    """Hold model cells as doubles (stored cells may be decimal(10,6))."""
    return models.select(
        "productCode", "norm_global_popularity", "norm_co_occurrence",
        F.col("A_I").cast("array<array<double>>").alias("A_I"),
        F.col("b_i").cast("array<double>").alias("b_i"),
    )


def scan_rankings(spark: SparkSession, path: str) -> DataFrame:
    """Each customer's stored slate: ``customerId, product_rankings``."""
    return read_table(spark, path, schemas.USER_PRODUCT_RANKINGS)


def scan_user_features(spark: SparkSession, path: str) -> DataFrame:
    """The customer key and the four normalised user features."""
    return read_table(spark, path, schemas.USER_FEATURES)


def scan_product_features(spark: SparkSession, path: str) -> DataFrame:
    """The catalog: product key and the two normalised product features."""
    return read_table(spark, path, schemas.PRODUCT_FEATURES)


def scan_product_models(spark: SparkSession, path: str) -> DataFrame:
    """Product models with cells as doubles.

    The source table stores cells as decimal(10,6); tables written by the
    learning jobs store doubles. Either declared layout is accepted.
    """
    stored = spark.read.parquet(path).schema["A_I"].dataType
    cell = stored.elementType.elementType if isinstance(stored, T.ArrayType) else None
    declared = (schemas.PRODUCT_MATRICES if isinstance(cell, T.DecimalType)
                else schemas.PRODUCT_MODELS)
    return as_double_models(read_table(spark, path, declared))


def scan_clicks(spark: SparkSession, path: str) -> DataFrame:
    """The raw add-to-cart log, re-deliveries included."""
    return read_table(spark, path, schemas.ADD_TO_CART)


def scan_categories(spark: SparkSession, path: str) -> DataFrame:
    """Each product's place in the category tree, broadest level first."""
    return read_table(spark, path, schemas.PRODUCT_CATEGORIES)


def scan_impressions(spark: SparkSession, path: str) -> DataFrame:
    """The raw log of products shown, re-deliveries included."""
    return read_table(spark, path, schemas.IMPRESSIONS)


@dataclass
class Tables:
    """The five inputs of a run, as lazy DataFrames."""

    rankings: DataFrame
    users: DataFrame
    models: DataFrame
    clicks: DataFrame
    catalog: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Tables":
        return cls(
            rankings=scan_rankings(spark, table_path(tables_dir, "user_product_rankings")),
            users=scan_user_features(spark, table_path(tables_dir, "user_features")),
            models=scan_product_models(spark, table_path(tables_dir, "product_matrices")),
            clicks=scan_clicks(spark, table_path(tables_dir, "add_to_cart_data")),
            catalog=scan_product_features(spark, table_path(tables_dir, "product_features")),
        )
