"""Readers for the raw layer.

A raw folder holds one Parquet dataset per table, named ``<table>.parquet``.
Tables are read with their declared schema so that type drift in a new export
fails loudly instead of silently changing results.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(root, table))


class RawTables:
    """Lazy access to the seven raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @functools.cache
    def table(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(f"unknown raw table {name!r}; expected one of {RAW_TABLES}")
        return read_raw(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in RAW_TABLES}
