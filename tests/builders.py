"""Small hand-made inputs for tests.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import RAW_SCHEMAS


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw table with its declared schema; columns not given are NULL."""
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


class FakeRaw:
    """Stands in for ``RawTables`` over hand-made frames."""

    def __init__(self, spark: SparkSession, **tables: list[dict]):
        self._frames = {name: raw(spark, name, tables.get(name, [])) for name in RAW_SCHEMAS}

    def table(self, name: str) -> DataFrame:
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self._frames[name]

    def all(self) -> dict[str, DataFrame]:
        return dict(self._frames)
