"""Column audit of the raw layer: declared schema plus NULL counts from the data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.schemas import RAW_TABLES


def _audit(name: str, df: DataFrame) -> DataFrame:
    """One aggregate pass over a table counts the NULLs of every column."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).cast("bigint").alias("ordinal_position"),
                 F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.lit(f.nullable).alias("is_nullable"), F.col(f"_n{i}").cast("bigint").alias("null_count"))
        for i, f in enumerate(fields)])).alias("_c")).select("_c.*")


def schema_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [_audit(name, tables[name]) for name in RAW_TABLES if name in tables])


def schema_summary(inventory: DataFrame) -> DataFrame:
    """One line per table: ``name:type`` pairs in declared order, column count, NULL cells."""
    pairs = F.sort_array(F.collect_list(F.struct("ordinal_position", F.concat_ws(":", "column_name", "data_type")
                                                 .alias("pair"))))
    return inventory.groupBy("table_name").agg(
        F.array_join(F.transform(pairs, lambda x: x["pair"]), ", ").alias("column_list"),
        F.count(F.lit(1)).alias("column_count"),
        F.sum("null_count").cast("bigint").alias("null_cells"),
    )
