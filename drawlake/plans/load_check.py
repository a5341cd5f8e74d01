"""Verify a load by summarizing the catalog's namespaces and tables."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawlake.sources.catalogs import Catalog
from drawlake.sources.tables import Table

_SCHEMA = "namespace_name string, table_name string, row_count bigint, column_count int, partition_column string"


def list_tables(catalog: Catalog, namespace_pattern: str = "*") -> DataFrame:
    """List each table in the matching namespaces with its row count, column count and partition columns."""
    summary_dfs = [
        _summarize_table(catalog.table(namespace, table_name))
        for namespace in catalog.namespaces(namespace_pattern)
        for table_name in catalog.table_names(namespace)
    ]
    return (
        reduce(DataFrame.unionByName, summary_dfs)
        if summary_dfs
        else catalog.spark.createDataFrame([], _SCHEMA)
    )


def list_namespaces(catalog: Catalog, pattern: str = "*") -> DataFrame:
    """List the matching namespaces, including empty ones, with their table and row counts."""
    namespaces = pa.table(
        {"namespace_name": pa.array(catalog.namespaces(pattern), pa.string())}
    )
    tables_df = catalog.spark.createDataFrame(namespaces).join(
        list_tables(catalog, pattern), "namespace_name", "left"
    )
    return tables_df.groupBy("namespace_name").agg(
        F.count("table_name").alias("table_count"),
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
    )


def _summarize_table(table: Table) -> DataFrame:
    df = table.read()
    _, namespace, table_name = table.parts
    return df.agg(F.count("*").alias("row_count")).select(
        F.lit(namespace).alias("namespace_name"),
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(",".join(table.partition_columns()) or None)
        .cast("string")
        .alias("partition_column"),
    )
