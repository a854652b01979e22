"""Reading the parquet tables of a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlewise.schemas import RAW_ALLOCATION_COLUMNS, RAW_BLOCK_COLUMNS, RAW_ENTITY_COLUMNS, all_text

ROW_KEY = "_rk"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, keyed: bool = False,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    With ``keyed`` the frame gains ``_rk``, a stable identity of each physical row (file
    name and row position inside the file). It seeds random draws, so repeated rows are
    drawn for separately and a rerun over the same files draws the same values. The
    position comes from the parquet reader's ``_metadata.row_index``; it costs no shuffle.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(tables_dir, name))
    if keyed:
        df = df.withColumn(
            ROW_KEY,
            F.concat_ws(":", F.col("_metadata.file_name"), F.col("_metadata.row_index").cast("string")),
        )
    return df


def read_extract(spark: SparkSession, tables_dir: str, name: str, keyed: bool = False) -> DataFrame:
    """Read a raw extract with its declared all-text schema (no type is ever inferred)."""
    columns = {"entity_extract": RAW_ENTITY_COLUMNS, "block_extract": RAW_BLOCK_COLUMNS,
               "allocation_extract": RAW_ALLOCATION_COLUMNS}[name]
    return read_table(spark, tables_dir, name, keyed, schema=all_text(columns))


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename and cast columns by position to ``schema``, as an external table binds files."""
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, found {len(df.columns)}")
    return df.selectExpr(
        *[f"CAST(`{src}` AS {field.dataType.simpleString()}) AS `{field.name}`"
          for src, field in zip(df.columns, schema.fields)]
    )

