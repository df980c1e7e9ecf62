"""Reading raw extracts and fitting results to declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.sources.schemas import BRONZE, SALES_CHANGES, widths


def bind_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Give a frame the declared names and types, column by column in order.

    Extracts bind by position, not by header name.  A value that does not
    convert fails the job instead of turning null, whether or not the session
    is in ANSI mode.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"extract has {len(df.columns)} columns, the declared schema {len(schema.fields)}")
    return df.select([
        _converted(src, field).alias(field.name, metadata=field.metadata)
        for src, field in zip(df.schema.fields, schema.fields)
    ])


def _converted(source: StructField, target: StructField) -> Column:
    value = F.col(f"`{source.name}`")
    if source.dataType == target.dataType:
        return value
    message = F.concat(F.lit(f"{target.name}: not a {target.dataType.simpleString()}: "),
                       value.cast("string"))
    converted = value.try_cast(target.dataType)
    return F.when(value.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(
        converted)


def width_guard(column: Column, name: str, width: int, table: str) -> Column:
    """The column itself, or a job failure when a value is longer than ``width``."""
    message = F.concat(
        F.lit(f"{table}.{name}: value longer than {width} characters: "), column)
    return F.when(F.char_length(column) > width, F.raise_error(message)).otherwise(column)


def enforce_widths(df: DataFrame, schema: StructType, table: str = "") -> DataFrame:
    """Fail on any text value longer than its declared width; otherwise unchanged."""
    limits = widths(schema)
    return df.withColumns({
        name: width_guard(F.col(name), name, width, table)
        for name, width in limits.items() if name in df.columns
    })


def conform_to_schema(df: DataFrame, schema: StructType, table: str = "") -> DataFrame:
    """Fit a result to a target table: same column names in order, declared
    types, and declared widths enforced."""
    expected = [f.name for f in schema.fields]
    if df.columns != expected:
        raise ValueError(f"{table}: columns {df.columns} do not match {expected}")
    typed = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return enforce_widths(typed, schema, table)


def read_extract(spark: SparkSession, path: str, schema: StructType,
                 fmt: str = "csv") -> DataFrame:
    """Read one raw extract with its declared schema.

    CSV files have one header line that is skipped, not matched; fields are
    split on commas with no quoting, padding is kept and an empty field is
    null.  A malformed row fails the read.  Parquet extracts are bound by
    position the same way.
    """
    if fmt == "csv":
        return (spark.read.schema(schema)
                .options(header=True, quote="", mode="FAILFAST", dateFormat="yyyy-MM-dd",
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
                .csv(path))
    if fmt == "parquet":
        return bind_by_position(spark.read.parquet(path), schema)
    raise ValueError(f"unsupported extract format {fmt!r}")


def raw_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw source table from a folder of ``<table>.parquet`` extracts."""
    schema = SALES_CHANGES if table == "crm_sales_changes" else BRONZE[table]
    return read_extract(spark, raw_path(data_dir, table), schema, fmt="parquet")
