"""Column roles and per-column profiles, each one pass over a table.

Every profile is a single ``agg`` with one expression per column (a partial
aggregate, no shuffle of rows), returned in long form so the schema is fixed
whatever the table's width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskroll.functions.expressions import is_floating, is_integral, is_numeric, quote, sql_string

ID_PATTERN = "SK_ID"


def role_of(name: str, dtype: T.DataType, id_pattern: str = ID_PATTERN) -> str:
    """identifier / numeric / categorical / unsupported, from the schema alone."""
    if is_integral(dtype) and id_pattern in name:
        return "identifier"
    if is_numeric(dtype):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "categorical"
    return "unsupported"


def columns_by_role(df: DataFrame, role: str, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if role_of(f.name, f.dataType) == role and f.name not in exclude]


def column_roles(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, position, role) for every column of every table."""
    rows = []
    for t, df in tables.items():
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((t, f.name, i, role_of(f.name, f.dataType)))
    return spark.createDataFrame(rows, "table string, column string, position int, role string")


def _floating(df: DataFrame) -> set:
    """Names of floating-point columns (one schema read; ``df.schema`` is
    re-derived on every access, so per-column lookups are avoided)."""
    return {f.name for f in df.schema.fields if is_floating(f.dataType)}


def missing_sql(name: str, floating: bool) -> str:
    """SQL text: the cell is NULL, or NaN in a floating column."""
    q = quote(name)
    return f"({q} IS NULL OR isnan({q}))" if floating else f"({q} IS NULL)"


def missing_cell(df: DataFrame, name: str) -> F.Column:
    """NULL, or NaN in a floating column."""
    return F.expr(missing_sql(name, name in _floating(df)))


def missing_counts(df: DataFrame, table: str) -> DataFrame:
    """(table, column, rows, missing) in one pass over the table.

    Missing cells are counted by one aggregate for each column, whose single
    row is then turned into one row per column.
    """
    cols = df.columns
    fl = _floating(df)
    counts = df.selectExpr("count(1) AS _rows", *(f"count_if({missing_sql(c, c in fl)}) AS _{i}" for i, c in enumerate(cols)))
    items = ", ".join(f"named_struct('column', {sql_string(c)}, 'rows', _rows, 'missing', _{i})" for i, c in enumerate(cols))
    return counts.selectExpr(f"{sql_string(table)} AS table", f"inline(array({items}))")


def missing_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing cells and share per column of every table."""
    out = None
    for t, df in tables.items():
        part = missing_counts(df, t)
        out = part if out is None else out.unionByName(part)
    return out.select(
        "table", "column", F.col("rows").cast("long").alias("rows"),
        F.col("missing").cast("long").alias("missing"),
        (F.col("missing") / F.col("rows")).alias("share"),
    )


def sparse_column_decisions(profile: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(table, column, missing_share, kept): a column is kept iff its share < threshold."""
    return profile.select(
        "table", "column", F.col("share").alias("missing_share"),
        (F.col("share") < F.lit(threshold)).alias("kept"),
    )


def dense_columns(df: DataFrame, threshold: float = 0.5) -> list[str]:
    """Columns of ``df`` whose missing share is below the threshold (one job)."""
    prof = missing_counts(df, "_").collect()
    return [r["column"] for r in prof if r["rows"] > 0 and r["missing"] / r["rows"] < threshold]


def missing_in_row(df: DataFrame, cols) -> F.Column:
    """Number of missing cells among ``cols`` in each row (one flat expression)."""
    fl = _floating(df)
    flags = ", ".join(missing_sql(c, c in fl) for c in cols)
    return F.expr(f"CAST(size(array_remove(array({flags}), false)) AS BIGINT)")
