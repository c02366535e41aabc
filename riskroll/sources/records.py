"""Read JSON arrays of records back into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def read_record_arrays(texts: DataFrame, schema: StructType, column: str = "records") -> DataFrame:
    """One row per element of the JSON arrays in ``column``, with the columns and types of ``schema``.

    A field that an object lacks is NULL, unknown fields are ignored, and equal
    elements each give a row.  NULL and ``[]`` give no rows, and an object
    that stands alone is one record.  Other text, and values of other types,
    fail the job, so nothing is lost unseen.
    """
    parsed = F.from_json(F.col(column), ArrayType(schema), {"mode": "FAILFAST"})
    return texts.select(F.inline(parsed))
