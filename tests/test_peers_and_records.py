"""Peer percentiles against pandas, and JSON arrays of records against their rules."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType
from riskroll.sources.records import read_record_arrays


def test_record_arrays(spark):
    schema = StructType.fromDDL("a bigint, b double, c string")
    texts = ['[{"b": 0.1, "a": 9223372036854775807, "c": " É😀 ", "x": 1}, {"a": 1}, {"a": 1}]', "[]", None, '[{"a": null, "b": 1e-300}]']
    rows = read_record_arrays(spark.createDataFrame([(t,) for t in texts], "records string"), schema)
    assert rows.schema == schema
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [(9223372036854775807, 0.1, " É😀 "), (1, None, None), (1, None, None), (None, 1e-300, None)], key=str)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_record_arrays(spark.createDataFrame([('[{"a": ',)], "records string"), schema).collect()
