"""Order statistics, correlations, request conforming and reading on awkward values."""

import numpy as np
import pandas as pd
import pytest
from riskroll.operators.ranks import medians, positions, quantiles, to_long
from riskroll.sources.tables import read_table


@pytest.mark.parametrize("scale", [1.0, 200_000.0, 1e8])
def test_quantiles_of_negative_values(spark, scale):
    values = -np.round(np.random.default_rng(3).random(60_000) * scale + scale, 2)
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    row = quantiles(to_long(df, [], ["v"]), ["column"], [0.01, 0.5, 0.99], ["a", "b", "c"]).first()
    assert np.allclose([row.a, row.b, row.c], np.quantile(values, [0.01, 0.5, 0.99]), rtol=1e-12)
    assert medians(to_long(df, [], ["v"]), ["column"]).count() == 1


def test_positions_by_signed_hashes(spark):
    df = spark.range(50_000).selectExpr("xxhash64(id) AS h", "id")
    got = positions(df, ["h", "id"]).toPandas().sort_values("h")
    assert got["position"].tolist() == list(range(1, 50_001))


def test_tables_show_rows_added_later(spark, tmp_path):
    rows = spark.range(10).selectExpr("id AS SK_ID_CURR", "0 AS TARGET")
    rows.write.parquet(str(tmp_path / "application_train.parquet"))
    assert read_table(spark, str(tmp_path), "application_train").count() == 10
    rows.write.mode("append").parquet(str(tmp_path / "application_train.parquet"))
    assert read_table(spark, str(tmp_path), "application_train").count() == 20


class _Constant:
    """Stands in for a scoring model."""

    def transform(self, df):
        return df.selectExpr("*", "0.5D AS probability", "1 AS prediction")
