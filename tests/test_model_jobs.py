"""The job that selects features, tunes and refits, run with one small trial and few rounds."""

import pytest
from riskroll.plans import modeling


def test_a_broken_save_is_no_model(spark, root):
    app = modeling.applicants(spark, root)
    path = modeling._model_dir(app, "broken")
    spark.range(1).selectExpr("'{' AS value").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(path)
    assert not modeling.saved(spark, path)
    assert modeling._model_dir(app, "broken") not in (path, None)
