"""Places of matches against plain searches, across the pieces in which they are found.  All texts are made up."""

import random
import re

from pyspark.sql import functions as F

from riskroll.llm import personal_data


def test_places_of_all_matches(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(["12", "é", "😀", " ", "a", "7", "\n"], k=rng.randrange(3000))) for _ in range(40)] + ["", "1", "x"]
    texts.append("5 " * personal_data.PIECE)
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    for r in docs.select("text", personal_data.matches(F.col("text"), "[0-9]++").alias("found")).collect():
        assert r.text is None or [tuple(m) for m in r.found] == [(*m.span(), m[0]) for m in re.finditer("[0-9]+", r.text)]
