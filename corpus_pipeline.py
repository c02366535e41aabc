"""From raw documents to a training mix: each stage works on all that the one before it kept.

Stages take (spark, docs, root), `root` being the folder with the tables `labels` and `benchmark`, and
return a DataFrame.  All but the last return the columns of `documents`; the last adds `copies`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.llm import decontamination, mixing, near_duplicates, personal_data, toxicity
from riskroll.llm.jobs import held_out
from riskroll.session import fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that a model learnt from `labels` doesn't call toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents of which less than a twentieth is benchmark text."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep all documents, with personal data replaced by its kind."""
    return personal_data.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents so that sources meet their target sizes; `copies` says how often each."""
    return mixing.take_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
