"""From raw documents to a training mix.

The stages run in order over everything that the one before has kept. Each result
is written to the shared work folder and read again, so a lost executor costs at
most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.decontamination import drop_contaminated
from fundlens.llm.near_duplicates import drop_near_duplicates
from fundlens.llm.personal_data import mask_personal_data
from fundlens.llm.quality import drop_unfit
from fundlens.llm.source_mixing import mix_sources, word_count
from fundlens.llm.storage import store


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop junk and toxic documents."""
    return drop_unfit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with benchmark passages in at least 5% of their words."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, with the words that it takes from each."""
    return mix_sources(docs, size=word_count("text"), sources=F.array("source")).where("taken > 0")


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name)
    return docs
