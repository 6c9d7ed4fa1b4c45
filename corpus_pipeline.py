"""Preparing a document collection for language-model training, stage by stage.

Each stage takes the documents its predecessor kept and gives back those it keeps,
with the same columns.  The last one repeats or thins them to the wanted mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.llm.batches import table
from emporia.llm.decontaminate import decontaminate
from emporia.llm.mixing import mix_documents
from emporia.llm.quality import keep_good_documents
from emporia.llm.secrets import redact_secrets
from emporia.llm.simhash import drop_near_duplicates
from emporia.operators.lineage import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop poor documents and lines that a whole host repeats."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark's items."""
    return decontaminate(docs, table(spark, source, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts."""
    return redact_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target share."""
    return mix_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("secrets", secrets),
    ("source mix", source_mix),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents in ``source``; every stage's result is stored before the next one starts."""
    docs = table(spark, source, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source))
    return docs
