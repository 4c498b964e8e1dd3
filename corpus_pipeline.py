"""Turns a table of documents into packed training sequences, stage by stage.

Each stage takes the Spark session, the documents that the stage before it kept, and the folder of
the corpus tables. What it returns is written as Parquet under the shared checkpoint folder and read
back for the next stage, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import stored
from quotelake.llm.exact_dedup import drop_exact_duplicates
from quotelake.llm.ngram_join import drop_similar_documents
from quotelake.llm.packing import pack_documents
from quotelake.llm.quality_model import fit_quality_model, score_quality
from quotelake.llm.queries import vocabulary_file
from quotelake.llm.source_mix import mix_sources


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a model trained on ``labels`` finds more likely bad than good."""
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    good = score_quality(docs, model).filter("score >= 0.5").select(F.col("doc_id").alias("good_id"))
    return docs.join(good, docs["doc_id"] == good["good_id"], "left_semi")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest id of every group of identical texts."""
    return drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest id of every group of texts that share 80% of their five-word shingles."""
    return drop_similar_documents(docs, width=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Serves sources by weight up to one and a half times the corpus; documents come at most twice."""
    return mix_sources(docs, weights=(5.0, 2.0, 1.0), budget=1.5, max_repeats=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the mix and packs it into sequences of 2,048 tokens."""
    return pack_documents(docs, vocabulary_file(), window=2048)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_version),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
