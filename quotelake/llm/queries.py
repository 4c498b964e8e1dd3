"""The text operators applied to a folder of corpus tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import hashed_remainder
from quotelake.llm.exact_dedup import exact_duplicates
from quotelake.llm.language_model import score_texts
from quotelake.llm.license_scan import scan_licenses
from quotelake.llm.line_dedup import drop_repeated_lines
from quotelake.llm.merkle import splice_test
from quotelake.llm.nearest import nearest_neighbours
from quotelake.llm.ngram_join import similar_documents
from quotelake.llm.packing import pack_documents
from quotelake.llm.quality_model import fit_quality_model, score_quality
from quotelake.llm.repeated_text import remove_repeats
from quotelake.llm.source_mix import serving_plan


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; a checksum stands for each piece's ids."""
    pieces = pack_documents(_table(spark, folder, "documents"), vocabulary_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of one and a half times the corpus takes, by source weights 5, 2, 1."""
    plan = serving_plan(_table(spark, folder, "documents"), weights=(5.0, 2.0, 1.0), budget=1.5, max_repeats=2)
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source", "weight", "finish_time"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out of training to measure it."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").filter(hashed_remainder("doc_id", 3) != 1)
    scores = score_quality(docs, fit_quality_model(docs, labels))
    return scores.select(
        "doc_id", (hashed_remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def identical_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text; the largest id of each group stays."""
    return exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.8 or more over five-word shingles."""
    return similar_documents(_table(spark, folder, "documents"), width=5, percent=80)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document: places of the counted phrases and all labels found."""
    found = scan_licenses(_table(spark, folder, "documents"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.flatten(F.array(*columns)))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").cast("long").alias("first_word"), F.array_max("phrases.first").cast("long").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"), labels(F.col("phrases.label"), F.col("detections.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.certainty", "detections.certainty")), F.lit(0.0)).alias("score"),
        F.size("detections").alias("n_detections"),
    )


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; a seventh of the documents is held out of training."""
    held_out = hashed_remainder("doc_id", 7) == 2
    scores = score_texts(_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def spliced_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are."""
    return splice_test(_table(spark, folder, "documents"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus."""
    return drop_repeated_lines(_table(spark, folder, "documents"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    cut = remove_repeats(_table(spark, folder, "documents"), length=200)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings, by cosine, of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
