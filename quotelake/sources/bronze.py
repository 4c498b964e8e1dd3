"""Sources of raw Bronze records.

A source offers a listing of Bronze files (source_file, landed_at, size_bytes) and the records of
any set of them, always with the declared all-text schema. Two kinds exist:

* :class:`BronzeTable`: Bronze kept as a table of records tagged with their file, plus a listing.
* :class:`BronzeFolder`: raw JSON files on storage, and the batches that :func:`land_batches` adds to them.

:class:`BronzeUnion` combines several sources, for example history kept as a table and new JSON
batches.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import API_FIELDS, BRONZE_JSON_SCHEMA, BRONZE_RECORD_SCHEMA, RAW_TEXT_COLUMNS
from quotelake.sources.frames import empty_frame

BRONZE_FOLDER = "01-bronze"

# Folder for the data of landed batches. Spark skips it when it lists the Bronze folder's own files.
LANDED = "_landed"

BATCH_SCHEMA = "source_file string, folder string, landed_at timestamp, size_bytes bigint, written_at timestamp"


def records_of_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records whose source_file is in ``files``.

    The first and last name bound the scan, so Parquet skips row groups of other days; a semi-join does the
    rest. File names begin with their day, which keeps the bounds of a load's new files narrow.
    """
    names = files.select("source_file").distinct()
    first, last = names.agg(F.min("source_file"), F.max("source_file")).first()
    return records.where(F.col("source_file").between(F.lit(first), F.lit(last))).join(names, "source_file", "left_semi")


def text_records(records: DataFrame) -> DataFrame:
    """Projects records onto the declared all-text Bronze schema."""
    return records.select(
        F.col("source_file").cast("string").alias("source_file"),
        *[F.col(c).cast("string").alias(c) for c in RAW_TEXT_COLUMNS],
    )


class BronzeTable:
    """Bronze held as a table of records with a ``source_file`` column, and a file listing.

    Without a listing, the files are the distinct ``source_file`` values of the records, with no
    landing time or size.
    """

    def __init__(self, records: DataFrame, listing: DataFrame | None = None):
        self._records = records
        self._listing = listing

    def listing(self) -> DataFrame:
        if self._listing is None:
            return self._records.select(
                F.col("source_file").cast("string"),
                F.lit(None).cast("timestamp").alias("landed_at"),
                F.lit(None).cast("bigint").alias("size_bytes"),
            ).distinct()
        return self._listing.select(
            F.col("source_file").cast("string"),
            F.col("landed_at").cast("timestamp"),
            F.col("size_bytes").cast("bigint"),
        )

    def records(self, files: DataFrame | None = None) -> DataFrame:
        rec = text_records(self._records)
        return rec if files is None else records_of_files(rec, files)

    def listed_records(self) -> DataFrame:
        """The records of every listed file; records of files missing from the listing are left out."""
        if self._listing is None:
            return self.records()
        return self.records(self.listing())


class BronzeFolder:
    """Raw JSON Bronze files under ``<root>/01-bronze``, read with a declared all-text schema.

    A file is named by its path relative to ``root``, exactly as it is written. Batches that
    :func:`land_batches` wrote are listed under their own names, ``01-bronze/quotes_<day>.json``, however
    many part files hold them; a batch landed again replaces the earlier one and keeps its name.
    Malformed JSON fails the read. Files may hold JSON Lines or one JSON array per line; set
    ``multi_line`` for pretty-printed arrays.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str = BRONZE_FOLDER, multi_line: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folder = folder
        self.path = f"{self.root}/{folder}"
        # Pretty-printed JSON arrays need multi-line parsing; JSON Lines and one-line arrays do not
        # (multi-line parsing of JSON Lines would keep only each file's first record).
        self.multi_line = multi_line

    def _name(self, path: Column) -> Column:
        """The listed name of the file or batch that a file path, as Spark reports it, belongs to."""
        plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
        inside = F.substring_index(plain, f"/{self.folder}/", -1)
        batch = F.regexp_extract(inside, rf"\A{LANDED}/[^/]+/batch=([^/]+)/", 1)
        return F.concat(F.lit(self.folder + "/"), F.when(batch != "", batch).otherwise(inside))

    def _own_files(self) -> DataFrame:
        try:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.path)
        except Exception as exc:
            if _is_missing_path(exc):
                return empty_frame(self.spark, "source_file string, landed_at timestamp, size_bytes bigint")
            raise
        return files.select(
            self._name(F.col("_metadata.file_path")).alias("source_file"),
            F.col("modificationTime").alias("landed_at"),
            F.col("length").alias("size_bytes"),
        )

    def batches(self) -> DataFrame:
        """The landed batches, each with the folder that holds its latest landing."""
        try:
            landed = self.spark.read.schema(BATCH_SCHEMA).parquet(f"{self.root}/metadata/bronze_batches")
        except Exception as exc:
            if _is_missing_path(exc):
                return empty_frame(self.spark, BATCH_SCHEMA)
            raise
        latest = F.max(F.struct("written_at", "folder", "landed_at", "size_bytes")).alias("latest")
        return landed.groupBy("source_file").agg(latest).select("source_file", "latest.*")

    def listing(self) -> DataFrame:
        """Every file and landed batch under the Bronze folder, without reading any content."""
        return self._own_files().unionByName(self.batches().select("source_file", "landed_at", "size_bytes"))

    def listed_records(self) -> DataFrame:
        """Every record under the Bronze folder: the folder is its own listing."""
        return self.records()

    def records(self, files: DataFrame | None = None) -> DataFrame:
        """The records of the listed files, or of some of them.

        Only names reach the driver, one for each batch and file to read.
        """
        batches = self.batches()
        if files is not None:
            names = files.select("source_file").distinct()
            batches = batches.join(names, "source_file", "left_semi")
        landed = {r["source_file"]: r["folder"] for r in batches.select("source_file", "folder").collect()}
        paths = [self.path] if files is None else [
            # A name is a path, not a pattern.
            re.sub(r"([\\{}\[\]*?])", r"\\\1", f"{self.root}/{r['source_file']}") for r in names.collect() if r["source_file"] not in landed
        ]
        paths += landed.values()
        if not paths:
            return empty_frame(self.spark, BRONZE_RECORD_SCHEMA)
        raw = (
            self.spark.read.schema(BRONZE_JSON_SCHEMA)
            .option("mode", "FAILFAST")
            .option("multiLine", str(self.multi_line).lower())
            .option("recursiveFileLookup", "true")
            .json(paths)
        )
        renamed = [F.col(f"`{api}`").alias(name) for api, name in zip(API_FIELDS, RAW_TEXT_COLUMNS[:5])]
        return raw.select(self._name(F.col("_metadata.file_path")).alias("source_file"), *renamed, "symbol", "date")


def land_batches(spark: SparkSession, root: str, records: DataFrame, suffix: str = "") -> DataFrame:
    """Writes raw records as one Bronze batch per ``batch_date`` and returns the batches' listing.

    A batch is named ``01-bronze/quotes_<batch_date><suffix>.json`` and replaces an earlier one of that
    name. All days are written at once into a new folder, each by as many tasks as its size needs; they
    become visible together when they are entered in ``metadata/bronze_batches``.
    """
    folder = f"{root.rstrip('/')}/{BRONZE_FOLDER}/{LANDED}/{uuid.uuid4().hex[:12]}"
    out = records.select(
        F.concat(F.lit("quotes_"), "batch_date", F.lit(f"{suffix}.json")).alias("batch"),
        *[F.col(text).alias(api) for text, api in zip(RAW_TEXT_COLUMNS, API_FIELDS)], "symbol", "date",
    )
    out.hint("rebalance", F.col("batch")).write.partitionBy("batch").option("ignoreNullFields", "false").json(folder)
    parts = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    batch = F.regexp_extract("path", "/batch=([^/]+)/", 1)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    landed = parts.groupBy(batch.alias("batch")).agg(F.max("modificationTime").alias("landed_at"), F.sum("length").alias("size_bytes")).select(
        F.concat(F.lit(f"{BRONZE_FOLDER}/"), "batch").alias("source_file"), F.concat(F.lit(f"{folder}/batch="), "batch").alias("folder"),
        "landed_at", "size_bytes", F.lit(now).alias("written_at"),
    )
    landed.write.mode("append").parquet(f"{root.rstrip('/')}/metadata/bronze_batches")
    return landed.select("source_file", "landed_at", "size_bytes")


class BronzeUnion:
    """Several Bronze sources seen as one."""

    def listed_records(self) -> DataFrame:
        out = None
        for s in self.sources:
            out = s.listed_records() if out is None else out.unionByName(s.listed_records())
        return out

    def __init__(self, *sources):
        self.sources = sources

    def listing(self) -> DataFrame:
        out = None
        for s in self.sources:
            out = s.listing() if out is None else out.unionByName(s.listing())
        return out

    def records(self, files: DataFrame | None = None) -> DataFrame:
        out = None
        for s in self.sources:
            subset = None if files is None else files.join(s.listing().select("source_file"), "source_file", "left_semi")
            part = s.records(subset)
            out = part if out is None else out.unionByName(part)
        return out


def _is_missing_path(exc: Exception) -> bool:
    cond = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    try:
        code = cond() if cond else None
    except Exception:
        code = None
    return code == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)
