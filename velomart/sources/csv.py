"""Headerless CSV exports, plain or one file per zip archive.

Plain CSV goes through Spark's CSV source under a declared schema: nothing is inferred,
an empty field is NULL, missing trailing fields are NULL and extra fields are dropped.
Zip archives do not split, so they are read in parallel across archives: Spark lists
and loads the archives (``binaryFile``), and each task unpacks its archives and parses
their records with Python's CSV reader (which honours quoting, also around line breaks),
yielding Arrow batches of bounded size.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

# Rows per Arrow batch handed back to Spark while unpacking an archive.
BATCH_ROWS = 20_000


def scan_csv(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Headerless CSV under ``schema``, quotes escaped by doubling (RFC 4180); reader
    options pass through."""
    opts = {"header": "false", "mode": "PERMISSIVE", "escape": '"', **options}
    return spark.read.schema(schema).options(**opts).csv(path)


def _batches(content: bytes, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The records of every file in a zip archive, in batches of text columns."""
    width = len(names)
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in archive.infolist():
            if member.is_dir():
                continue
            with archive.open(member) as raw:
                records = csv.reader(io.TextIOWrapper(raw, encoding="utf-8", newline=""))
                while rows := list(islice(records, BATCH_ROWS)):
                    rows = [r if len(r) == width else (r + [None] * width)[:width] for r in rows if r and r != [""]]
                    columns = [pa.array(c, pa.string()) for c in zip(*rows)]
                    if columns:
                        yield pa.record_batch([pc.if_else(pc.equal(c, ""), None, c) for c in columns], names=names)


def scan_zipped_csv(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """Rows of every headerless CSV file inside the zip archives matching ``pattern``.

    ``schema`` must be all text (the bronze schemas are); typing is silver's job.
    """
    if any(not isinstance(f.dataType, StringType) for f in schema.fields):
        raise ValueError("zipped CSV is landed as text; declare every column as string")
    names = schema.fieldNames()

    def unpack(archives: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in archives:
            for content in batch["content"]:
                yield from _batches(content.as_py(), names)

    # binaryFile gives each archive larger than spark.sql.files.maxPartitionBytes its own
    # task and packs smaller ones together, so no shuffle of file contents is needed.
    archives = spark.read.format("binaryFile").load(pattern).select("content")
    return archives.mapInArrow(unpack, schema)
