"""Survey exports: zipped (or plain) CSV files with three header records.

An export holds a record of column names, a record of question texts and a
record of import ids, then one record per response.  Cells may be quoted and
hold commas, quotes and line breaks, and short records leave out trailing
blank cells.  Spark's CSV reader cannot drop records 2 and 3 positionally, so
each file is decoded on an executor (``mapInPandas``): a file is the unit of
parallelism, and only one file is held in memory at a time.

Surveys ask different questions, so a record keeps all cells of its file in a map
from column name to cell.  ``with_known_columns`` turns those that every export
shares into columns; one that a file does not have is NULL.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import sys
import uuid
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, MapType, StringType, StructField, StructType,
                               TimestampNTZType)

from tablero.session import list_dirs, make_dir, path_exists

# The decoder runs in Python workers; shipping this module's code with the
# tasks (instead of a reference to it) means executors only need pandas, not
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns of the surveys at hand, in the order the survey tool writes them.
EXPORT_COLUMNS = ["StartDate", "EndDate", "Status", "Progress", "Duration (in seconds)",
                  "Finished", "RecordedDate", "ResponseId", "Q1", "Q2", "Q3", "Q2_6_TEXT"]
HEADER_RECORDS = 3

# Landed names of the export columns (the spreadsheet table's schema).
LANDED_NAMES = {"StartDate": "start_date", "EndDate": "end_date", "Status": "status",
                "Progress": "progress", "Duration (in seconds)": "duration_seconds",
                "Finished": "finished", "RecordedDate": "recorded_date",
                "ResponseId": "response_id", "Q1": "q1", "Q2": "q2", "Q3": "q3",
                "Q2_6_TEXT": "q2_6_text"}

_META = [StructField("file_id", LongType()), StructField("survey", StringType()),
         StructField("exported_at", TimestampNTZType()), StructField("record_no", LongType())]
RECORD_SCHEMA = StructType(_META + [StructField("cells", MapType(StringType(), StringType()))])
STORED_SCHEMA = StructType([StructField("digest", LongType()), *RECORD_SCHEMA])


# Records handed back to Spark per Arrow batch while decoding one file.
RECORDS_PER_BATCH = 20_000


def iter_records(lines) -> Iterator[dict[str, str]]:
    """Response records of one export, keyed by column name, from an
    iterable of text lines (quoted cells may span lines).

    Fewer than four records means no responses; short records are padded
    with empty cells.  Records are produced one at a time, so a file of any
    size is decoded in bounded memory."""
    reader = csv.reader(lines)
    names = next(reader, None)
    if names is None:
        return
    for _ in range(HEADER_RECORDS - 1):
        if next(reader, None) is None:
            return
    for row in reader:
        if not row:
            continue
        yield dict(zip(names, row + [""] * (len(names) - len(row))))


def csv_records(text: str) -> list[dict[str, str]]:
    """All response records of one export's CSV text."""
    return list(iter_records(io.StringIO(text, newline="")))


def _open_text(payload: bytes, zipped: bool):
    """A text stream over a file's CSV: the first member of a zip archive, or
    the bytes themselves; UTF-8 with an optional byte-order mark."""
    if zipped:
        zf = zipfile.ZipFile(io.BytesIO(payload))
        names = zf.namelist()
        if not names:
            return io.StringIO("")
        raw = zf.open(names[0])
    else:
        raw = io.BytesIO(payload)
    return io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")


def _frames(records: Iterator[dict[str, str]], meta: tuple) -> Iterator[pd.DataFrame]:
    chunk: list[dict[str, str]] = []
    start = 0
    for record in records:
        chunk.append(record)
        if len(chunk) == RECORDS_PER_BATCH:
            yield _frame(chunk, start, meta)
            start += len(chunk)
            chunk = []
    if chunk:
        yield _frame(chunk, start, meta)


def _frame(records: list[dict[str, str]], start: int, meta: tuple) -> pd.DataFrame:
    file_id, survey, exported_at = meta
    return pd.DataFrame({"file_id": file_id, "survey": survey, "exported_at": exported_at,
                         "record_no": range(start, start + len(records)), "cells": records})


def _decode(batches: Iterator[pd.DataFrame], zipped: bool) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(2**31 - 1)  # cells may be of any length
    for batch in batches:
        for row in batch.itertuples(index=False):
            with _open_text(bytes(row.content), zipped) as text:
                for frame in _frames(iter_records(text), (row.file_id, row.survey, row.exported_at)):
                    yield frame.assign(digest=row.digest) if "digest" in batch else frame


def with_known_columns(records: DataFrame) -> DataFrame:
    """Records with the cells of ``EXPORT_COLUMNS`` as columns of their own, too."""
    return records.select("*", *[F.col("cells")[c].alias(c) for c in EXPORT_COLUMNS])


def read_export_archives(exports: DataFrame) -> DataFrame:
    """Response records of the ``survey_exports`` table (one zip per row)."""
    return read_export_files(exports.select(
        "file_id", "survey", "exported_at", F.col("archive").alias("content")), zipped=True)


def select_exports(exports: DataFrame, first: dt.date | None = None, last: dt.date | None = None,
                   surveys: Sequence[str] | None = None) -> DataFrame:
    """Exports whose range of days meets ``first`` to ``last``, of some surveys or
    of all.  Chosen before decoding, so the other archives are never opened."""
    if first is not None:
        exports = exports.filter(F.col("range_end") >= F.lit(first))
    if last is not None:
        exports = exports.filter(F.col("range_start") <= F.lit(last))
    return exports if surveys is None else exports.filter(F.col("survey").isin(list(surveys)))


def stored_records(exports: DataFrame, store: str) -> DataFrame:
    """Response records of ``exports`` from ``store``, a folder of decoded records
    that first gets those of the archives it does not know yet.

    An archive is known by a digest of its bytes and of what the table says about
    it, so a changed archive is decoded anew and what is no longer in ``exports``
    does not count.  A run that was stopped leaves nothing that is read."""
    spark, store = exports.sparkSession, store.rstrip("/")
    keyed = exports.withColumn("digest", F.xxhash64("file_id", "survey", "exported_at", "archive"))

    def read(part: str, schema: StructType | str) -> DataFrame:
        paths = [f"{store}/{run}/{part}" for run in list_dirs(spark, store)
                 if path_exists(spark, f"{store}/{run}/complete")]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    new = keyed.join(read("archives", "digest bigint"), "digest", "left_anti")
    if not new.isEmpty():
        run = f"{store}/{uuid.uuid4().hex}"
        new.select("digest").write.parquet(f"{run}/archives")
        (new.select(*[F.col(c) for c in ("file_id", "survey", "exported_at", "digest")],
                    F.col("archive").alias("content"))
         .mapInPandas(lambda it: _decode(it, zipped=True), STORED_SCHEMA).write.parquet(f"{run}/records"))
        make_dir(spark, f"{run}/complete")
    return read("records", STORED_SCHEMA).join(keyed.select("digest"), "digest", "left_semi").drop("digest")


def read_export_folder(spark: SparkSession, path: str, survey: Column | str,
                       zipped: bool = False) -> DataFrame:
    """Response records of export files landed in a folder (plain CSV by
    default, zip archives with ``zipped=True``).  ``survey`` names the
    survey, as a literal or as an expression over the file ``path``."""
    files = spark.read.format("binaryFile").load(path)
    survey_col = F.lit(survey) if isinstance(survey, str) else survey
    return read_export_files(files.select(
        F.xxhash64("path").alias("file_id"), survey_col.alias("survey"),
        F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"), "content"), zipped)


def read_export_files(files: DataFrame, zipped: bool = False) -> DataFrame:
    """Response records of export files given as rows (``file_id``, ``survey``,
    ``exported_at``, ``content``)."""
    return files.mapInPandas(lambda it: _decode(it, zipped=zipped), RECORD_SCHEMA)


def merge_responses(records: DataFrame, keep_file: bool = False) -> DataFrame:
    """One row per (survey, ResponseId) with the newest export's values, and the
    ``file_id`` they are from if ``keep_file``.

    Re-exports repeat earlier responses, sometimes with changed cells; the
    record from the latest ``exported_at`` wins (then the larger file id,
    then the later record).  ``max_by`` keeps the winner while aggregating,
    so a response exported many times never sorts as a group."""
    order = F.struct("exported_at", "file_id", "record_no")
    payload = F.struct("cells", *(["file_id"] if keep_file else []))
    merged = records.groupBy("survey", F.col("cells")["ResponseId"].alias("response_id")).agg(
        F.max_by(payload, order).alias("newest"))
    return merged.select("survey", "response_id", "newest.*")


def as_landed(records: DataFrame) -> DataFrame:
    """Records under the column names of the landed spreadsheet."""
    return records.select("survey", *[F.col("cells")[c].alias(LANDED_NAMES[c]) for c in EXPORT_COLUMNS])
