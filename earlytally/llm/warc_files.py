"""Read and write WARC files (ISO 28500) as DataFrames with one (`header`, `block`) row per record.

Large files are split across tasks. A block can contain anything, even another archive, so a task
that starts mid-file can only estimate where a record begins. Each task reports its estimated start
and end offsets, and chaining these from the start of the file gives the exact ranges.
"""

import gzip
import io
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from earlytally.llm.arrays import rows_to_batches
from earlytally.llm.warc_scan import Record, Scanner
from earlytally.storage.files import HadoopFileSystem

WARC_VERSION = "WARC/1.1"
BLANK_LINE = "\r\n\r\n"

_RECORDS_SCHEMA = pa.schema(
    {"file": pa.string(), "header": pa.string(), "block": pa.binary()}
)
_RANGES_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}
# Maps the Hadoop URI schemes of seekable file systems to their Arrow equivalents.
_SEEKABLE_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
}
_READ_BUFFER_BYTES = 4 << 20
# A gzip member ends with the high byte of its uncompressed size, which is zero up to this limit.
_MAX_GZIP_MEMBER_BYTES = 2**24 - 1


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 128 << 20
) -> DataFrame:
    """Read `file`, `header` and `block` for each record in the plain or gzipped files under `path`.

    Files larger than `split_bytes` are streamed in splits of about that size, which does not affect
    the result. Tasks open them through Arrow using the executors' credentials. On file systems
    other than local, HDFS, S3 and GCS, each file is read whole by a single task.

    Corrupt input does not fail the job. A truncated uncompressed record keeps the available bytes.
    A byte range that cannot be parsed or decompressed produces one row with a null header and
    block, and reading resumes at the next record.
    """
    if split_bytes < 1:
        raise ValueError("a split must hold at least one byte")
    files_df = spark.read.format("binaryFile").load(path)
    large_files_df = files_df.where(col("length") > split_bytes).select(
        "path", "length"
    )
    total_bytes, sample_path = large_files_df.agg(
        F.sum("length"), F.min("path")
    ).first()
    if total_bytes is None or sample_path.partition(":")[0] not in _SEEKABLE_SCHEMES:
        return _read_whole_files(files_df)
    ranges_df = _compute_record_ranges(
        large_files_df, split_bytes, tasks=total_bytes // split_bytes
    )
    streamed_df = ranges_df.mapInArrow(_read_ranges, from_arrow_schema(_RECORDS_SCHEMA))
    return _read_whole_files(files_df.where(col("length") <= split_bytes)).unionByName(
        streamed_df
    )


def write_warc(
    records_df: DataFrame,
    out_dir: str,
    compression: str = "gzip",
    records_per_file: int = 20_000,
) -> None:
    """Write the records with a non-null header as WARC files to a new directory.

    `compression` is "gzip" or "none". Each record is gzipped separately, as the standard
    recommends, so that a reader can start at any record.
    """
    if compression not in _SUFFIXES:
        raise ValueError(f"compression must be one of {', '.join(_SUFFIXES)}")
    blank_line = lit(BLANK_LINE.encode())
    record = concat(
        col("header").cast("binary"), blank_line, coalesce("block", lit(b""))
    )
    line_sep = BLANK_LINE
    if compression == "gzip":
        record = _gzip_without_last_byte(concat(record, blank_line))
        line_sep = "\0"
    # The cast and the text writer both pass bytes through unchanged.
    lines_df = records_df.where(isnotnull("header")).select(record.cast("string"))
    writer = lines_df.write.option("maxRecordsPerFile", records_per_file)
    writer.text(out_dir, compression="none", lineSep=line_sep)
    fs = HadoopFileSystem(records_df.sparkSession)
    for name in fs.names(out_dir):
        stem = name.removesuffix(".txt")
        fs.move(f"{out_dir}/{name}", f"{out_dir}/{stem}{_SUFFIXES[compression]}")


def parse_fields(header: str) -> list[tuple[str, str]]:
    """Parse the fields after a WARC or HTTP header's first line, keeping order and duplicates."""
    fields: list[tuple[str, str]] = []
    for line in header.split("\n")[1:]:
        if line.startswith((" ", "\t")) and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def fields_to_dict(fields: list[tuple[str, str]]) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def _gzip_without_last_byte(data: Column) -> Column:
    """Gzip each value and drop the last byte, which the text writer restores as the line separator."""

    def gzip_members(content: bytes) -> bytes:
        starts = range(0, len(content), _MAX_GZIP_MEMBER_BYTES)
        return b"".join(
            gzip.compress(content[s : s + _MAX_GZIP_MEMBER_BYTES], 6, mtime=0)
            for s in starts
        )

    @arrow_udf("binary")
    def compress(values: pa.Array) -> pa.Array:
        return pa.array(
            [gzip_members(value.as_py() or b"")[:-1] for value in values], pa.binary()
        )

    return compress(data)


def _read_whole_files(files_df: DataFrame) -> DataFrame:
    return files_df.select("path", "content").mapInArrow(
        _read_contents, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _compute_record_ranges(
    files_df: DataFrame, split_bytes: int, tasks: int
) -> DataFrame:
    """Split each file into byte ranges aligned to record boundaries."""
    starts = sequence(
        lit(0).cast("long"), col("length") - 1, lit(split_bytes).cast("long")
    )
    return (
        files_df.select("path", explode(starts).alias("start"))
        .repartition(tasks, "path", "start")
        .mapInArrow(
            partial(_estimate_ranges, split_bytes), from_arrow_schema(_RANGES_SCHEMA)
        )
        .groupBy("path")
        .applyInArrow(
            lambda estimates: _resolve_ranges(split_bytes, estimates),
            from_arrow_schema(_RANGES_SCHEMA),
        )
        .repartition(tasks)
    )


def _estimate_ranges(
    split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, start in _iter_rows(batches):
        limit = start + split_bytes
        with _open_scanner(path) as scanner:
            entry_offset = scanner.likely_entry(start, limit) if start else 0
            if entry_offset is not None:
                yield pa.record_batch(
                    [[path], [entry_offset], [scanner.skip(entry_offset, limit)]],
                    _RANGES_SCHEMA,
                )


def _resolve_ranges(split_bytes: int, estimates: pa.Table) -> pa.Table:
    """Resolve the exact ranges of one file, rescanning only the splits with a wrong estimate."""
    path = estimates["path"][0].as_py()
    boundaries = [0]
    end_by_start = dict(
        zip(estimates["start"].to_pylist(), estimates["end"].to_pylist(), strict=True)
    )
    with _open_scanner(path) as scanner:
        while (start := boundaries[-1]) < scanner.size:
            limit = (start // split_bytes + 1) * split_bytes
            boundaries.append(end_by_start.get(start) or scanner.skip(start, limit))
    return pa.table(
        [[path] * (len(boundaries) - 1), boundaries[:-1], boundaries[1:]],
        _RANGES_SCHEMA,
    )


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, start, end in _iter_rows(batches):
        with _open_scanner(path) as scanner:
            yield from _to_record_batches(path, scanner.records(start, end))


def _read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            scanner = Scanner(
                io.BufferedReader(
                    pa.BufferReader(content.as_buffer()), _READ_BUFFER_BYTES
                )
            )
            yield from _to_record_batches(path, scanner.records(0, scanner.size))


def _to_record_batches(
    path: str, records: Iterable[Record]
) -> Iterator[pa.RecordBatch]:
    return rows_to_batches(((path, *record) for record in records), _RECORDS_SCHEMA)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())


@contextmanager
def _open_scanner(path: str) -> Iterator[Scanner]:
    scheme, _, rest = path.partition(":")
    fs, fs_path = FileSystem.from_uri(
        f"{_SEEKABLE_SCHEMES[scheme]}:{quote(rest, safe='/:@')}"
    )
    with fs.open_input_file(fs_path) as source:
        yield Scanner(io.BufferedReader(source, _READ_BUFFER_BYTES))
