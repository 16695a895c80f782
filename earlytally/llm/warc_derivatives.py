"""Derive metadata and plain-text records from the response records of a web archive.

The outputs are themselves WARC records, similar to WAT and WET files. Each references its source in
`WARC-Refers-To` and copies the source's URI, date and digests, so a training text can be traced
back to the exact bytes that were captured.
"""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from earlytally.llm import arrays
from earlytally.llm.warc_files import (
    WARC_VERSION,
    fields_to_dict,
    parse_fields,
    read_warc,
    write_warc,
)
from earlytally.llm.web_pages import parse_response, extract_page
from earlytally.scratch import resolve_output_dir, stage

_DERIVED_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "source_payload_digest": pa.string(),
        "source_intact": pa.bool_(),
        "block_digest": pa.string(),
        "header": pa.string(),
        "block": pa.binary(),
    }
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def convert_archive(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Write records derived from the WARC files at `path` to `metadata/` and `conversion/`.

    Returns the lineage columns of `derive_records`, which link each record to its source.
    """
    out_dir = resolve_output_dir(spark, out_dir, "derivatives")
    derived_df = stage(derive_records(read_warc(spark, path)))
    for record_type in _CONTENT_TYPES:
        write_warc(
            derived_df.where(col("record_type") == record_type),
            f"{out_dir}/{record_type}",
        )
    return derived_df.drop("header", "block")


def derive_records(records_df: DataFrame) -> DataFrame:
    """Derive records from the responses in `records_df` (`header`, `block`), without a shuffle.

    Every response produces a `metadata` record: JSON with all its WARC and HTTP fields in order,
    its title and links, and any parse error. A successful HTML or plain-text response also produces
    a `conversion` record with its full text; the two are linked through `WARC-Concurrent-To`.

    Returns `header` and `block`, and for convenience `record_type`, `record_id`, `refers_to`,
    `target_uri`, `block_digest` and `source_payload_digest`. Source digests are copied as declared,
    or computed if missing. `source_intact` is false if a declared digest or length does not match.
    Ids are deterministic, so reruns and duplicate rows produce identical records.

    Rows with a null header are skipped, and a null block is treated as empty. Fields missing from
    the source are omitted. Other columns are ignored, and empty input produces empty output.
    """
    return records_df.select("header", "block").mapInArrow(
        _derive_batches, from_arrow_schema(_DERIVED_SCHEMA)
    )


def digest(data: bytes) -> str:
    """Return the conventional WARC digest of `data`: Base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for header, block in zip(batch["header"], batch["block"], strict=True)
        for row in _derive_from_response(header.as_py() or "", block.as_py() or b"")
    )
    return arrays.rows_to_batches(rows, _DERIVED_SCHEMA)


def _derive_from_response(header: str, block: bytes) -> Iterator[tuple]:
    fields = parse_fields(header)
    source_fields = fields_to_dict(fields)
    if source_fields.get("warc-type", "").lower() != "response":
        return
    response = parse_response(block)
    payload = response.payload if response else block
    block_digest, is_block_valid = _verify_digest(
        source_fields.get("warc-block-digest"), block
    )
    payload_digest, is_payload_valid = _verify_digest(
        source_fields.get("warc-payload-digest"), payload
    )
    declared_length = (
        source_fields.get("content-length", str(len(block))).lstrip("0") or "0"
    )
    is_intact = (
        is_block_valid and is_payload_valid and declared_length == str(len(block))
    )

    page = None
    error_message = None if response else "not an HTTP response"
    try:
        page = response and extract_page(response)
    except ValueError as error:
        error_message = str(error)
    metadata = {
        "warc_fields": fields,
        "http_status": response and response.status,
        "http_fields": response and response.fields,
        "block_digest": block_digest,
        "payload_digest": payload_digest,
        "payload_length": len(payload),
        "intact": is_intact,
        "title": page and page.title,
        "links": page and page.links,
        "problem": error_message,
    }
    contents = {"metadata": json.dumps(metadata)} | (
        {"conversion": page.text} if page else {}
    )

    source_id = source_fields.get("warc-record-id")
    target_uri = source_fields.get("warc-target-uri")
    ids = {
        record_type: _make_record_id(
            f"{record_type} {source_id or header} {block_digest}"
        )
        for record_type in contents
    }
    for record_type, content in contents.items():
        derived_digest = digest(content := content.encode(errors="replace"))
        derived_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": ids[record_type],
            "WARC-Date": source_fields.get("warc-date"),
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": next(
                (ids[other_type] for other_type in ids if other_type != record_type),
                None,
            ),
            "WARC-Refers-To-Block-Digest": block_digest,
            "WARC-Refers-To-Payload-Digest": payload_digest,
            "WARC-Block-Digest": derived_digest,
            "Content-Type": _CONTENT_TYPES[record_type],
            "Content-Length": len(content),
        }
        lines = [
            f"{name}: {value}"
            for name, value in derived_fields.items()
            if value is not None
        ]
        lineage = (
            record_type,
            ids[record_type],
            source_id,
            target_uri,
            payload_digest,
            is_intact,
            derived_digest,
        )
        yield *lineage, "\r\n".join([WARC_VERSION, *lines]), content


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _verify_digest(declared_digest: str | None, data: bytes) -> tuple[str, bool]:
    """Return the declared (or else computed) digest and a flag that is false only on a mismatch."""
    if not declared_digest:
        return digest(data), True
    algorithm, _, value = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return declared_digest, True
    actual_digest = hashlib.new(algorithm, data).digest()
    encoded_digests = (
        actual_digest.hex(),
        base64.b32encode(actual_digest).decode().lower().rstrip("="),
    )
    return declared_digest, value.rstrip("=") in encoded_digests
