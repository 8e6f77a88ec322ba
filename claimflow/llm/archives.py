"""Convert legacy ARC archives to WARC with payload deduplication, and read WARC files.

The first pass lists all records with their payload digests. Spark selects one original per digest
across the collection, and the second pass rewrites each file, replacing duplicates with revisit
records. Files are streamed record by record, and payloads are never shuffled.
"""

import ipaddress
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.archive_formats import (
    TRUNCATED,
    Record,
    parse_arc_timestamp,
    open_decompressed,
    read_arc,
    read_warc,
    sha1,
    split_http,
    encode_warc_record,
)
from claimflow.llm.files import create_file, open_file, create_output_folder
from claimflow.llm.scratch import ScratchSpace, materialize
from claimflow.llm.tasks import CHUNK_BYTES, Columns, arrow_schema, map_partitions
from claimflow.operators.skew import join_summary
from claimflow.sources.filesystem import Storage, escape_glob

REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

_CAPTURES_SCHEMA = (
    "path string, offset long, problem string, arc_version int, record_id string, "
    "record_type string, url string, date string, http_headers string, payload_bytes long, "
    "payload_digest string"
)
_RECORDS_SCHEMA = (
    "path string, offset long, problem string, record_id string, record_type string, url string, "
    "date string, refers_to string, payload_digest string, headers map<string, string>, "
    "http_headers string, payload binary"
)
_CONVERSION_SCHEMA = (
    "path string, warc_path string, records long, revisits long, problems long"
)
_HTTP_RESPONSE = "application/http;msgtype=response"
_INVALID_URI_CHARS = re.compile(r"[^\x21-\x7E]")
_MEDIA_TYPE = re.compile(r"[\w.+-]+/[\x21-\x7E]+", re.ASCII)


def convert_arc_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str | None = None,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Convert each ARC file under ``arc_folder`` to a ``.warc.gz`` file in a new folder.

    Version blocks become ``warcinfo`` records, HTTP and DNS captures become ``response`` records,
    and the rest become ``resource`` records. Record IDs are derived from the file name, offset and
    content, so reruns produce byte-identical output.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one
    with the lowest ``precedence`` is kept, and the others become revisit records that refer to it.
    ``precedence`` is an expression over the ``list_captures`` columns and defaults to the capture
    date. Ties are broken by record ID.

    Returns one row per file with ``path``, ``warc_path`` and counts of ``records``, ``revisits``
    and ``problems``. Truncated records are kept and flagged, and corrupt regions are skipped. Empty
    and very large payloads get no special handling, duplicate records become revisits, and an empty
    input folder produces no files.
    """
    files_df = _files(spark, arc_folder)
    convert_file = partial(
        _convert_arc_file,
        create_output_folder(spark, warc_folder, "warc"),
        compression_level,
    )
    sort_key = F.struct(
        F.col("date") if precedence is None else precedence, "record_id"
    )
    with ScratchSpace(spark) as scratch:
        responses_df = scratch.table(
            _map_files(files_df, _read_captures, _CAPTURES_SCHEMA)
            .filter("record_type = 'response' AND problem IS NULL")
            .filter(F.col("payload_bytes") >= min_revisit_bytes)
            .select(
                "path",
                "payload_digest",
                "record_id",
                "url",
                "date",
                sort_key.alias("order"),
            )
        )
        original = F.min_by(F.struct("record_id", "url", "date"), "order").alias(
            "original"
        )
        originals_df = responses_df.groupBy("payload_digest").agg(
            original, F.count("*").alias("copies")
        )
        revisits_df = (
            join_summary(
                responses_df, originals_df.filter("copies > 1"), "payload_digest"
            )
            .filter("record_id != original.record_id")
            .groupBy("path")
            .agg(F.collect_list(F.struct("record_id", "original")).alias("revisits"))
        )
        # Each row is tiny but represents a whole file, so preserve the scan's parallelism.
        num_partitions = max(files_df.rdd.getNumPartitions(), 1)
        conversions_df = files_df.join(revisits_df, "path", "left").repartition(
            num_partitions
        )
        return materialize(_map_files(conversions_df, convert_file, _CONVERSION_SCHEMA))


def list_captures(spark: SparkSession, arc_folder: str) -> DataFrame:
    """Return one row per ARC record, with its derived WARC fields, and one per corrupt region."""
    return _map_files(_files(spark, arc_folder), _read_captures, _CAPTURES_SCHEMA)


def read_warc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the WARC files under ``folder``, returning one row per record or corrupt region.

    ``payload`` is the block without its ``http_headers``, so it is empty for revisit records.
    Digests omit the algorithm prefix. ``problem`` is set if a block fails its SHA-1 check.
    """
    return _map_files(_files(spark, folder), _read_warc_rows, _RECORDS_SCHEMA)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``path`` and ``name`` relative to ``folder``, partitioned by file size."""
    folder = Storage(spark, folder).qualified(folder)
    files_df = spark.read.load(
        escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(
        "path", F.substr("path", F.lit(len(folder) + 2)).alias("name")
    )


def _map_files(
    files_df: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each file and return the rows it yields, in batches of bounded size."""
    column_names = arrow_schema(schema).names

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        rows, batch_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for row in func(**file):
                rows.append(row)
                batch_bytes += (
                    500
                    + len(row.get("payload", b""))
                    + len(row.get("http_headers", ""))
                )
                if batch_bytes >= CHUNK_BYTES:
                    yield {
                        name: [row.get(name) for row in rows] for name in column_names
                    }
                    rows, batch_bytes = [], 0
        yield {name: [row.get(name) for row in rows] for name in column_names}

    return map_partitions(files_df, process_partition, schema)


def _describe(record: Record, file_name: str) -> dict:
    """Derive the WARC metadata for an ARC record."""
    url = _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), record.headers["url"])
    scheme = url.partition(":")[0].lower()
    http_headers, payload = split_http(record.block)
    record_type = (
        "response" if http_headers or scheme in ("http", "https", "dns") else "resource"
    )
    date = (
        parse_arc_timestamp(record.headers["date"]).isoformat().replace("+00:00", "Z")
    )
    digest = sha1(payload)
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{file_name} {record.offset} {url} {date} {digest}"
    )
    return {
        "arc_version": int(record.headers["version"]),
        "record_id": f"<{record_id.urn}>",
        "record_type": "warcinfo" if scheme == "filedesc" else record_type,
        "url": url,
        "date": date,
        "http_headers": http_headers.decode("latin-1"),
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _read_captures(path: str, name: str) -> Iterator[dict]:
    with open_file(path) as file:
        for record in read_arc(open_decompressed(file)):
            capture = _describe(record, name) if record.headers else {}
            yield {
                "path": path,
                "offset": record.offset,
                "problem": record.problem,
                **capture,
            }


def _convert_arc_file(
    folder: str, level: int, path: str, name: str, revisits: list[dict] | None
) -> Iterator[dict]:
    originals = {
        revisit["record_id"]: revisit["original"] for revisit in revisits or ()
    }
    stem = posixpath.basename(name).removesuffix(".gz").removesuffix(".arc")
    warc_name = f"{stem}-{sha1(name.encode())[:10].lower()}.warc.gz"
    num_records = num_problems = 0
    with open_file(path) as source, create_file(f"{folder}/{warc_name}") as target:
        for record in read_arc(open_decompressed(source)):
            num_problems += record.problem is not None
            if record.headers:
                capture = _describe(record, name)
                original = originals.get(capture["record_id"])
                target.write(
                    encode_warc_record(
                        *_to_warc_record(record, capture, original, warc_name), level
                    )
                )
                num_records += 1
    counts = {
        "records": num_records,
        "revisits": len(originals),
        "problems": num_problems,
    }
    yield {"path": path, "warc_path": f"{folder}/{warc_name}", **counts}


def _to_warc_record(
    record: Record, capture: dict, original: dict | None, name: str
) -> tuple[dict, bytes]:
    """Convert an ARC record to the headers and block of a WARC record."""
    headers = {
        "WARC-Type": capture["record_type"],
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Truncated": "unspecified" if record.problem == TRUNCATED else None,
    }
    if capture["record_type"] == "warcinfo":
        return (
            headers | {"WARC-Filename": name, "Content-Type": "text/plain"},
            record.block,
        )
    content_type = record.headers["content_type"]
    media_type = (
        content_type
        if _MEDIA_TYPE.fullmatch(content_type)
        else "application/octet-stream"
    )
    headers |= {
        "WARC-Target-URI": capture["url"],
        "WARC-IP-Address": _parse_ip_address(record.headers["ip_address"]),
        "WARC-Payload-Digest": f"sha1:{capture['payload_digest']}",
        "Content-Type": _HTTP_RESPONSE if capture["http_headers"] else media_type,
    }
    if not original:
        return headers, record.block
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return headers, capture["http_headers"].encode("latin-1")


def _parse_ip_address(text: str) -> str | None:
    """Return the IP address, or None if it is invalid or unknown (0.0.0.0 or a dash in ARC)."""
    try:
        return None if ipaddress.ip_address(text).is_unspecified else text
    except ValueError:
        return None


def _read_warc_rows(path: str, name: str) -> Iterator[dict]:
    with open_file(path) as file:
        for record in read_warc(open_decompressed(file)):
            get_header = record.headers.get
            is_http = get_header("content-type", "").startswith("application/http")
            http_headers, payload = (
                split_http(record.block) if is_http else (b"", record.block)
            )
            digest_match = re.fullmatch(
                "sha1:([A-Z2-7]{32})", get_header("warc-block-digest", "")
            )
            is_corrupt = digest_match and digest_match[1] != sha1(record.block)
            yield {
                "path": path,
                "offset": record.offset,
                "problem": record.problem or ("wrong digest" if is_corrupt else None),
                "record_id": get_header("warc-record-id"),
                "record_type": get_header("warc-type"),
                "url": get_header("warc-target-uri"),
                "date": get_header("warc-date"),
                "refers_to": get_header("warc-refers-to"),
                "payload_digest": get_header("warc-payload-digest", "").rpartition(":")[
                    2
                ]
                or None,
                "headers": record.headers,
                "http_headers": http_headers.decode("latin-1"),
                "payload": payload,
            }
