"""Write web pages to sorted, sharded WARC archives and read them back.

Output is byte-for-byte deterministic regardless of input partitioning: range boundaries are sampled
by record hash, record ids are derived from content, and the date comes from the settings.

Each payload is stored once. Duplicates are detected from digests alone, and the resulting marker
rows are unioned and sorted with the pages, so the HTML itself is shuffled only once.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    length,
    lit,
    sha1,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from fleetlife.functions.arrow import arrow_schema
from fleetlife.llm import shard_files, warc_records
from fleetlife.llm.text import sanitize_text
from fleetlife.operators.groups import join_group_facts
from fleetlife.sources import folders
from fleetlife.sources.scratch import materialize

MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, file string, offset long"
)
# The standard WARC profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URL_SAFE = "%/:?#[]@!$&'()*+,;="
_HEADER_BYTES = 500
_SAMPLES_PER_RANGE = 64
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ArchiveSettings:
    """File layout settings for WARC archives.

    A file's compressed size exceeds `max_file_bytes` only if it contains a single page. Payloads
    smaller than `min_revisit_bytes` are never deduplicated. `ranges` is the number of equally sized
    range partitions, each written by one task. It defaults to the square root of the input size in
    megabytes: about 30 for a gigabyte, and 10,000 for 100 terabytes.
    """

    max_file_bytes: int = 1_000_000_000
    min_revisit_bytes: int = 0
    ranges: int | None = None
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6


def write_archives(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per (page_id, url, html) row in id order and return the manifest.

    Among pages with identical payloads, the one with the highest id is written as a response record.
    The rest, including exact duplicates of that row, become revisit records. Null HTML is treated as
    an empty payload. Null ids sort first and are omitted from the headers. Missing URLs become
    about:blank, and invalid URL characters are percent-encoded. Empty input produces an empty
    manifest and no files.
    """
    address = shard_files.prepare_output_dir(pages.sparkSession, folder)
    payload = sanitize_text("html").cast("binary").alias("payload")
    hashed_df = (
        pages.select(col("page_id").cast("long"), col("url").cast("string"), payload)
        .withColumns(
            {
                "sha1": unhex(sha1("payload")),
                "payload_bytes": length("payload").cast("long"),
            }
        )
        .withColumn("tie", xxhash64("page_id", "url", "sha1"))
    )
    digests = materialize(hashed_df.drop("payload"))

    num_partitions, partition_id = _plan_range_partitions(digests, settings.ranges)
    sorted_df = (
        hashed_df.unionByName(
            _find_duplicate_payloads(digests, settings), allowMissingColumns=True
        )
        .withColumn("range", partition_id)
        .repartitionById(num_partitions, "range")
        .sortWithinPartitions("page_id", "tie", "sha1", "url", col("original").isNull())
    )
    write_fn = partial(
        _write_partition, address, settings, arrow_schema(MANIFEST_SCHEMA)
    )
    return shard_files.commit(sorted_df.mapInArrow(write_fn, MANIFEST_SCHEMA), folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one `RECORD_SCHEMA` row per page from a committed folder. Revisit records have a null `payload`.

    All digests, file sizes and record counts are validated while reading.
    """
    manifest_df = shard_files.repartition_manifest(
        shard_files.read_manifest(spark, folder)
    )
    read_fn = partial(
        _read_partition, folders.resolve_uri(spark, folder), arrow_schema(RECORD_SCHEMA)
    )
    return manifest_df.mapInArrow(read_fn, RECORD_SCHEMA)


def _find_duplicate_payloads(
    digests: DataFrame, settings: ArchiveSettings
) -> DataFrame:
    """Return the pages with a duplicated payload, each with the `original` page that stores it."""
    eligible_df = digests.filter(col("payload_bytes") >= settings.min_revisit_bytes)
    originals_df = (
        eligible_df.groupBy("sha1")
        .agg(
            F.max(struct("page_id", "tie", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .filter("pages > 1")
    )
    return join_group_facts(
        eligible_df, originals_df.drop("pages"), ["sha1"], spread=["tie"]
    )


def _plan_range_partitions(
    digests: DataFrame, target_partitions: int | None
) -> tuple[int, Column]:
    """Return the partition count and a partition id column, using bounds from a size-weighted hash sample."""
    record_bytes = col("payload_bytes") + _HEADER_BYTES
    total_bytes = digests.agg(F.sum(record_bytes)).first()[0] or 1
    target_partitions = target_partitions or math.ceil(math.sqrt(total_bytes / 1e6))

    key_columns = [coalesce("page_id", lit(-(1 << 63))).alias("page_id"), col("tie")]
    bytes_per_sample = total_bytes / (target_partitions * _SAMPLES_PER_RANGE)
    is_sampled = (
        shiftrightunsigned(xxhash64("tie"), 11) / float(1 << 53)
        < record_bytes / bytes_per_sample
    )
    sample_df = (
        digests.filter(is_sampled)
        .groupBy(*key_columns)
        .agg(F.sum(greatest(record_bytes, lit(int(bytes_per_sample)))))
    )
    ids, tiebreakers, sizes = (
        sample_df.toArrow()
        .sort_by([("page_id", "ascending"), ("tie", "ascending")])
        .columns
    )
    cumulative_bytes = np.cumsum(sizes.to_numpy())
    split_idx = np.searchsorted(
        cumulative_bytes,
        np.arange(1, target_partitions)
        / target_partitions
        * cumulative_bytes.max(initial=0),
    )
    bounds = _sort_keys(ids, tiebreakers)[np.unique(split_idx[split_idx < len(ids)])]

    @arrow_udf("int")
    def assign_partition(page_ids: pa.Array, page_tiebreakers: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, _sort_keys(page_ids, page_tiebreakers)), pa.int32()
        )

    return len(bounds) + 1, assign_partition(*key_columns)


def _sort_keys(ids: pa.Array, tiebreakers: pa.Array) -> np.ndarray:
    return np.rec.fromarrays([ids.to_numpy(), tiebreakers.to_numpy()])


def _write_partition(
    address: str,
    settings: ArchiveSettings,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for partition_id, partition_rows in groupby(rows, itemgetter("range")):
        records = _encode_pages(partition_rows, settings)
        yield pa.RecordBatch.from_pylist(
            list(_roll_files(address, partition_id, records, settings)), schema
        )


def _roll_files(
    address: str, partition_id: int, records: Iterator[tuple], settings: ArchiveSettings
) -> Iterator[dict]:
    """Write one range partition, rolling over to a new file when the next record would not fit."""
    page_id, record = next(records)
    for file_index in count():
        file_name = f"pages-{partition_id:05d}-{file_index:05d}.warc.gz"
        info_record = _encode_info_record(file_name, settings)
        entry = {"file": file_name, "first_page_id": page_id}
        file_bytes = len(info_record)
        num_records = 0
        checksum = hashlib.sha256(info_record)
        with shard_files.create(address, file_name) as stream:
            stream.write(info_record)
            while record and (
                not num_records or file_bytes + len(record) <= settings.max_file_bytes
            ):
                stream.write(record)
                checksum.update(record)
                entry["last_page_id"], file_bytes, num_records = (
                    page_id,
                    file_bytes + len(record),
                    num_records + 1,
                )
                page_id, record = next(records, (None, None))
        yield {
            **entry,
            "records": num_records,
            "bytes": file_bytes,
            "sha256": checksum.hexdigest(),
        }
        if not record:
            return


def _encode_info_record(file_name: str, settings: ArchiveSettings) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warc_records.record_id(settings.date, file_name),
        "WARC-Date": settings.date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    fields = b"software: fleetlife\r\nformat: WARC File Format 1.1\r\n"
    return warc_records.encode_record(headers, fields, settings.compression_level)


def _encode_pages(
    rows: Iterable[dict], settings: ArchiveSettings
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's id and encoded record. Duplicate markers must directly precede their page's rows."""
    for _, page_rows in groupby(rows, itemgetter("page_id", "sha1", "url")):
        original, occurrence_counter = None, count()
        for row in page_rows:
            if row["original"]:
                original = row["original"]
            else:
                yield row["page_id"], _encode_page_record(
                    row, next(occurrence_counter), original, settings
                )


def _encode_page_record(
    page: dict, occurrence: int, original: dict | None, settings: ArchiveSettings
) -> bytes:
    digest = warc_records.format_digest(page["sha1"])

    def build_target_uri(row: dict) -> str:
        return quote(row["url"] or "about:blank", _URL_SAFE)

    def build_record_id(row: dict, occurrence: int) -> str:
        return warc_records.record_id(
            settings.date,
            row["page_id"],
            row["tie"],
            build_target_uri(row),
            digest,
            occurrence,
        )

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page, occurrence),
        "WARC-Date": settings.date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    block = warc_records.build_http_header(page["payload_bytes"])
    if original and build_record_id(original, 0) != headers["WARC-Record-ID"]:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original, 0),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": settings.date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += page["payload"]
    return warc_records.encode_record(headers, block, settings.compression_level)


def _read_partition(
    address: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        pages, buffered_bytes, num_records = [], 0, 0
        with shard_files.open_file(address, entry["file"]) as stream:
            for offset, headers, block in warc_records.decode_records(stream):
                if headers["WARC-Type"] != "warcinfo":
                    pages.append(
                        {
                            **_decode_page(headers, block),
                            "file": entry["file"],
                            "offset": offset,
                        }
                    )
                    buffered_bytes, num_records = (
                        buffered_bytes + len(block) + _HEADER_BYTES,
                        num_records + 1,
                    )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, buffered_bytes = [], 0
            if (num_records, stream.size()) != (entry["records"], entry["bytes"]):
                raise ValueError(f"{entry['file']} does not match the manifest.")
        yield pa.RecordBatch.from_pylist(pages, schema)


def _decode_page(headers: dict[str, str], block: bytes) -> dict:
    _, http_headers, payload = warc_records.parse_message(block)
    is_response = headers["WARC-Type"] == "response"
    payload_bytes = int(http_headers["Content-Length"])
    digest = headers["WARC-Payload-Digest"]
    if is_response and (len(payload), warc_records.compute_digest(payload)) != (
        payload_bytes,
        digest,
    ):
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its headers."
        )
    page_id, refers_to = (
        headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": payload_bytes,
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }
