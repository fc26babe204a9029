"""Round-trip tests for WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import random
import re

import pytest

from fleetlife.llm import shard_files
from fleetlife.llm.warc import ArchiveSettings, read_archives, write_archives
from fleetlife.sources.scratch import create_literal_table
from tests.llm.corpora import with_conflicting_columns, generate_words

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_FILE_SETTINGS = ArchiveSettings(max_file_bytes=20_000, ranges=3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    repeated_html = [
        "<p>the same</p>",
        "<p>the same</p>",
        None,
        "",
        "é😀\r\n\r\nWARC/1.1\r\n",
    ]
    unique_html = [
        " ".join(generate_words(rng, rng.randint(1, 300))) for _ in range(200)
    ]
    pages = enumerate(
        [
            *unique_html,
            *rng.choices(repeated_html, k=150),
            " ".join(generate_words(rng, 20_000)),
        ],
        -5,
    )
    return [
        (page_id, f"https://example.org/{page_id}", html) for page_id, html in pages
    ]


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive") / "with space é"
    return (
        folder,
        write_archives(
            create_literal_table(spark, rows, PAGE_SCHEMA),
            str(folder),
            SMALL_FILE_SETTINGS,
        ).collect(),
    )


def read_files(folder):
    return {
        path.name: path.read_bytes()
        for path in sorted(folder.iterdir())
        if path.is_file()
    }


def test_round_trip_sorts_pages_and_deduplicates_payloads(spark, rows, archive):
    last_id_by_html = {html or "": page_id for page_id, _, html in rows}
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        response_id = last_id_by_html[html or ""]
        metadata = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        response = ("response", None, *metadata, payload)
        revisit = ("revisit", response_id, *metadata, None)
        expected.append(
            (page_id, url, *(response if page_id == response_id else revisit))
        )
    actual_df = (
        read_archives(spark, str(archive[0]))
        .orderBy("file", "offset")
        .drop("file", "offset")
    )
    assert actual_df.collect() == expected


def test_files_roll_over_by_size_and_match_manifest(archive):
    folder, manifest = archive
    files = read_files(folder)
    assert {name[:11] for name in files} == {
        "pages-00000",
        "pages-00001",
        "pages-00002",
    } and len(files) > 6
    file_metadata = {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert {
        entry.file: (entry.bytes, entry.sha256) for entry in manifest
    } == file_metadata
    assert all(
        entry.bytes <= SMALL_FILE_SETTINGS.max_file_bytes or entry.records == 1
        for entry in manifest
    )


def test_raw_records_have_valid_framing_digests_and_references(archive):
    stream, records = (
        b"".join(map(gzip.decompress, read_files(archive[0]).values())),
        [],
    )
    while stream:
        raw_header, stream = stream.split(b"\r\n\r\n", 1)
        headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode()))
        size = int(headers["Content-Length"])
        digest = base64.b32encode(hashlib.sha1(stream[:size]).digest()).decode()
        assert (raw_header[:8], stream[size : size + 4]) == (b"WARC/1.1", b"\r\n\r\n")
        assert headers["WARC-Block-Digest"] == f"sha1:{digest}"
        records, stream = [*records, headers], stream[size + 4 :]

    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    assert len(records_by_id) == len(records)
    for revisit in (record for record in records if record["WARC-Type"] == "revisit"):
        original = records_by_id[revisit["WARC-Refers-To"]]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


@pytest.mark.parametrize("either_join", ["shuffle"], indirect=True)
def test_output_is_independent_of_input_order_and_partitioning(
    spark, rows, archive, tmp_path, either_join
):
    write_archives(
        create_literal_table(spark, rows[::-1], PAGE_SCHEMA).repartition(7),
        str(tmp_path),
        SMALL_FILE_SETTINGS,
    )
    assert read_files(tmp_path) == read_files(archive[0])


def test_handles_nulls_duplicates_invalid_urls_and_short_payloads(spark, tmp_path):
    rows = [(1, "u", "twice")] * 2 + [(None, None, "twice")]
    rows += [(2, "a b\r\nX: é", "x"), (2, "", "y"), (3, "u", "x")]
    pages_df = with_conflicting_columns(create_literal_table(spark, rows, PAGE_SCHEMA))
    write_archives(pages_df, str(tmp_path), ArchiveSettings(min_revisit_bytes=2))
    actual_df = read_archives(spark, str(tmp_path)).select(
        "page_id", "url", "record_type", "refers_to"
    )
    assert actual_df.orderBy(actual_df.columns).collect() == [
        (None, "about:blank", "revisit", 1),
        (1, "u", "response", None),
        (1, "u", "revisit", 1),
        (2, "a%20b%0D%0AX:%20%C3%A9", "response", None),
        (2, "about:blank", "response", None),
        (3, "u", "response", None),
    ]


def test_only_committed_archives_are_readable_and_only_uncommitted_are_overwritten(
    spark, rows, tmp_path
):
    pages_df = create_literal_table(spark, rows[:9], PAGE_SCHEMA)
    write_archives(pages_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))

    next(tmp_path.glob("manifest/*/_SUCCESS")).unlink()
    with pytest.raises(FileNotFoundError):
        read_archives(spark, str(tmp_path))
    (tmp_path / "pages-00007-00000.warc.gz").write_bytes(
        b"left by a run that broke off"
    )
    (entry,) = write_archives(pages_df, str(tmp_path)).collect()
    assert read_archives(spark, str(tmp_path)).count() == 9

    # Truncate the file to simulate corruption.
    (tmp_path / entry.file).write_bytes((tmp_path / entry.file).read_bytes()[:-20])
    with pytest.raises(Exception, match="ends within the record"):
        read_archives(spark, str(tmp_path)).collect()


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(RuntimeError), shard_files.create(
        tmp_path.as_uri(), "shard"
    ) as stream:
        stream.write(b"half")
        raise RuntimeError("power cut")
    assert list(tmp_path.iterdir()) == []


def test_empty_table_round_trips(spark, tmp_path):
    assert (
        write_archives(
            create_literal_table(spark, [], PAGE_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
    assert read_archives(spark, str(tmp_path)).collect() == []
