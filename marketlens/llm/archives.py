"""Web pages in WARC records inside ZIP packages, written and read by Spark.

A package is a ZIP file that stores, uncompressed, one archive of WARC records
(each record its own gzip member) and an index of where every record begins. A
reader finds both through the ZIP directory and then reads just the byte ranges
it wants; nothing is unpacked. Pages with the same payload share it: the one
with the largest id is a full response, the others are revisits that refer to it.

Packages are opened by URI on any file system that pyarrow knows, so the folder
can be a mounted path, HDFS or an object store that all executors reach.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import filled_id, restored_id, stored
from marketlens.llm.zip_directory import STORED, RangeReader, data_start, members

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/records.txt"
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WARC_DATE = "%Y-%m-%dT%H:%M:%SZ"

RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _record(row, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers of its page, without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n".encode()
    revisit = row.refers_to != row.page_id
    block = http if revisit else http + row.payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row.page_id}>",
        "WARC-Date": date,
        # A line break would end the field.
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", row.url) if row.url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row.sha1)).decode(),
        "WARC-Refers-To": f"<urn:page:{row.refers_to}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_packages(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, package_bytes: int = PACKAGE_BYTES
) -> DataFrame:
    """Write a WARC record for each row of ``pages`` and list the packages.

    ``pages`` has ``page_id`` (unique), ``url`` and ``html``; a null html is an
    empty payload, a null url leaves its field out, a null id comes back as null.
    Of equal payloads the one with the largest id is the response, and so is a
    repeated row of that id. Payloads shorter than
    ``min_revisit_bytes`` are always written in full. ``folder`` has to be
    reachable from all executors under the same URI.

    Returns ``package, records`` for each ZIP file. Only listed files count: a
    task that was repeated may leave an unlisted one behind.
    """
    date = pd.Timestamp.now("UTC").strftime(WARC_DATE)
    rows = pages.select(
        filled_id("page_id"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    shared = (
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
    )
    # Stored, the digests let Spark split a payload that most pages have.
    shared = stored(shared, "shared-payloads")
    # A response refers to itself.
    refers_to = F.coalesce("kept", "page_id").alias("refers_to")
    rows = rows.join(shared, "sha1", "left").select("page_id", "url", "payload", "sha1", refers_to)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open(folder)
        system.create_dir(path, recursive=True)
        records = (_compressed(row, date) for batch in batches for row in batch.itertuples())
        first = next(records, None)
        while first is not None:
            name = f"pages-{uuid.uuid4().hex}.zip"
            lengths, total = [], 0
            with system.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as zipped:
                with zipped.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while first is not None and total < package_bytes:
                        archive.write(first)
                        lengths.append(len(first))
                        total += len(first)
                        first = next(records, None)
                zipped.writestr(INDEX, "\n".join(map(str, lengths)))
            yield pd.DataFrame({"package": [f"{folder}/{name}"], "records": [len(lengths)]})

    return stored(rows.mapInPandas(write, "package string, records long"), "packages")


def _compressed(row, date: str) -> bytes:
    gzip = zlib.compressobj(4, zlib.DEFLATED, 31)
    return gzip.compress(_record(row, date)) + gzip.flush()


def _range_reader(uri: str) -> tuple[RangeReader, int, object]:
    system, path = _open(uri)
    file = system.open_input_file(path)

    def read(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    return read, file.size(), file


def record_ranges(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Byte ranges of whole records: ``package, start, lengths`` of the records in a row.

    Reads only the ZIP directory and the index of each package.
    """

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for package in batch["package"]:
                read, size, file = _range_reader(package)
                with file:
                    found = {m.name: data_start(read, m) for m in members(read, size) if m.name in (ARCHIVE, INDEX)}
                    if any(m.method != STORED for m in found.values()) or len(found) < 2:
                        raise ValueError(f"{package} does not store an archive and its index uncompressed")
                    lengths = [int(x) for x in read(found[INDEX].start, found[INDEX].size).split()]
                starts, runs, at = [], [], found[ARCHIVE].start
                for length in lengths:
                    if not runs or sum(runs[-1]) + length > range_bytes:
                        starts.append(at)
                        runs.append([])
                    runs[-1].append(length)
                    at += length
                yield pd.DataFrame({"package": package, "start": starts, "lengths": runs})

    return packages.select("package").mapInPandas(locate, "package string, start long, lengths array<long>")


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: int(fields[name].removeprefix("<urn:page:")[:-1])
    kind = fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
    return (
        page("WARC-Record-ID"),
        fields.get("WARC-Target-URI"),
        kind,
        page("WARC-Refers-To" if kind == "revisit" else "WARC-Record-ID"),
        size,
        digest,
        payload if kind == "response" else None,
    )


def read_records(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every WARC record of the listed packages, read by byte ranges.

    Returns ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload``. Size and base32 SHA-1 digest are those of the full
    payload for revisits too, whose ``payload`` is null. A response that does not
    match its digest is an error.
    """
    columns = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def read_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for span in batch.itertuples():
                read, _, file = _range_reader(span.package)
                with file:
                    data = memoryview(read(span.start, int(sum(span.lengths))))
                rows, at = [], 0
                for length in span.lengths:
                    rows.append(_parse(zlib.decompress(data[at : at + length], 31)))
                    at += length
                yield pd.DataFrame(rows, columns=columns)

    ranges = record_ranges(packages, range_bytes)
    spread = max(1, packages.sparkSession.sparkContext.defaultParallelism * 4)
    records = ranges.repartition(spread).mapInPandas(read_ranges, RECORD_SCHEMA)
    refers_to = F.when(F.col("record_type") == "revisit", F.col("refers_to"))
    return records.withColumns({"refers_to": refers_to, "page_id": restored_id("page_id")})
