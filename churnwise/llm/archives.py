"""Web archives (WARC) packaged as ZIP files: write them, find their records, and read these by range.

Each ZIP file holds an archive of separately compressed records, stored as it is, and an index
with the place of every record in it. A reader needs the directory at the end of the file, which
says where the stored members begin (also beyond 4 GB, by its ZIP64 part), and the index. It then
reads single records from the middle of the archive; nothing is extracted.

Pages with the same payload are kept once. The others are ``revisit`` records that refer to it.

Defined results: a null page is archived with an empty payload. Rows that repeat an id are archived
each. No pages give no archives and no records.
"""

from __future__ import annotations

import hashlib
import io
import json
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.joins import join_checked
from churnwise.llm.tables import pinned, read, run_folder

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
# Shorter payloads are always stored again, as a reference would save nothing.
LEAST_SHARED = 1_000
# An archive is closed once it holds this many bytes, and read in runs of about so many.
ARCHIVE_BYTES, RUN_BYTES = 256_000_000, 8_000_000
# Web archives date each capture. The time does not matter here, so equal input gives equal files.
CAPTURED = "2026-10-01T00:00:00Z"


def _record(page_id, url: str | None, html: str | None, digest: str, refers_to) -> bytes:
    """One compressed record. A revisit keeps the headers of the answer, with the payload's length, but no payload."""
    payload = (html or "").encode()
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {CAPTURED}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(answer) + len(payload)}"]
    return zlib.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + answer + payload + b"\r\n\r\n", 1, wbits=31)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path in it: local folders, hdfs, gs and s3, the latter also as Spark names it (s3a)."""
    return fs.FileSystem.from_uri("s3" + path[3:] if path.startswith(("s3a:", "s3n:")) else path)


def _archive(target: fs.FileSystem, path: str, records: Iterator[bytes]) -> tuple[str, int]:
    """Write records into one ZIP file until it is full: its path, and how many it took."""
    places, at = [], 0
    with target.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA, "w", force_zip64=True) as data:
            for record in records:
                data.write(record)
                places.append((at, len(record)))
                at += len(record)
                if at >= ARCHIVE_BYTES:
                    break
        package.writestr(INDEX, "".join(json.dumps({"offset": o, "length": n}) + "\n" for o, n in places))
    return path, len(places)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Archive pages below a shared folder and list the files as (path, records).

    A task that runs again writes files of its own, and only those of finished tasks are listed.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    named = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    shared = (named.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("pages"))
              .where("pages > 1").select(F.col("digest").alias("_digest"), "kept"))
    judged = join_checked(named, shared, F.col("digest") == F.col("_digest"), "left", 200_000)
    rows = judged.select("id", "url", "html", "digest", F.when(F.col("kept") != F.col("id"), F.col("kept")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = _file_system(folder)
        target.create_dir(root, recursive=True)
        task = TaskContext.get()
        records = (_record(*row.values()) for batch in batches for start in range(0, batch.num_rows, 256)
                   for row in batch.slice(start, 256).to_pylist())
        done = []
        for first in records:
            name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{len(done):04d}.wacz"
            done.append(_archive(target, f"{root}/{name}", chain([first], records)))
        yield pa.record_batch([pa.array([f"{folder}/{path.rpartition('/')[2]}" for path, _ in done], pa.string()),
                               pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    return pinned(rows.mapInArrow(write, "path string, records long"))


def _data_start(file: pa.NativeFile, member: zipfile.ZipInfo) -> int:
    """Where a stored member's bytes begin: after its local header, whose name and extra field vary in length."""
    file.seek(member.header_offset + 26)
    sizes = file.read(4)
    return member.header_offset + 30 + int.from_bytes(sizes[:2], "little") + int.from_bytes(sizes[2:], "little")


def record_places(archives: DataFrame) -> DataFrame:
    """Runs of neighbouring records in the archives at ``path``: (path, start, lengths)."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            source, name = _file_system(path)
            runs: list[tuple[int, list[int]]] = []
            with source.open_input_file(name) as file, zipfile.ZipFile(file) as package:
                begin = _data_start(file, package.getinfo(DATA))
                for line in io.TextIOWrapper(package.open(INDEX)):
                    place = json.loads(line)
                    if not runs or begin + place["offset"] + place["length"] - runs[-1][0] > RUN_BYTES:
                        runs.append((begin + place["offset"], []))
                    runs[-1][1].append(place["length"])
            yield pa.record_batch(
                [pa.array([path] * len(runs), pa.string()), pa.array([r[0] for r in runs], pa.int64()),
                 pa.array([r[1] for r in runs], pa.list_(pa.int64()))], ["path", "start", "lengths"])

    return archives.select("path").mapInArrow(places, "path string, start long, lengths array<long>")


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parsed(record: bytes) -> dict:
    head, _, block = zlib.decompress(record, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    declared = dict(line.split(": ", 1) for line in answer.decode().split("\r\n")[1:])
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"], "refers_to": _page_of(fields.get("WARC-Refers-To")),
        "payload_bytes": int(declared["Content-Length"]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
        "payload": None if revisit else payload}


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
RECORD_COLUMNS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                  "payload_digest string, payload binary")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives at ``path``. A revisit has the length and digest of its payload, but not the payload."""
    runs = record_places(archives)
    tasks = max(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (row for batch in batches for row in batch.to_pylist()):
            source, name = _file_system(run["path"])
            with source.open_input_file(name) as file:
                data, at, found = file.read_at(sum(run["lengths"]), run["start"]), 0, []
            for length in run["lengths"]:
                found.append(_parsed(data[at:at + length]))
                at += length
            yield pa.RecordBatch.from_pylist(found, RECORD)

    return runs.repartition(tasks).mapInArrow(load, RECORD_COLUMNS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all crawled pages, then list what the archives hold for each."""
    archives = write_archives(read(spark, data_dir, "pages"), run_folder(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
