"""WARC archives as seekable Zstandard bundles.

Every page becomes one WARC record. Records are grouped into frames that are
compressed independently, and a bundle ends with a seek table, itself a frame
that ordinary Zstandard readers skip. The index maps a record's page to its
bundle, frame and place inside the frame, so one record is read by
decompressing one frame.

Pages with equal payloads are stored once: the one with the largest page_id is a
response, the others are revisits that refer to it.

Tasks write bundles under names of their own and report them in the index. A
task that is repeated writes new bundles; those of the lost attempt are in no
index and are never read. Tasks hold one frame at a time.

Nulls and odd rows: a null page has an empty payload, a null url an empty target.
Rows that repeat the largest page_id of their payload are responses each. Pages
without a page_id refer to the response like others; if all pages with a payload
lack one, each is a response.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.config import prepare_session, work_dir
from railpulse.llm.tables import read_table, text_batches

#: Bytes of records after which a frame, and a bundle, is closed.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28

#: Payloads of fewer bytes are always stored in full.
REVISIT_MIN_BYTES = 0

#: Numbers of the seekable format: the skippable frame's mark and the seek table's own.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

INDEX_TYPES = "page_id long, bundle string, frame int, offset long, length long"
RECORD_TYPES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def _record(row, date: str) -> bytes:
    """The WARC record of a page; a revisit keeps its payload's size in a field of its own."""
    name = lambda page_id: "<urn:page:{}>".format("" if pd.isna(page_id) else int(page_id))
    digest = base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
    fields = {
        "WARC-Type": "response" if row.is_response else "revisit",
        "WARC-Record-ID": name(row.page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", row.url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": len(row.payload),
        "Content-Type": "application/http; msgtype=response",
    }
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n".encode()
    if row.is_response:
        block += row.payload
    else:
        fields["WARC-Refers-To"] = name(row.latest)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Length"] = len(block)
    head = "".join(f"{key}: {value}\r\n" for key, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """One bundle: frames of records, then the seek table."""

    def __init__(self, root: str):
        self.uri = f"{root}/{uuid.uuid4().hex}.warc.zst"
        system, path = _open(self.uri)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out = system.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames, self.held, self.size = [], bytearray(), 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Store a record; returns its bundle, frame, offset in the frame and length."""
        if self.held and len(self.held) + len(record) > FRAME_BYTES:
            self.end_frame()
        place = (self.uri, len(self.frames), len(self.held), len(record))
        self.held += record
        self.size += len(record)
        return place

    def end_frame(self) -> None:
        packed = self.compressor.compress(bytes(self.held))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.held)))
        self.held = bytearray()

    def close(self) -> None:
        if self.held:
            self.end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


def seek_table(source) -> list[tuple[int, int]]:
    """(start, compressed bytes) of every frame of an open bundle."""
    source.seek(source.size() - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file has no seek table")
    source.seek(source.size() - 9 - 8 * count)
    frames, start = [], 0
    for packed, _ in struct.iter_unpack("<II", source.read(8 * count)):
        frames.append((start, packed))
        start += packed
    return frames


def _frame(source, start: int, packed: int) -> bytes:
    source.seek(start)
    return zstandard.ZstdDecompressor().decompress(source.read(packed))


def read_record(bundle: str, frame: int, offset: int, length: int) -> bytes:
    """One record by its index entry; decompresses only its frame."""
    system, path = _open(bundle)
    with system.open_input_file(path) as source:
        return _frame(source, *seek_table(source)[frame])[offset : offset + length]


def write_bundles(pages: DataFrame, root: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages`` (page_id long, url string, html string) below ``root``, a new folder all executors reach.

    Returns the index: page_id, bundle, frame, offset and length of every record.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    stored = pages.select("page_id", "url", payload.alias("payload"))
    stored = stored.withColumn("digest", F.unhex(F.sha1("payload")))
    large = F.length("payload") >= REVISIT_MIN_BYTES
    groups = stored.where(large).groupBy("digest").agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n"))
    # Stored first, so that the join knows how large the table of repeated payloads is.
    groups.where("n > 1").select("digest", "latest").write.parquet(f"{root}/repeated")
    typed = stored.join(spark.read.parquet(f"{root}/repeated"), "digest", "left")
    typed = typed.withColumn("is_response", F.col("latest").isNull() | F.col("page_id").eqNullSafe(F.col("latest")) | ~large)

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            places = []
            for row in batch.itertuples(index=False):
                if bundle and bundle.size >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
                bundle = bundle or BundleWriter(f"{root}/bundles")
                places.append((row.page_id, *bundle.add(_record(row, date))))
            yield pd.DataFrame(places, columns=["page_id", "bundle", "frame", "offset", "length"]).astype({"page_id": "Int64"})
        if bundle:
            bundle.close()

    columns = typed.select(F.col("page_id").cast("long"), "url", "payload", F.col("latest").cast("long"), "is_response")
    columns.mapInPandas(write, INDEX_TYPES).write.parquet(f"{root}/index")
    return spark.read.parquet(f"{root}/index")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return fields, block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def read_bundles(index: DataFrame) -> DataFrame:
    """Every archived record of an index: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Size and digest of a response come from its stored payload.
    """

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None
        for batch in batches:
            for bundle, places in zip(batch["bundle"], batch["frames"], strict=True):
                system, path = _open(bundle)
                with system.open_input_file(path) as source:
                    for start, packed in seek_table(source)[:places]:
                        frame, at, rows = _frame(source, start, packed), 0, []
                        while at < len(frame):
                            head_end = frame.index(b"\r\n\r\n", at) + 4
                            length = int(re.search(rb"\r\nContent-Length: (\d+)", frame[at:head_end])[1])
                            fields, payload = parse_record(frame[at : head_end + length])
                            at = head_end + length + 4
                            size, digest = int(fields["Payload-Length"]), fields["WARC-Payload-Digest"][5:]
                            if fields["WARC-Type"] == "response":
                                size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                            rows.append((page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], page(fields.get("WARC-Refers-To"))))
                        names = [part.split()[0] for part in RECORD_TYPES.split(", ")]
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    bundles = index.groupBy("bundle").agg((F.max("frame") + 1).alias("frames"))
    return bundles.repartition(max(1, bundles.count())).mapInPandas(read, RECORD_TYPES)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All crawled pages archived and read back."""
    prepare_session(spark)
    text_batches(spark)
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    return read_bundles(write_bundles(pages, work_dir(spark, "warc_bundles")))
