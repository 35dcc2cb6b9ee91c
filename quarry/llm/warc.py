"""Web archives (WARC) compressed record by record with a shared Zstandard dictionary.

Each file starts with a skippable frame that holds the dictionary; each record is a frame
of its own, so one record can be read without those before it. Pages that were archived
before become revisit records, which name the earlier record and carry no payload.
"""

from __future__ import annotations

import hashlib
import logging
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.files import store_of
from quarry.llm.staging import ready_workers, staged

log = logging.getLogger(__name__)

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 112_640
#: Payloads that the dictionary is trained on at most, and the pieces and characters taken of each longer one.
DICTIONARY_RECORDS, DICTIONARY_PIECES, DICTIONARY_PIECE = 2000, 8, 2048
#: Shorter payloads are always archived in full.
REVISIT_BYTES = 100
READ_BYTES = 1 << 20


def record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: an HTTP response, or the headers alone for a revisit."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if key is None else key}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {''.join((url or '').split())}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        headers[2:2] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def pieces_of(html: Column, number: Column) -> Column:
    """A short text as it is; of a long one its beginning and pieces from all parts of the rest.

    ``number`` moves the pieces within their parts, so that different texts give different places.
    """
    part = F.floor((F.length(html) - DICTIONARY_PIECE) / (DICTIONARY_PIECES - 1))
    moved = DICTIONARY_PIECE + 1 + F.pmod(number, part - DICTIONARY_PIECE + 1)
    rest = [html.substr((moved + i * part).cast("int"), F.lit(DICTIONARY_PIECE)) for i in range(DICTIONARY_PIECES - 1)]
    long = F.length(html) > DICTIONARY_PIECES * DICTIONARY_PIECE
    return F.when(long, F.concat(html.substr(1, DICTIONARY_PIECE), *rest)).otherwise(html)


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary for ``pages`` (url, html), from a bounded sample of their distinct payloads; empty if there are too few."""
    filled = pages.where(F.length("html") > 0).select("url", "html", F.xxhash64("html").alias("number"))
    chosen = filled.select("number").distinct().orderBy("number").limit(DICTIONARY_RECORDS)
    sample = filled.join(F.broadcast(chosen), "number").select("number", F.struct("url", pieces_of(F.col("html"), F.col("number")).alias("html")).alias("page"))
    rows = sample.groupBy("number").agg(F.min("page").alias("page")).orderBy("number").select("page.*").collect()
    records = [record(i, row["url"], row["html"].encode(errors="replace"), "0" * 64, None, "") for i, row in enumerate(rows)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes() if records else b""
    except zstandard.ZstdError as error:  # too little text to train on
        log.warning("no dictionary could be trained on %d payloads, so archives are compressed without one: %s", len(records), error)
        return b""


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per page into archives under ``folder``; returns the stored list of their names.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the smallest id is a
    response and the others revisit it; rows that repeat this id are responses too, and so are
    all if none has an id. Null payloads count as empty. Each attempt of a task writes a file
    of its own, and only those of finished tasks are listed. Other columns aren't read.
    """
    ready_workers(pages.sparkSession)
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    own = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"))
    dictionary = train_dictionary(own)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = store_of(folder)
        store.create_dir(top)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        with store.open_output_stream(f"{top}/{name}", compression=None) as file:
            if dictionary:
                file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for batch in batches:
                for key, url, text, digest, refers_to in batch.itertuples(index=False):
                    key, refers_to = (None if pd.isna(x) else int(x) for x in (key, refers_to))
                    file.write(compressor.compress(record(key, url, text.encode(errors="replace"), digest, refers_to, date)))
        yield pd.DataFrame({"file": [f"{folder}/{name}"]})

    hashed = own.withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    groups = hashed.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages"))
    repeated = staged(groups.where("pages > 1").select("digest", "first"), "repeated-payloads")
    refers_to = F.when(F.col("first") != F.coalesce("id", F.col("first") - 1), F.col("first"))
    records = hashed.join(repeated, "digest", "left").select("id", "url", "html", "digest", refers_to.alias("refers_to"))
    return staged(records.mapInPandas(written, "file string"), "archives")


def records_of(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC headers and block of each record of an open archive, read as a stream."""
    magic, size = struct.unpack("<II", file.read(8).ljust(8, b"\0"))
    shared = zstandard.ZstdCompressionDict(file.read(size)) if magic == DICTIONARY_FRAME else None
    if shared is None:
        file.seek(0)
    stream = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(file, read_across_frames=True)
    text = b""
    while True:
        while b"\r\n\r\n" not in text:
            more = stream.read(READ_BYTES)
            if not more:
                return
            text += more
        head, text = text.split(b"\r\n\r\n", 1)
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        length = int(headers["Content-Length"]) + 4
        parts, got = [text], len(text)
        while got < length:
            parts.append(stream.read(READ_BYTES))
            if not parts[-1]:
                raise ValueError("the archive ends inside a record")
            got += len(parts[-1])
        text = b"".join(parts)
        yield headers, text[: length - 4]
        text = text[length:]


def read_archives(archives: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Read listed archives back, one row per record.

    page_id, url, payload_bytes and payload_digest (of the full payload, which a revisit knows
    from its headers), record_type, refers_to and, with ``keep_payload``, payload. A response
    whose payload doesn't have the digest that its header names is an error.
    """

    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for batch in batches:
            for path in batch["file"]:
                store, name = store_of(path)
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for headers, block in records_of(file):
                        http, payload = block.split(b"\r\n\r\n", 1)
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        if headers["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record in {path}")
                        size = int(http.rsplit(b"Content-Length: ", 1)[1])
                        key, first = number(headers["WARC-Record-ID"]), number(headers.get("WARC-Refers-To"))
                        kept = payload if keep_payload and headers["WARC-Type"] == "response" else None
                        rows.append((key, headers["WARC-Target-URI"], size, digest, headers["WARC-Type"], first, kept))
                        held += len(kept or b"")
                        if len(rows) >= 10_000 or held >= 1 << 25:
                            yield frame(rows, names)
                            rows, held = [], 0
                yield frame(rows, names)

    def frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    ready_workers(archives.sparkSession)
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    found = archives.repartition(max(1, archives.count())).mapInPandas(read, schema)
    return found if keep_payload else found.drop("payload")
