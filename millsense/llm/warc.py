"""Web archives in the WARC format: pages written as records, and archives read record by record.

An archive is a file of gzip members, one per record. The reader goes through it
once from start to end: it decompresses a piece at a time, takes the length
of each record's block from its header, and checks the digests on the way. It
never holds more than a piece of a record, unless the payload is asked for.

Archives are opened with ``pyarrow.fs``, so a folder can be named by any address
that it knows (``file:``, ``hdfs:``, ``s3:``, ``gs:``). Every executor must reach it.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millsense.llm.tables import stored
from millsense.session import ship_package

PIECE = 1 << 16
#: Bytes that a header may have; a longer one is reported as broken.
MAX_HEADER = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_FIELD, REFERRED_FIELD = "X-Page-ID", "X-Refers-To-Page-ID"
_END = b"\r\n\r\n"

RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, target_uri string, fields map<string, string>, "
    "payload_bytes long, payload_digest string, payload binary, problem string"
)


def base32(digest: bytes) -> str:
    return b32encode(digest).decode()


# ---------------------------------------------------------------- writing


def _address(url: str) -> str:
    """The address with white space and control characters escaped, so that it stays on its header line."""
    return "".join(f"%{ord(c):02X}" if ord(c) <= 32 or ord(c) == 127 else c for c in url)


def _record_id(page_id: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def page_record(page_id: str | None, url: str | None, payload: bytes, digest: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: the page as an HTTP response, or a revisit of the page ``refers_to``.

    A revisit holds the HTTP header only, which still names the length of the payload.
    """
    name = base32(digest)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, name),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _address(url),
        "WARC-Payload-Digest": f"sha1:{name}",
        "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
        PAGE_FIELD: page_id,
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _record_id(refers_to, name), REFERRED_FIELD: refers_to}
    lines = "".join(f"{key}: {value}\r\n" for key, value in fields.items() if value is not None)
    member = zlib.compressobj(wbits=31)
    return member.compress(f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "surrogatepass") + block + _END) + member.flush()


def _writer(folder: str, date: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, records = None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    # Every attempt of a task writes a file of its own, and only finished tasks report theirs.
                    name = posixpath.join(folder, f"pages-{uuid.uuid4().hex}.warc.gz")
                    store, path = fs.FileSystem.from_uri(name)
                    store.create_dir(posixpath.dirname(path), recursive=True)
                    out = store.open_output_stream(path, compression=None)
                out.write(page_record(row.page_id, row.url, row.payload, row.digest, row.refers_to, date))
                records += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [name], "records": [records]})

    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages(page_id, url, html, ...)`` as a record; returns ``archive, records`` per file.

    Of pages with the same payload, that with the largest ``page_id`` is
    written in full and the others as revisits of it, unless the payload has
    fewer than ``least_bytes`` bytes. A NULL page has an empty payload. Pages
    without an id are never referred to. Rows that repeat the id and payload of the page
    written in full are written in full too. Other columns are ignored. An
    empty table gives no file.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("string"), "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    repeated = (
        pages.select(F.col("page_id").cast("long"), payload.alias("payload"))
        .where(F.octet_length("payload") >= least_bytes)
        .groupBy(F.unhex(F.sha1("payload")).alias("_digest"))
        .agg(F.max("page_id").cast("string").alias("_first"), F.count(F.lit(1)).alias("_pages"))
        .where("_pages > 1 AND _first IS NOT NULL")
        .select("_digest", "_first")
    )
    # Written before it is joined: Spark then knows its size, and can split a payload that very many pages share.
    repeated = stored(repeated, "repeated-payloads")
    linked = rows.join(repeated, F.col("digest") == F.col("_digest"), "left")
    other = ~F.col("page_id").eqNullSafe(F.col("_first"))
    linked = linked.select("page_id", "url", "payload", "digest", F.when(other, F.col("_first")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(linked.mapInPandas(_writer(folder, date), "archive string, records long"), "archives")


# ---------------------------------------------------------------- reading


class BrokenRecord(ValueError):
    """A record that does not follow the format."""


class Members:
    """The gzip members of a stream, one after the other, decompressed a piece at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._raw, self._read = stream, b"", 0
        self._unzip = None

    def start(self) -> int | None:
        """Go to the next member; its offset in the file, or None at the end."""
        self._raw = self._raw or self._more()
        self._unzip = zlib.decompressobj(wbits=31)
        return self._read - len(self._raw) if self._raw else None

    def _more(self) -> bytes:
        raw = self._stream.read(PIECE)
        self._read += len(raw)
        return raw

    def piece(self) -> bytes:
        """The next bytes of the member, at most ``PIECE``; none at its end."""
        while not self._unzip.eof:
            raw = self._raw or self._more()
            # Decompressed bytes can be waiting inside the decompressor even where no input is left.
            out = self._unzip.decompress(raw, PIECE)
            self._raw = self._unzip.unused_data if self._unzip.eof else self._unzip.unconsumed_tail
            if out:
                return out
            if not raw:
                raise EOFError("the archive ends inside a record")
        return b""


@dataclass
class Record:
    """A record's header fields and what was found out about its payload."""

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None
    problem: str | None = None

    def get(self, name: str) -> str | None:
        """A header field by its name, in any case."""
        return next((value for key, value in self.fields.items() if key.lower() == name.lower()), None)


def _header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def _head(buffer: bytes, more: Callable[[], bytes]) -> tuple[bytes, bytes]:
    """Bytes up to an empty line, and those read after it."""
    while (end := buffer.find(_END)) < 0:
        piece = more()
        if not piece or len(buffer) > MAX_HEADER:
            raise BrokenRecord("a header has no end")
        buffer += piece
    return buffer[:end], buffer[end + len(_END) :]


def _read_record(members: Members, record: Record, with_payload: bool) -> None:
    head, rest = _head(b"", members.piece)
    if not head.startswith(b"WARC/"):
        raise BrokenRecord("the record does not start with its version")
    record.fields = _header_fields(head)
    length = record.get("Content-Length")
    if length is None or not length.isdecimal():
        raise BrokenRecord("the record has no length")
    left, whole, own = int(length), hashlib.sha1(), hashlib.sha1()

    def block() -> bytes:
        """The next bytes of the block, whose length the header gives."""
        nonlocal rest, left
        piece = rest or (members.piece() if left else b"")
        piece, rest = piece[:left], piece[left:]
        left -= len(piece)
        whole.update(piece)
        return piece

    http, piece = {}, b""
    if (record.get("Content-Type") or "").lower().startswith("application/http"):
        head, piece = _head(b"", block)
        http = {key.lower(): value for key, value in _header_fields(head).items()}
    pieces, size = [], 0
    piece = piece or block()
    while piece:
        own.update(piece)
        size += len(piece)
        if with_payload:
            pieces.append(piece)
        piece = block()
    if left:
        raise BrokenRecord("the block is shorter than its length")
    while piece := members.piece():
        rest += piece
        if len(rest) > len(_END):
            break
    if rest != _END:
        raise BrokenRecord("the record does not end where its length says")

    stated = (record.get("WARC-Payload-Digest") or "").removeprefix("sha1:")
    if record.get("WARC-Type") == "revisit":
        length = http.get("content-length", "")
        record.payload_bytes, record.payload_digest = int(length) if length.isdecimal() else None, stated or None
    else:
        record.payload_bytes, record.payload_digest = size, base32(own.digest())
        record.payload = b"".join(pieces) if with_payload else None
        if stated and ":" not in stated and stated.upper() != record.payload_digest:
            record.problem = "the payload differs from its digest"
    stated = (record.get("WARC-Block-Digest") or "").removeprefix("sha1:")
    if stated and ":" not in stated and stated.upper() != base32(whole.digest()):
        record.problem = "the block differs from its digest"


def read_records(stream: BinaryIO, with_payload: bool = False) -> Iterator[Record]:
    """The records of an archive in order.

    ``problem`` says what is wrong with a record. After a record with a wrong
    layout the next gzip member is read; damaged compression ends the archive.
    """
    members = Members(stream)
    while (offset := members.start()) is not None:
        record = Record(offset)
        try:
            try:
                _read_record(members, record, with_payload)
            except BrokenRecord as error:
                record.problem = str(error)
            while members.piece():
                pass
        except (zlib.error, EOFError) as error:
            record.problem = str(error)
            yield record
            return
        yield record


def _reader(with_payload: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def table(name: str, records: list[Record]) -> pd.DataFrame:
        rows = [
            (name, r.offset, r.get("WARC-Type"), r.get("WARC-Record-ID"), r.get("WARC-Target-URI"), r.fields, r.payload_bytes, r.payload_digest, r.payload, r.problem)
            for r in records
        ]
        columns = [part.split()[0] for part in RECORD_SCHEMA.replace("map<string, string>", "map").split(", ")]
        return pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["archive"]:
                store, path = fs.FileSystem.from_uri(name)
                with store.open_input_stream(path, compression=None) as stream:
                    held, size = [], 0
                    for record in read_records(stream, with_payload):
                        held.append(record)
                        size += len(record.payload or b"") + 1024
                        if size > 1 << 24:
                            yield table(name, held)
                            held, size = [], 0
                    if held:
                        yield table(name, held)

    return run


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Every record of the files named in ``archives(archive, ...)``, one file per task.

    Returns ``archive, offset, record_type, record_id, target_uri, fields,
    payload_bytes, payload_digest, payload, problem``. ``fields`` has the header as
    written. ``payload_digest`` is the SHA-1 of what was read, in base 32; for a
    revisit it and ``payload_bytes`` are those that the record states. ``payload``
    is NULL unless asked for. ``problem`` is NULL for a sound record.
    """
    ship_package(archives.sparkSession)
    files = archives.select("archive").where("archive IS NOT NULL")
    return files.repartition(max(1, files.count())).mapInPandas(_reader(with_payload), RECORD_SCHEMA)


def page_records(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of records from :func:`write_archives`.

    Fails at the first record that has a problem, so no page goes missing unseen.
    """
    place = F.concat_ws(" ", "problem", F.lit("at byte"), "offset", F.lit("of"), "archive")
    sound = F.when(F.col("problem").isNull(), F.col("record_type")).otherwise(F.raise_error(place))
    return records.select(
        F.col("fields")[PAGE_FIELD].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        sound.alias("record_type"),
        F.col("fields")[REFERRED_FIELD].cast("long").alias("refers_to"),
    )
