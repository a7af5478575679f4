"""WARC archives as a Spark data source.

    warc.register(spark)
    df.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Each task writes one gzip file with a member for each record; files appear
under their final names only when the whole job commits. Reading plans one
partition for each group of files of about ``split_bytes``. Filters on the record type
and on other header fields are pushed down: a record's header is parsed first,
and the payload of a record that fails them is passed over without decoding.
So are all payloads if the schema asked for has no ``payload`` column.

A revisit record holds the headers of the response but no payload; it names
the record with the same payload, whose length and digest it repeats.

Folders may lie on a shared mount, HDFS or an object store, named as Spark names
them; one without a scheme lies in the cluster's default store. Files are opened
through pyarrow, which finds credentials in the usual settings of each store. A
folder that isn't there can't be read, which also shows a folder that only some
machines see.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
_HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
            "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
_END = b"\r\n\r\n"
_CHUNK = 1 << 18
_BATCH_BYTES = 8 << 20


def full_path(path: str, default_store: str) -> str:
    """The name by which pyarrow opens what Spark calls ``path``."""
    if not urlsplit(path).scheme:
        path = default_store.rstrip("/") + path if urlsplit(default_store).netloc else path
    scheme, _, rest = path.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    return f"/dbfs/{rest.lstrip('/')}" if scheme == "dbfs" else path


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if urlsplit(path).scheme else (fs.LocalFileSystem(), path)


def _line(text: str | None) -> str:
    """A header value on one line, percent signs and breaks escaped."""
    return (text or "").replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def _plain(value: str) -> str:
    return value.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")


def record_bytes(row: dict) -> bytes:
    """One record: an HTTP response, or a revisit with its headers only."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    size = row["payload_bytes"] if revisit else len(payload)
    digest = row["payload_digest"] if revisit else hashlib.sha1(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{_line(row['record_id'])}>",
            "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if row["target_uri"] is not None:
        head.append(f"WARC-Target-URI: {_line(row['target_uri'])}")
    if revisit:
        head += [f"WARC-Refers-To: <{_line(row['refers_to'])}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = http if revisit else http + payload
    return "\r\n".join([*head, f"Content-Length: {len(body)}"]).encode() + _END + body + _END


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, overwrite: bool) -> None:
        if overwrite:
            raise ValueError("archives are only added to; save with mode append to a new folder")
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, folder = _open(self.path)
        store.create_dir(folder, recursive=True)
        name, out = f"part-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for i in range(batch.num_rows):
                out = out or store.open_output_stream(f"{folder}/_{name}", compression=None)
                packer = zlib.compressobj(1, wbits=31)
                out.write(packer.compress(record_bytes(batch.slice(i, 1).to_pylist()[0])) + packer.flush())
        if out:
            out.close()
        return _Written(name if out else None)

    def commit(self, messages: list[_Written | None]) -> None:
        store, folder = _open(self.path)
        store.create_dir(folder, recursive=True)
        for message in messages:
            if message and message.name:
                store.move(f"{folder}/_{message.name}", f"{folder}/{message.name}")

    def abort(self, messages: list[_Written | None]) -> None:
        """Files without a final name are never read, so nothing has to be undone."""


class _Stream:
    """Bytes of a gzip file of many members, decompressed as they are asked for."""

    def __init__(self, raw: pa.NativeFile) -> None:
        self.raw, self.left, self.inflater, self.ready = raw, b"", zlib.decompressobj(31), bytearray()

    def _more(self) -> bool:
        if self.inflater.eof:
            self.left, self.inflater = self.inflater.unused_data, zlib.decompressobj(31)
        data = self.left or self.raw.read(_CHUNK)
        if not data:
            return False
        self.ready += self.inflater.decompress(data, _CHUNK)
        self.left = self.inflater.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes | None:
        seen = 0
        while (at := self.ready.find(mark, seen)) < 0:
            seen = max(0, len(self.ready) - len(mark))
            if not self._more():
                return None
        found = bytes(self.ready[:at])
        del self.ready[:at + len(mark)]
        return found

    def take(self, size: int) -> bytes:
        found = io.BytesIO()
        self._pass(size, found)
        return found.getvalue()

    def skip(self, size: int) -> None:
        self._pass(size, None)

    def _pass(self, size: int, into: io.BytesIO | None) -> None:
        while size:
            if not self.ready and not self._more():
                raise EOFError("an archive ends within a record")
            part = min(size, len(self.ready))
            if into:
                into.write(self.ready[:part])
            del self.ready[:part]
            size -= part


def read_records(raw: pa.NativeFile, wanted: dict[str, set[str]], with_payload: bool) -> Iterator[dict]:
    """The records of one archive whose header fields have wanted values."""
    stream = _Stream(raw)
    while (head := stream.until(_END)) is not None:
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        row = {name: fields.get(header) for name, header in _HEADERS.items()}
        for name in ("record_id", "refers_to"):
            row[name] = row[name] and _plain(row[name][1:-1]) or None
        row["target_uri"] = row["target_uri"] and _plain(row["target_uri"]) if row["target_uri"] else row["target_uri"]
        row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
        size = int(fields["Content-Length"])
        if any(row[name] not in values for name, values in wanted.items()):
            stream.skip(size + len(_END))
            continue
        http = stream.until(_END)
        rest = size - len(http) - len(_END)
        row["payload_bytes"] = next(int(x[16:]) for x in http.decode().split("\r\n") if x.lower().startswith("content-length: "))
        row["payload"] = stream.take(rest) if with_payload and row["record_type"] != "revisit" else stream.skip(rest)
        stream.skip(len(_END))
        yield row


class _Files(InputPartition):
    def __init__(self, names: list[str]) -> None:
        super().__init__(names)


class _Reader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, split_bytes: int) -> None:
        self.path, self.schema, self.split_bytes = path, schema, split_bytes
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if name in _HEADERS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[name] = self.wanted.get(name, values) & values - {None}
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        store, folder = _open(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(folder, recursive=True))
                 if f.type == fs.FileType.File and not f.base_name.startswith(("_", "."))]
        groups: list[list[str]] = []
        room = 0
        for file in sorted(files, key=lambda f: f.path):
            if room < file.size or not groups:
                groups.append([])
                room = self.split_bytes
            groups[-1].append(file.path)
            room -= file.size
        return [_Files(g) for g in groups] or [_Files([])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        store, kinds = _open(self.path)[0], to_arrow_schema(self.schema)
        rows, held = [], 0
        for name in partition.value:
            with store.open_input_stream(name, compression=None) as raw:
                for row in read_records(raw, self.wanted, "payload" in kinds.names):
                    rows.append({c: row[c] for c in kinds.names})
                    held += len(row["payload"] or b"") + 500
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)


class WarcDataSource(DataSource):
    """Reads any of the columns of ``SCHEMA``; writes rows that have all of them.

    An empty record id is read as null.
    """

    default_store = "file:///"

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(full_path(self.options["path"], self.default_store), schema, int(self.options.get("split_bytes", 128 << 20)))

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(full_path(self.options["path"], self.default_store), overwrite)


def register(spark: SparkSession) -> None:
    """Make the format known to a session, with filter push-down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    store = spark._jsc.hadoopConfiguration().get("fs.defaultFS") or WarcDataSource.default_store
    spark.dataSource.register(type("SessionWarcDataSource", (WarcDataSource,), {"default_store": store}))
