"""Web archives (WARC): write them, make every record its own gzip member, and read records by offset.

An archive that was compressed as one stream can only be read from its start.
The normaliser inflates such a file once, in bounded memory, writes every record as a
member of its own, and notes where each begins.  With that index any record is
read alone, and an archive can be shared among tasks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Payloads below this size are always stored.
LEAST_SHARED = 100
PIECE = 1 << 20
END = "\r\n\r\n"
_INDEX = "archive string, offset long, length long"


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record for every row, as archives that are one gzip stream each.

    Of rows with equal payloads of LEAST_SHARED bytes or more, the one with the
    smallest id is stored as a response; the others become revisits that name it.
    NULL html is an empty payload, and a NULL url is left out.  Rows that share
    id and payload are all stored.  Line breaks in a url are escaped.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(page_id).cast("long").alias("id"), F.regexp_replace(F.col(url), r"[\r\n]", "%0A").alias("url"), payload.alias("payload"),
        F.octet_length(payload).alias("size"), F.sha2(payload, 256).alias("digest"),
    )
    shared = (
        rows.where(f"size >= {LEAST_SHARED}").groupBy("digest").agg(F.min("id").alias("stored_id"), F.count("*").alias("n"))
        .where("n > 1 and stored_id is not null").select("digest", "stored_id")
    )
    revisit = F.expr("stored_id is not null and not (id <=> stored_id)")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    body = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        _field("WARC-Record-ID", _urn(F.col("id"))), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(
            _field("WARC-Refers-To", _urn(F.col("stored_id"))),
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(body), F.lit(END), body,
    )
    rows.join(shared, "digest", "left").select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)


def _field(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def open_store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system that a path is in, and the path there."""
    scheme, colon, rest = path.partition(":")
    if colon and not rest.startswith("//"):
        path = f"{scheme}://{rest}"
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def inflated(stream: pa.NativeFile) -> Iterator[bytes]:
    """The contents of a gzip file in pieces, whether it has one member or many."""
    unzip = zlib.decompressobj(31)
    while data := stream.read(PIECE):
        while data:
            yield unzip.decompress(data, PIECE)
            data = unzip.unconsumed_tail
            if unzip.eof:
                data = unzip.unused_data
                unzip = zlib.decompressobj(31)
    yield unzip.flush()


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, found by their stated lengths; raises ValueError for a record that is cut off."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        seen = 0
        while (end := held.find(END.encode(), max(0, seen - 3))) < 0:
            seen = len(held)
            if not fill(seen + 1):
                raise ValueError("a record's header is cut off")
        size = end + 4 + int(headers(bytes(held[:end]))["content-length"]) + 4
        if not fill(size):
            raise ValueError("a record is cut off")
        yield bytes(held[:size])
        del held[:size]


def headers(block: bytes) -> dict[str, str]:
    """Named fields of a header, names in lower case."""
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def normalise(archives: DataFrame, folder: str, index: str) -> DataFrame:
    """Rewrite archives with a gzip member for each record and return the index: archive, offset, length.

    ``archives`` has the column path.  Each file is one task's work.  New files
    go to ``folder``, in a store that pyarrow can open, under names that no
    other attempt uses; the index is written to ``index`` and names only files of
    tasks that succeeded, so what a lost executor leaves behind is never read.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                source, name = open_store(path)
                target = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz"
                store, new = open_store(target)
                store.create_dir(new.rpartition("/")[0], recursive=True)
                offsets = [0]
                with source.open_input_stream(name, compression=None) as old, store.open_output_stream(new, compression=None) as out:
                    for record in split_records(inflated(old)):
                        zipper = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = zipper.compress(record) + zipper.flush()
                        out.write(member)
                        offsets.append(offsets[-1] + len(member))
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([target] * n, pa.string()), pa.array(offsets[:-1], pa.int64()),
                    pa.array([b - a for a, b in zip(offsets, offsets[1:])], pa.int64()),
                ], names=["archive", "offset", "length"])

    spark = archives.sparkSession
    paths = [r["path"] for r in archives.select("path").collect()]
    spread = spark.createDataFrame(spark.sparkContext.parallelize([(p,) for p in paths], max(1, len(paths))), "path string")
    spread.mapInArrow(rewrite, _INDEX).write.parquet(index)
    return spark.read.schema(_INDEX).parquet(index)


def read_records(index: DataFrame) -> DataFrame:
    """Read every indexed record alone: type, page id, the page it refers to, stated digest and size, payload.

    ``payload`` is NULL for revisits.  Raises ValueError for a payload that does
    not have the stated size.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows, held = [], 0
            for row in batch.to_pylist():
                if row["archive"] != path:
                    path = row["archive"]
                    store, name = open_store(path)
                    file = store.open_input_file(name)
                file.seek(row["offset"])
                rows.append(_parsed(zlib.decompress(file.read(row["length"]), 31)))
                held += len(rows[-1]["payload"] or b"")
                if held > 16 * PIECE:
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    return index.mapInArrow(read, "record_type string, page_id long, refers_to long, stated_digest string, payload_bytes long, payload binary")


_RECORD = pa.schema([
    ("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()), ("stated_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def _parsed(record: bytes) -> dict:
    end = record.index(END.encode())
    own = headers(record[:end])
    block = record[end + 4 : -4]
    http_end = block.index(END.encode())
    size, stored = int(headers(block[:http_end])["content-length"]), own["warc-type"] == "response"
    payload = block[http_end + 4 :]
    if stored and len(payload) != size:
        raise ValueError(f"{own['warc-record-id']} has {len(payload)} bytes, not {size}")
    return {
        "record_type": own["warc-type"], "page_id": _page(own["warc-record-id"]), "refers_to": _page(own.get("warc-refers-to", "")),
        "stated_digest": own["warc-payload-digest"].partition(":")[2], "payload_bytes": size, "payload": payload if stored else None,
    }


def _page(urn: str) -> int | None:
    value = urn.strip("<>").rpartition(":")[2]
    return int(value) if value else None
