"""WARC archives with an index written first and byte ranges read through it."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexlink.llm.columns import stored

# Equal payloads below this size are stored each time.
LEAST_SHARED_BYTES = 100
# Ranges this close are read at once, up to so many bytes; one task reads a slice of an archive.
GAP_BYTES, READ_BYTES, SLICE_BYTES = 1 << 16, 1 << 23, 1 << 26

INDEX = ("id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, "
         "file string, offset long, length long")
RECORDS = ("id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, "
           "payload binary")


def _location(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _plain(value: object) -> str:
    return "" if pd.isna(value) else " ".join(str(value).split())


def record(row_id: object, url: object, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One gzip member with a response, or with a revisit of the payload that ``refers_to`` holds."""
    revisit = not pd.isna(refers_to)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{_plain(row_id)}>"),
            ("WARC-Date", date), ("WARC-Target-URI", _plain(url)), ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if revisit:
        head[4:4] = [("WARC-Refers-To", f"<urn:page:{_plain(refers_to)}>"),
                     ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", 1)


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, payload length and stored payload of one gzip member."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rpartition(b": ")[2]), payload


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: datetime | None = None) -> DataFrame:
    """Write one record per row of ``pages`` to ``folder`` and return the stored index.

    Of rows with equal payloads of at least ``LEAST_SHARED_BYTES`` the smallest
    id is a response and the others revisit it; smaller payloads, and rows that
    repeat the smallest id or have none, are responses. A null payload is empty. Each task writes an archive of its own
    under a new name, so a repeated task leaves the first file unused.

    The index holds ``id, url, record_type, refers_to, payload_digest,
    payload_bytes`` and where the record lies: ``file, offset, length``.
    """
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    id_type = dict(pages.dtypes)[id_col]
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Written first, so that Spark can split the rows of a payload with very many copies in the join.
    shared = stored(rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
                    .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-payloads")
    rows = (rows.join(shared, "digest", "left")
            .select(F.col("id").cast("string"), "url", "payload", "digest",
                    F.when(F.col("id") != F.col("first"), F.col("first")).cast("string").alias("refers_to")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _location(folder)
        store.create_dir(path, recursive=True)
        name, offset, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for rows in batches:
                index = []
                for row in rows.itertuples(index=False):
                    out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                    data = record(row.id, row.url, row.payload, row.digest, row.refers_to, when)
                    out.write(data)
                    index.append((row.id, row.url, "response" if pd.isna(row.refers_to) else "revisit", row.refers_to,
                                  row.digest, len(row.payload), f"{folder}/{name}", offset, len(data)))
                    offset += len(data)
                yield pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")])
        finally:
            if out:
                out.close()

    index = rows.mapInPandas(write, INDEX)
    return stored(index.withColumns({c: F.col(c).cast(id_type) for c in ("id", "refers_to")}), "warc-index")


def ranges(offsets: list[int], lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Half-open runs of sorted records that one read fetches."""
    first = 0
    for i in range(1, len(offsets) + 1):
        if (i == len(offsets) or offsets[i] - offsets[i - 1] - lengths[i - 1] > GAP_BYTES
                or offsets[i] + lengths[i] - offsets[first] > READ_BYTES):
            yield first, i
            first = i


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Fetch the records that the rows of ``index`` name; select rows before to read only those.

    Rows are sorted by archive and offset, and neighbouring byte ranges are
    fetched in one read. ``payload`` is the stored body, null for revisits and
    without ``with_payload``. A body that does not match its digest raises an error.
    """
    id_type = dict(index.dtypes)["id"]
    # The index is small however much it points at, so the number of tasks follows the bytes to read.
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-total // SLICE_BYTES))
    spots = (index.select("file", "offset", "length", F.expr(f"offset div {SLICE_BYTES}").alias("slice"))
             .repartition(tasks, "file", "slice").sortWithinPartitions("file", "offset"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for file, part in rows.groupby("file", sort=False):
                store, path = _location(file)
                offsets, lengths = part["offset"].tolist(), part["length"].tolist()
                with store.open_input_file(path) as archive:
                    for first, end in ranges(offsets, lengths):
                        start = offsets[first]
                        data = archive.read_at(offsets[end - 1] + lengths[end - 1] - start, start)
                        yield pd.DataFrame([_fields(data[o - start:o - start + n]) for o, n in
                                            zip(offsets[first:end], lengths[first:end], strict=True)],
                                           columns=[c.split()[0] for c in RECORDS.split(", ")])

    def _fields(data: bytes) -> tuple:
        fields, size, payload = parse_record(data)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        name = [fields.get(k, "")[10:-1] or None for k in ("WARC-Record-ID", "WARC-Refers-To")]
        return (name[0], fields["WARC-Target-URI"] or None, fields["WARC-Type"], name[1], digest, size,
                payload if with_payload and fields["WARC-Type"] == "response" else None)

    records = spots.mapInPandas(read, RECORDS)
    return records.withColumns({c: F.col(c).cast(id_type) for c in ("id", "refers_to")})
