"""Web archives of zstandard-compressed WARC records, written and read by Spark.

An archive starts with a skippable frame that holds the compression dictionary;
then each record is a frame of its own.  Reading loads the dictionary from the
leading frame, decodes frame by frame and validates each record's headers and
lengths.

Archives are bounded in size, each is one row before it is written and one file
afterwards, and Spark's committed text output writes them, so a lost task leaves
no partial archive.  That output ends each row with a line separator; here it is
an empty skippable frame, which every zstandard reader passes over.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import bounded_sample

DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
EMPTY_FRAME = (0x184D2A50).to_bytes(4, "little") + bytes(4)

#: Payloads of fewer bytes are always stored in full.
REVISIT_BYTES = 100
ARCHIVE_BYTES = 8 << 20

RECORD = "page_id long, url string, record_type string, refers_to long, payload binary, payload_digest string, problem string"


def _record(kind: str, page_id: int | None, url: str | None, digest: str, block: bytes, *more: str) -> bytes:
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        *([f"WARC-Target-URI: {' '.join(url.split())}"] if url else []),
        f"WARC-Payload-Digest: sha256:{digest}",
        *more,
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _whole(number: object) -> int | None:
    return None if pd.isna(number) else int(number)


def train_dictionary(pages: DataFrame, id_col: str, html_col: str, samples: int = 400, max_chars: int = 16_000) -> bytes:
    """A compression dictionary from a bounded sample of pages; empty if there is too little to learn from."""
    drawn = bounded_sample(pages.select(id_col, html_col), id_col, samples).where(F.length(html_col) > 0)
    rows = drawn.select(F.substring(html_col, 1, max_chars).alias("html")).collect()
    try:
        return zstandard.train_dictionary(32 << 10, [row["html"].encode() for row in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> None:
    """Write one WARC record per row of ``pages`` into archives under ``path``.

    Of rows with equal payloads of at least ``REVISIT_BYTES`` bytes the one
    with the smallest id is stored, the others are revisits that refer to it.
    A null payload is empty.  Rows that repeat an id and its payload are alike;
    rows without an id are stored in full.
    """
    dictionary = train_dictionary(pages, id_col, html_col)
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    keyed = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")
    )
    digest = F.sha2("payload", 256)
    stored = (
        keyed.where(F.length("payload") >= REVISIT_BYTES)
        .groupBy(digest.alias("digest"))
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where(F.col("first") < F.col("last"))
        .select("digest", "first")
    )

    @F.pandas_udf("binary")
    def response(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        compress = _compressor(dictionary).compress
        head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
        for columns in batches:
            yield pd.Series(
                [
                    compress(_record("response", _whole(page), url, digest, head.format(len(body)).encode() + body))
                    for page, url, body, digest in zip(*columns, strict=True)
                ],
                dtype=object,
            )

    def archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compress = _compressor(dictionary).compress
        lead = DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary
        frames, size = [lead], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                frame, first = row.frame, _whole(row.first)
                if first is not None:
                    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    more = f"WARC-Profile: {profile}", f"WARC-Refers-To: <urn:page:{first}>"
                    frame = compress(_record("revisit", _whole(row.page_id), row.url, row.digest, b"", *more))
                frames.append(frame)
                size += len(frame)
                if size >= ARCHIVE_BYTES:
                    yield pd.DataFrame({"archive": [b"".join(frames)]})
                    frames, size = [lead], 0
        if size:
            yield pd.DataFrame({"archive": [b"".join(frames)]})

    framed = keyed.select("page_id", "url", digest.alias("digest"), response("page_id", "url", "payload", digest).alias("frame"))
    revisit = F.col("first") < F.col("page_id")
    (
        framed.join(stored, "digest", "left")
        .select(
            "page_id", "url", "digest", F.when(revisit, F.col("first")).alias("first"), F.when(~F.coalesce(revisit, F.lit(False)), F.col("frame")).alias("frame")
        )
        .mapInPandas(archives, "archive binary")
        .select(F.col("archive").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .option("lineSep", EMPTY_FRAME.decode("latin-1"))
        .text(path)
    )


def frames(data: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of each zstandard frame in ``data``, skippable ones included."""
    at = 0
    while at < len(data):
        start = at
        if data[at + 1 : at + 4] == EMPTY_FRAME[1:4] and data[at] >> 4 == 5:
            at += 8 + int.from_bytes(data[at + 4 : at + 8], "little")
        else:
            header = data[at : at + 18]
            at += zstandard.frame_header_size(header)
            last = 0
            while not last:
                block = int.from_bytes(data[at : at + 3], "little")
                last, kind, size = block & 1, block >> 1 & 3, block >> 3
                at += 3 + (1 if kind == 1 else size)
                if at > len(data):
                    raise ValueError("the archive ends inside a record")
            at += 4 * zstandard.get_frame_parameters(header).has_checksum
        yield start, at


def parse_record(data: bytes) -> tuple:
    """One record as the columns of ``RECORD``; what is wrong with it stands in the last."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    number = lambda name: int(x) if (x := fields.get(name, "")[10:-1]).lstrip("-").isdigit() else None
    known = number("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-type"), number("warc-refers-to")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if not version.startswith("WARC/1.") or not {"warc-type", "warc-record-id", "warc-date"} <= fields.keys():
        return *known, None, digest, "header fields are missing"
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return *known, None, digest, "the length is wrong"
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    if known[2] == "revisit":
        return *known, None, digest, None
    if f"content-length: {len(payload)}" not in http.decode("latin-1").lower().split("\r\n"):
        return *known, payload, digest, "the payload's length is wrong"
    return *known, payload, digest, None


def read_archive(data: bytes) -> Iterator[tuple]:
    """The records of one archive, as the columns of ``RECORD``.

    A damaged record comes with its problem.  Behind a damaged frame header no
    record can be found, so the rest of the archive is one row with a problem.
    """
    decompressor = zstandard.ZstdDecompressor()
    try:
        for start, end in frames(data):
            if data[start : start + 4] == DICTIONARY_MAGIC and start == 0:
                if end > 8:
                    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:end]))
            elif data[start + 1 : start + 4] != EMPTY_FRAME[1:4]:
                try:
                    yield parse_record(decompressor.decompress(data[start:end]))
                except zstandard.ZstdError as error:
                    yield None, None, None, None, None, None, str(error)
    except (ValueError, zstandard.ZstdError) as error:
        yield None, None, None, None, None, None, str(error)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``; revisits have no payload of their own."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        table = lambda rows: pd.DataFrame(rows, columns=names, dtype=object)
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for row in read_archive(content):
                    rows.append(row)
                    size += len(row[4] or b"")
                    if size >= ARCHIVE_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                yield table(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, RECORD)
