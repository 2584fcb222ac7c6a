"""Web archives (WARC/1.1): write pages as response and revisit records, and read archives back.

A long page is cut into a first record and continuation records; the reader groups them by the identifier of the
first, orders them by segment number, verifies the total length and undoes the chunked transfer framing.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.batches import map_batches, slices
from txnlens.session import new_output_dir, shared_dir

END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, warc_type string, origin_id string, segment_number int, total_length long, "
          "refers_to string, target_uri string, payload_digest string, block binary")
PAGE = ("record_id string, warc_type string, refers_to string, target_uri string, payload_bytes long, "
        "payload_digest string, intact boolean, payload binary")


def revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """page_id, digest, refers_to: the page that holds an equal payload of at least ``min_bytes``, null for the
    holder itself and for pages that no other equals. The holder is the page with the largest page_id."""
    spark = pages.sparkSession
    shared_dir(spark)
    html = F.coalesce(F.col("html"), F.lit(""))
    marked = pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    holders = (marked.filter(F.col("size") >= min_bytes).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n").checkpoint())
    return (marked.join(holders, "digest", "left")
            .select("page_id", "digest", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to")))


def _records(page_id: int, url: str | None, html: str, digest: str, refers_to: int | None,
             segment_chars: int, chunk_chars: int) -> Iterator[str]:
    """The records of a page, each without the blank lines that end it."""
    target = "".join(f"%{ord(c):02X}" if c <= " " else c for c in url or "")
    size = len(html.encode())
    common = ([f"WARC-Target-URI: {target}"] if target else []) + [f"WARC-Payload-Digest: sha1:{digest}"]

    def record(kind: str, name: str, fields: list[str], block: str) -> str:
        head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *fields,
                f"Content-Length: {len(block.encode())}"]
        return "\r\n".join(head) + END + block

    name = f"urn:page:{page_id}"
    if refers_to is not None:
        yield record("revisit", name, [*common, f"WARC-Refers-To: <urn:page:{refers_to}>",
                                       f"WARC-Profile: {REVISIT_PROFILE}"],
                     f"HTTP/1.1 200 OK\r\nContent-Length: {size}{END}")
        return
    chunks = (html[i:i + chunk_chars] for i in range(0, len(html), chunk_chars))
    message = "".join(["HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked", END,
                       *(f"{len(c.encode()):x}\r\n{c}\r\n" for c in chunks), "0", END])
    parts = [message[i:i + segment_chars] for i in range(0, len(message), segment_chars)]
    if len(parts) == 1:
        yield record("response", name, common, message)
        return
    yield record("response", name, [*common, "WARC-Segment-Number: 1"], parts[0])
    for k, part in enumerate(parts[1:], 2):
        last = [f"WARC-Segment-Total-Length: {len(message.encode())}"] if k == len(parts) else []
        yield record("continuation", f"{name}:{k}",
                     [f"WARC-Segment-Origin-ID: <{name}>", f"WARC-Segment-Number: {k}", *last], part)


def _member(record: str) -> bytes:
    """A record as a gzip member without its last byte. That is the highest of the record's length, so 0 below 16 MB;
    the text writer adds it as the end of the line."""
    packed = gzip.compress(record.encode(), 1, mtime=0)
    if packed[-1]:
        raise ValueError("a record of 16 MB or more; use shorter segments")
    return packed[:-1]


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 1000, segment_chars: int = 32768,
                  chunk_chars: int = 4096, records_per_file: int = 2000) -> None:
    """Write page_id, url, html as archive files below ``path``, each record compressed as a gzip member of its own. Null html is an empty payload, a null url has no
    target line, other columns are ignored; rows that repeat a page_id become records with the same identifier.
    A record of a page longer than ``segment_chars`` continues in further records."""
    def records(batches):
        for batch in slices(batches, "html"):
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to")), strict=True)
            out = [_member(r + END) for p, u, h, d, to in rows for r in _records(p, u, h or "", d, to, segment_chars, chunk_chars)]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    links = revisits(pages, min_revisit_bytes).dropDuplicates(["page_id"])
    (map_batches(pages.select("page_id", "url", "html").join(links, "page_id"), records, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path))


def _parse(content: bytes) -> Iterator[dict]:
    """The records of an archive file, compressed or not."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.GzipFile(fileobj=io.BytesIO(content)).read()
    at, end = 0, END.encode()
    while at < len(content):
        stop = content.index(end, at)
        fields = {}
        for line in content[at:stop].decode().split("\r\n")[1:]:
            key, _, value = line.partition(":")
            fields[key.strip().lower()] = value.strip().strip("<>")
        start, size = stop + 4, int(fields["content-length"])
        name = fields["warc-record-id"]
        yield {"record_id": name, "warc_type": fields["warc-type"], "origin_id": fields.get("warc-segment-origin-id", name),
               "segment_number": int(fields["warc-segment-number"]) if "warc-segment-number" in fields else None,
               "total_length": int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
               "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
               "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
               "block": content[start:start + size]}
        at = start + size + 4


def decode_chunks(body: bytes) -> bytes:
    """The body of a message with chunked transfer framing. A broken frame raises ValueError."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        if len(body) < line + 4 + size:
            raise ValueError("a chunk is cut short")
        out.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _page(record: dict) -> dict:
    """A whole page from its record, or from all segments of it."""
    parts = sorted(record["parts"], key=lambda p: p["segment_number"] or 0)
    message = b"".join(p["block"] for p in parts)
    total = next((p["total_length"] for p in parts if p["total_length"] is not None), None)
    numbers = [p["segment_number"] for p in parts]
    intact = numbers == [None] or numbers == list(range(1, len(parts) + 1)) and total == len(message)
    head, _, body = message.partition(END.encode())
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:])}
    out = {k: record[k] for k in ("record_id", "warc_type", "refers_to", "target_uri")}
    if record["warc_type"] == "revisit":
        return out | {"payload_bytes": int(fields["content-length"]), "payload_digest": record["payload_digest"],
                      "intact": intact, "payload": None}
    if fields.get("transfer-encoding", "").lower() == "chunked":
        try:
            body = decode_chunks(body)
        except ValueError:
            intact = False
    digest = hashlib.sha1(body).hexdigest()
    return out | {"payload_bytes": len(body), "payload_digest": digest, "payload": body,
                  "intact": intact and record["payload_digest"] in ("", digest)}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per page of the archive files below ``path``: identifier, type, payload with its length and SHA-1.
    A revisit has no payload of its own; its length and digest are those of the payload it refers to. ``intact`` is
    false when a segment is missing, a length disagrees, the framing is broken or the stated digest differs.
    Only pages that continue in further records are shuffled, by the identifier of their first record."""
    def parse(batches):
        for batch in batches:
            for content in batch.column("content"):
                found = list(_parse(content.as_py()))
                yield pa.RecordBatch.from_pylist(found, schema=parsed)

    def decode(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_page(r) for r in batch.to_pylist()], schema=whole)

    parsed = pa.schema([("record_id", pa.string()), ("warc_type", pa.string()), ("origin_id", pa.string()),
                        ("segment_number", pa.int32()), ("total_length", pa.int64()), ("refers_to", pa.string()),
                        ("target_uri", pa.string()), ("payload_digest", pa.string()), ("block", pa.binary())])
    whole = pa.schema([("record_id", pa.string()), ("warc_type", pa.string()), ("refers_to", pa.string()),
                       ("target_uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("intact", pa.bool_()), ("payload", pa.binary())])
    records = map_batches(spark.read.format("binaryFile").load(path).select("content"), parse, RECORD)
    part = F.struct("segment_number", "total_length", "block")
    head = ["warc_type", "refers_to", "target_uri", "payload_digest"]
    single = records.filter("segment_number is null").select(F.col("record_id"), *head, F.array(part).alias("parts"))
    first = F.col("segment_number") == 1
    joined = (records.filter("segment_number is not null").groupBy(F.col("origin_id").alias("record_id"))
              .agg(*[F.max(F.when(first, F.col(c))).alias(c) for c in head], F.collect_list(part).alias("parts")))
    return map_batches(single.unionByName(joined), decode, PAGE)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table in a new folder of the shared storage and read it back: per page its
    payload length and SHA-1, whether it is stored (response) or refers to an equal page (revisit), and to which."""
    path = new_output_dir(spark, "archive")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).cast("long")
    return read_archive(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("warc_type").alias("record_type"), number("refers_to").alias("refers_to"), "intact")
