"""Writing pages to WARC archives and reading them back.

A page whose content another page already has is written as a revisit of that
page.  Content goes out in HTTP chunks, and a record that is too long is
written in segments: the reader groups continuation records by the record
they belong to, orders them, checks the total length, and joins the chunks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.storage import store
from jobsift.session import work_path

END = b"\r\n"
RECORDS = ("page_id string, record_id string, record_type string, refers_to string, digest string, "
           "origin_id string, segment int, total_length bigint, block binary")
_SPECIAL = re.compile(r"[\x00-\x20\x7f]")


def _content() -> Column:
    return F.encode(F.coalesce("html", F.lit("")), "UTF-8")


def plan_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of each page that repeats the content of a smaller ``page_id``.

    Content of fewer than ``min_bytes`` bytes is never a revisit.
    """
    digests = store(pages.select("page_id", F.length(_content()).alias("size"), F.sha2(_content(), 256).alias("digest"))
                    .filter(F.col("size") >= min_bytes), "page_digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return digests.join(first, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def _record(kind: str, record_id: str, fields: dict[str, object], block: bytes) -> bytes:
    """One record without its last line end, which the text writer adds."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z"} | fields | {"Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None).encode() + END + block + END


def write_archive(pages: DataFrame, revisits: DataFrame, path: str, segment_bytes: int = 32_768, chunk_bytes: int = 8_192) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files of at most about 16 MB below ``path``.

    A null html is written as empty content.  A repeated row gives a repeated record.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = []
            for page_id, url, html, digest, refers_to in rows.itertuples(index=False):
                content = (html or "").encode("utf-8", "replace")
                name = lambda key: f"urn:page:{key}:{digest[:16]}"
                record_id = name(page_id)
                uri = _SPECIAL.sub(lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:page:{page_id}"
                fields = {"Page-ID": page_id, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha256:{digest}",
                          "Content-Type": "application/http;msgtype=response"}
                head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
                if isinstance(refers_to, str):
                    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    made.append(_record("revisit", record_id, fields | {"WARC-Refers-To": f"<{name(refers_to)}>", "WARC-Profile": profile}, head))
                    continue
                chunks = [content[i:i + chunk_bytes] for i in range(0, len(content), chunk_bytes)]
                block = head + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in [*chunks, b""])
                parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                for number, part in enumerate(parts, 1):
                    segment = {} if len(parts) == 1 else {"WARC-Segment-Number": number}
                    if number > 1:
                        segment["WARC-Segment-Origin-ID"] = f"<{record_id}>"
                        if number == len(parts):
                            segment["WARC-Segment-Total-Length"] = len(block)
                    made.append(_record("response" if number == 1 else "continuation", record_id if number == 1 else f"{record_id}:{number}", fields | segment, part))
            yield pd.DataFrame({"record": made})

    # Ids go as text, since pandas makes floating point of integers beside a null.
    marked = (pages.select("page_id", "url", "html", F.sha2(_content(), 256).alias("digest")).join(revisits, ["page_id", "digest"], "left")
              .select(F.col("page_id").cast("string"), "url", "html", "digest", F.col("refers_to").cast("string")))
    # A record's bytes pass through a text column unchanged; the line end that follows each completes the record.
    (marked.mapInPandas(records, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", END.decode()).option("maxRecordsPerFile", 2000).text(path))


def _records(data: bytes) -> Iterator[tuple]:
    """The records of an archive; ``data`` may hold anything in its blocks, since lengths tell where they end."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        stop = data.index(b"\r\n\r\n", at)
        lines = data[at:stop].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip().strip("<>") for k, _, v in (line.partition(":") for line in lines)}
        start = stop + 4
        at = start + int(fields["content-length"])
        if at > len(data):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        page, total = fields.get("page-id", ""), fields.get("warc-segment-total-length")
        yield (page if page.lstrip("-").isdigit() else None, fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"),
               fields.get("warc-payload-digest", "").removeprefix("sha256:"), fields.get("warc-segment-origin-id"),
               int(fields.get("warc-segment-number", 0)), int(total) if total else None, data[start:at])


def decode_http(block: bytes) -> bytes:
    """The content of an HTTP response, with chunked transfer coding undone."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        stop = body.index(END, at)
        size = int(body[at:stop].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[stop + 2:stop + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("a chunk is cut off")
        at = stop + 4 + size


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, ``record_id``, ``record_type``, ``refers_to``, ``digest`` and ``payload`` of each response and revisit.

    A revisit has no payload of its own.  Only records in segments are
    shuffled.  A record with a missing segment is an error.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for files in batches:
            for data in files["content"]:
                found = list(_records(data))
                for i in range(0, len(found), 500):
                    yield pd.DataFrame(found[i:i + 500], columns=names).astype({"total_length": "Int64"})

    @F.pandas_udf("binary")
    def decode(blocks: pd.Series) -> pd.Series:
        return blocks.map(decode_http, na_action="ignore")

    parsed = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInPandas(parse, RECORDS)
    whole = parsed.filter("segment = 0")
    parts = parsed.filter("segment > 0").groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        F.array_sort(F.collect_set(F.struct("segment", "total_length", "block"))).alias("parts"), F.count_if(F.col("segment") == 1).alias("copies"),
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("page_id", "record_type", "refers_to", "digest")])
    joined = F.aggregate(F.transform("parts", lambda p: p["block"]), F.lit(b"").cast("binary"), lambda a, b: F.concat(a, b))
    complete = (F.length("block") == F.element_at("parts", -1)["total_length"]) & (F.size("parts") == F.element_at("parts", -1)["segment"])
    checked = F.when(complete, F.col("block")).otherwise(F.raise_error(F.concat(F.lit("a segment is missing: "), F.col("record_id"))))
    columns = ["page_id", "record_id", "record_type", "refers_to", "digest", "block"]
    # Repeated records have equal ids and segments; each comes back.
    joined_records = parts.withColumn("block", joined).withColumn("block", checked).withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))))
    records = whole.select(*columns).union(joined_records.select(*columns)).withColumn("page_id", F.col("page_id").cast("bigint"))
    payload = decode(F.when(F.col("record_type") == "response", F.col("block")))
    return records.withColumn("payload", payload).drop("block")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to an archive in the shared folder, read it back, and describe each page's content.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256),
    ``record_type`` and ``refers_to``; a revisit is described by the response
    that it refers to.
    """
    spark = pages.sparkSession
    path = work_path(spark, "llm", "archive")
    write_archive(pages, store(plan_revisits(pages), "revisits"), path)
    read = store(read_archive(spark, path).select("page_id", "record_id", "record_type", "refers_to", F.length("payload").cast("bigint").alias("payload_bytes"),
                                                  F.sha2("payload", 256).alias("payload_digest")), "archived_pages")
    responses = read.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"),
                                                               F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("sha")).dropDuplicates(["refers_to"])
    revisits = read.filter("record_type = 'revisit'").join(responses, "refers_to", "left").select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("sha").alias("payload_digest"), "record_type", F.col("original").alias("refers_to"))
    others = read.filter("record_type = 'response'").select("page_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("bigint").alias("refers_to"))
    return others.union(revisits)
