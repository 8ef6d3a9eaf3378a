"""WARC archives of pages, read back through an index.

Writing gives one row for each record: archive, offset, length, URL and digest.
Reading starts from rows of that index: they are sorted by place, neighbouring byte
ranges are joined into one read, and nothing else of an archive is touched.

Each task writes an archive under a name of its own and returns its index rows, so a
repeated or lost task leaves at most an archive that no index names. Archives go to any
store that ``pyarrow.fs`` opens by URI. Each record is a gzip member, as is usual.

Of records with equal payloads of at least ``MIN_REVISIT`` bytes, the one with the least
``page_id`` is a response and the others are revisits that refer to it without payload.
Null pages count as empty. Pages without a ``page_id`` are responses under a random record ID.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.common import read, saved
from creatorlake.sources.store import ensure_checkpoint_dir

MIN_REVISIT = 100
# Ranges are read together up to this size, across gaps up to the second.
READ_BYTES = 8_000_000
GAP_BYTES = 64_000
# Archive bytes that one task reads, about.
TASK_BYTES = 32_000_000
# Pages carry no time of their own.
NO_DATE = "1970-01-01T00:00:00Z"

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Ids are text in pandas, where whole numbers beside nulls would become floats.
_INDEX = "page_id string, url string, digest string, archive string, offset long, length long"


def plan_records(pages: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` (SHA-256 of the payload) and ``refers_to``, null for responses."""
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")).distinct()
    first = digests.filter(F.col("size") >= MIN_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return digests.join(first.filter("n > 1"), "digest", "left").select("page_id", "digest", refers_to.alias("refers_to"))


def record(page_id: int | None, url: str, html: str, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, uncompressed."""
    block = _HTTP + (html.encode("utf-8", "surrogatepass") if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, date: str = NO_DATE) -> DataFrame:
    """Write a record for every page below ``folder``, a URI, and return the index."""
    planned = plan_records(pages).withColumnRenamed("page_id", "_id").withColumnRenamed("digest", "_digest")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.join(planned, F.col("page_id").eqNullSafe(F.col("_id")) & (F.sha2(payload, 256) == F.col("_digest"))).select(
        F.col("page_id").cast("string").alias("page_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.when(F.col("refers_to").isNull(), payload).otherwise("").alias("html"),
        F.col("_digest").alias("digest"),
        F.col("refers_to").cast("string").alias("refers_to"),
    )

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, offset, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                store, place = fs.FileSystem.from_uri(archive)
                store.create_dir(place.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(place, compression=None)
            places = []
            for page_id, url, html, digest, refers_to in batch.itertuples(index=False):
                deflate = zlib.compressobj(1, wbits=31)
                member = deflate.compress(record(page_id and int(page_id), url, html, digest, refers_to and int(refers_to), date)) + deflate.flush()
                out.write(member)
                places.append((offset, len(member)))
                offset += len(member)
            yield batch[["page_id", "url", "digest"]].assign(
                archive=archive, offset=[at for at, _ in places], length=[length for _, length in places]
            )
        if out is not None:
            out.close()

    return saved(rows.mapInPandas(write, _INDEX).withColumn("page_id", F.col("page_id").cast("long")))


def read_records(index: DataFrame) -> DataFrame:
    """The records that the index rows name: ``page_id``, ``record_type``, ``refers_to``, ``digest`` and ``payload``."""

    def fetch(archive: str, wanted: list[tuple[int, int]]) -> Iterator[tuple]:
        store, place = fs.FileSystem.from_uri(archive)
        first, last = wanted[0][0], wanted[-1][0] + wanted[-1][1]
        with store.open_input_file(place) as file:
            data = file.read_at(last - first, first)
        for offset, length in wanted:
            fields, payload = parse(zlib.decompress(data[offset - first : offset - first + length], wbits=31))
            own, other = (re.fullmatch("<urn:page:(.*)>", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
            yield own and own[1], fields["WARC-Type"], other and other[1], fields["WARC-Payload-Digest"][7:], payload

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, rows in batch.groupby("archive", sort=False):
                wanted: list[tuple[int, int]] = []
                for place in [*zip(rows["offset"], rows["length"]), None]:
                    if wanted and (
                        place is None
                        or place[0] - sum(wanted[-1]) > GAP_BYTES
                        or place[0] + place[1] - wanted[0][0] > READ_BYTES
                    ):
                        yield pd.DataFrame(fetch(archive, wanted), columns=["page_id", "record_type", "refers_to", "digest", "payload"])
                        wanted = []
                    wanted.append(place)

    tasks = (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    places = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return places.mapInPandas(
        run, "page_id string, record_type string, refers_to string, digest string, payload binary"
    ).withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read all archives back and list the records; a revisit has its response's payload."""
    folder = re.sub("^file:/+", "file:///", f"{ensure_checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}")
    index = write_archives(read(spark, tables_dir, "pages", "page_id", "url", "html"), folder)
    size, digest = F.octet_length("payload").cast("long"), F.sha2("payload", 256)
    records = saved(read_records(index).select("page_id", "record_type", "refers_to", "digest", size.alias("size"), digest.alias("sha256")))
    responses = records.filter("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("size").alias("payload_bytes"), F.col("sha256").alias("payload_digest")
    )
    # The digest too, for pages of different payloads that share a page_id.
    revisits = records.filter("record_type = 'revisit'").select("page_id", "record_type", "refers_to", F.col("digest").alias("payload_digest"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    found = responses.select(
        F.col("refers_to").alias("page_id"), "payload_bytes", "payload_digest", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to")
    )
    return found.unionByName(revisits.join(responses.distinct(), ["refers_to", "payload_digest"]).select(columns))
