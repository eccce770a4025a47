"""Write web pages to WARC archives with repeated payloads stored once, and read archives back.

Each task streams one archive, and gives it its final name only when it is whole. So a task may be
repeated, and memory holds no more than a batch of records.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.llm.arrays import SLICE_BYTES, text_slices
from chartledger.llm.storage import open_storage
from chartledger.llm.warc_records import (
    format_header,
    format_record,
    read_records,
    parse_header,
)
from chartledger.operators.repeats import repeat_rows
from chartledger.operators.sizing import (
    broadcast_if_small,
    checkpoint_with_stats,
    task_count,
)
from chartledger.sources.folders import Folder
from chartledger.sources.scratch import materialize_to_parquet

# A shorter payload is stored again, since a revisit record would save nothing.
MIN_REVISIT_BYTES = 100

# The date of pages whose time of capture is not known.
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")

_RECORD_SCHEMA = """
    path string, offset bigint, length bigint, record_id string, record_type string, url string, captured_at timestamp,
    page_id bigint, refers_to_record string, payload_bytes bigint, payload_digest string, payload binary
"""


def _prepare_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Each page with its ``record`` name and, if it repeats a payload, the name of the ``original`` record."""
    pages = pages.withColumns(expr_map(digest="sha2(payload, 256)"))
    pages = pages.withColumns(
        expr_map(record="to_json(struct(page_id, url, micros, digest))")
    )
    large = octet_length("payload") >= min_revisit_bytes
    repeated = (
        pages.where(large)
        .groupBy("digest", "page_id", "record")
        .count()
        .groupBy("digest")
        .agg(
            *aliased_exprs(
                first="min(struct(page_id IS NULL, page_id, record, count))",
                copies="sum(count)",
            )
        )
        .where("copies > 1")
        .selectExpr("digest", "first.record AS original", "first.count AS ties")
    )
    originals = checkpoint_with_stats(repeated, tied="count_if(ties > 1)")
    pages = pages.join(originals.join_side, "digest", "left").withColumn("copy", lit(1))
    if originals.totals["tied"]:
        # Rows that equal the original in every column can be told apart only by numbering them.
        is_tied = expr("coalesce(record = original AND ties > 1, false)")
        numbered = repeat_rows(pages.where(is_tied).distinct(), "ties", "copy")
        pages = pages.where(~is_tied).drop("ties").unionByName(numbered)
    return pages.withColumns(
        expr_map(original="IF(record = original AND copy = 1, NULL, original)")
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_page_record(page: dict, place: str, min_revisit_bytes: int) -> bytes:
    payload = page["payload"]
    original = page["original"]
    can_be_revisited = not original and len(payload) >= min_revisit_bytes
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page["record"] if can_be_revisited else page["record"] + place
        ),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda unsafe: quote(unsafe[0]), page["url"] or _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and _record_id(original),
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    head = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return format_record(fields, head if original else head + payload)


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write a record for each row (``page_id``, ``url``, ``html``) into a new folder; returns each archive's ``path``.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, exactly one with the smallest id is
    a response, and the others are revisits of it; a null id comes last. A null html is empty, a null url
    is ``about:blank``, and spaces and control characters in a url are percent-encoded. The records are
    dated by the timestamp in ``time_column``, or else ``UNKNOWN_TIME``.
    """
    if Folder(pages.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    captured_at = coalesce(
        col(time_column) if time_column else lit(None), lit(UNKNOWN_TIME)
    )
    columns = aliased_exprs(
        page_id="bigint(page_id)", url="url", payload="binary(coalesce(html, ''))"
    )
    captures = _prepare_captures(
        pages.select(*columns, unix_micros(captured_at).alias("micros")),
        min_revisit_bytes,
    )
    date = "concat(replace(string(timestampadd(MICROSECOND, micros, TIMESTAMP_NTZ '1970-01-01')), ' ', 'T'), 'Z')"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in text_slices(batch["payload"])
            for row in batch[part].to_pylist()
        )
        if (first := next(rows, None)) is None:
            return
        files, path = open_storage(folder)
        name = f"part-{TaskContext.get().partitionId():06}.warc.gz"
        draft = f"{path}/.{uuid.uuid4().hex}.open"
        files.create_dir(path)
        with files.open_output_stream(
            draft, compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            for number, page in enumerate(chain([first], rows)):
                stream.write(
                    _format_page_record(page, f"{name}#{number}", min_revisit_bytes)
                )
        files.move(draft, f"{path}/{name}")
        yield pa.record_batch({"path": [f"{folder}/{name}"]})

    return materialize_to_parquet(
        captures.withColumns(expr_map(date=date)).mapInArrow(write, "path string"),
        "archive-list",
    )


def _parse_archive(location: str, with_payloads: bool) -> Iterator[dict]:
    files, path = open_storage(location)
    with files.open_input_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        for offset, length, fields, block in read_records(stream):
            record = {
                "path": location,
                "offset": offset,
                "length": length,
                "record_id": fields["warc-record-id"],
                "record_type": fields["warc-type"],
                "url": fields.get("warc-target-uri"),
                "captured_at": datetime.fromisoformat(fields["warc-date"]),
                "page_id": (
                    int(fields["warc-page-id"]) if "warc-page-id" in fields else None
                ),
                "refers_to_record": fields.get("warc-refers-to"),
            }
            if record["record_type"] != "revisit":
                is_http = fields.get("content-type", "").startswith("application/http")
                payload = parse_header(block)[1] if is_http else block
                record |= {
                    "payload_bytes": len(payload),
                    "payload_digest": hashlib.sha256(payload).hexdigest(),
                }
                record |= {"payload": payload} if with_payloads else {}
            yield record


def read_archives(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """One row per record in the archives named in column ``path``, with its fields and its place in the file.

    The payload's length and SHA-256 are taken from its stored bytes. For a revisit they are null until
    ``resolve_revisits`` fills them in.
    """
    result = StructType(
        [
            field
            for field in StructType.fromDDL(_RECORD_SCHEMA)
            if with_payloads or field.name != "payload"
        ]
    )
    schema = to_arrow_schema(result)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for location in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for record in _parse_archive(location, with_payloads):
                records.append(record)
                size += record["length"] + len(record.get("payload", b""))
                if size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, size = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    paths = archives.select("path").repartitionByRange(
        task_count(archives.sparkSession), "path"
    )
    return paths.mapInArrow(read, result)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit the payload's length and digest and, as ``refers_to``, the ``page_id`` of its original.

    All three stay null if the original is not among the records, which should be a stored table.
    """
    wanted = (
        records.where("record_type = 'revisit'")
        .selectExpr("refers_to_record AS record_id")
        .distinct()
    )
    facts = aliased_exprs(
        refers_to="min(page_id)",
        _bytes="min(payload_bytes)",
        _hash="min(payload_digest)",
    )
    originals = (
        records.join(wanted, "record_id")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(*facts)
    )
    resolved = expr_map(
        payload_bytes="nvl(payload_bytes, _bytes)",
        payload_digest="nvl(payload_digest, _hash)",
    )
    records = records.drop("refers_to")
    joined = records.join(broadcast_if_small(originals), "refers_to_record", "left")
    return joined.withColumns(resolved).select(*records.columns, "refers_to")
