"""Metadata and plain-text records derived from archived web responses.

Each WARC response record gives two new records that name it in
WARC-Refers-To: a metadata record (JSON with the source's WARC and HTTP
headers, payload digest, title and links) and a conversion record (the page's
visible text). Both keep the source's target URI and date. Their own ids
follow from the source's id, so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.markup import read_page

_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)
_KEPT = ("WARC-Target-URI", "WARC-Date")


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest in Base32, as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_headers(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, named fields in order, and what follows the blank line."""
    m = re.search(rb"\r?\n\r?\n", data)
    head, rest = (data[: m.start()], data[m.end() :]) if m else (data, b"")
    first, *lines = head.decode("utf-8", "replace").splitlines() or [""]
    fields: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in " \t" and fields:  # a folded line goes on
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip(), value.strip()))
    return first, fields, rest


def write_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """A WARC record with the given fields, digest and length of its block."""
    fields = [*fields, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _find(fields: list[tuple[str, str]], name: str) -> str | None:
    return next((v for n, v in fields if n.lower() == name.lower()), None)


def derive(record: bytes | None) -> list[dict]:
    """The metadata and conversion record of one response; none for other records."""
    version, fields, block = read_headers(record or b"")
    source = _find(fields, "WARC-Record-ID")
    if not version.startswith("WARC/") or (_find(fields, "WARC-Type") or "").lower() != "response" or not source:
        return []
    length = _find(fields, "Content-Length") or ""
    block = block[: int(length)] if length.isdigit() else block
    status, http, payload = read_headers(block)
    kind = _find(http, "Content-Type") or ""
    charset = _CHARSET.search(kind) or _CHARSET.search(payload[:2048].decode("latin-1"))
    try:
        text = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    if "html" in kind.lower() or not kind:
        page = read_page(text)
        title, links, plain = page.title, page.links, "\n".join(page.blocks)
    else:
        title, links, plain = "", [], text if kind.lower().startswith("text/") else ""
    found = digest(payload)
    metadata = {
        "warc_headers": fields,
        "http_status": status,
        "http_headers": http,
        "payload_digest": found,
        "payload_digest_matches": (_find(fields, "WARC-Payload-Digest") or found) == found,
        "title": title,
        "links": links,
    }
    out = []
    for name, content, body in (
        ("metadata", "application/json", json.dumps(metadata, ensure_ascii=False).encode("utf-8", "replace")),
        ("conversion", "text/plain; charset=utf-8", plain.encode("utf-8", "replace")),
    ):
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {name}')}>"
        kept = [(k, v) for k in _KEPT if (v := _find(fields, k)) is not None]
        head = [("WARC-Type", name), ("WARC-Record-ID", own), ("WARC-Refers-To", source), *kept]
        out.append(
            {
                "warc_type": name,
                "record_id": own,
                "refers_to": source,
                "target_uri": _find(fields, "WARC-Target-URI"),
                "payload_digest": found,
                "block_digest": digest(body),
                "record": write_record([*head, ("Content-Type", content)], body),
            }
        )
    return out


_DERIVED = pa.struct(
    [(c, pa.string()) for c in ("warc_type", "record_id", "refers_to", "target_uri", "payload_digest", "block_digest")]
    + [("record", pa.binary())]
)


def derived_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of WARC responses, two rows for each.

    ``responses`` has record (one whole, uncompressed WARC record as bytes) and
    any other columns, which come back in source. Null, broken and other
    records give no rows.
    """
    others = [c for c in responses.columns if c != "record"]
    source = F.struct(*[responses[c] for c in others]) if others else F.struct(F.lit(None).cast("string").alias("none"))
    rows = responses.select(source.alias("source"), "record")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                derived = [derive(r.as_py()) for r in part.column("record")]
                take = pa.array([i for i, d in enumerate(derived) for _ in d], pa.int64())
                made = pa.array([x for d in derived for x in d], _DERIVED)
                yield pa.RecordBatch.from_arrays([part.column("source").take(take), made], ["source", "made"])

    kind = rows.schema["source"].dataType.simpleString()
    fields = "".join(f"{f.name}:{'binary' if f.name == 'record' else 'string'}," for f in _DERIVED)[:-1]
    return rows.mapInArrow(run, f"source {kind}, made struct<{fields}>").select("source", "made.*")
