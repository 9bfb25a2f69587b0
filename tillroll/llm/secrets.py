"""Find secrets in texts, and confirm encoded keys and tokens by their structure.

Patterns find assignments to names such as `password` or `api_key`, access key ids and long hex runs.  A
key that stands in the text in an encoded form has no such marks, so long base64 and hex runs are decoded
and reported if what comes out parses: a private key in DER (nested lengths that add up exactly), an OpenSSH
private key (its length-prefixed fields), or a signed token whose header names an algorithm.

A null text counts as empty and has no secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "token", "key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{10,})\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")
_BLOCK = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]|\\+(?:[nrt/]|u000[ad]|u003d))+)-----END \1PRIVATE KEY-----")
#: Line breaks and padding as JSON and settings files write them, and the backslash before a slash.
_ESCAPED = re.compile(r"\\+(?:[nrt]|u000[ad]|u003d|(?=/))")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
#: How a private key begins in base64: a DER sequence of any size with a version 0 or 1 in front, or an OpenSSH key.
_KEY_START = re.compile(r"M(?=[A-H][AEIMQUYcgkosw048]CAQ[A-H]|I[E-H].AgE[AB]|I[I-L]..[AQgw]IBA|I[M-P]...[AEIMQUYcgkosw048]CAQ[A-H])|b(?=3BlbnNzaC1rZXktdjEA)")
_HEX_KEY = re.compile(r"(?:[0-9A-Fa-f]{2}){32,}")
#: No pattern but `assign` matches a text whose longest stretch without white space is shorter.
_SHORTEST = 20


def der(data: bytes, at: int = 0, end: int | None = None, depth: int = 0) -> list[tuple[int, bytes | list]] | None:
    """The (tag, content) elements that fill `data` from `at` to `end` exactly, or None if they do not."""
    found, end = [], len(data) if end is None else end
    while at < end:
        if at + 2 > end or depth > 16:
            return None
        tag, n = data[at], data[at + 1]
        at += 2
        if n & 0x80:
            size = n & 0x7F
            if not 1 <= size <= 4 or at + size > end:
                return None
            n, at = int.from_bytes(data[at : at + size], "big"), at + size
        if at + n > end:
            return None
        content = der(data, at, at + n, depth + 1) if tag & 0x20 else data[at : at + n]
        if content is None:
            return None
        found.append((tag, content))
        at += n
    return found


def is_private_key(data: bytes) -> bool:
    """True for a private key in PKCS#1, PKCS#8 or SEC1 form, or an OpenSSH private key."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 < len(data) and 1 <= int.from_bytes(data[at : at + 4], "big") <= 16
    if data[:1] != b"\x30" or not (outer := der(data)) or len(outer) != 1:
        return False
    inner = outer[0][1]
    tags = [tag for tag, _ in inner]
    version = inner[0][1] if tags[:1] == [0x02] else None
    rsa = version in (b"\0", b"\1") and len(tags) >= 9 and set(tags[:9]) == {0x02}
    wrapped = version in (b"\0", b"\1") and tags[1:3] == [0x30, 0x04]
    curve = version == b"\1" and tags[1:2] == [0x04] and len(inner[1][1]) >= 16
    return rsa or wrapped or curve


def decoded(run: str) -> bytes:
    """The bytes behind a base64 run in either alphabet, padded as needed; empty if it is none."""
    body = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def key_start(run: str) -> int | None:
    """Where in a base64 run a private key begins that goes on to its end; other characters may stand before it."""
    if run[0] in "Mb" and is_private_key(decoded(run)):
        return 0
    body = run.rstrip("=")
    for m in _KEY_START.finditer(body, 1):
        at = m.start()
        if m[0] == "b":
            if is_private_key(decoded(body[at : at + 400])):  # its fields stand in front
                return at
            continue
        head = decoded(body[at : at + 8])
        more = head[1] & 0x7F if head[1] & 0x80 else 0
        size = 2 + more + (int.from_bytes(head[2 : 2 + more], "big") if more else head[1])
        # Only a key that ends with the run is decoded, so a run of many beginnings costs no more than one key.
        if -(-4 * size // 3) == len(body) - at and is_private_key(decoded(body[at:])):
            return at
    return None


def is_signed_token(header: str) -> bool:
    """True if a token's first part decodes to a JSON object that names an algorithm."""
    data = decoded(header)
    if data[:1] != b"{":
        return False
    try:
        fields = json.loads(data)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def secret_spans(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret in code points, by start and then by kind as listed in KINDS."""
    found = []
    if not text:
        return found
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if max(map(len, text.split()), default=0) >= _SHORTEST:
        if "AKIA" in text:
            found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
        found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
        if "." in text:
            found += [(m.start(), m.end(), "token") for m in _TOKEN.finditer(text) if is_signed_token(m[1])]
        keys = [m.span() for m in _BLOCK.finditer(text) if is_private_key(decoded(_ESCAPED.sub("", m[2])))] if "-----BEGIN" in text else []
        # A DER sequence begins with 0x30, an OpenSSH key with "openssh": M, b3BlbnNz and 30 are their first characters.
        if "M" in text or "b3BlbnNz" in text:
            keys += [(m.start() + at, m.end()) for m in _ENCODED.finditer(text) if (at := key_start(m[0])) is not None]
        if "30" in text:
            keys += [m.span() for m in _HEX_KEY.finditer(text) if m[0].startswith("30") and is_private_key(bytes.fromhex(m[0]))]
        outer = [k for k in keys if not any(o != k and o[0] <= k[0] and k[1] <= o[1] for o in keys)]
        found += [(a, b, "key") for a, b in sorted(set(outer))]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redacted(text: str, mark: str = "[secret]") -> str:
    """The text with each secret, or run of overlapping ones, replaced by a mark."""
    parts, at = [], 0
    for start, end, _ in secret_spans(text):
        if end > at:
            if start >= at:
                parts += [text[at:start], mark]
            at = end
    return "".join(parts) + text[at:]


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans (start, end, kind) of each document, an empty list where it has no secrets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in secret_spans(x.as_py())] for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span)], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def redact_secrets(docs: DataFrame, column: str = "text") -> DataFrame:
    """`docs` with every secret in `column` replaced by a mark; rows, nulls and other columns stay as they are."""

    @F.pandas_udf("string")
    def redact(texts):
        return texts.map(redacted, na_action="ignore")

    return docs.withColumn(column, redact(column))
