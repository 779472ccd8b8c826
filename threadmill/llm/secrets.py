"""Secrets in text: assigned credentials, access keys and hex strings by pattern, and keys
and signed tokens that are confirmed by their structure.

A base64 or hex run is reported as a key only if it decodes to a private key
container whose nested lengths fit exactly; a dotted token only if its first
part decodes to a JSON header that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from threadmill.llm.batches import blocks
from threadmill.llm.staging import read_documents

KINDS = ("assign", "access", "hex", "key", "token")
PATTERN_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# an armoured private key, or a run that begins as a DER sequence or an OpenSSH key does in base64
ARMOUR = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([^-]*(?:-(?!----)[^-]*)*)-----END [A-Z ]*PRIVATE KEY-----")
ESCAPED_BREAK = re.compile(r"\\+[nr]")
ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nrt]))(?:M|b3Bl)[A-Za-z0-9+/_-]{38,}={0,2}")
HEX_DER = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{40,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
WORDS = (b"passw", b"secret", b"token", b"api")
SHORTEST_RUN = 20
# object identifiers of password-based encryption begin so (PKCS 5 and PKCS 12)
PASSWORD_SCHEMES = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def decoded(run: str) -> bytes | None:
    """Bytes of a base64 run in either alphabet, with or without padding; None if it is no such run."""
    run = "".join(run.split()).rstrip("=").translate(str.maketrans("-_", "+/"))
    if len(run) % 4 == 1:
        return None
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except binascii.Error:
        return None


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER items that fill data exactly; None if their lengths do not fit."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_private_key(data: bytes | None) -> bool:
    """True for an OpenSSH private key, or a DER sequence that opens with a small version number
    or holds a password-based encryption scheme and the encrypted key."""
    if not data:
        return False
    if data.startswith(b"openssh-key-v1\0"):
        size = int.from_bytes(data[15:19], "big")  # the cipher name follows, with its length in front
        return 0 < size < 64 and len(data) > 19 + size
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_items(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    if [tag for tag, _ in inner] == [0x30, 0x04]:
        scheme = der_items(inner[0][1])
        return bool(scheme) and scheme[0][0] == 0x06 and scheme[0][1].startswith(PASSWORD_SCHEMES)
    return inner[0][0] == 0x02 and len(inner[0][1]) == 1 and inner[0][1][0] < 4


def is_armoured_key(body: str) -> bool:
    """True if the text between the armour's marks is a private key.

    Line breaks may be escaped and lines quoted, as in JSON and source code.  A key
    whose header lines call it encrypted has no structure but whole cipher blocks.
    """
    lines = [x.strip(" \t\"'") for x in ESCAPED_BREAK.sub("\n", body).replace("\\/", "/").splitlines()]
    data = decoded("".join(x for x in lines if ":" not in x and x != "+"))
    if any(x.startswith("Proc-Type:") and x.endswith("ENCRYPTED") for x in lines):
        return bool(data) and len(data) % 8 == 0
    return is_private_key(data)


def is_signed_token(run: str) -> bool:
    """True if the first part of a dotted token is a JSON object with an algorithm."""
    try:
        header = json.loads(decoded(run.partition(".")[0]) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, place of the kind in KINDS, end) of every secret, in order; positions count code points."""
    if not text:
        return []
    low = text.encode("utf-8", "surrogatepass").lower()
    found = []
    if any(w in low for w in WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"private key-----" in low:
        found += [(m.start(), 3, m.end()) for m in ARMOUR.finditer(text) if is_armoured_key(m[1])]
    if max(map(len, low.split()), default=0) >= SHORTEST_RUN:  # all other kinds are runs without a blank
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        armoured = [(s, e) for s, k, e in found if k == 3]
        for m in ENCODED.finditer(text):
            if is_private_key(decoded(m[0])) and not any(s < m.end() and m.start() < e for s, e in armoured):
                found.append((m.start(), 3, m.end()))
        found += [(m.start(), 3, m.end()) for m in HEX_DER.finditer(text)
                  if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
        found += [(m.start(), 4, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(found)


def written(found: list[tuple[int, int, int]]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in found)


def redacted(text: str | None, mask: str) -> str | None:
    """text with each secret, overlapping ones together, replaced by the mask."""
    out, at, last = [], 0, -1
    for start, _, end in find_secrets(text):
        if start >= last:
            out += [text[at:start], mask]
        at = last = max(last, end)
    return text if last < 0 else "".join(out) + text[at:]


def scan(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of docs: counts by pattern kind, a digest of the pattern spans, and all spans.

    A null or empty text has no spans.  Texts are read whole, one at a time.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            found = [find_secrets(t) for t in block.column(text).to_pylist()]
            base = [[x for x in f if x[1] < len(PATTERN_KINDS)] for f in found]
            counts = [pa.array([sum(k == kind for _, k, _ in f) for f in base], pa.int64())
                      for kind in range(len(PATTERN_KINDS))]
            digests = [hashlib.sha256(written(f).encode()).hexdigest() for f in base]
            yield pa.RecordBatch.from_arrays(
                [block.column(id_col), *counts, pa.array(digests, pa.string()),
                 pa.array(map(written, found), pa.string())],
                names=[id_col, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(
        rows, f"`{id_col}` {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """docs with every secret in the text replaced by the mask; all other columns stay."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            at = block.schema.get_field_index(text)
            clean = [redacted(t, mask) for t in block.column(at).to_pylist()]
            yield block.set_column(at, block.schema.field(at), pa.array(clean, block.schema.field(at).type))

    return docs.mapInArrow(rows, docs.schema)


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    return scan(read_documents(spark, data_dir, "doc_id", "text"))
