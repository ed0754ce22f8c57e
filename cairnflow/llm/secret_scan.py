"""Find credentials in text, confirming encoded candidates by their inner structure.

Three plain rules mark assignments of a secret, cloud access keys and long hex
strings. On top of them, runs that look like base64 or hex are decoded and
reported only if the bytes parse as what a key really is: nested DER lengths
that add up, the length-prefixed fields of an SSH key, or a signed token whose
header is JSON naming an algorithm.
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

from cairnflow.llm.batches import add_columns

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
# Inside a quoted string, line ends and some characters of the body are escaped. The two headers say that the body is encrypted.
PEM = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----"
                 r"((?:\s|\\+[nr])*Proc-Type: ?4,ENCRYPTED(?:\s|\\+[nr])+DEK-Info: ?[A-Za-z0-9,-]+)?"
                 r"([A-Za-z0-9+/=\s\\]+)-----END \1-----")
ESCAPE = re.compile(r"\\+(?:u00([0-9A-Fa-f]{2})|[nr])?")
# How the names of password-based encryption schemes begin, as DER object identifiers.
PASSWORD_SCHEMES = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

# Kinds in the order that breaks ties between spans with the same start.
KINDS = ("assign", "access", "hex", "token", "key")

Span = tuple[int, int, int]


def der_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence whose nested lengths add up and that holds a number, as keys do."""
    def children(start: int, end: int) -> list[tuple[int, int, int]] | None:
        found = []
        while start < end:
            if start + 2 > end:
                return None
            tag, length, at = data[start], data[start + 1], start + 2
            if length & 0x80:
                width = length & 0x7F
                if not 1 <= width <= 4 or at + width > end:
                    return None
                length, at = int.from_bytes(data[at:at + width]), at + width
            if at + length > end:
                return None
            found.append((tag, at, at + length))
            start = at + length
        return found

    top = children(0, len(data))
    if not top or len(top) != 1 or top[0][0] != 0x30:
        return False
    inner = children(*top[0][1:])
    if not inner or len(inner) < 2:
        return False
    if inner[0][0] == 0x30:  # algorithm, then a public key's bits or the octets of an encrypted private key
        algorithm = children(*inner[0][1:])
        if not algorithm:
            return False
        _, start, end = algorithm[0]
        return inner[1][0] == 0x03 or inner[1][0] == 0x04 and data[start:end].startswith(PASSWORD_SCHEMES)
    return inner[0][0] == 0x02 and all(tag != 0x30 or children(a, b) is not None for tag, a, b in inner)


def ssh_key(data: bytes) -> bool:
    """Whether ``data`` is an SSH key: the private-key magic, or length-prefixed fields led by the key's type."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        length = int.from_bytes(data[at:at + 4])
        fields.append(data[at + 4:at + 4 + length])
        at += 4 + length
    return at == len(data) and len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-", b"sk-"))


def decoded(run: str) -> Iterator[bytes]:
    """The bytes a run may stand for, read as hex and as either base64 alphabet."""
    body = run.rstrip("=")
    if len(body) % 2 == 0 and re.fullmatch(r"[0-9A-Fa-f]+", body):
        yield binascii.unhexlify(body)
    if len(body) % 4 != 1:
        try:
            yield base64.b64decode(body.replace("-", "+").replace("_", "/") + "=" * (-len(body) % 4))
        except binascii.Error:
            return


def pem_body(body: str) -> str:
    """The base64 text of a PEM body, without line ends and escapes."""
    return "".join(ESCAPE.sub(lambda m: chr(int(m[1], 16)) if m[1] else "", body).split())


def signed_header(part: str) -> bool:
    """Whether ``part`` is the header of a signed token: base64url JSON that names its algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_spans(text: str) -> list[Span]:
    """Sorted (start, kind number, end) of every secret; offsets count code points."""
    spans: list[Span] = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    if "-----BEGIN" in text:
        for m in PEM.finditer(text):
            if m[2] or any(der_key(d) or ssh_key(d) for d in decoded(pem_body(m[3]))):
                spans.append((m.start(), 4, m.end()))
    if max(map(len, text.split()), default=0) >= 32:  # no shorter word can hold a long run
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        spans += [(m.start(), 3, m.end()) for m in SIGNED.finditer(text) if signed_header(m[1])]
        covered = [(a, b) for a, kind, b in spans if kind == 4]
        for m in ENCODED.finditer(text):
            if any(a <= m.start() < b for a, b in covered):
                continue
            if any(der_key(d) or ssh_key(d) for d in decoded(m[0])):
                spans.append((m.start(), 4, m.end()))
    return sorted(spans)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end) for each text, in text order.

    NULL and empty texts hold none. Repeated rows are scanned alike; other
    columns pass through, except one already named ``secrets``, which is replaced.
    """
    def make():
        def scan(texts: pa.Array) -> list:
            return [[[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t)] if t else []
                     for t in texts.to_pylist()]]
        return scan
    return add_columns(docs, text, make, "secrets array<struct<kind:string,start:bigint,end:bigint>>")


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping spans become one. Nothing else changes."""
    def make():
        def clean(t: str | None) -> str | None:
            if not t:
                return t
            parts, done = [], 0
            for a, _, b in find_spans(t):
                if a >= done:
                    parts += [t[done:a], mask]
                done = max(done, b)
            return "".join(parts) + t[done:] if parts else t
        return lambda texts: [[clean(t) for t in texts.to_pylist()]]
    return add_columns(docs, text, make, f"`{text}` string").select(docs.columns)


def digest_secrets(docs: DataFrame) -> DataFrame:
    """Per document: secrets of each plain kind, a digest of their spans, and all spans as text."""
    def joined(kinds: tuple[str, ...]):
        chosen = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    return scan_secrets(docs.select("doc_id", "text")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(KINDS[:3]).cast("binary"), 256).alias("base_sha256"), joined(KINDS).alias("spans"))
