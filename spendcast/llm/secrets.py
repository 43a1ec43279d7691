"""Secret scans: pattern matches plus candidates confirmed by their decoded structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.tables import documents_of, map_documents, read_table
from spendcast.session import ship_package

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
EITHER_HEX = re.compile(r"[0-9A-Fa-f]{32,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])ey[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: Inside quoted strings, line breaks are written as a backslash and a letter.
ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----([A-Za-z0-9+/=\s\\]+)-----END \1-----")
ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))M[A-Za-z0-9+/]{39,}={0,2}(?![A-Za-z0-9+/=])")
KINDS = ("assign", "access", "hex", "signed", "key")


def _decode(text: str) -> bytes | None:
    """The bytes of base64 text in either alphabet, padded or not, with real or escaped line breaks."""
    text = re.sub(r"\s+|\\+[nrt]?", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def is_signed_token(text: str) -> bool:
    """Whether the first two parts decode to JSON objects and the header names an algorithm."""
    parts = text.split(".")
    try:
        header, claims = (json.loads(_decode(part) or b"") for part in parts[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(claims, dict) and isinstance(header.get("alg"), str)


def is_encoded_key(data: bytes | None) -> bool:
    """Whether ``data`` is a key in DER: a sequence whose nested lengths add up exactly.

    The first element must be a version number or another sequence, and some element must
    be long enough (16 bytes) to hold key material.
    """
    if not data or data[0] != 0x30:
        return False

    def element(at: int, end: int) -> tuple[int, int, int] | None:
        """Tag, start and end of the content of the element at ``at``."""
        if at + 2 > end:
            return None
        size, start = data[at + 1], at + 2
        if size & 128:
            width = size & 127
            if not 1 <= width <= 4 or start + width > end:
                return None
            size, start = int.from_bytes(data[start:start + width], "big"), start + width
        return (data[at], start, start + size) if start + size <= end else None

    outer = element(0, len(data))
    if outer is None or outer[2] != len(data):
        return False
    at, tags, longest = outer[1], [], 0
    while at < outer[2]:
        inner = element(at, outer[2])
        if inner is None:
            return False
        tags.append(inner[0])
        longest, at = max(longest, inner[2] - inner[1]), inner[2]
    return len(tags) >= 2 and tags[0] in (0x02, 0x30) and longest >= 16


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """All secrets as (start, kind number, end, ) sorted tuples of code point offsets."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    runs = {m.span() for m in HEX.finditer(text)}
    found += [(start, 2, end) for start, end in runs]
    found += [(start, 4, end) for start, end in runs | {m.span() for m in EITHER_HEX.finditer(text)}
              if text.startswith("30", start) and (end - start) % 2 == 0 and is_encoded_key(bytes.fromhex(text[start:end]))]
    found += [(m.start(), 3, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    armoured = [(m.start(), 4, m.end()) for m in ARMOUR.finditer(text)
                if is_encoded_key(_decode(m[2])) or "OPENSSH" in m[1] and (_decode(m[2]) or b"")[:14] == b"openssh-key-v1"]
    found += armoured
    found += [(m.start(), 4, m.end()) for m in ENCODED.finditer(text)
              if not any(a <= m.start() < b for a, _, b in armoured) and is_encoded_key(_decode(m[0]))]
    return sorted(found)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find the secrets in every whole text: ``doc_id, secrets``.

    ``secrets`` is an array of (kind, start, end) in code points, ordered by start, then
    kind. Kinds: ``assign`` (a named value), ``access`` (a cloud access key id), ``hex``
    (a long hexadecimal run), and, confirmed by decoding, ``signed`` (a signed token) and
    ``key`` (a private or public key encoding). A null text has none; repeated rows give
    repeated results; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(text)]
                    for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "secrets": pd.Series(rows, dtype=object)})

    return map_documents(
        documents_of(docs), scan, "secrets array<struct<kind: string, start: long, end: long>>")


def masked(text: str) -> str:
    """``text`` with every secret replaced by a mark; overlapping secrets share the first one's."""
    out, at = [], 0
    for start, kind, end in find_secrets(text):
        if kind == 0:
            start = end - len(ASSIGN.match(text, start)[2])
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars``, if there, counted anew.

    Of named values only the value goes. Null texts stay null; all other columns are kept.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    done = docs.withColumn("text", mask("text"))
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else done


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    found = scan_secrets(read_table(spark, root, "documents"))

    def of(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(secrets):
        return F.array_join(F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", of("assign"), of("access"), of("hex"), of("signed"), of("key"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
