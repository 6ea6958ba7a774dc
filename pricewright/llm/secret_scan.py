"""Detect credentials in text by pattern matching and by decoding and parsing candidates.

Regexes first prefilter whole Arrow batches, so only texts with a candidate are scanned in Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, struct

from pricewright.llm.documents import expand_struct
from pricewright.llm.key_formats import decode_base64, is_signed_jwt, match_private_key
from pricewright.llm.spans import replace_spans, merge_spans
from pricewright.llm.words import map_texts

# Secret kinds detected by pattern alone, in tie-breaking order.
PATTERN_KINDS = ("assign", "access", "hex")

Finding = tuple[str, int, int]

_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
_LOWER_HEX_PATTERN = r"[0-9a-f]{32,}"
_HEX_PATTERN = r"[0-9A-Fa-f]{64,}"
_BASE64_CHAR = r"[A-Za-z0-9+/_-]"
_JWT_PATTERN = r"(?<![\w-])(e[wy][\w-]{10,})\.[\w-]*\.([\w-]{40,})"
# A line break in wrapped base64: literal, escaped as in JSON or source code, or collapsed to a
# space after a full line in text extracted from a web page.
_LINE_WRAP_PATTERN = rf"(?:(?:\r?\n|(?:\\r)?\\n)[ \t]*| (?<={_BASE64_CHAR}{{64}} ))"
_BASE64_PATTERN = rf"(?<!\\){_BASE64_CHAR}{{40,}}(?:{_LINE_WRAP_PATTERN}(?!-----){_BASE64_CHAR}+)*={{0,2}}"
# PEM armor dashes also end a line, because a key's line breaks may have been stripped.
_ENCODED_LINE_PATTERN = (
    rf"{_LINE_WRAP_PATTERN}|-----|((?:[A-Za-z0-9+/_]++|-(?!----))++)=*"
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)`` spans in code points, sorted by start.

    Three kinds are detected by pattern alone: ``assign`` (a password, secret, token or API key set
    to eight or more characters; the span includes the name), ``access`` (a cloud access key id) and
    ``hex`` (32 or more lowercase hex digits). The rest are validated structurally: private keys in
    base64 or hex, with or without PEM armor, ``signed_token``, and ``encoded_secret`` for any of
    these nested in further layers of base64 or hex. Spans of different kinds may overlap.

    Null or empty text has no secrets. Each row is scanned in full and independently, so ids may be
    null or duplicated. Other columns are preserved unless named ``secrets``, and empty input
    produces empty output.
    """
    secrets = map_texts(
        _scan_secrets,
        "array<struct<kind: string, start: bigint, end: bigint>>",
        8 << 20,
    )
    return expand_struct(docs, struct(secrets.alias("secrets")))


def redact_secrets(docs: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Run :func:`find_secrets` and replace each span in ``text`` with ``marker``, merging overlaps."""
    spans = struct(col("secrets"), merge_spans(col("secrets")).alias("merged"))
    return (
        find_secrets(docs)
        .withColumn("secrets", explode(array(spans)))
        .withColumn("text", replace_spans(col("text"), col("secrets.merged"), marker))
        .withColumn("secrets", col("secrets.secrets"))
    )


def _scan_secrets(texts: pa.Array) -> pa.Array:
    detectors = (
        (_ASSIGNMENT_PATTERN, _find_assignments),
        (
            _ACCESS_KEY_PATTERN,
            lambda text: _find_pattern_matches("access", _ACCESS_KEY_PATTERN, text),
        ),
        (
            _LOWER_HEX_PATTERN,
            lambda text: _find_pattern_matches("hex", _LOWER_HEX_PATTERN, text),
        ),
        (f"{_BASE64_CHAR}{{40}}", _find_validated_secrets),
    )
    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for prefilter, detect in detectors:
        for row_idx in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
            findings[row_idx] += detect(
                texts[row_idx].as_buffer().to_pybytes().decode(errors="replace")
            )
    return pa.array(
        [
            sorted(row_findings, key=lambda finding: finding[1])
            for row_findings in findings
        ],
        _FINDINGS_TYPE,
    )


def _find_pattern_matches(kind: str, pattern: str, text: str) -> Iterator[Finding]:
    return ((kind, *match.span()) for match in re.finditer(pattern, text))


def _find_assignments(text: str) -> Iterator[Finding]:
    matches = re.finditer(_ASSIGNMENT_PATTERN, text, re.ASCII)
    return (("assign", *match.span()) for match in matches if len(match[2]) >= 8)


def _find_validated_secrets(text: str) -> Iterator[Finding]:
    for match in re.finditer(_JWT_PATTERN, text, re.ASCII):
        if is_signed_jwt(match[1], match[2]):
            yield "signed_token", *match.span()
    for match in re.finditer(_HEX_PATTERN, text):
        yield from _find_encoded_secrets(match, _decode_hex, 4)
    for match in re.finditer(_BASE64_PATTERN, text):
        yield from _find_encoded_secrets(match, decode_base64, 6)


def _decode_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


def _find_encoded_secrets(
    candidate: re.Match, decode: Callable[[str], bytes], bits_per_digit: int
) -> Iterator[Finding]:
    """Yield the secrets in a base64 or hex candidate. A key may start and end on any of its lines.

    Nested encodings are decoded recursively, which terminates because decoding shortens the input.
    """
    lines = [
        line for line in re.finditer(_ENCODED_LINE_PATTERN, candidate[0]) if line[1]
    ]
    digits = "".join(line[1] for line in lines)
    line_starts = np.cumsum([0, *(len(line[1]) for line in lines)])
    # Four digits decode to a whole number of bytes, so decoding at four offsets covers every line.
    decode_from = cache(lambda offset: memoryview(decode(digits[offset:])))
    n_keys = 0
    for line, start in zip(lines, line_starts):
        # DER keys start with a SEQUENCE tag, and OpenSSH keys with the "openssh-key-v1" magic.
        if not decode(digits[start : start + 4]).startswith((b"\x30", b"op")):
            continue
        if key_match := match_private_key(
            decode_from(start % 4)[start // 4 * bits_per_digit // 2 :]
        ):
            kind, n_bytes = key_match
            last_line = lines[
                np.searchsorted(line_starts, start + 8 * n_bytes / bits_per_digit) - 1
            ]
            n_keys += 1
            yield kind, candidate.start() + line.start(), candidate.start() + last_line.end()
    if not n_keys and any(_find_validated_secrets(decode(digits).decode("latin-1"))):
        yield "encoded_secret", *candidate.span()
