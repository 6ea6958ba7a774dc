"""Structural validation that distinguishes real key material from other high-entropy bytes."""

from __future__ import annotations

import base64
import json
import re

# Map DER tags to letters so that a key's layout can be matched with a regex.
_DER_TAG_SYMBOLS = {
    0x02: "I",
    0x04: "O",
    0x06: "D",
    0x30: "S",
    0x81: "x",
    0xA0: "x",
    0xA1: "x",
}
# Private key field layouts: V is a version, I an integer, O an octet string, D an object
# identifier, S a sequence with its fields in parentheses, and x an optional field.
_DER_LAYOUT_PATTERNS = {
    "rsa_private_key": r"S\(VI{8}(S\(.*\))?\)",
    "dsa_private_key": r"S\(VI{5}\)",
    "ec_private_key": r"S\(VO(x\(.*\))?\)",
    "pkcs8_private_key": r"S\(VS\(D.*\)O(x.*)?\)",
    "encrypted_private_key": r"S\(S\(DS\(.*\)\)O\)",
}
_DER_CONSTRUCTED_BIT = 0x20
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature lengths in bytes for the JWT algorithms in RFC 7518 and RFC 8037.
_SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{family}{bits}": range(128, 1025)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}


def decode_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, dropping any trailing partial byte."""
    trimmed = digits[:-1] if len(digits) % 4 == 1 else digits
    return base64.urlsafe_b64decode(trimmed + "==")


def match_private_key(data: memoryview) -> tuple[str, int] | None:
    """Return the type and length of the private key at the start of ``data``, if there is one.

    Nested lengths must be consistent. Public keys and certificates are not secret and return None.
    """
    try:
        if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC:
            return "openssh_private_key", _openssh_key_length(data)
        layout, length = _parse_der_element(data)
    except (IndexError, ValueError):
        return None
    key_types = (
        key_type
        for key_type, pattern in _DER_LAYOUT_PATTERNS.items()
        if re.fullmatch(pattern, layout)
    )
    return next(((key_type, length) for key_type in key_types), None)


def is_signed_jwt(header: str, signature: str) -> bool:
    """Return whether the signature length is valid for the algorithm in the JWT header."""
    try:
        valid_lengths = _SIGNATURE_BYTES[json.loads(decode_base64(header))["alg"]]
    except (KeyError, RecursionError, TypeError, ValueError):
        return False
    return len(decode_base64(signature)) in valid_lengths


def _parse_der_element(data: memoryview) -> tuple[str, int]:
    """Return the layout and length of the first DER element, with no limit on nesting depth."""
    symbols, offset, end_stack = [], 0, [len(data)]
    while not symbols or len(end_stack) > 1:
        tag = data[offset]
        length = data[offset + 1]
        start = offset + 2
        if length >= 0x80:
            start += length - 0x80
            length = int.from_bytes(data[offset + 2 : start])
        if (end := start + length) > end_stack[-1]:
            raise ValueError("the element does not fit")
        symbol = _DER_TAG_SYMBOLS.get(tag, "?")
        offset = end
        symbols.append(
            "V" if symbol == "I" and data[start:end] in (b"\0", b"\1") else symbol
        )
        if tag & _DER_CONSTRUCTED_BIT:
            symbols.append("(")
            end_stack.append(end)
            offset = start
        while len(end_stack) > 1 and offset == end_stack[-1]:
            symbols.append(")")
            end_stack.pop()
    return "".join(symbols), offset


def _openssh_key_length(data: memoryview) -> int:
    """Return the offset past the cipher, KDF, KDF options, public keys and private section."""

    def skip_string(offset: int, min_bytes: int) -> int:
        length = int.from_bytes(data[offset : offset + 4])
        if length < min_bytes or offset + 4 + length > len(data):
            raise ValueError("the string does not fit")
        return offset + 4 + length

    offset = len(_OPENSSH_MAGIC)
    for min_bytes in (1, 1, 0):
        offset = skip_string(offset, min_bytes)
    n_keys, offset = int.from_bytes(data[offset : offset + 4]), offset + 4
    for _ in range(max(n_keys, 1) + 1):
        offset = skip_string(offset, 8)
    return offset
