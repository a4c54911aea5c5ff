"""A small Solidity ABI encoder used only to build test input.

It follows the published ABI specification independently of the decoder
under test, so an encoder bug cannot hide a decoder bug of the same shape.
"""

from __future__ import annotations

import re

_ARRAY = re.compile(r"^(.*)\[(\d*)\]$")


def _is_dynamic(t: str, comps=None) -> bool:
    m = _ARRAY.match(t)
    if m:
        return m.group(2) == "" or _is_dynamic(m.group(1), comps)
    if t in ("string", "bytes"):
        return True
    if t.startswith("tuple"):
        return any(_is_dynamic(c["type"], c.get("components")) for c in comps or [])
    return False


def _word(n: int) -> bytes:
    return (n % (1 << 256)).to_bytes(32, "big")


def encode_value(t: str, v, comps=None) -> bytes:
    m = _ARRAY.match(t)
    if m:
        inner = m.group(1)
        body = encode_seq([(inner, x, comps) for x in v])
        return (_word(len(v)) + body) if m.group(2) == "" else body
    if t.startswith("tuple"):
        return encode_seq([(c["type"], v[c["name"]], c.get("components")) for c in comps])
    if t == "address":
        return _word(int(v, 16))
    if t == "bool":
        return _word(1 if v else 0)
    if t.startswith("uint") or t.startswith("int"):
        return _word(int(v))
    if t in ("string", "bytes"):
        raw = v.encode("utf-8") if t == "string" else bytes.fromhex(v[2:])
        pad = (32 - len(raw) % 32) % 32
        return _word(len(raw)) + raw + b"\0" * pad
    if t.startswith("bytes"):
        raw = bytes.fromhex(v[2:])
        return raw + b"\0" * (32 - len(raw))
    raise ValueError(t)


def encode_seq(items: list[tuple]) -> bytes:
    heads, tails = [], []
    head_len = sum(32 if _is_dynamic(t, c) else len(encode_value(t, v, c)) for t, v, c in items)
    offset = head_len
    for t, v, c in items:
        enc = encode_value(t, v, c)
        if _is_dynamic(t, c):
            heads.append(_word(offset))
            tails.append(enc)
            offset += len(enc)
        else:
            heads.append(enc)
    return b"".join(heads) + b"".join(tails)


def topic_of(t: str, v) -> str:
    return "0x" + encode_value(t, v).hex()
