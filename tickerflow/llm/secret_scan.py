"""Secrets in text: assignment, cloud-key and hex patterns, plus encodings confirmed by their structure.

A run of base64 or hex is only evidence of a key when it decodes to one. Candidates are decoded and
parsed: private keys as DER (nested lengths must fit exactly, and the outer one tells where the key ends) or in the OpenSSH container, and
signed tokens by their JSON header. Ordinary long words and random runs fail those checks.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from tickerflow.llm.spans import SPANS, in_order

KINDS = ("assign", "access", "hex", "signed_token", "private_key")

# Each pattern with its least length; a shorter match is dropped and the search goes on after it.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE, LEAST_ACCESS = 8, 16

SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]++)\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")
BASE64_RUN = re.compile(r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{40,}+(?:\r?\n)?)(?:[A-Za-z0-9+/]++(?:\r?\n)?)*+={0,2}")
#: A key between its marker lines, in any layout, and what such layouts put between the characters of the key.
PEM = re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----([^-]++)-----END")
PEM_LAYOUT = re.compile(r"\\+(?:u003d|[nrt])|[^A-Za-z0-9+/]")
#: Line starts that can open a key: a DER sequence or the OpenSSH container.
KEY_START = re.compile(r"M[A-I]|b3BlbnNz")
LINE = re.compile(r"[A-Za-z0-9+/]+")
HEX_RUN = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{64,}+")
OPENSSH = b"openssh-key-v1\0"


#: Reads some bytes at a place of a candidate, without decoding the rest.
Read = Callable[[int, int], bytes]
#: RSA keys have the most elements: nine integers, and one more with several primes.
MOST_ELEMENTS = 10


def _element(read: Read, size: int, at: int) -> tuple[int, int, int] | None:
    """Tag, content start and content end of the DER element at `at`; None if it doesn't fit."""
    head = read(at, 6)
    if at + 2 > size or len(head) < 2:
        return None
    tag, length, at = head[0], head[1], at + 2
    if length >= 0x80:
        width = length & 0x7F
        if not 1 <= width <= 4 or at + width > size:
            return None
        length, at = int.from_bytes(head[2 : 2 + width]), at + width
    return (tag, at, at + length) if at + length <= size else None


def _is_private_key(read: Read, size: int) -> bool:
    """True for an OpenSSH private key, or a DER sequence that starts with a key version and is filled exactly."""
    if read(0, len(OPENSSH)) == OPENSSH:
        return 0 < int.from_bytes(read(len(OPENSSH), 4)) <= size - len(OPENSSH) - 4
    outer = _element(read, size, 0)
    if not outer or outer[0] != 0x30 or outer[2] != size:
        return False
    tags, at = [], outer[1]
    while at < size:
        part = _element(read, size, at)
        if not part or len(tags) == MOST_ELEMENTS:
            return False
        if not tags and not (part[0] == 0x02 and part[2] - part[1] == 1 and read(part[1], 1)[0] <= 1):
            return False  # versions 0 and 1 are the only ones in use
        tags.append(part[0])
        at = part[2]
    # RSA: nine integers; PKCS#8: algorithm sequence, then octets; elliptic curve: octets after the version
    return tags[:9] == [0x02] * 9 or tags[1:3] == [0x30, 0x04] or tags[1:2] == [0x04]


def is_private_key(data: bytes) -> bool:
    return _is_private_key(lambda at, n: data[at : at + n], len(data))


def _base64(text: str) -> bytes:
    text = re.sub(r"\s|=", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _keys_in_run(run: str) -> Iterator[tuple[int, int]]:
    """Places of private keys in a run of base64 lines. A key starts and ends with a line.

    Its header tells how long it is, and only the headers of its elements are decoded. So a line that looks like
    a start costs the same however long the run is.
    """
    lines = [m.span() for m in LINE.finditer(run)]
    packed = "".join(run[a:b] for a, b in lines)
    ends = list(accumulate(b - a for a, b in lines))
    done = 0
    for (a, b), end in zip(lines, ends):
        if a < done or not KEY_START.match(run, a):
            continue
        start = end - (b - a)

        def read(at: int, n: int) -> bytes:
            low = start + at // 3 * 4
            return _base64(packed[low : start + -(-(at + n) // 3) * 4])[at % 3 : at % 3 + n]

        size = (len(packed) - start) * 3 // 4
        if read(0, 1) == b"0":
            if not (outer := _element(read, size, 0)):
                continue
            size = outer[2]
        last = bisect_left(ends, start + -(-size * 4 // 3))
        if last < len(ends) and start + -(-size * 4 // 3) == ends[last] and _is_private_key(read, size):
            done = lines[last][1]
            yield a, done + len(run[done : done + 2]) - len(run[done : done + 2].lstrip("="))


def _private_keys(text: str) -> set[tuple[int, int]]:
    """Places of base64 private keys, from the first character of the key to the last."""
    found = set()
    for m in PEM.finditer(text):
        if is_private_key(_base64(PEM_LAYOUT.sub("", m[1]))):
            lead = re.match(r"(?:\\+[nrt]|[^A-Za-z0-9+/])*+", m[1]).end()
            tail = re.search(r"(?:\\+[nrt]|[^A-Za-z0-9+/=\\])*$", m[1]).start()
            found.add((m.start(1) + lead, m.start(1) + tail))
    for m in BASE64_RUN.finditer(text):
        found |= {(m.start() + a, m.start() + b) for a, b in _keys_in_run(m[0])}
    return found


def _is_token_header(text: str) -> bool:
    try:
        header = json.loads(_base64(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def scan(text: str) -> list[tuple[str, int, int, bool]]:
    """Secrets of one text as (kind, start, stop, rule)."""
    found = {(*m.span(), "assign", True) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE}
    found |= {(*m.span(), "access", True) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS}
    found |= {(*m.span(), "hex", True) for m in HEX.finditer(text)}
    found |= {(*m.span(), "signed_token", False) for m in SIGNED_TOKEN.finditer(text) if _is_token_header(m[1])}
    found |= {(a, b, "private_key", False) for a, b in _private_keys(text)}
    for m in HEX_RUN.finditer(text):
        if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            found.add((*m.span(), "private_key", False))
    return in_order(found, KINDS)


def find_secrets(text: Column) -> Column:
    """Array of secret spans in each whole text; null and empty texts give an empty array."""

    @pandas_udf(SPANS)
    def secrets(texts: pd.Series) -> pd.Series:
        return pd.Series([scan(t) if t else [] for t in texts])

    return secrets(text)
