"""Secret scanning: fixed credential patterns plus sliding-window entropy over candidate strings.

Three patterns find assignments, access key ids and long hexadecimal runs.  The
entropy search adds strings that no pattern names: every run of key characters is
read with a sliding window whose Shannon entropy is kept by adding the character
that enters and removing the one that leaves.  One window at the limit marks the
whole run, since the rest of a key is as secret.  Each character class has its own
limit, since random hexadecimal text can't reach the entropy of random base-64
text.  Strings that look random but are public (UUIDs, digests with a label,
placeholders) are suppressed by an allow list, as are web addresses, file paths
and identifiers, whose parts are words, numbers or short codes.

Null texts count as empty, and an empty text has no spans.
"""

from __future__ import annotations

import re
from hashlib import sha256
from math import log2

from pyspark.sql import DataFrame

from tessera.llm.common import map_texts

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "entropy")

#: Runs of key characters that the entropy search reads.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Least bits per character of a window, by the class of its string.
LIMITS = {"hex": 3.0, "one case": 3.5, "alphanumeric": 3.75, "base64": 3.9}
#: Public strings that look random.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUID
    r"|[0-9=_+/-]+"  # numbers and rulers
    r"|(?i:.*(example|placeholder|changeme|abcdefghij|0123456789|xxxxxx).*)"
)
#: What parts the words of addresses, paths and identifiers, and how such words and numbers look.
PARTED = re.compile(r"[/_=+-]")
READABLE = re.compile(r"(?:[A-Z]?[a-z]*(?:[A-Z][a-z]+)*|[A-Z]+)\d{0,4}|\d+(?:[a-z]{1,3}\d*)?")
#: From its first to its last part that isn't readable, a key has at least so many characters.
LEAST_KEY = 12
#: What stands before a published digest.
DIGEST_LABEL = re.compile(r"(?i:md5|sha-?\d+|checksum|digest|commit)[-:= ]{1,2}$")
_WEIGHT = [0.0, *(c * log2(c) for c in range(1, WINDOW + 1))]


def character_class(value: str) -> str | None:
    """The class of a candidate; None for plain words, which carry no digit."""
    if not any(c.isdigit() for c in value):
        return None
    if re.fullmatch(r"[0-9a-fA-F]+", value):
        return "hex"
    if not value.isalnum():
        return "base64"
    return "one case" if value.islower() or value.isupper() else "alphanumeric"


def entropy_spans(value: str, limit: float) -> list[tuple[int, int]]:
    """Merged ranges of ``value`` covered by windows with at least ``limit`` bits per character."""
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for end, char in enumerate(value, 1):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _WEIGHT[n + 1] - _WEIGHT[n]
        if end > WINDOW:
            old = value[end - WINDOW - 1]
            n = counts[old]
            counts[old] = n - 1
            total += _WEIGHT[n - 1] - _WEIGHT[n]
        if end >= WINDOW and log2(WINDOW) - total / WINDOW >= limit:
            start = end - WINDOW
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
    return spans


def readable(value: str) -> bool:
    """Whether a candidate consists of words and numbers, but for a code too short for a key."""
    first, last, at = len(value), 0, 0
    for part in PARTED.split(value):
        if not READABLE.fullmatch(part):
            first, last = min(first, at), at + len(part)
        at += len(part) + 1
    return last - first < LEAST_KEY


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """Spans (start, end, index into KINDS) of one text, in order of start and kind."""
    text = text or ""
    found = [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        value, at = m[0], m.start()
        if value.isalpha() or not (kind := character_class(value)):
            continue
        if ALLOWED.fullmatch(value) or DIGEST_LABEL.search(text, max(0, at - 12), at):
            continue
        if entropy_spans(value, LIMITS[kind]) and not readable(value):
            found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def redact(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """``text`` with each covered stretch replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def scan_secrets(docs: DataFrame, text: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with the secrets of each whole text.

    Adds n_assign, n_access, n_hex, base_sha256 (digest of the pattern spans), spans
    (all spans as ``kind:start:end`` in code points) and redacted (the text with
    every span replaced by ``mark``; null stays null).
    """
    fields = {"n_assign": "long", "n_access": "long", "n_hex": "long", "base_sha256": "string", "spans": "string", "redacted": "string"}

    def score(texts: list[str | None]) -> list[list]:
        rows = []
        for value in texts:
            spans = find_secrets(value)
            base = [s for s in spans if s[2] < 3]
            counts = [sum(s[2] == k for s in base) for k in range(3)]
            rows.append((*counts, sha256(_written(base).encode()).hexdigest(), _written(spans), redact(value, spans, mark) if spans else value))
        return [list(column) for column in zip(*rows)]

    return map_texts(docs, text, fields, lambda: score)
