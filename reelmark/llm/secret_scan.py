"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords for all secret kinds. Each kind's regex runs only at positions
where one of its keywords starts, and a match is reported only if it passes length or checksum validation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import hexdigits

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.llm import checksums
from reelmark.llm.frames import temp_column_name, sliced_udf

PLACEHOLDER = "[SECRET]"
# Keyword matching is case-insensitive and maps every hex digit to "0", so a keyword of sixteen zeros
# matches any long hex string.
_CHAR_FOLDING_TABLE = bytes(
    ord("0") if chr(byte) in hexdigits else byte for byte in range(256)
).lower()
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretKind:
    """A detection rule: a ``pattern`` whose matches all start with one of the ``keywords``, and a match validator."""

    name: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool]


GENERIC_KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    SecretKind(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18
    ),
    SecretKind("hex", ("0" * 16,), r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
)
CHECKSUMMED_KINDS = (
    SecretKind(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[0-9A-Za-z]{36}",
        lambda match: checksums.has_base62_crc(match[0]),
    ),
    SecretKind(
        "npm",
        ("npm_",),
        r"npm_[0-9A-Za-z]{36}",
        lambda match: checksums.has_base62_crc(match[0]),
    ),
    SecretKind(
        "wallet",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"[xyzt]prv[{checksums.BASE58}]{{107}}",
        lambda match: checksums.has_base58_checksum(match[0]),
    ),
    SecretKind(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}",
        lambda match: checksums.has_bech32_checksum(match[0]),
    ),
)
KINDS = GENERIC_KINDS + CHECKSUMMED_KINDS


def find_secrets(
    docs: DataFrame, kinds: Sequence[SecretKind] = KINDS, text: str = "text"
) -> DataFrame:
    """Add or replace ``secrets``, an array with the kind, start and end of each secret in the full text.

    Each span covers a full match, in code points with an exclusive end. Spans are sorted by start, then by
    the order of ``kinds``. For each kind, leftmost non-overlapping matches are selected first and invalid
    ones dropped afterwards; spans of different kinds may overlap. Null or empty text has no spans. Rows are
    scanned independently, including duplicates, and all other columns are preserved.
    """

    def make_batch_scanner() -> Callable[[pa.Array], pa.Array]:
        scanner = _Scanner(kinds)
        return lambda texts: pa.array(
            [scanner.spans(value or "") for value in texts.to_pylist()], _SPANS_TYPE
        )

    scan_udf = sliced_udf(
        make_batch_scanner, "array<struct<kind: string, start: long, end: long>>"
    )
    return docs.withColumn("secrets", scan_udf(F.col(text)))


def redact_secrets(
    docs: DataFrame,
    kinds: Sequence[SecretKind] = KINDS,
    text: str = "text",
    length: str | None = None,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each contiguous region reported by ``find_secrets`` with a single ``placeholder``.

    If ``length`` names a column, it is updated to the new text length for redacted rows. All rows and all
    other values are preserved, including null texts.
    """

    def make_batch_redactor() -> Callable[[pa.Array], pa.Array]:
        scanner = _Scanner(kinds)
        return lambda texts: pa.array(
            [
                _redact_spans(value, scanner.spans(value or ""), placeholder)
                for value in texts.to_pylist()
            ],
            pa.string(),
        )

    redacted_col = temp_column_name(docs, "redacted")
    updates: dict[str, Column] = {text: F.coalesce(redacted_col, text)}
    if length:
        updates[length] = F.coalesce(F.length(redacted_col), length)
    return (
        docs.withColumn(
            redacted_col, sliced_udf(make_batch_redactor, "string")(F.col(text))
        )
        .withColumns(updates)
        .drop(redacted_col)
    )


class _Scanner:
    def __init__(self, kinds: Sequence[SecretKind]):
        self.kinds = kinds
        self.patterns = [re.compile(kind.pattern, re.ASCII) for kind in kinds]
        self.keywords = ahocorasick.Automaton()
        for kind_index, kind in enumerate(kinds):
            # Truncate a kind's keywords to the same length so that matches are reported in start order.
            keyword_len = min(map(len, kind.keywords))
            for keyword in (
                _fold_to_ascii(keyword[:keyword_len]) for keyword in kind.keywords
            ):
                self.keywords.add_word(
                    keyword,
                    self.keywords.get(keyword, frozenset())
                    | {(keyword_len, kind_index)},
                )
        self.keywords.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        matches = []
        last_match_ends = [0] * len(self.kinds)
        for end_index, candidates in (
            self.keywords.iter(_fold_to_ascii(text)) if self.kinds else ()
        ):
            for keyword_len, kind_index in candidates:
                start = end_index + 1 - keyword_len
                if start >= last_match_ends[kind_index] and (
                    match := self.patterns[kind_index].match(text, start)
                ):
                    last_match_ends[kind_index] = match.end()
                    if self.kinds[kind_index].accepts(match):
                        matches.append((start, kind_index, match.end()))
        return [
            (self.kinds[kind_index].name, start, end)
            for start, kind_index, end in sorted(matches)
        ]


def _fold_to_ascii(text: str) -> str:
    """Normalize each code point to a single ASCII character, preserving offsets."""
    return text.encode("ascii", "replace").translate(_CHAR_FOLDING_TABLE).decode()


def _redact_spans(
    text: str | None, spans: list[tuple[str, int, int]], placeholder: str
) -> str | None:
    """Return the redacted text, or None if there are no spans, to avoid sending unchanged text back to the JVM."""
    segments, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]]) if spans else None
