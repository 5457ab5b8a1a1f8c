"""Detect and redact credentials using known patterns and randomness tests.

Surprisal cutoffs are fitted on the whole corpus, one per length band, to keep the false discovery
rate below a target. Short strings are mostly ordinary, so a shared cutoff would be either too
strict for long strings or too lenient for short ones.

This takes two passes over the texts, neither of which shuffles them. Between passes, only counts
per band and surprisal level are collected to the driver: a few thousand rows at most.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoweave.llm.batches import map_batches, map_column
from oncoweave.llm.corpus import apply_revisions, sanitized_text
from oncoweave.llm.randomness import surprisal_cutoff, surprisal

FALSE_DISCOVERY_RATE = 0.01
PLACEHOLDER = "[SECRET]"

# Maps each kind to a regex that captures the secret and the secret's minimum length.
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
# Exclude plain words and numbers: require a digit next to a letter, or uppercase after lowercase.
MIXED_CHARS_PATTERN = r"[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]"
SPAN_LIST_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    keep_cols: Sequence[str] = ("doc_id",),
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``keep_cols`` and the ``spans`` of secrets in ``text`` for every row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. An
    assignment span covers the value, or starts at the keyword if ``whole_matches`` is set. Spans
    are sorted by start, then by kind in ``KNOWN_SECRET_PATTERNS`` order with ``random`` last. Spans
    of different kinds may overlap. Null or empty texts have no spans. Texts are never truncated,
    and duplicate rows are counted once per occurrence.
    """
    cutoffs = fit_cutoffs(docs, false_discovery_rate)

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        row_spans = _find_all_spans(texts, cutoffs, whole_matches)
        return [
            pa.array(
                [row_spans.get(row, []) for row in range(len(texts))], SPAN_LIST_TYPE
            )
        ]

    output_schema = "spans array<struct<kind: string, start: long, end: long>>"
    return map_column(docs, sanitized_text(), scan_batch, output_schema, keep_cols)


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Replace each contiguous run of secrets with ``[SECRET]``, keeping all rows and columns.

    Texts without secrets are unchanged, and nulls are preserved.
    """
    cutoffs = fit_cutoffs(docs, false_discovery_rate)

    def redact(texts: pa.Array) -> list[pa.Array]:
        row_spans = _find_all_spans(texts, cutoffs)
        redacted = {
            row: _redact(texts[row].as_py(), spans) for row, spans in row_spans.items()
        }
        return [pa.array(map(redacted.get, range(len(texts))), pa.string())]

    nested = docs.select(F.struct("*").alias("doc"), "text")
    return apply_revisions(
        map_column(nested, sanitized_text(), redact, "revised string", ["doc"])
    )


def fit_cutoffs(docs: DataFrame, false_discovery_rate: float) -> dict[int, float]:
    """Fit the minimum surprisal that flags a candidate as a secret, per length band."""

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        histogram = Counter(
            match[2:] for match in _candidates(texts, _find_known_spans(texts))
        )
        return [
            pa.array([band for band, _ in histogram], pa.int64()),
            pa.array([level for _, level in histogram], pa.float64()),
            pa.array(histogram.values(), pa.int64()),
        ]

    partial_counts = map_batches(
        docs.select(sanitized_text()), count_batch, "band long, level double, n long"
    )
    bands = defaultdict(dict)
    for band, level, count in (
        partial_counts.groupBy("band", "level").sum("n").collect()
    ):
        bands[band][level] = count
    return {
        band: surprisal_cutoff(counts, false_discovery_rate)
        for band, counts in bands.items()
    }


def _find_all_spans(
    texts: pa.Array, cutoffs: Mapping[int, float], whole_matches: bool = False
) -> dict[int, list[Span]]:
    row_spans = _find_known_spans(texts, whole_matches)
    for row, span, band, level in list(_candidates(texts, row_spans)):
        if level >= cutoffs.get(band, math.inf):
            row_spans[row].append(span)
    return {
        row: sorted(spans, key=lambda span: span.start)
        for row, spans in row_spans.items()
    }


def _find_known_spans(
    texts: pa.Array, whole_matches: bool = False
) -> defaultdict[int, list[Span]]:
    row_spans = defaultdict(list)
    for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items():
        for row, text in _rows_matching(texts, pattern):
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[1]) >= min_length:
                    row_spans[row].append(
                        Span(kind, *match.span(0 if whole_matches else 1))
                    )
    return row_spans


def _candidates(
    texts: pa.Array, known_spans: Mapping[int, list[Span]]
) -> Iterator[tuple[int, Span, int, float]]:
    """Yield (row, span, band, surprisal) for each candidate not fully covered by ``known_spans``.

    Length bands are bounded by powers of two, and surprisal is rounded down to one decimal place.
    """
    for row, text in _rows_matching(texts, MIXED_CHARS_PATTERN, CANDIDATE_PATTERN):
        covered = bytearray(len(text))
        for _, start, end in known_spans.get(row, ()):
            covered[start:end] = b"\1" * (end - start)
        for match in re.finditer(CANDIDATE_PATTERN, text):
            if re.search(MIXED_CHARS_PATTERN, match[0]) and not all(
                covered[match.start() : match.end()]
            ):
                level = math.floor(10 * surprisal(match[0])) / 10
                yield row, Span(RANDOM_KIND, *match.span()), len(
                    match[0]
                ).bit_length(), level


def _rows_matching(texts: pa.Array, *patterns: str) -> Iterator[tuple[int, str]]:
    """Prefilter texts with Arrow's matcher, which gives no offsets but is far faster than ``re``."""
    rows = pa.array(range(len(texts)), pa.int64())
    for pattern in patterns:
        is_match = pc.match_substring_regex(texts, pattern)
        rows = rows.filter(is_match)
        texts = texts.filter(is_match)
    return zip(rows.to_pylist(), texts.to_pylist())


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not parts:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
