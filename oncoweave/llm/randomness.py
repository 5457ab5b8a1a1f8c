"""Randomness tests that distinguish generated keys from names, paths and other ordinary strings.

Failing to reject randomness proves little about a short string, so the null hypothesis is that a
string is *ordinary*: it deviates from random by at least the margins below. Only strings that are
both random-looking and long enough get a small p-value. All p-values are normal approximations.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from functools import cache
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

# Character classes per encoding, ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/", digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_", digits, ascii_uppercase, ascii_lowercase),
}

# Margins that define an ordinary string relative to a random one: minimum excess index of
# coincidence, maximum ratio of character class transitions, and minimum serial correlation.
EXCESS_COINCIDENCE = 0.03
CHANGE_SHARE = 0.6
CORRELATION = 0.3
# A string is non-random if any single test deviates from random by more than this z-score.
VETO_THRESHOLD = 4.5


class Outcome(NamedTuple):
    """A statistic's z-scores against the random and ordinary models, and the models' separation."""

    from_random: float
    from_ordinary: float
    separation: float


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers ``token``, if any."""
    chars = set(token)
    return next(
        (name for name in ENCODINGS if chars <= _build_alphabet_index(name).keys()),
        None,
    )


def uniformity_test(token: str, encoding: str) -> Outcome:
    """Run Pearson's chi-squared test of character counts against a uniform distribution."""
    n = len(token)
    size = len(_build_alphabet_index(encoding))
    chi_squared = size / n * sum(count**2 for count in Counter(token).values()) - n
    std_error = math.sqrt(2 * (size - 1) * (n - 1) / n)

    def z_from_ordinary(statistic: float) -> float:
        # The statistic counts pairs of equal characters, which are rare and so roughly Poisson.
        observed_pairs = n * (statistic + n - size) / (2 * size)
        expected_pairs = n * (n - 1) / 2 * (1 / size + EXCESS_COINCIDENCE)
        return 2 * (
            math.sqrt(expected_pairs + 3 / 8) - math.sqrt(observed_pairs + 3 / 8)
        )

    from_random = abs(chi_squared - (size - 1)) / std_error
    return Outcome(from_random, z_from_ordinary(chi_squared), z_from_ordinary(size - 1))


def runs_test(token: str, encoding: str) -> Outcome:
    """Test the number of runs of digits, uppercase letters, lowercase letters and symbols."""
    alphabet = _build_alphabet_index(encoding)
    n_pairs = len(token) - 1
    changes = sum(alphabet[a][1] != alphabet[b][1] for a, b in pairwise(token))
    p_random = 1 - sum(
        (len(char_class) / len(alphabet)) ** 2 for char_class in ENCODINGS[encoding]
    )

    def z_score(count: float, rate: float = CHANGE_SHARE * p_random) -> float:
        return (count - n_pairs * rate) / math.sqrt(n_pairs * rate * (1 - rate))

    return Outcome(
        abs(z_score(changes, p_random)), z_score(changes), z_score(n_pairs * p_random)
    )


def serial_correlation_test(token: str, encoding: str) -> Outcome:
    """Test the lag-1 autocorrelation of the characters' alphabet indices."""
    alphabet = _build_alphabet_index(encoding)
    centered = [alphabet[char][0] - (len(alphabet) - 1) / 2 for char in token]
    correlation = sum(a * b for a, b in pairwise(centered)) / sum(
        value**2 for value in centered
    )
    z_score, margin = (
        value * math.sqrt(len(token)) for value in (correlation, CORRELATION)
    )
    return Outcome(abs(z_score), margin - z_score, margin)


def surprisal(token: str) -> float:
    """Return -log10 of the p-value under the null hypothesis that ``token`` is ordinary.

    The three tests are combined by Stouffer's method, weighted by their power for this encoding.
    """
    encoding = infer_encoding(token)
    if encoding is None:
        return 0.0
    tests = (uniformity_test, runs_test, serial_correlation_test)
    outcomes = [test(token, encoding) for test in tests]
    if any(outcome.from_random > VETO_THRESHOLD for outcome in outcomes):
        return 0.0
    weighted_sum = sum(
        outcome.separation * outcome.from_ordinary for outcome in outcomes
    )
    combined_z = weighted_sum / math.hypot(
        *(outcome.separation for outcome in outcomes)
    )
    return -math.log10(max(math.erfc(combined_z / math.sqrt(2)) / 2, 1e-30))


def surprisal_cutoff(counts: Mapping[float, int], false_discovery_rate: float) -> float:
    """Compute the Benjamini-Hochberg cutoff from candidate counts per surprisal level."""
    total = sum(counts.values())
    rank = 0
    cutoff = math.inf
    for level in sorted(counts, reverse=True):
        rank += counts[level]
        if 10**-level <= false_discovery_rate * rank / total:
            cutoff = level
    return cutoff


@cache
def _build_alphabet_index(encoding: str) -> dict[str, tuple[int, str]]:
    """Map each character to its alphabet index and character class."""
    chars = [
        (char, char_class) for char_class in ENCODINGS[encoding] for char in char_class
    ]
    return {char: (index, char_class) for index, (char, char_class) in enumerate(chars)}
