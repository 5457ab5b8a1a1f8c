"""License sentence patterns and the rules that map sentence sequences to licenses.

Patterns match normalized sentences: lowercase, American spelling and punctuation replaced by single
spaces, so version 2.0 becomes ``2 0``. Licenses use SPDX identifiers, with the suffix omitted when
a notice does not specify a version or whether later versions apply.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")
RESERVED = "reserved"


@dataclass(frozen=True)
class LicenseRule:
    """Assigns ``license`` to texts that contain ``sentences`` in order and close together."""

    license: str
    category: str
    sentences: tuple[str, ...]


def _version_pattern(major: int, minor: int = 0) -> str:
    minor_pattern = f" {minor}" if minor else r"(?: 0|(?! \d\b))"
    return rf"(?:version |v ?)?{major}{minor_pattern}\b"


def _gnu_license_names(
    short_name: str, long_name: str, major: int, minor: int = 0
) -> list[tuple[str, str, str]]:
    """Build name entries for the or-later, only and unqualified forms of a GNU license version."""
    publisher = "(?: as published by the free software foundation)?"
    title = (
        f"(?:gnu )?(?:{long_name} license|{short_name.lower()}){publisher}(?: either)?"
    )
    name = f"{title} ?{_version_pattern(major, minor)}"
    or_later = f"(?: of the license)?{publisher} or(?: at your option)?(?: any)? (?:later|newer)"
    suffix_patterns = {
        "-or-later": f"{or_later}(?: version)?",
        "-only": " only",
        "": f"(?!{or_later}| only)",
    }
    return [
        (f"{short_name}-{major}.{minor}{suffix}", "copyleft", name + pattern)
        for suffix, pattern in suffix_patterns.items()
    ]


def _creative_commons_names(category: str, *terms: str) -> list[tuple[str, str, str]]:
    """Build name entries for each version of the CC BY license with the additional ``terms``."""
    term_patterns = {
        "nc": "non ?commercial",
        "nd": r"no ?deriv\w*",
        "sa": "share ?alike",
    }
    required_terms = "".join(f" (?:{term}|{term_patterns[term]})" for term in terms)
    any_term = "|".join([*term_patterns, *term_patterns.values()])
    name = rf"(?:cc by|creative commons attribution){required_terms}\b(?! (?:{any_term})\b)"
    suffix_patterns = {
        f"-{major}.{minor}": f"(?: license)? {_version_pattern(major, minor)}"
        for major, minor in ((1, 0), (2, 0), (2, 5), (3, 0), (4, 0))
    }
    suffix_patterns[""] = f"(?!{'|'.join(suffix_patterns.values())})"
    family = "-".join(["cc", "by", *terms]).upper()
    return [
        (family + suffix, category, name + pattern)
        for suffix, pattern in suffix_patterns.items()
    ]


# Each entry is (identifier, category, pattern matching the name in a notice or SPDX tag).
LICENSE_NAMES = (
    ("MIT", "permissive", r"(?:mit(?! 0\b| no attribution)|expat)"),
    ("MIT-0", "permissive", "mit (?:0|no attribution)"),
    (
        "Apache-2.0",
        "permissive",
        f"apache (?:software )?(?:license )?{_version_pattern(2)}",
    ),
    ("BSD-4-Clause", "permissive", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    ),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("0BSD", "permissive", "(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("ISC", "permissive", "isc"),
    ("Zlib", "permissive", "zlib"),
    ("BSL-1.0", "permissive", "(?:boost software license|bsl 1 0)"),
    ("Artistic-2.0", "permissive", f"artistic (?:license )?{_version_pattern(2)}"),
    ("MPL-2.0", "copyleft", f"(?:mozilla public license|mpl) {_version_pattern(2)}"),
    ("MPL-1.1", "copyleft", f"(?:mozilla public license|mpl) {_version_pattern(1, 1)}"),
    ("EPL-2.0", "copyleft", f"(?:eclipse public license|epl) {_version_pattern(2)}"),
    ("EPL-1.0", "copyleft", f"(?:eclipse public license|epl) {_version_pattern(1)}"),
    (
        "EUPL-1.2",
        "copyleft",
        f"(?:european union public license|eupl) {_version_pattern(1, 2)}",
    ),
    ("ODbL-1.0", "copyleft", "(?:(?:open data commons )?open database license|odbl)"),
    ("OFL-1.1", "copyleft", f"(?:sil open font license|ofl) {_version_pattern(1, 1)}"),
    *_gnu_license_names("AGPL", "affero general public", 3),
    *_gnu_license_names("LGPL", "lesser general public", 3),
    *_gnu_license_names("LGPL", "lesser general public", 2, 1),
    *_gnu_license_names("LGPL", "library general public", 2),
    *_gnu_license_names("GPL", "general public", 3),
    *_gnu_license_names("GPL", "general public", 2),
    *_gnu_license_names("GFDL", "free documentation", 1, 3),
    *_gnu_license_names("GFDL", "free documentation", 1, 2),
    *_creative_commons_names("permissive"),
    *_creative_commons_names("copyleft", "sa"),
    *_creative_commons_names("restricted", "nd"),
    *_creative_commons_names("restricted", "nc"),
    *_creative_commons_names("restricted", "nc", "sa"),
    *_creative_commons_names("restricted", "nc", "nd"),
    (
        "BUSL-1.1",
        "restricted",
        f"(?:business source license|busl) {_version_pattern(1, 1)}",
    ),
    ("SSPL-1.0", "restricted", "(?:server side public license|sspl)"),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons zero)"),
    ("Unlicense", "public_domain", "unlicense"),
)

# Matches the grant phrase that precedes a license name, excluding negated forms.
GRANT_PATTERN = (
    "(?:spdx license identifier|(?<!not )(?<!never )(?<!no longer )"
    "(?:(?:licensed|released|distributed|published|available|modify it) under"
    "|subject to|covered by)(?: the terms(?: and conditions)? of)?"
    "(?: either(?: of)?| both)?(?: the| an?)?)"
)
# Matches the separator between two names in a list of licenses.
NAME_SEPARATOR_PATTERN = (
    "(?: 1 0| international| unported| licenses?){0,3}(?: and)?(?: or)?(?: the| an?)?"
)
# Match a license name that follows a grant phrase or another granted name. The GRANTED marker is
# inserted between the two capture groups. Normalized text is lowercase, so it cannot spoof it.
GRANTED = "GRANTED"
GRANTED_NAME_PATTERN = rf"( {GRANT_PATTERN}|\G(?!^){NAME_SEPARATOR_PATTERN}) ({'|'.join(name for _, _, name in LICENSE_NAMES)})\b"
NOTICE_PATTERNS = {
    f"notice:{name}": f"{GRANTED} {pattern}" for name, _, pattern in LICENSE_NAMES
}

# GNU license headings, each followed in the full license text by the verbatim-copy clause.
GNU_HEADINGS = {
    "AGPL-3.0": "gnu affero general public license version 3 19 november 2007",
    "LGPL-3.0": "gnu lesser general public license version 3 29 june 2007",
    "LGPL-2.1": "gnu lesser general public license version 2 1 february 1999",
    "GPL-3.0": "gnu general public license version 3 29 june 2007",
    "GPL-2.0": "gnu general public license version 2 june 1991",
    "GFDL-1.3": "gnu free documentation license version 1 3 3 november 2008",
}

# Patterns for headings and key phrases in license texts, keyed by sentence ID.
PHRASE_PATTERNS = {
    f"heading:{name}": heading for name, heading in GNU_HEADINGS.items()
} | {
    RESERVED: "all rights reserved",
    "no_copying": r"unauthorized (?:copying|use|reproduction)(?: \w+){0,12} is strictly prohibited",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "this permission notice shall be included in all copies or substantial portions",
    "good_not_evil": "the software shall be used for good not evil",
    "no_selling": "the license does not grant to you the right to sell the software",
    "verbatim": "everyone is permitted to copy and distribute verbatim copies of this license",
    "apache_heading": "apache license version 2 0 january 2004",
    "apache_terms": "terms and conditions for use reproduction and distribution",
    "mozilla_heading": "(?<=^ )mozilla public license version 2 0(?= ?$)",
    "mozilla_contributor": "creates contributes to the creation of or owns covered software",
    "boost_grant": "granted free of charge to any person or organization obtaining a copy",
    "boost_notice": "the copyright notices in the software and this entire statement",
    "isc_grant": "distribute this software for any purpose with or without fee is hereby granted",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unencumbered": "this is free and unencumbered software",
    "public_domain": "(?<!not )(?:released into|dedicated to|placed in) the public domain",
}
SENTENCE_PATTERNS = NOTICE_PATTERNS | PHRASE_PATTERNS

# Prefilter: every known sentence contains a keyword, so texts and sentences with none are skipped.
LICENSE_KEYWORDS = (
    "licen",
    "under",
    "subject",
    "covered",
    "reserved",
    "prohibited",
    "permission",
    "software",
    "distribution",
    "domain",
)

# Rules run in order and consume matched sentences, so longer rules must precede their subsequences.
_BSD = ("bsd_grant", "bsd_source", "bsd_binary")
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", (*_BSD, "bsd_advertising", "bsd_endorsement")
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("JSON", "restricted", ("mit_grant", "mit_notice", "good_not_evil")),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenseRule("Apache-2.0", "permissive", ("apache_heading", "apache_terms")),
    LicenseRule("MPL-2.0", "copyleft", ("mozilla_heading", "mozilla_contributor")),
    LicenseRule("BSL-1.0", "permissive", ("boost_grant", "boost_notice")),
    *(
        LicenseRule(name, "copyleft", (f"heading:{name}", "verbatim"))
        for name in GNU_HEADINGS
    ),
    LicenseRule("ISC", "permissive", ("isc_grant",)),
    LicenseRule("Zlib", "permissive", ("zlib_grant", "zlib_origin")),
    LicenseRule("Unlicense", "public_domain", ("unencumbered", "public_domain")),
    *(
        LicenseRule(name, category, (f"notice:{name}",))
        for name, category, _ in LICENSE_NAMES
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", ("public_domain",)),
    LicenseRule("LicenseRef-Commons-Clause", "restricted", ("no_selling",)),
    LicenseRule("LicenseRef-Proprietary", "proprietary", ("no_copying",)),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", (RESERVED,)),
)
