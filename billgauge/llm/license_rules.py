"""Sentence patterns for licence texts and notices, and the rules that map them to licences.

Patterns apply to normalised sentences: lower case, "licence" spelled "license", and every run of
characters other than letters, digits and ``+`` replaced by one space, with a space at each end.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and the ordered sentence IDs that identify it; ``?`` marks an optional sentence."""

    license: str
    category: str
    sentences: str


# Categories, from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "reserved",
)
PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, RESERVED = CATEGORIES

# Prefix required before a licence name, to distinguish a grant from a mere mention.
_GRANT_PATTERN = (
    "(?<! not)(?<! never)(?<! no longer) "
    "(?:(?:(?:licensed|released|distributed|published|provided|available|modify it) under"
    "|governed by|covered by|subject to) (?:the terms (?:and conditions )?of )?(?:the |an? )?"
    "|spdx license identifier |(?<=^ )license )"
)
_VERSION_PREFIX_PATTERN = "(?:version |v ?)?"

# Key phrases that identify the standard clauses of full licence texts. The first match wins.
_CLAUSE_PATTERNS = {
    "mit_grant": " permission is hereby granted free of charge to any person obtaining a copy of ",
    "mit_notice": " the above copyright notice and this permission notice shall be included in ",
    "mit_as_is": " the software is provided as is without warranty of any kind express or implied ",
    "bsd_grant": " redistribution and use in source and binary forms with or without modification ",
    "bsd_source": " redistributions of source code must retain the above copyright notice ",
    "bsd_binary": " redistributions in binary form must reproduce the above copyright notice ",
    "bsd_advertising": " all advertising materials mentioning features or use of this software ",
    "bsd_endorsement": " be used to endorse or promote products derived from this software ",
    "isc_grant": " permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee is hereby granted provided that the above copyright notice ",
    "zero_grant": " permission to use copy modify and or distribute this software for any "
    "purpose with or without fee is hereby granted $",
    "isc_as_is": " the software is provided as is and the authors? disclaims? all warranties ",
    "zlib_grant": " permission is granted to anyone to use this software for any purpose ",
    "zlib_origin": " the origin of this software must not be misrepresented ",
    "zlib_altered": " altered source versions must be plainly marked as such ",
    "zlib_notice": " this notice may not be removed or altered from any source distribution ",
    "unlicense_release": " free and unencumbered software released into the public domain ",
    "unlicense_grant": " anyone is free to copy modify publish use compile sell or distribute ",
    "dedication": "(?<! not) (?:dedicated to|released into|placed in|is in) the public domain ",
    "reserved": " all rights reserved ",
}

# If several rules match at the same sentence, the first wins, so longer rules come first.
_FULL_TEXT_RULES = (
    (
        "BSD-4-Clause",
        PERMISSIVE,
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    ("BSD-3-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary bsd_endorsement"),
    ("BSD-2-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary"),
    ("MIT", PERMISSIVE, "mit_grant mit_notice mit_as_is?"),
    ("MIT-0", PERMISSIVE, "mit_grant mit_as_is"),
    ("ISC", PERMISSIVE, "isc_grant isc_as_is?"),
    ("0BSD", PERMISSIVE, "zero_grant isc_as_is?"),
    ("Zlib", PERMISSIVE, "zlib_grant zlib_origin zlib_altered zlib_notice"),
    ("Unlicense", PUBLIC_DOMAIN, "unlicense_release unlicense_grant? mit_as_is?"),
    ("LicenseRef-Public-Domain", PUBLIC_DOMAIN, "dedication"),
    ("LicenseRef-All-Rights-Reserved", RESERVED, "reserved"),
)

# GNU licences: family, category, pattern for the words before "public license", and versions.
_GNU_LICENSES = (
    ("AGPL", COPYLEFT, "affero general", ("3.0",)),
    ("LGPL", WEAK_COPYLEFT, "(?:lesser|library) general", ("2.1", "2.0", "3.0")),
    ("GPL", COPYLEFT, "general", ("2.0", "3.0")),
)
# Creative Commons licences (longer names first), and the short and long forms of their conditions.
_CC_LICENSES = (
    ("BY-NC-SA", RESTRICTED),
    ("BY-NC-ND", RESTRICTED),
    ("BY-NC", RESTRICTED),
    ("BY-ND", RESTRICTED),
    ("BY-SA", COPYLEFT),
    ("BY", PERMISSIVE),
)
_CC_CONDITION_PATTERNS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}


def _build_version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f" ?{_VERSION_PREFIX_PATTERN}{major}" + (
        "(?: 0)?" if minor == "0" else f" {minor}"
    )


def _build_named_licenses() -> list[tuple[str, str, str]]:
    """Return (SPDX ID, category, name pattern) for licences that a single sentence can grant."""
    licenses = [
        (
            "Apache-2.0",
            PERMISSIVE,
            "apache(?: software)?(?: license)?" + _build_version_pattern("2.0"),
        ),
        ("MIT-0", PERMISSIVE, "mit (?:0|no attribution)"),
        ("MIT", PERMISSIVE, "mit"),
        ("BSD-3-Clause", PERMISSIVE, "bsd 3 clause|(?:3 clause|new|modified) bsd"),
        ("BSD-2-Clause", PERMISSIVE, "bsd 2 clause|(?:2 clause|simplified) bsd"),
        ("ISC", PERMISSIVE, "isc"),
        ("Zlib", PERMISSIVE, "zlib"),
        (
            "BSL-1.0",
            PERMISSIVE,
            "(?:boost software license|bsl)" + _build_version_pattern("1.0"),
        ),
        (
            "MPL-2.0",
            WEAK_COPYLEFT,
            "(?:mozilla public license|mpl)" + _build_version_pattern("2.0"),
        ),
        (
            "EPL-2.0",
            WEAK_COPYLEFT,
            "(?:eclipse public license|epl)" + _build_version_pattern("2.0"),
        ),
        ("CC0-1.0", PUBLIC_DOMAIN, "cc0|creative commons (?:cc0|zero)"),
        ("Unlicense", PUBLIC_DOMAIN, "unlicense"),
    ]
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    or_later = r"(?:\+|(?: of the license)? or (?:at your option )?(?:any )?later)"
    for family, category, qualifier, versions in _GNU_LICENSES:
        for version in versions:
            pattern = (
                f"(?:gnu )?(?:{qualifier} public license|{family.lower()}){publisher}"
            )
            pattern += _build_version_pattern(version)
            licenses.append(
                (f"{family}-{version}-or-later", category, pattern + or_later)
            )
            licenses.append((f"{family}-{version}-only", category, pattern))
    for terms, category in _CC_LICENSES:
        pattern = "(?:cc|creative commons) " + " ".join(
            _CC_CONDITION_PATTERNS[term] for term in terms.split("-")
        )
        licenses += [
            (f"CC-{terms}-{v}", category, pattern + _build_version_pattern(v))
            for v in ("3.0", "4.0")
        ]
    return licenses


# Patterns keyed by sentence ID, and the rules that match sequences of those IDs.
SENTENCE_PATTERNS = _CLAUSE_PATTERNS | {
    f"grants_{name}": f"{_GRANT_PATTERN}(?:{pattern}) "
    for name, _, pattern in _build_named_licenses()
}
RULES = (
    *(LicenseRule(*rule) for rule in _FULL_TEXT_RULES),
    *(
        LicenseRule(name, category, f"grants_{name}")
        for name, category, _ in _build_named_licenses()
    ),
)

# Lowercase prefilter keywords. Every known sentence contains one; text without any is skipped.
LICENSE_KEYWORDS = (
    "licen",
    "permission",
    "redistribution",
    "software",
    "altered",
    "domain",
    "reserved",
    "released",
    "distributed",
    "published",
    "provided",
    "available",
    "modify",
    "governed",
    "covered",
    "subject",
)
