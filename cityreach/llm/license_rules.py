"""Sentence patterns for licence detection, and rules that map sequences of matched sentences to licences.

Patterns are matched against normalised sentences: lower case, American spelling, punctuation replaced by single
spaces, and no "version" or "v" before a number.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
)

# Prefilter: only sentences containing one of these stems are matched against the patterns.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "rights reserved",
    "redistribut",
    "permission",
    "warrant",
    "public domain",
    "creative commons",
    "creativecommons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

_GRANT_PATTERN = "(?:under|subject to|governed by|license identifier|^license)"
_GRANT_PREFIX_PATTERN = (
    f"{_GRANT_PATTERN} (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_PUBLISHER_PATTERN = r"(?: as published by the free software foundation)?(?: either)?"
_CC_BY_PATTERN = (
    r"(?:cc|creative commons|https? creativecommons org licenses) (?:by|attribution)"
)
_NONCOMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w+)"

# GNU licence family -> (name pattern, versions).
_GNU_FAMILIES = {
    "GPL": ("(?:general public license|gpl)", ("2.0", "3.0")),
    "LGPL": (
        "(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    "AGPL": ("(?:affero general public license|agpl)", ("3.0",)),
}
_GNU_NAME_PATTERNS = {
    f"{family}-{version}": f"(?:gnu )?{pattern}{_PUBLISHER_PATTERN} {version.replace('.0', '(?:.0)?').replace('.', '[.]')}"
    for family, (pattern, versions) in _GNU_FAMILIES.items()
    for version in versions
}

# Creative Commons variant -> (pattern for the terms after "attribution", category).
_CC_VARIANTS = {
    "CC-BY": ("", "permissive"),
    "CC-BY-SA": (f" {_SHARE_ALIKE}", "copyleft"),
    "CC-BY-ND": (f" {_NO_DERIVATIVES}", "no_derivatives"),
    "CC-BY-NC": (f" {_NONCOMMERCIAL}", "noncommercial"),
    "CC-BY-NC-SA": (f" {_NONCOMMERCIAL} {_SHARE_ALIKE}", "noncommercial"),
    "CC-BY-NC-ND": (f" {_NONCOMMERCIAL} {_NO_DERIVATIVES}", "noncommercial"),
}

# Licences that a single sentence can grant by name: SPDX identifier -> (name pattern, category).
_NAMED_LICENSES = {
    "MIT": ("(?:mit|expat)(?= license|$)", "permissive"),
    "ISC": ("isc(?= license|$)", "permissive"),
    "BSD-2-Clause": ("(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
    "BSD-3-Clause": ("(?:bsd 3 clause|3 clause bsd|new bsd)", "permissive"),
    "Apache-2.0": ("apache (?:software )?(?:license )?2(?:[.]0)?", "permissive"),
    "MPL-2.0": ("(?:mozilla public license|mpl) 2[.]0", "copyleft"),
    "EPL-2.0": ("(?:eclipse public license|epl) 2[.]0", "copyleft"),
    "Unlicense": ("unlicense", "public_domain"),
    "CC0-1.0": ("(?:cc0|creative commons (?:cc0|zero))", "public_domain"),
    **{
        f"{family}-{version}.0": (
            f"{_CC_BY_PATTERN}{terms} (?:license )?{version}[.]0",
            category,
        )
        for family, (terms, category) in _CC_VARIANTS.items()
        for version in (3, 4)
    },
}

SENTENCE_PATTERNS = {
    **{
        f"under:{license}": _GRANT_PREFIX_PATTERN + pattern
        for license, (pattern, _) in _NAMED_LICENSES.items()
    },
    **{
        f"under:{license}": _GRANT_PREFIX_PATTERN + pattern
        for license, pattern in _GNU_NAME_PATTERNS.items()
    },
    "later-versions": "or (?:at your option )?(?:any )?later",
    "all-rights-reserved": "all rights reserved",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-keep-notice": "copyright notice and this permission notice shall be included in all copies",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-no-endorsement": "used to endorse or promote products derived from this software",
    "unlicense-release": "free and unencumbered software released into the public domain",
    "public-domain": "(?:dedicated to|released into|placed in|is in) the public domain",
    "no-warranty": "provided (?:by .{1,80} )?as is|without any warranty|on an as is basis",
}


class LicenseRule(NamedTuple):
    """A sequence of consecutive sentence IDs and the licence it identifies."""

    sentences: tuple[str, ...]
    license: str
    category: str


# Rules consume the sentences they match, so each rule must precede any rule whose sequence it contains.
LICENSE_RULES = (
    LicenseRule(
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement"),
        "BSD-3-Clause",
        "permissive",
    ),
    LicenseRule(
        ("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause", "permissive"
    ),
    LicenseRule(("mit-grant", "mit-keep-notice"), "MIT", "permissive"),
    LicenseRule(("mit-grant", "no-warranty"), "MIT-0", "permissive"),
    LicenseRule(("isc-grant", "no-warranty"), "ISC", "permissive"),
    LicenseRule(("unlicense-release", "public-domain"), "Unlicense", "public_domain"),
    LicenseRule(("public-domain",), "LicenseRef-public-domain", "public_domain"),
    *(
        LicenseRule(
            (f"under:{license}", "later-versions"), f"{license}-or-later", "copyleft"
        )
        for license in _GNU_NAME_PATTERNS
    ),
    *(
        LicenseRule((f"under:{license}",), f"{license}-only", "copyleft")
        for license in _GNU_NAME_PATTERNS
    ),
    *(
        LicenseRule((f"under:{license}",), license, category)
        for license, (_, category) in _NAMED_LICENSES.items()
    ),
)
