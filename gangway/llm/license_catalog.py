"""Catalog of license sentence patterns and the rules that map sentence sequences to licenses.

Sentence patterns are Java regular expressions matched against normalized sentences: lowercased,
with "licence" respelled as "license" and punctuation replaced by a space, so "2.0" becomes "2 0".
Licenses are named by their SPDX identifiers where available.
"""

from typing import NamedTuple

# License categories, ordered from least to most restrictive for reuse.
PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
UNKNOWN = "unknown"
RESTRICTED = "restricted"
RESERVED = "reserved"
TERMS = (PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, UNKNOWN, RESTRICTED, RESERVED)

# Prefilter keywords. Every known sentence contains one after lowercasing, before normalization.
CUE_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserv",
    "réserv",
    "vorbehalten",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "under",
    "acknowledg",
    "conditions",
)

# Rule wildcard that matches any sentences between the preceding and following identifiers.
GAP = "..."


class Rule(NamedTuple):
    """A license rule. ``sentences`` lists identifiers and ``GAP`` in order; ``?`` means optional."""

    license: str
    terms: str
    sentences: str


_GRANT = (
    r"(?<!\bnot )(?<!\bnever )(?<!no longer )(?<!n t )(?<!\bnot be )"
    r"(?:(?:licensed|released|distributed|published|provided|available|shared"
    r"|modify (?:it|this document))"
    r"(?: to you)? under(?: the terms(?: and conditions)? of)?+(?: the\b| an?\b)?+"
    r"|spdx license identifier|subject to the terms of the|governed by (?:the|an?))"
)
_VERSION = r"(?: license)? ?(?:version |v ?)?"
_BY_FOUNDATION = r"(?: as published by the free software foundation(?: either)?)?"
_CREATIVE_COMMONS = r"(?:cc by|creative commons (?:attribution|by))"
_CONDITIONS = {
    "NC": r"nc|non ?commercial",
    "SA": r"sa|share ?alike",
    "ND": r"nd|no ?deriv\w*",
}


def _gnu_pattern(variant: str, acronym: str, version: str) -> str:
    name_pattern = (
        rf"(?:gnu {variant}general public license(?: {acronym})?|(?:gnu )?{acronym})"
    )
    return f"{name_pattern}{_BY_FOUNDATION}{_VERSION}{version}"


def _creative_commons_pattern(*conditions: str) -> str:
    suffix = "".join(f" (?:{_CONDITIONS[condition]})" for condition in conditions)
    return rf"{_CREATIVE_COMMONS}{suffix}(?! (?:{'|'.join(_CONDITIONS.values())})\b)"


# Licenses that a single sentence can grant by name, mapped to (terms, name pattern).
_NAMED_LICENSES = {
    "AGPL-3.0": (COPYLEFT, _gnu_pattern("affero ", "agpl", "3")),
    "Apache-2.0": (PERMISSIVE, rf"apache(?: software)?{_VERSION}2"),
    "BSD-2-Clause": (PERMISSIVE, r"bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD-3-Clause": (
        PERMISSIVE,
        r"bsd 3 clause|3 clause bsd|(?:new|revised|modified) bsd",
    ),
    "BSL-1.0": (PERMISSIVE, r"boost software license|bsl 1 0"),
    "CC-BY": (PERMISSIVE, _creative_commons_pattern()),
    "CC-BY-NC": (RESTRICTED, _creative_commons_pattern("NC")),
    "CC-BY-NC-ND": (RESTRICTED, _creative_commons_pattern("NC", "ND")),
    "CC-BY-NC-SA": (RESTRICTED, _creative_commons_pattern("NC", "SA")),
    "CC-BY-ND": (RESTRICTED, _creative_commons_pattern("ND")),
    "CC-BY-SA": (COPYLEFT, _creative_commons_pattern("SA")),
    "CC0-1.0": (PUBLIC_DOMAIN, r"(?:creative commons )?cc0|creative commons zero"),
    "EPL-1.0": (COPYLEFT, rf"(?:eclipse public|epl){_VERSION}1"),
    "EPL-2.0": (COPYLEFT, rf"(?:eclipse public|epl){_VERSION}2"),
    "GFDL": (COPYLEFT, r"gnu free documentation license|gfdl"),
    "GPL-2.0": (COPYLEFT, _gnu_pattern("", "gpl", "2")),
    "GPL-3.0": (COPYLEFT, _gnu_pattern("", "gpl", "3")),
    "ISC": (PERMISSIVE, r"isc"),
    "LGPL-2.1": (COPYLEFT, _gnu_pattern("lesser ", "lgpl", "2 1")),
    "LGPL-3.0": (COPYLEFT, _gnu_pattern("lesser ", "lgpl", "3")),
    "MIT": (PERMISSIVE, r"mit"),
    "MPL-2.0": (COPYLEFT, rf"(?:mozilla public|mpl){_VERSION}2"),
    "Unlicense": (PUBLIC_DOMAIN, r"unlicense"),
}


def _expand_versions(name: str, terms: str, pattern: str) -> dict[str, tuple[str, str]]:
    """Expand a CC-BY license into 3.0, 4.0 and unversioned entries, as citations often omit it."""
    if not name.startswith("CC-BY"):
        return {name: (terms, pattern)}
    versioned = {
        f"{name}-{major}.0": (terms, f"{pattern}{_VERSION}{major} 0")
        for major in (3, 4)
    }
    return {**versioned, name: (terms, rf"{pattern}\b(?!{_VERSION}[34] 0)")}


_VERSIONED_LICENSES = {
    versioned_name: entry
    for name, (terms, pattern) in _NAMED_LICENSES.items()
    for versioned_name, entry in _expand_versions(name, terms, pattern).items()
}

# Title patterns for the GNU licenses. Their texts share an ending, and most append a sample notice.
_GNU_TITLES = {
    "AGPL-3.0": r"gnu affero general public license version 3 19 november 2007",
    "GPL-1.0": r"gnu general public license version 1 february 1989",
    "GPL-2.0": r"gnu general public license version 2 june 1991",
    "GPL-3.0": r"gnu general public license version 3 29 june 2007",
    "LGPL-2.0": r"gnu library general public license version 2 june 1991",
    "LGPL-2.1": r"gnu lesser general public license version 2 1 february 1999",
    "LGPL-3.0": r"gnu lesser general public license version 3 29 june 2007",
}

# Other full-text licenses, mapped to (terms, opening pattern, closing pattern).
_FULL_TEXT_LICENSES = {
    "Apache-2.0": (
        PERMISSIVE,
        r"apache license version 2 0 january 2004",
        r"by reason of your accepting any such warranty or additional liability",
    ),
    "GFDL": (
        COPYLEFT,
        r"gnu free documentation license version 1 \d (?:3 )?(?:march|november) 200\d",
        r"general public license to permit their use in free software",
    ),
    "MPL-2.0": (
        COPYLEFT,
        r"incompatible with secondary licenses means",
        r"notice described in exhibit b of this license must be attached",
    ),
    "PSF-2.0": (
        PERMISSIVE,
        r"this license agreement is between the python software foundation",
        r"using python licensee agrees to be bound by the terms and conditions",
    ),
}

SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}|copyright c",
    "rights-reserved": (
        r"all rights reserved|alle rechte vorbehalten|todos los derechos reservados"
        r"|tous droits réservés"
    ),
    "as-is": r"software is provided (?:by (?:\w+ ){1,12})?as is",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice shall be included in all copies",
    "isc-permission": (
        r"permission to use copy modify and (?:or )?distribute this software for any purpose with"
        r" or without fee is hereby granted"
    ),
    "isc-notice": r"copyright notice and this permission notice appear in all copies",
    "boost-permission": (
        r"permission is hereby granted free of charge to any person or organization obtaining"
    ),
    "zlib-permission": r"permission is granted to anyone to use this software for any purpose",
    "bsd-permission": r"redistribution and use in source and binary forms with or without",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "apache-compliance": r"may not use this file except in compliance with the license",
    "gnu-later-version": r"at your option any later version|(?<=\d )or (?:any )?later",
    "gnu-no-warranty": r"distributed in the hope that it will be useful but without any warranty",
    "gnu-sample-notice": r"most effectively (?:convey|state) the exclusion of warranty",
    "end-of-terms": r"end of terms and conditions",
    "unlicense-release": r"free and unencumbered software",
    "public-domain": r"(?<!\bnot )(?:released|dedicated|placed) (?:in|into|to) the public domain",
    **{
        f"grant:{name}": f"{_GRANT} (?:{pattern})"
        for name, (_, pattern) in _VERSIONED_LICENSES.items()
    },
    **{f"opening:{name}": title for name, title in _GNU_TITLES.items()},
    **{
        f"opening:{name}": opening
        for name, (_, opening, _) in _FULL_TEXT_LICENSES.items()
    },
    **{
        f"closing:{name}": closing
        for name, (_, _, closing) in _FULL_TEXT_LICENSES.items()
    },
}

# Fallback for sentences that grant a license not listed above. "Under the License" is excluded
# because it only refers to an earlier grant.
_NEW_GRANT = rf"{_GRANT}(?!(?<= the) license\b| (?:this|that|such) license\b)"
UNKNOWN_GRANT = (
    "grant:unknown",
    rf"(?=licensed|spdx){_NEW_GRANT}|{_NEW_GRANT} (?:\w+ ){{0,8}}license",
)

# Open-source licenses often start with a copyright notice and "all rights reserved".
_COPYRIGHT_PREFIX = "copyright rights-reserved?"

# Full license texts mention other licenses and reserved rights, so their rules consume the whole
# span to avoid false positives.
_GNU_ENDINGS = (
    f"{GAP} end-of-terms gnu-sample-notice {GAP} gnu-no-warranty",
    f"{GAP} end-of-terms",
    "",
)

_GRANT_RULES = (
    *(
        Rule(name, terms, f"opening:{name} {GAP} closing:{name} end-of-terms?")
        for name, (terms, _, _) in _FULL_TEXT_LICENSES.items()
    ),
    *(
        Rule(name, COPYLEFT, f"opening:{name} {ending}")
        for ending in _GNU_ENDINGS
        for name in _GNU_TITLES
        # LGPL-3.0 only amends the GPL, so any ending after it belongs to a different license.
        if name != "LGPL-3.0" or not ending
    ),
    Rule(
        "BSD-4-Clause",
        PERMISSIVE,
        "bsd-permission bsd-source bsd-binary bsd-advertising",
    ),
    Rule(
        "BSD-3-Clause",
        PERMISSIVE,
        "bsd-permission bsd-source bsd-binary bsd-endorsement as-is?",
    ),
    Rule("BSD-2-Clause", PERMISSIVE, "bsd-permission bsd-source bsd-binary as-is?"),
    Rule("MIT", PERMISSIVE, "mit-permission mit-notice as-is?"),
    Rule("MIT-0", PERMISSIVE, "mit-permission as-is"),
    Rule("ISC", PERMISSIVE, "isc-permission isc-notice as-is?"),
    Rule("0BSD", PERMISSIVE, "isc-permission as-is?"),
    Rule("BSL-1.0", PERMISSIVE, "boost-permission as-is?"),
    Rule("Zlib", PERMISSIVE, "as-is? zlib-permission"),
    Rule("Unlicense", PUBLIC_DOMAIN, "unlicense-release public-domain as-is?"),
    Rule("public-domain", PUBLIC_DOMAIN, "public-domain"),
    Rule("Apache-2.0", PERMISSIVE, "grant:Apache-2.0 apache-compliance"),
    *(
        Rule(
            f"{name}-or-later",
            COPYLEFT,
            f"grant:{name} gnu-later-version gnu-no-warranty?",
        )
        for name in _VERSIONED_LICENSES
        if "GPL" in name
    ),
    *(
        Rule(name, terms, f"grant:{name}")
        for name, (terms, _) in _VERSIONED_LICENSES.items()
    ),
)

# Order matters: each rule consumes the sentences it matches, so a longer sequence must come
# before any of its subsequences.
RULES = (
    *(
        variant
        for rule in _GRANT_RULES
        for variant in (
            rule._replace(sentences=f"{_COPYRIGHT_PREFIX} {rule.sentences}"),
            rule,
        )
    ),
    Rule("unknown", UNKNOWN, "grant:unknown"),
    Rule("unknown", UNKNOWN, "mit-permission"),
    Rule("unknown", UNKNOWN, "bsd-permission"),
    Rule("all-rights-reserved", RESERVED, "rights-reserved"),
)
