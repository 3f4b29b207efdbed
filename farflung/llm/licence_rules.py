"""Licence sentence patterns, and rules that map sequences of sentence identifiers to licences."""

from __future__ import annotations

from typing import NamedTuple

# Keyword prefilter: every sentence that should match a pattern must contain one of these words or
# short names. It runs before normalisation, so words may be separated by arbitrary characters.
LEGAL_WORDS = (
    "licens,licenc,copyright,©,(c),rights,permission,distribut,released,warrant,liable,domain,"
    "commons,gpl,cc0,bsd,zlib,apache,acknowledg,misrepresent"
).split(",")
SHORT_NAMES = (
    r"(?<![a-z])(?:mit|isc|[em]pl(?:v|version)?)(?![a-z])|cc[^a-z]+(?:by|attribution)"
)

# Unrecognised sentences that match this pattern are flagged for manual review.
UNKNOWN = "unknown"
UNKNOWN_PATTERN = r"licens|copyright|redistribut|gpl|creative commons"

# "or later" can follow any version number, so on its own it counts only in a licensing sentence.
OR_LATER = "or_later"

# A short name counts as a licence only after a grant phrase or another licence name.
# The preceding name may end in a version number, which must not be confused with a year.
_GRANT_PATTERN = (
    r"(?:under|licensed?(?: identifier)?|(?<=\d |license |later |only |clause |mit )"
    r"(?<!\b(?:in|since|from|to|until) \d{4} )(?:or|and))"
    r"(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?)?"
)
_GNU = r"(?:gnu )?"
_CC = r"(?:cc by|creative commons attribution)(?: \d\.\d)?"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"


def _version_pattern(version: str) -> str:
    return rf" ?(?:version |v\.? ?)?{version}(?:\.0)?(?!\.\d)"


def _gnu_pattern(name: str, version: str) -> str:
    """Build a regex for a GNU licence with its version before the name or up to a clause after."""
    prefix = rf"{name}(?: license)?(?: as published by the free software foundation(?: either)?)?"
    return rf"{prefix}{_version_pattern(version)}|version {version} of the {_GNU}{name}"


_GPL = r"(?:(?<!lesser |library |affero )(?:general public license|gpl))"
_LGPL = r"(?:(?:lesser|library) (?:general public license|gpl)|lgpl)"
_AGPL = r"(?:affero (?:general public license|gpl)|agpl)"

# Maps each sentence identifier to a regex, matched on word boundaries in normalised sentences.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:copyright |\d{4})\w*",
    "rights_reserved": r"all rights reserved",
    "mit_named": rf"mit licensed?|{_GRANT_PATTERN} mit(?! 0\b| no attribution license)",
    "mit0_named": rf"mit (?:0|no attribution) licensed?|{_GRANT_PATTERN} mit 0",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"copyright notice and this permission notice (?:\w+ ){0,6}shall be included",
    "isc_named": rf"isc license|{_GRANT_PATTERN} isc",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any",
    "bsd_grant": r"redistribution and use in source and binary forms",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"use of this software must display the following acknowledge?ment",
    "bsd_endorsing": r"to endorse or promote products derived from this software without specific"
    r" prior written permission",
    "bsd2_named": r"bsd 2 clause|2 clause bsd|simplified bsd license",
    "bsd3_named": r"bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd license",
    "bsd4_named": r"bsd 4 clause|4 clause bsd|original bsd license",
    "zlib_named": rf"zlib (?:libpng )?license|{_GRANT_PATTERN} zlib",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "apache2_named": rf"apache (?:software )?license{_version_pattern('2')}|{_GRANT_PATTERN} apache{_version_pattern('2')}"
    rf"|apache{_version_pattern('2')} licensed?",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_terms": r"see the license for the specific language governing permissions",
    "mpl2_named": rf"mozilla public license{_version_pattern('2')}|{_GRANT_PATTERN} mpl{_version_pattern('2')}",
    "epl2_named": rf"eclipse public license{_version_pattern('2')}|{_GRANT_PATTERN} epl{_version_pattern('2')}",
    "gpl2_named": _gnu_pattern(_GPL, "2"),
    "gpl3_named": _gnu_pattern(_GPL, "3"),
    "lgpl21_named": _gnu_pattern(_LGPL, r"2\.1"),
    "lgpl3_named": _gnu_pattern(_LGPL, "3"),
    "agpl3_named": _gnu_pattern(_AGPL, "3"),
    OR_LATER: r"(?<=license |\d )or (?:at your option )?(?:any )?later",
    "gnu_copy": r"(?:received a copy of|see) the gnu (?:\w+ )?general public license",
    "cc_by_nc_sa": _CC + _NC + _SA,
    "cc_by_nc_nd": _CC + _NC + _ND,
    "cc_by_nc": rf"{_CC}{_NC}(?!(?:{_SA}|{_ND})\b)",
    "cc_by_sa": _CC + _SA,
    "cc_by_nd": _CC + _ND,
    "cc_by": rf"(?>{_CC})(?!(?:{_NC}|{_SA}|{_ND})\b)",
    "cc_3": r"(?<=cc |commons )(?:by|attribution)(?: [a-z]+){0,4} 3\.0",
    "cc_4": r"(?<=cc |commons )(?:by|attribution)(?: [a-z]+){0,4} 4\.0",
    "cc0": r"cc0|creative commons zero",
    "unlicense_named": rf"{_GRANT_PATTERN} unlicense",
    "unlicense_grant": r"free and unencumbered software released into the public domain",
    "public_domain": r"(?:is in|(?<!software )released into|placed in|dedicated to)"
    r" the public domain",
    "no_warranty": r"without (?:any )?warrant(?:y|ies)|disclaims all warranties|implied warrant\w+",
    "no_liability": r"be (?:held )?liable for any",
}

# Ordered from most to least restrictive. A document takes its most restrictive licence's category.
CATEGORIES = (
    *("proprietary", "non-commercial", "no-derivatives", "copyleft", "weak-copyleft"),
    *("permissive", "public-domain"),
)


class LicenceRule(NamedTuple):
    """A rule that detects ``licence`` when the identifiers in ``sequence`` occur consecutively.

    Identifiers are space-separated; ``a|b`` matches either, and ``a?`` is optional. Sentences with
    no identifier are ignored. A ``last_resort`` rule applies only if no earlier rule matched.
    """

    licence: str
    category: str
    sequence: str
    last_resort: bool = False


_GNU_LICENCES = (
    ("AGPL-3.0", "copyleft", "agpl3_named"),
    ("GPL-3.0", "copyleft", "gpl3_named"),
    ("GPL-2.0", "copyleft", "gpl2_named"),
    ("LGPL-3.0", "weak-copyleft", "lgpl3_named"),
    ("LGPL-2.1", "weak-copyleft", "lgpl21_named"),
)
_CC_LICENCES = (
    ("CC-BY-NC-SA", "non-commercial", "cc_by_nc_sa"),
    ("CC-BY-NC-ND", "non-commercial", "cc_by_nc_nd"),
    ("CC-BY-NC", "non-commercial", "cc_by_nc"),
    ("CC-BY-SA", "copyleft", "cc_by_sa"),
    ("CC-BY-ND", "no-derivatives", "cc_by_nd"),
    ("CC-BY", "permissive", "cc_by"),
)
_BSD = "bsd_grant bsd_source bsd_binary"

# Licences use SPDX names. Each rule consumes the sentences it matches, so longer rules come first.
RULES = (
    LicenceRule("BSD-4-Clause", "permissive", f"{_BSD} bsd_advertising bsd_endorsing"),
    LicenceRule("BSD-4-Clause", "permissive", "bsd4_named"),
    LicenceRule("BSD-3-Clause", "permissive", f"{_BSD} bsd_endorsing"),
    LicenceRule("BSD-3-Clause", "permissive", "bsd3_named"),
    LicenceRule("BSD-2-Clause", "permissive", _BSD),
    LicenceRule("BSD-2-Clause", "permissive", "bsd2_named"),
    LicenceRule("MIT", "permissive", "mit_grant mit_notice"),
    LicenceRule("MIT-0", "permissive", "mit_grant no_warranty"),
    LicenceRule("MIT", "permissive", "mit_named"),
    LicenceRule("MIT-0", "permissive", "mit0_named"),
    LicenceRule("ISC", "permissive", "isc_named|isc_grant"),
    LicenceRule("Zlib", "permissive", "zlib_grant zlib_origin"),
    LicenceRule("Zlib", "permissive", "zlib_named"),
    LicenceRule(
        "Apache-2.0",
        "permissive",
        "apache2_named apache_copy? no_warranty? apache_terms?",
    ),
    LicenceRule("MPL-2.0", "weak-copyleft", "mpl2_named"),
    LicenceRule("EPL-2.0", "weak-copyleft", "epl2_named"),
    *(
        LicenceRule(name + suffix, category, sentence_id + sequence_suffix)
        for name, category, sentence_id in _GNU_LICENCES
        for suffix, sequence_suffix in (("-or-later", " or_later"), ("-only", ""))
    ),
    *(
        LicenceRule(name + suffix, category, sentence_id + sequence_suffix)
        for name, category, sentence_id in _CC_LICENCES
        for suffix, sequence_suffix in (("-4.0", " cc_4"), ("-3.0", " cc_3"), ("", ""))
    ),
    LicenceRule("CC0-1.0", "public-domain", "cc0"),
    LicenceRule("Unlicense", "public-domain", "unlicense_named|unlicense_grant"),
    LicenceRule("LicenseRef-Public-Domain", "public-domain", "public_domain"),
    LicenceRule(
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        "rights_reserved",
        last_resort=True,
    ),
)
