"""Sentence patterns and matching rules for license detection, based on public license texts and notices."""

from collections.abc import Sequence
from typing import NamedTuple

# A lowercased sentence containing one of these stems counts as legal text, even if it matches no pattern.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "rights",
    "warrant",
    "permission",
    "permitted",
    "redistribut",
    "public domain",
    "creative",
    "cc by",
    "cc0",
    "gpl",
    "gfdl",
    "endorse",
    "advertising",
    "liable",
    "software is provided",
)

# Map spelling variants to a canonical form. Applied in order, after punctuation is replaced with spaces.
SPELLING_REPLACEMENTS = {
    r"\blicenc": "licens",
    r"\b(?:version |ver |v ?)(?=\d)": "",
    r"gpl ?v?(?=\d)": "gpl ",
    r"\b(?:gnu )?(?:affero general public license|affero gpl|agpl)\b": "agpl",
    r"\b(?:gnu )?(?:(?:lesser|library) general public license|lesser gpl|lgpl)\b": "lgpl",
    r"\b(?:gnu )?(?:general public license|gpl)\b": "gpl",
    r"\b(?:gnu )?(?:free documentation license|gfdl)\b": "gfdl",
    r"\b(?:creative commons|creativecommons org licenses)\b": "cc",
    r"\battribution\b": "by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:ative)?s\b": "nd",
}

# Phrases that grant the license named after them, unless negated.
_GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "published under",
    "available under",
    "provided under",
    "shared under",
    "modify it under",
    "modify this document under",
    "subject to",
    "governed by",
)
_LICENSED_UNDER_PATTERN = (
    rf"(?:(?<!not |never |no longer |n t |not be )(?:{'|'.join(_GRANT_PHRASES)})"
    r"(?: (?:the|an?|terms|and|conditions|of|either))*|spdx license identifier|^license)"
)
# Also match the second license in a dual-license notice.
_GRANT_PATTERN = (
    rf"{_LICENSED_UNDER_PATTERN}(?:(?: [\w.]+){{1,5}} (?:or|and)(?: the)?)? "
)
_BY_FSF_PATTERN = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
)

# Regex patterns keyed by sentence id, matched against normalised text.
SENTENCE_PATTERNS = {
    "Copyright": r"copyright (?:c )?\d{4}",
    "AllRightsReserved": r"all rights reserved",
    "PublicDomain": r"(?<!not )(?:is in|released into|placed in|dedicated to) the public domain",
    "UnlicenseGrant": r"free and unencumbered software released into the public domain",
    "MitName": rf"{_GRANT_PATTERN}(?:mit|expat)",
    "MitPermission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"copyright notice and this permission notice shall be included in all copies",
    "IscName": rf"{_GRANT_PATTERN}isc",
    "IscPermission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "NoConditions": r"without fee is hereby granted$",
    "AsIs": r"software is provided (?:by .{1,80} )?as is",
    "Bsd2Name": rf"{_GRANT_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Bsd3Name": rf"{_GRANT_PATTERN}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "BsdPreamble": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": r"used to endorse or promote products derived from this software",
    "Apache2Name": rf"{_GRANT_PATTERN}apache (?:software )?(?:license )?2",
    "Apache2Title": r"apache license 2\.0 january 2004",
    "ApacheCompliance": r"you may not use this file except in compliance with the license",
    "ApacheCopy": r"apache org licenses license 2\.0",
    "ZlibName": rf"{_GRANT_PATTERN}zlib",
    "ZlibPermission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "BoostName": rf"(?:{_GRANT_PATTERN}|^)(?:boost software license|bsl) 1\.0",
    "Psf2Name": rf"(?:{_GRANT_PATTERN}|^)(?:python software foundation license|psf) 2",
    "Artistic1Title": r"^the artistic license$",
    "Artistic2Name": rf"(?:{_GRANT_PATTERN}|^the )artistic (?:license )?2\.0",
    "Mpl11Name": rf"{_GRANT_PATTERN}(?:mozilla public license|mpl) 1\.1",
    "MplPortions": r"portions created by (?:the initial developer )?are copyright",
    "Mpl2Name": rf"{_GRANT_PATTERN}(?:mozilla public license|mpl) 2",
    "Epl1Name": rf"{_GRANT_PATTERN}(?:eclipse public license|epl) 1",
    "Epl2Name": rf"{_GRANT_PATTERN}(?:eclipse public license|epl) 2",
    "Gpl2Name": rf"{_GRANT_PATTERN}gpl{_BY_FSF_PATTERN} 2",
    "Gpl3Name": rf"{_GRANT_PATTERN}gpl{_BY_FSF_PATTERN} 3",
    "GplName": rf"{_GRANT_PATTERN}gpl(?!{_BY_FSF_PATTERN} [23])",
    "Lgpl2Name": rf"{_GRANT_PATTERN}lgpl{_BY_FSF_PATTERN} 2(?!\.1)",
    "Lgpl21Name": rf"{_GRANT_PATTERN}lgpl{_BY_FSF_PATTERN} 2\.1",
    "Lgpl3Name": rf"{_GRANT_PATTERN}lgpl{_BY_FSF_PATTERN} 3",
    "Agpl3Name": rf"{_GRANT_PATTERN}agpl{_BY_FSF_PATTERN} 3",
    "Gfdl12Name": rf"{_GRANT_PATTERN}gfdl 1\.2",
    "Gfdl13Name": rf"{_GRANT_PATTERN}gfdl 1\.3",
    "Gpl2Title": r"gpl 2 june 1991",
    "Gpl3Title": r"gpl 3 29 june 2007",
    "Lgpl2Title": r"lgpl 2 june 1991",
    "Lgpl21Title": r"lgpl 2\.1 february 1999",
    "Lgpl3Title": r"lgpl 3 29 june 2007",
    "Agpl3Title": r"agpl 3 19 november 2007",
    "Gfdl12Title": r"gfdl 1\.2 november 2002",
    "Gfdl13Title": r"gfdl 1\.3 3 november 2008",
    "VerbatimCopies": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "BlankCopyright": r"copyright c (?:year|yyyy|19yy) (?:name of author|your name)",
    "OrLater": r"or (?:at your option )?any later version|\d or later",
    "Cc0Name": rf"{_GRANT_PATTERN}(?:cc )?(?:cc0|cc zero)",
    "CcByName": rf"{_GRANT_PATTERN}cc by(?! (?:nc|sa|nd)\b)",
    "CcBySaName": rf"{_GRANT_PATTERN}cc by sa",
    "CcByNdName": rf"{_GRANT_PATTERN}cc by nd",
    "CcByNcName": rf"{_GRANT_PATTERN}cc by nc(?! (?:sa|nd)\b)",
    "CcByNcSaName": rf"{_GRANT_PATTERN}cc by nc sa",
    "CcByNcNdName": rf"{_GRANT_PATTERN}cc by nc nd",
    "Cc3": r"(?:by|nc|sa|nd) 3\.0",
    "Cc4": r"(?:by|nc|sa|nd) 4\.0",
}

# These only qualify a notice in the same sentence. Alone, as in "needs Python 3 or later", they imply no license.
QUALIFIERS = ("OrLater", "Cc3", "Cc4")

# Every non-qualifier sentence pattern requires a legal stem or one of these. They also occur in ordinary
# prose, so a sentence containing only these stems must match a pattern to count as legal text.
NOTICE_STEMS = (*_GRANT_PHRASES, "hereby granted", "bsl", "psf")

# License categories, ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


class Rule(NamedTuple):
    """Maps an ordered sequence of sentence ids to a license. A trailing ``?`` marks an id as optional."""

    license: str
    category: str
    sentences: str


_GNU_LICENSES = (
    ("AGPL-3.0", "copyleft", "Agpl3"),
    ("GPL-3.0", "copyleft", "Gpl3"),
    ("GPL-2.0", "copyleft", "Gpl2"),
    ("LGPL-3.0", "weak_copyleft", "Lgpl3"),
    ("LGPL-2.1", "weak_copyleft", "Lgpl21"),
    ("LGPL-2.0", "weak_copyleft", "Lgpl2"),
    ("GFDL-1.3", "copyleft", "Gfdl13"),
    ("GFDL-1.2", "copyleft", "Gfdl12"),
)
# A full license text ends with a notice template, which is only an example and not an "or later" grant.
_GNU_FORMS = (
    ("-only", "{}Title Copyright? VerbatimCopies"),
    ("-only", "BlankCopyright {}Name OrLater"),
    ("-or-later", "{}Name OrLater"),
    ("-only", "{}Name"),
)
_CC_LICENSES = (
    ("CC-BY", "permissive", "CcByName"),
    ("CC-BY-SA", "copyleft", "CcBySaName"),
    ("CC-BY-ND", "restricted", "CcByNdName"),
    ("CC-BY-NC", "restricted", "CcByNcName"),
    ("CC-BY-NC-SA", "restricted", "CcByNcSaName"),
    ("CC-BY-NC-ND", "restricted", "CcByNcNdName"),
)
_CC_FORMS = (("-4.0", "{} Cc4"), ("-3.0", "{} Cc3"), ("", "{}"))


def _build_rule_variants(
    licenses: Sequence[tuple[str, str, str]], variants: Sequence[tuple[str, str]]
) -> list[Rule]:
    return [
        Rule(name + suffix, category, template.format(base_id))
        for name, category, base_id in licenses
        for suffix, template in variants
    ]


_OPEN_RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "BsdPreamble BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    Rule(
        "BSD-3-Clause", "permissive", "BsdPreamble BsdSource BsdBinary BsdEndorsement"
    ),
    Rule("BSD-2-Clause", "permissive", "BsdPreamble BsdSource BsdBinary"),
    Rule("BSD-3-Clause", "permissive", "Bsd3Name"),
    Rule("BSD-2-Clause", "permissive", "Bsd2Name"),
    Rule("MIT", "permissive", "MitPermission MitNotice AsIs?"),
    Rule("MIT", "permissive", "MitName"),
    Rule("0BSD", "permissive", "IscPermission NoConditions AsIs"),
    Rule("ISC", "permissive", "IscPermission AsIs"),
    Rule("ISC", "permissive", "IscName"),
    Rule("Apache-2.0", "permissive", "Apache2Name ApacheCompliance? ApacheCopy?"),
    Rule("Apache-2.0", "permissive", "ApacheCompliance ApacheCopy"),
    Rule("Apache-2.0", "permissive", "Apache2Title"),
    Rule("Zlib", "permissive", "AsIs? ZlibPermission"),
    Rule("Zlib", "permissive", "ZlibName"),
    Rule("BSL-1.0", "permissive", "BoostName"),
    Rule("PSF-2.0", "permissive", "Psf2Name"),
    Rule("Artistic-1.0", "weak_copyleft", "Artistic1Title"),
    Rule("Artistic-2.0", "weak_copyleft", "Artistic2Name"),
    Rule("MPL-1.1", "weak_copyleft", "Mpl11Name"),
    Rule("MPL-1.1", "weak_copyleft", "MplPortions Copyright? AllRightsReserved"),
    Rule("MPL-2.0", "weak_copyleft", "Mpl2Name"),
    Rule("EPL-1.0", "weak_copyleft", "Epl1Name"),
    Rule("EPL-2.0", "weak_copyleft", "Epl2Name"),
    *_build_rule_variants(_GNU_LICENSES, _GNU_FORMS),
    Rule("GPL-1.0-or-later", "copyleft", "GplName"),
    *_build_rule_variants(_CC_LICENSES, _CC_FORMS),
    Rule("CC0-1.0", "public_domain", "Cc0Name"),
    Rule("Unlicense", "public_domain", "UnlicenseGrant PublicDomain"),
    Rule("LicenseRef-PublicDomain", "public_domain", "PublicDomain"),
)

# Rules are applied in order, and each consumes the sentences it matches. Open licenses often start with
# "All rights reserved", so it only counts as proprietary if no earlier rule has consumed it.
RULES = (
    *(
        rule._replace(sentences=f"AllRightsReserved? Copyright? {rule.sentences}")
        for rule in _OPEN_RULES
    ),
    Rule("LicenseRef-AllRightsReserved", "proprietary", "AllRightsReserved"),
)
