"""Test license detection on public license notices with fictitious copyright holders."""

from collections import Counter

from chartledger.llm import jobs
from chartledger.llm.license_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from chartledger.llm.licenses import scan_licenses
from tests.llm.builders import (
    make_dataframe,
    edge_case_documents,
    random_text,
    uses_python,
    with_placeholder_columns,
)

BSD_HEAD = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT = " * 3. No name may be used to endorse or promote products derived from this software.\n"
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software.

The above copyright notice and this permission notice shall be included in all copies.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""

CASES = {
    BSD_HEAD + BSD_SOURCE + BSD_BINARY: (["BSD-2-Clause"], "permissive"),
    BSD_HEAD
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD_HEAD
    + BSD_BINARY
    + BSD_SOURCE: (["LicenseRef-AllRightsReserved"], "proprietary"),
    GPL.format("General", 3): (["GPL-3.0-or-later"], "copyleft"),
    GPL.format("Lesser General", 2.1): (["LGPL-2.1-or-later"], "weak_copyleft"),
    MIT: (["MIT"], "permissive"),
    MIT.replace("\n\n", " This licence ends on Sundays. "): ([], "unknown"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Released under GPLv2": (["GPL-2.0-only"], "copyleft"),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "SPDX-License-Identifier: AGPL-3.0-or-later": (["AGPL-3.0-or-later"], "copyleft"),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 licence.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Released under the MIT Licence. Images: licensed under CC BY-NC 4.0.": (
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    "This text is in the public domain.": (
        ["LicenseRef-PublicDomain"],
        "public_domain",
    ),
    "ALL RIGHTS RESERVED": (["LicenseRef-AllRightsReserved"], "proprietary"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "They lost a driving licence at MIT.": ([], "unknown"),
    "Sie kam mit dem Zug.": ([], "none"),
    f"{random_text(1, 20_000)}\nReleased under the MIT License.\nReleased under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
}


def test_rules_reference_known_sentences_and_categories():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } == SENTENCE_PATTERNS.keys()
    assert {rule.category for rule in RULES} == set(CATEGORIES)


def test_detects_notices_by_sentence_sequence(spark):
    scanned_df = scan_licenses(make_dataframe(spark, enumerate(CASES)))
    rows = sorted(scanned_df.collect())
    assert [(row.licenses, row.license_category) for row in rows] == list(
        CASES.values()
    )
    assert rows[0].license_sentences == [
        "Copyright",
        "AllRightsReserved",
        "BsdPreamble",
        "BsdSource",
        "BsdBinary",
    ]
    assert not uses_python(scanned_df)


def test_detects_notices_without_legal_keywords_and_across_line_breaks(spark):
    cases = {
        "Released under MIT.": (["MIT"], "permissive"),
        "Distributed under Apache 2.0.": (["Apache-2.0"], "permissive"),
        "Available under MPL 2.0.": (["MPL-2.0"], "weak_copyleft"),
        "This text is in the public\ndomain.": (
            ["LicenseRef-PublicDomain"],
            "public_domain",
        ),
        " * This file is in the public\r\n * domain.": (
            ["LicenseRef-PublicDomain"],
            "public_domain",
        ),
        "# Its use is governed\n# by the EPL v2.": (["EPL-2.0"], "weak_copyleft"),
        "BSL-1.0": (["BSL-1.0"], "permissive"),
        "PSF 2": (["PSF-2.0"], "permissive"),
        "Not released under MIT.": ([], "none"),
        "Seats are available under the roof. Fares are subject to a rise by 3.0 percent.": (
            [],
            "none",
        ),
        "Released under GPLv2. It needs Python 3 or later.": (
            ["GPL-2.0-only"],
            "copyleft",
        ),
        MIT.replace("\n\n", " Dates are subject to change. "): (["MIT"], "permissive"),
    }
    rows = scan_licenses(make_dataframe(spark, enumerate(cases))).collect()
    assert {row.text: (row.licenses, row.license_category) for row in rows} == cases


def test_edge_case_documents_have_no_license(spark):
    scanned_df = scan_licenses(
        with_placeholder_columns(
            make_dataframe(spark, edge_case_documents()), "sequence", "row", "licenses"
        )
    )
    expected = Counter(
        repr((*document, "sequence", "row", [], "none", []))
        for document in edge_case_documents()
    )
    assert Counter(repr(tuple(row)) for row in scanned_df.collect()) == expected


def test_sample_licenses_match_embedded_notices(spark, sample_dir, sample_documents):
    notices = {
        "GPL-3.0-only": "licensed under the GNU General Public License, version 3",
        "LicenseRef-AllRightsReserved": "All rights reserved",
        "MIT": "Released under the MIT License",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    }
    texts = {doc["doc_id"]: doc["text"].lower() for doc in sample_documents}
    expected = {
        i: {name for name, notice in notices.items() if notice.lower() in text}
        for i, text in texts.items()
    }
    assert {
        row.doc_id: set(row.licenses)
        for row in jobs.license_scan(spark, sample_dir).collect()
    } == expected


def test_identifies_full_license_texts_by_title_not_template_notice(spark):
    verbatim_clause = (
        "\n\nCopyright (C) 2007 Free Software Foundation, Inc.\n"
        "Everyone is permitted to copy and distribute verbatim copies\nof this license document."
    )
    notice = (
        "\n\nYou can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    cases = {
        "Apache License\nVersion 2.0, January 2004\n\nTERMS AND CONDITIONS": [
            "Apache-2.0"
        ],
        f"GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007{verbatim_clause}": [
            "LGPL-3.0-only"
        ],
        f"GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991{verbatim_clause}": [
            "LGPL-2.0-only"
        ],
        f"GNU Free Documentation License\nVersion 1.3, 3 November 2008{verbatim_clause}": [
            "GFDL-1.3-only"
        ],
        f"Copyright (C) <year>  <name of author>{notice}": ["GPL-3.0-only"],
        f"Copyright (C) 2020 The authors{notice}": ["GPL-3.0-or-later"],
        f"{isc}hereby granted.\n\nTHE SOFTWARE IS PROVIDED AS IS.": ["0BSD"],
        f"{isc}hereby granted, provided that this notice appears.\n\nTHE SOFTWARE IS PROVIDED AS IS.": [
            "ISC"
        ],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "The contents of this file are subject to the Mozilla Public License Version 1.1.": [
            "MPL-1.1"
        ],
        "The talk was about the GNU General Public License, version 2, June 1991.": [],
    }
    rows = scan_licenses(make_dataframe(spark, list(enumerate(cases)))).collect()
    assert {row.text: row.licenses for row in rows} == cases
