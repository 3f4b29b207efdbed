"""Test licence detection on synthetic notices built from standard licence wording."""

import re

import pytest
from pyspark.sql.functions import lit

from farflung.frames import create_small_dataframe
from farflung.llm import licences, queries
from farflung.llm.licence_rules import RULES, SENTENCE_PATTERNS, LicenceRule
from farflung.llm.licences import scan_licences
from tests.llm import plainly

BSD = """/* Copyright (c) 2001 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without modification, are
 * permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary
 *    form must reproduce the above copyright notice.
"""
ADVERTISING_CLAUSE = """ * 3. All advertising materials mentioning features or use of this software
 *    must display the following acknowledgement: Made by Nobody.
"""
NON_ENDORSEMENT_CLAUSE = """ * 4. The name of Nobody may not be used to endorse or promote products derived from
 *    this software without specific prior written permission.
 * IN NO EVENT SHALL NOBODY BE LIABLE FOR ANY DAMAGES. */"""
MIT = "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy of this.\n"
ATTRIBUTION_CLAUSE = (
    "The above copyright notice and this permission notice shall be included. "
)
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE_TEMPLATE = """You can redistribute it under the terms of the GNU {} Public License as published by
the Free Software Foundation; either version {} of the License, or (at your option) any later
version. You should have received a copy of the GNU General Public License."""

NOTICES = {
    BSD: ["BSD-2-Clause"],
    BSD + NON_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD + ADVERTISING_CLAUSE + NON_ENDORSEMENT_CLAUSE: ["BSD-4-Clause"],
    NON_ENDORSEMENT_CLAUSE + "\n\n" + BSD: ["BSD-2-Clause"],
    BSD + NON_ENDORSEMENT_CLAUSE + "\n\n" + BSD: ["BSD-2-Clause", "BSD-3-Clause"],
    "Under the 2-clause BSD license. Parts: New BSD Licence.": [
        "BSD-2-Clause",
        "BSD-3-Clause",
    ],
    MIT + ATTRIBUTION_CLAUSE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT + WARRANTY_DISCLAIMER: ["MIT-0"],
    "a | b |\nReleased under the MIT License.": ["MIT"],
    "SPDX-License-Identifier: MIT": ["MIT"],
    "SPDX-License-Identifier: GPL-2.0-or-later OR Apache-2.0": [
        "Apache-2.0",
        "GPL-2.0-or-later",
    ],
    "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "Licensed under either of Apache License, Version 2.0 or MIT license.": [
        "Apache-2.0",
        "MIT",
    ],
    "Licensed under the Apache License, Version 2.0; you may not use it except in compliance. "
    "You may obtain a copy of the License at a site. "
    "See the License for the specific language governing permissions.": ["Apache-2.0"],
    "Permission to use, copy, modify, and/or distribute this software for any purpose": [
        "ISC"
    ],
    "ISC License": ["ISC"],
    "Offered under the MIT No Attribution License.": ["MIT-0"],
    "Licensed under MIT, no attribution in the interface needed.": ["MIT"],
    "Parts keep the original BSD license.": ["BSD-4-Clause"],
    "Comes with the zlib/libpng license.": ["Zlib"],
    "Dual-licensed under MIT or the Unlicense.": ["MIT", "Unlicense"],
    "License: GPLv3+": ["GPL-3.0-or-later"],
    "Permission is granted to anyone to use this software for any purpose: "
    "1. The origin of this software must not be misrepresented.": ["Zlib"],
    "Subject to the Mozilla Public License, v. 2.0. Or not.": ["MPL-2.0"],
    "Available under the Eclipse Public License 2.0": ["EPL-2.0"],
    GNU_NOTICE_TEMPLATE.format("General", 2): ["GPL-2.0-or-later"],
    GNU_NOTICE_TEMPLATE.format("Lesser General", 2.1): ["LGPL-2.1-or-later"],
    GNU_NOTICE_TEMPLATE.format("Affero General", 3): ["AGPL-3.0-or-later"],
    "Distributed under LGPLv3.": ["LGPL-3.0-only"],
    "Licensed under version 3 of the GNU General Public License.": ["GPL-3.0-only"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": [
        "CC-BY-NC-SA-4.0"
    ],
    "Text: CC BY-SA 3.0. Photos: CC BY-ND. Maps: CC-BY 4.0.": [
        "CC-BY-4.0",
        "CC-BY-ND",
        "CC-BY-SA-3.0",
    ],
    "CC BY-NC-ND 4.0": ["CC-BY-NC-ND-4.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Marked with CC0 1.0.": ["CC0-1.0"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "This work is in the public domain.": ["LicenseRef-Public-Domain"],
    "© 2020 Nobody. ALL RIGHTS RESERVED!": ["LicenseRef-All-Rights-Reserved"],
    "This is not licensed under the MIT License but under the GPL v2.": [
        "GPL-2.0-only"
    ],
    "They studied at Harvard and MIT, and hold a driving licence.": [],
    "Ein Hund mit Leine.": [],
    "Released under MIT.": ["MIT"],
    "Available under Apache 2.0.": ["Apache-2.0"],
    "Distributed under the terms of MPL-2.0.": ["MPL-2.0"],
    "Released under BSD-3-Clause.": ["BSD-3-Clause"],
    "(c) 2020 Nobody. All rights reserved. Offered under ISC.": ["ISC"],
    "Photos: CC\n * BY-NC 4.0": ["CC-BY-NC-4.0"],
    "They joined Harvard in 2004 and MIT in 2008.": [],
    "Under GPLv2. Runs on Apache 2.4 or later.": ["GPL-2.0-only"],
}

# Minimal phrases matching each sentence pattern, separated by "|".
MINIMAL_MATCHES = {
    "copyright": "copyright 2020|(c) 2020|© 2020",
    "rights_reserved": "all rights reserved",
    "mit_named": "mit licence|under mit|2 or mit",
    "mit0_named": "mit 0 license|under mit 0",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice shall be included",
    "isc_named": "isc license|under isc",
    "isc_grant": "permission to use copy modify and distribute this software for any",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "use of this software must display the following acknowledgment",
    "bsd_endorsing": "to endorse or promote products derived from this software without specific"
    " prior written permission",
    "bsd2_named": "bsd 2 clause|2 clause bsd|simplified bsd license",
    "bsd3_named": "bsd 3 clause|3 clause bsd|new bsd license",
    "bsd4_named": "bsd 4 clause|4 clause bsd|original bsd license",
    "zlib_named": "zlib license|under zlib",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "apache2_named": "apache license 2|under apache 2|under apachev2|apache2 license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_terms": "see the license for the specific language governing permissions",
    "mpl2_named": "mozilla public license 2|under mpl 2|under mpl2|under mplv2|under mplversion 2",
    "epl2_named": "eclipse public license 2|under epl 2|under epl2|under eplv2",
    "gpl2_named": "gpl2|general public license 2|version 2 of the gpl",
    "gpl3_named": "gpl3",
    "lgpl21_named": "lgpl2.1",
    "lgpl3_named": "lgpl3",
    "agpl3_named": "agpl3",
    "or_later": "license or later|gpl2+|under mpl 2 or later",
    "gnu_copy": "see the gnu general public license",
    "cc_by_nc_sa": "cc by nc sa",
    "cc_by_nc_nd": "cc by nc nd",
    "cc_by_nc": "cc by nc",
    "cc_by_sa": "cc by sa",
    "cc_by_nd": "cc by nd",
    "cc_by": "cc by|creative commons attribution",
    "cc_3": "cc by 3.0|cc attribution 3.0|commons by 3.0",
    "cc_4": "cc by 4.0|cc attribution 4.0|commons by 4.0",
    "cc0": "cc0|creative commons zero",
    "unlicense_named": "under unlicense",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "public_domain": "is in the public domain",
    "no_warranty": "without warranty|disclaims all warranties|implied warranty",
    "no_liability": "be liable for any|be held liable for any",
    "unknown": "licence|(c)|redistribute|gpl|not released under it|never distributed under it",
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = scan_licences(
        create_small_dataframe(spark, zip(NOTICES), "text string")
    ).collect()
    return {row.text: row for row in rows}


@pytest.mark.parametrize("notice", NOTICES, ids=range(len(NOTICES)))
def test_detects_licences_in_notice(scanned, notice):
    assert scanned[notice].licences == NOTICES[notice]


def test_all_patterns_are_matched_and_rules_reference_known_patterns(scanned):
    matched_ids = {name for row in scanned.values() for name in row.sentence_ids}
    assert matched_ids == {*SENTENCE_PATTERNS, "unknown"}
    referenced_ids = {
        name
        for rule in RULES
        for name in rule.sequence.replace("|", " ").replace("?", "").split()
    }
    assert referenced_ids <= set(SENTENCE_PATTERNS)


def test_detects_every_licence_by_spdx_tag(spark):
    tags = {
        rule.licence: rule.licence for rule in RULES if "LicenseRef" not in rule.licence
    }
    tags |= {"GPL-2.0+": "GPL-2.0-or-later", "LGPL-2.1+": "LGPL-2.1-or-later"}
    rows = [(tag, f"// SPDX-License-Identifier: {tag}\nint main;") for tag in tags]
    actual = scan_licences(
        create_small_dataframe(spark, rows, "tag string, text string")
    ).collect()
    assert {
        row.tag: row.licences for row in actual if row.licences != [tags[row.tag]]
    } == {}


def test_legal_keyword_prefilter_drops_no_matches(spark, monkeypatch):
    rows = [
        (name, phrase.upper().replace(" ", separator))
        for name in (*SENTENCE_PATTERNS, "unknown")
        for phrase in MINIMAL_MATCHES[name].split("|")
        for separator in (" ", "-", "_", "\n * ", "\N{NO-BREAK SPACE}")
    ]
    docs_df = create_small_dataframe(
        spark, [*rows, (None, "Python 3 or later")], "name string, text string"
    )
    actual = scan_licences(docs_df).collect()
    monkeypatch.setattr(licences, "_is_legal", lambda text: lit(True))

    assert [
        row.text for row in actual if row.name and row.name not in row.sentence_ids
    ] == []
    assert actual == scan_licences(docs_df).collect()


def test_custom_patterns_do_not_require_legal_keywords(spark):
    docs_df = create_small_dataframe(
        spark, [("If we meet, buy me a beer.",)], "text string"
    )
    rules = [LicenceRule("Beerware", "permissive", "beer")]
    result_df = scan_licences(docs_df, sentences={"beer": "buy me a beer"}, rules=rules)
    assert result_df.first().licences == ["Beerware"]


def test_edge_case_rows_and_categories(spark):
    dual_licensed = "Some words. " * 100_000 + "Code: MIT License. Text: CC BY-NC 4.0."
    texts = [None, "", "Ask us for a licence.", dual_licensed, dual_licensed]
    docs_df = create_small_dataframe(
        spark,
        [(None, text, 1, 2) for text in texts],
        "id int, text string, licences int, row int",
    )
    assert scan_licences(docs_df).drop("id", "text").collect() == [
        *[(2, [], [], "none")] * 2,
        (2, ["unknown"], [], "unknown"),
        *[
            (
                2,
                ["mit_named", "cc_by_nc", "cc_4"],
                ["CC-BY-NC-4.0", "MIT"],
                "non-commercial",
            )
        ]
        * 2,
    ]
    assert scan_licences(docs_df.limit(0)).collect() == []


def test_sample_documents_are_scanned_without_python_udfs_or_shuffles(
    spark, datasets, capsys
):
    markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0-only": "General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    docs = plainly.table(datasets["medium"], "documents", "doc_id", "text")
    result_df = queries.document_licences(spark, datasets["medium"])
    result_df.explain()

    assert not re.search("Python|Exchange", capsys.readouterr().out)
    assert [row[:2] for row in result_df.collect()] == [
        (doc_id, [name for name, marker in markers.items() if marker in text])
        for doc_id, text in docs
    ]
