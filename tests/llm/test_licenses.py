"""Test license detection on synthetic notices built around real license wording."""

import pandas as pd
import pytest

from gangway.llm.license_catalog import (
    GAP,
    RESTRICTED,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_GRANT,
    Rule,
)
from gangway.llm.licenses import LicenseCatalog, with_licenses
from gangway.llm.queries import scan_licenses
from tests.helpers import get_query_plan, values
from tests.llm.texts import EDGE_CASE_TEXTS, long_text, add_conflicting_columns

BSD = """/*
 * Copyright (c) 2001 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or
 * without modification, are permitted provided that these conditions are met:
 * 1. Redistributions of source code must retain the above
 *    copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example nor those of its contributors may be used to
 *    endorse or promote products derived from this software without permission.
"""
MIT_PERMISSION = """# Permission is hereby granted, free of charge, to any
# person obtaining a copy. """
MIT_NOTICE = """The above copyright notice and this permission notice
shall be included in all copies. """
GPL = """You can redistribute it and/or modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2 of the License"""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. Unless agreed to in writing, software distributed
under the License is distributed on an "AS IS" BASIS."""
OTHER_LICENCES = (
    "\n\nParts may be distributed under a different license. All rights reserved.\n\n"
)
APACHE_TEXT = f"""Apache License\nVersion 2.0, January 2004{OTHER_LICENCES}Claims arise by reason
of your accepting any such warranty or additional liability.\n\nEND OF TERMS AND CONDITIONS\n\n"""
GPL_TEXT = f"""GNU GENERAL PUBLIC LICENSE
Version 2, June 1991{OTHER_LICENCES}END OF TERMS AND CONDITIONS\n\n"""
GPL_SAMPLE = f"""Attach it to most effectively convey the exclusion of warranty. {GPL}, or any later
version. It is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."""
LGPL_TEXT = "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n"
ISC_PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
ISC_NOTICE = (
    "the above copyright notice and this permission notice appear in all copies."
)

CASES = {
    APACHE_HEADER: ["Apache-2.0"],
    APACHE_TEXT: ["Apache-2.0"],
    APACHE_TEXT
    + APACHE_HEADER
    + OTHER_LICENCES: ["all-rights-reserved", "unknown", "Apache-2.0"],
    GPL_TEXT + GPL_SAMPLE: ["GPL-2.0"],
    f"{LGPL_TEXT}{BSD}\n{GPL_TEXT}": ["GPL-2.0", "LGPL-3.0", "BSD-2-Clause"],
    f"{GPL_TEXT}{MIT_PERMISSION}{MIT_NOTICE}{APACHE_TEXT}": [
        "GPL-2.0",
        "Apache-2.0",
        "MIT",
    ],
    f"{ISC_PERMISSION}.": ["0BSD"],
    f"{ISC_PERMISSION}, provided that {ISC_NOTICE}": ["ISC"],
    "Copies must be licensed under the terms of this License.": [],
    "It is available under a license from Example.": ["unknown"],
    BSD: ["BSD-2-Clause"],
    BSD + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_ENDORSEMENT_CLAUSE + BSD: ["BSD-2-Clause"],
    MIT_PERMISSION + MIT_NOTICE: ["MIT"],
    MIT_NOTICE + MIT_PERMISSION: ["unknown"],
    f"{GPL}.": ["GPL-2.0"],
    f"{GPL}, or (at your option) any later version.": ["GPL-2.0-or-later"],
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0. Read it.": [
        "MPL-2.0"
    ],
    "a | b\nRELEASED!! UNDER THE MIT LICENCE\nc | d": ["MIT"],
    "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
    "Licensed under CC BY-NC-SA.": ["CC-BY-NC-SA"],
    "Shared under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA-3.0"
    ],
    "Licensed under the Example Public Licence.": ["unknown"],
    "© 2020 Example\nAll rights reserved\nLicensed under the Apache License 2.0": [
        "Apache-2.0"
    ],
    "Released under the MIT License. Photos: all rights reserved.": [
        "all-rights-reserved",
        "MIT",
    ],
    "Licensed under ISC. Licensed under MIT. Licensed under ISC.": ["ISC", "MIT"],
    "This is not licensed under the MIT License.": [],
    "I have read the MIT License and renewed my driving licence.": [],
    "The prisoner was released under supervision.": [],
    "Copyright 2020 Example.": [],
}


@pytest.fixture(scope="module")
def scanned(documents_of):
    return {row.text: row for row in with_licenses(documents_of(CASES)).collect()}


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_from_sentence_sequence(scanned, text):
    assert scanned[text].licenses == CASES[text]


def test_matched_sentences_are_listed_in_text_order(scanned):
    copyright_sentences = ["copyright", "rights-reserved"]
    clauses = ["bsd-permission", "bsd-source", "bsd-binary"]
    assert scanned[BSD].license_sentences == copyright_sentences + clauses
    assert (scanned[BSD].license, scanned[BSD].license_terms) == (
        "BSD-2-Clause",
        "permissive",
    )


def test_rules_reference_only_known_sentences():
    referenced_names = {
        name.removesuffix("?") for rule in RULES for name in rule.sentences.split()
    }
    assert referenced_names == {*SENTENCE_PATTERNS, UNKNOWN_GRANT[0], GAP}


def test_edge_case_rows_and_license_at_end_of_long_text(documents_of):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_text()} licensed under GPLv3",
        "All rights reserved.\n" * 5000,
    ]
    df = add_conflicting_columns(
        documents_of(texts), "license", "licenses", "license_sentences"
    )
    assert values(with_licenses(df), "license", "license_terms", "licenses") == [
        *[(None, None, [])] * len(EDGE_CASE_TEXTS),
        ("GPL-3.0", "copyleft", ["GPL-3.0"]),
        ("all-rights-reserved", "reserved", ["all-rights-reserved"]),
    ]
    assert with_licenses(documents_of([])).collect() == []


def test_supports_custom_catalog(documents_of):
    rules = [Rule("Own", RESTRICTED, "staff")]
    catalog = LicenseCatalog({"staff": "staff (?:use )?only"}, rules, cues=["only"])
    df = documents_of(["For STAFF use only!", "Released under the MIT License."])
    assert values(with_licenses(df, catalog), "licenses") == [["Own"], []]


def test_job_detects_licenses_without_python_udf_or_shuffle(spark, medium_dir):
    license_by_phrase = {
        "All rights reserved.": "all-rights-reserved",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0",
        "Apache License, Version 2.0": "Apache-2.0",
        "MIT License": "MIT",
    }
    texts = (
        pd.read_parquet(f"{medium_dir}/documents.parquet").sort_values("doc_id").text
    )
    expected = [
        [name for phrase, name in license_by_phrase.items() if phrase in text]
        for text in texts
    ]
    result = scan_licenses(spark, medium_dir)
    assert any(expected) and values(result, "licenses") == expected
    assert "Exchange" not in get_query_plan(result) and "Python" not in get_query_plan(
        result
    )
