import re

from feedtrace.llm.licence_rules import RULES, SENTENCE_PATTERNS
from feedtrace.llm.licences import scan_licences
from feedtrace.llm.queries import query_document_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_rows,
    collect_tuples,
)

# The copyright holders in these notices are fictional.
BSD = [
    "Copyright (c) 2001 Example Works. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright\n *    notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. No name may be used to endorse or promote products derived from this software without prior permission.",
]
MIT = """# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software. The above copyright notice and this permission
# notice shall be included in all copies. THE SOFTWARE IS PROVIDED "AS IS"."""
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
Public License as published by the Free Software Foundation, either version {} of the License, or any later version."""
CASES = {
    "\n * ".join(BSD): ["BSD-3-Clause", "all-rights-reserved"],
    "\n".join(BSD[1:4]): ["BSD-2-Clause"],
    "\n".join(reversed(BSD[1:])): [],
    MIT: ["MIT"],
    GNU.format("", "2"): ["GPL-2.0"],
    GNU.format("Lesser ", "2.1"): ["LGPL-2.1"],
    GNU.format("Affero ", "3"): ["AGPL-3.0"],
    "int x;\n// SPDX-License-Identifier: GPL-3.0-or-later\nint y;": ["GPL-3.0"],
    "Distributed under the GPLv2": ["GPL-2.0"],
    "Available under the GPL.": ["GPL"],
    "Dual licenced under the MIT or Apache-2.0 licence": ["Apache-2.0", "MIT"],
    "a | b |\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.": [
        "CC-BY-NC-4.0",
        "MIT",
    ],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": [
        "CC-BY-NC-SA-3.0"
    ],
    "Title\nLicense: CC BY 4.0": ["CC-BY-4.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "This text is not released under the MIT License. All rights\nreserved.": [
        "all-rights-reserved"
    ],
    "She studied at MIT and read about the GNU General Public License, version 3.": [],
    "Words and under. " * 20_000
    + "This work is in the public domain.": ["public-domain"],
} | {text: [] for text in EDGE_CASE_TEXTS}


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {
        name for rule in RULES for name in rule.sentences
    } == SENTENCE_PATTERNS.keys()


def test_detects_licence_notices_and_handles_edge_cases(spark):
    rows = [*enumerate(CASES), (3, MIT), (None, MIT)]
    actual_df = scan_licences(make_documents_df(spark, rows))
    expected = [
        (doc_id, next(iter(CASES[text]), None), CASES[text]) for doc_id, text in rows
    ]
    assert collect_tuples(actual_df, "doc_id", "license", "licenses") == sorted(
        expected, key=repr
    )


def test_empty_input(spark):
    assert scan_licences(make_documents_df(spark, [])).count() == 0


def test_query_detects_sample_licences_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    licence_by_phrase = {
        "MIT L": "MIT",
        "Apache L": "Apache-2.0",
        "GNU Gen": "GPL-3.0",
        "CC BY": "CC-BY-NC-4.0",
    }
    licence_by_phrase["All rights"] = "all-rights-reserved"
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    report_df = query_document_licences(spark, sample_dir)
    actual = {
        row.doc_id: set(row.licenses.split(";")) - {""} for row in report_df.collect()
    }
    assert actual == {
        doc_id: {
            licence_by_phrase[phrase]
            for phrase in re.findall("|".join(licence_by_phrase), text)
        }
        for doc_id, text in texts.items()
    }
    assert not re.search(
        "Python|Arrow|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
