"""Test license detection on common license statements and on similar text that declares no license."""

import pytest

from tests.llm.corpus import make_documents_df, collect_ordered_by_id, generate_text
from tillroll.llm import queries
from tillroll.llm.license_rules import SENTENCE_PATTERNS, Rule
from tillroll.llm.licenses import scan_licenses
from tillroll.settings import SettingError

BSD_2 = """/* Copyright (c) 2020 A. N. Example. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
ENDORSEMENT = """ * 3. Neither the name of the copyright holder nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior written permission."""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to use it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies of the Software."
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 2 of the License."""

CASES = {
    BSD_2: (["BSD-2-Clause"], "permissive"),
    BSD_2 + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + " " + MIT_GRANT: ([], "unclear"),
    MIT_GRANT + "It must not be sold. " + MIT_NOTICE: ([], "unclear"),
    GPL_HEADER: (["GPL-2.0"], "copyleft"),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: LGPL-2.1-only\n// SPDX-License-Identifier: ISC\nx": (
        ["LGPL-2.1", "ISC"],
        "copyleft",
    ),
    "RELEASED UNDER THE MIT LICENCE. Licensed under CC BY-NC-SA 4.0.": (
        ["MIT", "CC-BY-NC-SA"],
        "non_commercial",
    ),
    "Text is available under the Creative Commons Attribution-ShareAlike License.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    f"{generate_text(1, 30_000)}\nLicensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "All rights reserved. Have fun. All rights reserved.": (
        ["All-Rights-Reserved"],
        "reserved",
    ),
    "This work is dedicated to the public domain.": (
        ["Public-Domain"],
        "public_domain",
    ),
    "This file is not licensed under the GPL.": ([], "unclear"),
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": (["MIT", "GPL-3.0"], "copyleft"),
    "SPDX-License-Identifier: (GPL-2.0-or-later OR Apache-2.0)": (
        ["GPL-2.0", "Apache-2.0"],
        "copyleft",
    ),
    "Licensed under the MIT, ISC and/or the LGPL licenses.": (
        ["MIT", "ISC", "LGPL"],
        "copyleft",
    ),
    "Released under the MIT License\nImages licensed under CC BY-NC 4.0": (
        ["MIT", "CC-BY-NC"],
        "non_commercial",
    ),
    "Licensed under the GNU General Public License (GPL), version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "name: demo\nLicense: MIT\n# licence: CC-BY-ND-4.0": (
        ["MIT", "CC-BY-ND"],
        "no_derivatives",
    ),
    "This file is not licensed under the GPL or the MIT license.": ([], "unclear"),
    "All rights reserved, MIT Press.": (["All-Rights-Reserved"], "reserved"),
    "Released under the ISC license by a school and MIT.": (["ISC"], "permissive"),
    "This content is subject to CC BY-NC 4.0.": (["CC-BY-NC"], "non_commercial"),
    "You may use and modify it under the terms of the GNU GPL v3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Prices are subject to change, and we may modify it under pressure.": ([], "none"),
    "Where to get a parking license: MIT campus office.": ([], "none"),
    "She studied at MIT and has a driving license.": ([], "none"),
}


def test_detects_licenses_from_sentence_sequences(spark):
    actual = collect_ordered_by_id(
        scan_licenses(make_documents_df(spark, CASES)), "licenses", "terms"
    )
    assert actual == list(CASES.values())


def test_keyword_prefilter_keeps_all_known_sentences(spark):
    grants = [
        f"{verb} under"
        for verb in ("licensed", "released", "distributed", "available", "published")
    ]
    negated_grants = [f"not {grant} anything" for grant in grants]
    grants += ["modify it under", "subject to", "SPDX-License-Identifier:"]
    license_names = """Apache-2 MIT ISC BSD-2-Clause BSD-3-Clause MPL-2 AGPL-3 LGPL-3 LGPL-2.1 LGPL GPL-3 GPL-2 GPL
        CC-BY-NC-SA CC-BY-NC-ND CC-BY-NC CC-BY-SA CC-BY-ND CC-BY CC0 Unlicense"""
    texts = [
        *negated_grants,
        *(f"{grant} {name}" for grant in grants for name in license_names.split()),
        *(
            pattern
            for pattern in SENTENCE_PATTERNS.values()
            if pattern.replace(" ", "").isalpha()
        ),
        *(
            f"{verb} the public domain"
            for verb in ("released into", "dedicated to", "placed in", "work is in")
        ),
        "free and unencumbered software released into the public domain",
        "permission to use, copy, modify and distribute this software for any purpose with or without fee",
        "all rights reserved",
    ]
    docs = make_documents_df(spark, texts)
    columns = ("license_sentences", "licenses", "terms")
    unfiltered = collect_ordered_by_id(scan_licenses(docs, keywords=""), *columns)
    assert all(matched_sentences for matched_sentences, *_ in unfiltered)
    assert {
        name for matched_sentences, *_ in unfiltered for name in matched_sentences
    } == set(SENTENCE_PATTERNS)
    assert collect_ordered_by_id(scan_licenses(docs), *columns) == unfiltered


def test_supports_custom_sentence_patterns_and_rules(spark):
    docs = make_documents_df(spark, ["Share it. Share alike!"])
    patterns = {"share": r"^share it$", "alike": "share alike"}
    result_df = scan_licenses(
        docs, patterns, [Rule("House", "copyleft", "share alike")], "share"
    )
    assert collect_ordered_by_id(result_df, "licenses", "license_sentences") == [
        (["House"], ["share", "alike"])
    ]
    with pytest.raises(SettingError, match="unheard"):
        scan_licenses(docs, patterns, [Rule("House", "copyleft", "unheard")])


def test_detects_all_sample_licenses_without_false_positives(spark, sample_dir):
    license_by_keyword = {
        "mit license": "MIT",
        "apache license": "Apache-2.0",
        "public license": "GPL-3.0",
        "by-nc": "CC-BY-NC",
    }
    docs = queries.read_table(spark, sample_dir, "documents")
    rows = queries.license_findings(spark, sample_dir).join(docs, "doc_id").collect()
    assert any(row.licenses for row in rows)
    for row in rows:
        expected = {
            name
            for keyword, name in license_by_keyword.items()
            if keyword in row.text.lower()
        }
        assert set(row.licenses.split(", ")) - {"", "All-Rights-Reserved"} == expected
