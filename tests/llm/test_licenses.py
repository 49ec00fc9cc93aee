"""Tests for licence detection on wordings not seen in training. All notices are synthetic."""

import pytest

from shelfword.llm import queries
from shelfword.llm.licenses import fit_license_model, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    create_documents_df,
    generate_prose,
    read_stored_rows,
)
from tests.support import to_dicts

NOTICES = {
    "Our library is open source, offered under the MIT license.": ("mit", "MIT"),
    "# SPDX-License-Identifier: Apache-2.0": ("apache", "Apache-2.0"),
    "Distributed under the GNU Lesser General Public License, version 2.1.": (
        "lgpl",
        "LGPL-2.1",
    ),
    "The server is licensed under the GNU Affero General Public License.": (
        "agpl",
        "AGPL",
    ),
    "This tool is free software; you can redistribute it and/or\nmodify it under the terms of the "
    "GNU General Public License\nas published by the Free Software Foundation; either version 2\n"
    "of the License, or (at your option) any later version.": ("gpl", "GPL-2.0"),
    "Photos are available under CC BY-SA 3.0.": ("cc-by-sa", "CC-BY-SA-3.0"),
    "Under a Creative Commons Attribution 4.0 International License.": (
        "cc-by",
        "CC-BY-4.0",
    ),
    "LICENSED UNDER CC BY-NC-ND 4.0": ("cc-by-nc", "CC-BY-NC-ND-4.0"),
    "© 2024 Example Ltd. All rights reserved.": ("proprietary", "All-Rights-Reserved"),
    "Licensed under the Frobnitz Community License, Version 7.": ("unknown", None),
    "The Apache people lived here, and he works at MIT.": ("none", None),
    "You need a fishing license for this lake.": ("none", None),
    "Her license was in the glove box.": ("none", None),
}
LICENSE_FAMILY_BY_LINE = {
    "MIT License": "mit",
    "Apache License": "apache",
    "General Public License": "gpl",
    "CC BY-NC": "cc-by-nc",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(
        create_documents_df(spark, [(n, generate_prose(50, n)) for n in range(200)])
    )


def test_classifies_notices_by_license_family_and_id(spark, model):
    rows = to_dicts(
        scan_licenses(create_documents_df(spark, enumerate(NOTICES)), model)
    )
    assert {row["text"]: (row["family"], row["license_id"]) for row in rows} == NOTICES


def test_license_takes_precedence_over_reserved_rights_and_both_spans_are_reported(
    spark, model
):
    notices = ["All rights reserved.", "Released under the MIT License."]
    text = f"🔥.\n{notices[0]}\n\n{LONG_TEXT}\n{notices[1]}"
    (row,) = to_dicts(scan_licenses(create_documents_df(spark, [(1, text)]), model))
    assert [
        text[finding["start"] : finding["end"]] for finding in row["findings"]
    ] == notices
    assert row["family"] == "mit" and row["probability"] > 0.9


@pytest.mark.parametrize("corpus", ["small_dir", "medium_dir", "large_dir"])
def test_detects_all_corpus_licenses_without_false_positives(spark, request, corpus):
    folder = request.getfixturevalue(corpus)
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(folder, "documents")
    }
    for row in to_dicts(queries.license_notices(spark, folder)):
        expected = {
            family
            for line, family in LICENSE_FAMILY_BY_LINE.items()
            if line in texts[row["doc_id"]]
        }
        assert {finding["family"] for finding in row["findings"]} == expected
