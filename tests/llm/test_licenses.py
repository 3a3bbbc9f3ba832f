"""Test the license classifier on held-out examples."""

from lapledger.llm.licenses import scan_licenses, fit_default_classifier
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

HELD_OUT_EXAMPLES = {
    "This library is provided under the Apache Licence 2.0, without warranty.": "apache",
    "Our code carries the MIT license, so do as you like.": "mit",
    "Permission is hereby granted, free of charge, to anyone obtaining a copy of this software and its files": "mit",
    "Covered by a BSD 3-clause license (see COPYING).": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License.": "mpl",
    "You should have received a copy of the GNU General Public License along with this program.": "gpl",
    "See the GNU Lesser General Public License for more details.": "lgpl",
    "The server is offered under the GNU Affero General Public License v3.": "agpl",
    "Photo: a volunteer, CC BY 2.0": "cc-by",
    "Content on this wiki is shared under CC BY-SA 3.0 unless noted.": "cc-by-sa",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "The maps come with a Creative Commons Attribution-NoDerivatives 4.0 license.": "cc-by-nd",
    "Data set waived under CC0 1.0.": "public-domain",
    "© 2021 Example Press. ALL RIGHTS RESERVED": "proprietary",
    f"{generate_text(1, 150)}. Released under the MIT License. {generate_text(2, 150)}": "mit",
    "Licensed under the Example Corporation Community License.": None,
    "Fishing here needs a licence, and the general public must keep off the pier.": None,
    "They fought for equal rights.": None,
    "The MIT campus has a licensed cafeteria.": None,
    "Copyright lasts for seventy years.": None,
}


def test_classifies_held_out_notices_without_false_positives(spark):
    rows = make_documents(
        f"{generate_text(n, 20)}\n{notice}\n{generate_text(~n, 20)}"
        for n, notice in enumerate(HELD_OUT_EXAMPLES)
    )
    multi_license_doc = make_document(
        None, "All rights reserved.\n\nThe code samples are released under MIT."
    )
    docs = create_documents_df(
        spark,
        [*rows, multi_license_doc, multi_license_doc, *make_edge_case_documents()],
    )
    result = scan_licenses(docs, fit_default_classifier(docs)).collect()

    rows_by_id = {row.doc_id: row for row in result}
    label_pairs = [
        (rows_by_id[n].licenses, [family] if family else [])
        for n, family in enumerate(HELD_OUT_EXAMPLES.values())
    ]
    assert sum(
        predicted == expected for predicted, expected in label_pairs
    ) >= 0.9 * len(HELD_OUT_EXAMPLES), label_pairs
    assert [
        (predicted, expected)
        for predicted, expected in label_pairs
        if predicted not in ([], expected)
    ] == []
    assert all(
        [notice.paragraph_no for notice in rows_by_id[n].notices] == [1]
        for n in range(len(HELD_OUT_EXAMPLES))
    )
    assert [row.licenses for row in result if row.text == multi_license_doc[1]] == [
        ["mit", "proprietary"]
    ] * 2
    assert sum(row.notices == row.licenses == [] for row in result) == len(
        make_edge_case_documents()
    )
