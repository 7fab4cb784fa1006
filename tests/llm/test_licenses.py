"""Tests for license family classification on notices held out from training."""

import re
import textwrap
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ownershift.llm import queries
from ownershift.llm.license_notices import NOTICES
from ownershift.llm.licenses import CLASSES, scan_licenses, train_license_model
from ownershift.llm.logistic import fit_logistic, softmax
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_as_dict, collect_rows, read_stored_rows

# These notices, names and companies are synthetic test data.
HELD_OUT = {
    '# Licensed under the Apache License, Version 2.0 (the "License");': "apache",
    "Our parser is released under the MIT licence, so enjoy.": "mit",
    "// SPDX-License-Identifier: BSD-2-Clause": "bsd",
    "The tool is distributed under the GNU General Public License, version 2.": "gpl",
    "It is licensed under the GNU Lesser General Public License, version 3.": "lgpl",
    "RELEASED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE": "agpl",
    "Photo by Example Studio, licensed under CC BY 2.0": "cc-by",
    "Maps are available under CC BY-SA 3.0.": "cc-by-sa",
    "This dataset is licensed under CC-BY-NC-4.0": "cc-by-nc",
    "Copyright 2031 Example Ltd. All Rights Reserved": "proprietary",
    "This work is licensed under the Frobnicator Community License.": "unknown",
    "SPDX-License-Identifier: Frob-2.1": "unknown",
    "My fishing license ran out, and the lake is reserved for the public.": "none",
    "mit " * 200: "none",
    "The Apache helicopter flew under the bridge.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        documents(spark, [(n, generate_text(n, 100)) for n in range(300)])
    )


def test_classifies_held_out_notices(spark, model):
    texts = [
        f"{generate_text(n, 50)}\n{notice}\n{generate_text(-n, 9)}"
        for n, notice in enumerate(HELD_OUT)
    ]
    rows = (
        scan_licenses(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(HELD_OUT, (row.license for row in rows))) == HELD_OUT


def test_detects_notice_at_any_offset_in_long_paragraph(spark, model):
    texts = [
        f"{generate_text(n, n)} Released under the MIT License. {generate_text(-n, 300)}"
        for n in range(90)
    ]
    result_df = scan_licenses(documents(spark, enumerate(texts)), model)
    assert {tuple(row.families) for row in result_df.collect()} == {("mit",)}


@pytest.mark.parametrize("family", ["bsd", "mit", "isc", "gpl", "lgpl", "agpl"])
def test_detects_hard_wrapped_notice(model, family):
    # These headers and their copyright holder are synthetic test data.
    texts = [
        separator.join(
            [
                generate_text(n, n),
                "Copyright 2031 Example Ltd.",
                *lines,
                generate_text(-n, 50),
            ]
        )
        for width, separator in ((25, "\n"), (40, "\r\n"), (55, "\n * "), (70, "\n# "))
        for lines in [textwrap.wrap(NOTICES[family][-1], width)]
        for n in range(40)
    ]
    findings = model.findings(pa.array(texts), 0.6, 0.6)
    assert [doc_findings.keys() - {"unknown"} for doc_findings in findings] == [
        {family}
    ] * len(texts)


def test_blank_line_ends_paragraph(model):
    lines = textwrap.wrap(NOTICES["bsd"][-1], 50)
    findings = model.findings(
        pa.array([separator.join(lines) for separator in ("\n", "\r\n \r\n")]), 0.6, 0.6
    )
    assert list(map(list, findings)) == [["bsd"], []]


def test_notice_truncated_by_window_does_not_match_related_family(model):
    notices = {
        "It is licensed under the GNU Lesser General Public License, version 3.": {
            "lgpl"
        },
        "https://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa"},
        "Released under the MIT License.\nLicensed under the Apache License.": {
            "apache",
            "mit",
        },
        "The tool is distributed under the GNU General Public License, version 2.\n"
        "It is licensed under the GNU Lesser General Public License, version 2.1.": {
            "gpl",
            "lgpl",
        },
    }
    for notice, families in notices.items():
        texts = pa.array(
            [
                f"{generate_text(n, n)}\n{notice}\n{generate_text(-n, 50)}"
                for n in range(60)
            ]
        )
        findings = model.findings(texts, 0.6, 0.6)
        assert [doc_findings.keys() - {"unknown"} for doc_findings in findings] == [
            families
        ] * len(texts)


def test_prediction_requires_template_match(model):
    mit_biased_model = replace(
        model, bias=model.bias + 1000 * (np.array(CLASSES) == "mit")
    )
    notices = (
        f"This work is licensed under the {name} License." for name in ("MIT", "Frob")
    )
    findings = mit_biased_model.findings(
        pa.array([*notices, "Nothing legal here."]), 0.6, 0.6
    )
    assert list(map(list, findings)) == [["mit"], ["unknown"], []]


def test_related_family_name_does_not_confirm_prediction(model):
    agpl_biased_model = replace(
        model, bias=model.bias + 1000 * (np.array(CLASSES) == "agpl")
    )
    notices = [
        f"The {name} General Public License, version 3"
        for name in ("GNU Affero", "GNU")
    ]
    findings = agpl_biased_model.findings(pa.array(notices), 0.6, 0.6)
    assert list(map(list, findings)) == [["agpl"], ["unknown"]]


def test_license_grant_takes_precedence_over_all_rights_reserved(spark, model):
    text = "All rights reserved.\nDistributed under the BSD License."
    row = scan_licenses(documents(spark, [(1, text)]), model).first()
    assert (row.license, row.families, row.similarity) == (
        "bsd",
        ["bsd", "proprietary"],
        1,
    )


def test_probabilities_are_calibrated_on_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2, 4000)
    labels = features ^ (rng.random(4000) < 0.2)
    weights, bias = fit_logistic(list(features[:, None]), labels, features=2, classes=2)
    assert softmax(weights + bias).diagonal() == pytest.approx([0.8, 0.8], abs=0.05)


def test_edge_case_rows_have_no_license(spark):
    docs = create_edge_case_documents(spark)
    rows = collect_rows(scan_licenses(docs, train_license_model(docs)))
    actual = [
        (row["license"], row["probability"], row["families"], row["row"])
        for row in rows
    ]
    assert actual == [("none", None, [], "own row")] * len(EDGE_CASE_ROWS)


def test_scans_texts_without_words(spark, model):
    result_df = scan_licenses(documents(spark, [(1, None), (2, "\n!")]), model)
    assert collect_as_dict(result_df, "doc_id", "license") == {1: "none", 2: "none"}


def test_query_finds_documents_with_license_mentions(spark, sample_dir):
    families_by_doc = collect_as_dict(
        queries.license_scan(spark, sample_dir), "doc_id", "families"
    )
    docs = read_stored_rows(sample_dir, "documents")
    expected_ids = {
        row["doc_id"] for row in docs if re.search("icense|rights res", row["text"])
    }
    assert (
        expected_ids
        and {doc_id for doc_id, families in families_by_doc.items() if families}
        == expected_ids
    )
