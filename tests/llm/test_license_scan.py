import pytest
from hypothesis import HealthCheck, Phase, given, settings, strategies

from moraine.llm import jobs
from moraine.llm.definitions import BASE_LICENSE_PHRASES_SQL
from moraine.llm.license_scan import (
    CONFIDENCE,
    parse_rules,
    scan_licenses,
    load_standard_rules,
)
from tests.llm.support import (
    assert_matches_sql,
    collect_by_doc_id,
    make_document_table,
    documents,
    edge_case_texts,
    generate_prose,
    write_corpus,
)

# Synthetic license notices in standard wording, mapped to their expected labels.
LICENSE_NOTICE_CASES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Creative Commons Attribution-ShareAlike 3.0 Unported": ["cc-by-sa-3.0"],
    "see https://creativecommons.org/licenses/by-nc-nd/": ["cc-by-nc-nd"],
    "the GNU Lesser General Public License": ["lgpl"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "GNU General Public License as published by\n * the Free Software Foundation; either version 2": [
        "gpl-2.0-or-later"
    ],
    "SPDX-License-Identifier: LGPL-2.1": ["lgpl-2.1"],
    "Apache License, Version 2.0 or the MIT license": ["apache-2.0", "mit"],
    "# Permission is hereby granted, free of\n# charge, to any person obtaining a copy": [
        "mit"
    ],
    "a 3-clause BSD license": ["bsd-3-clause"],
    "Mozilla Public License, v. 2.0": ["mpl-2.0"],
    "© 2020 Exemple. Tous droits réservés.": ["copyright", "reserved"],
    "This is not licensed under the MIT License.": [],
    "Please CC by email; admit licensed drivers.": [],
}


def test_notices_get_most_specific_labels(spark):
    texts = [
        *LICENSE_NOTICE_CASES,
        *edge_case_texts(),
        f"{generate_prose(30_000)} All rights reserved",
    ]
    results = collect_by_doc_id(scan_licenses(documents(spark, texts)))
    assert {
        notice: results[doc_id]["labels"]
        for doc_id, notice in enumerate(LICENSE_NOTICE_CASES)
    } == LICENSE_NOTICE_CASES
    assert all(
        (row["score"] > 0) == bool(row["labels"]) and row["found"] == "extra"
        for row in results.values()
    )
    assert results[len(texts) - 1]["detections"][-1]["first_word"] == 30_000


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    rules = parse_rules("""
        name    outer   b  a b c
        name    inner   b  a b
        name    twin    b  a b c
        name    beside  c  c d
        hint    weaker  d  d e f
        hint    freed   f  f
        """)
    assert scan_licenses(documents(spark, ["a b c d e f"]), rules).first().labels == [
        "beside",
        "freed",
        "outer",
    ]


@pytest.mark.parametrize("first", range(0, len(load_standard_rules()), 20))
@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(data=strategies.data())
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in load_standard_rules()[first : first + 20]:
        example = data.draw(
            strategies.from_regex(rule.pattern.encode(), fullmatch=True)
        ).decode()
        assert rule.kind in CONFIDENCE and set(example.split()) & set(
            rule.keywords
        ), rule


def test_base_phrases_match_reference_sql(spark, sample_dir, tmp_path):
    texts = [
        *LICENSE_NOTICE_CASES,
        *edge_case_texts(),
        "CC_BY cc cc by by",
        "ALL\nrights--reserved",
        "écc by",
        "cc by ",
    ]
    for data_dir in (
        sample_dir,
        write_corpus(tmp_path, documents=make_document_table(texts)),
    ):
        report_df = jobs.license_report(spark, data_dir)
        assert_matches_sql(report_df, BASE_LICENSE_PHRASES_SQL, data_dir)
    assert collect_by_doc_id(report_df)[0]["labels"] == "cc-by,cc-by-nc-4.0"


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
