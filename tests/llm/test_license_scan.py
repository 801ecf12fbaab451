import re

import numpy as np
import pyarrow as pa
import pytest

from adstrata.llm import license_scan
from adstrata.llm.license_scan import scan_licenses
from adstrata.llm.license_templates import TEMPLATES, LicenseTemplate
from adstrata.llm.words import WHITESPACE, TokenizedTexts
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.building import (
    make_documents_df,
    generate_words,
    text,
    make_edge_case_documents_df,
)

LICENSE_NOTICE_WORDS = generate_words(1, 40)


def matches(spark, texts, templates):
    rows = (
        scan_licenses(make_documents_df(spark, texts), templates)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(m.start, m.end, m.template, m.score) for m in row.matches] for row in rows
    ]


def test_finds_every_template_at_correct_offset(spark):
    texts = [
        f"{text(2, 10)}\n{template.text.upper()}\n{text(3, 10)}"
        for template in TEMPLATES
    ]
    for template_index, doc_matches in enumerate(matches(spark, texts, TEMPLATES)):
        length = len(
            brute_force.extract_normalized_words(TEMPLATES[template_index].text)
        )
        assert (10, 10 + length, template_index, 1.0) in doc_matches


def test_edits_that_shift_alignment_yield_one_match_per_notice(spark):
    variants = [
        LICENSE_NOTICE_WORDS[:15] + ["two", "more"] + LICENSE_NOTICE_WORDS[15:],
        LICENSE_NOTICE_WORDS[:15] + LICENSE_NOTICE_WORDS[18:],
        LICENSE_NOTICE_WORDS[:1]
        + ["changed"]
        + LICENSE_NOTICE_WORDS[2:20]
        + ["changed"]
        + LICENSE_NOTICE_WORDS[21:],
        LICENSE_NOTICE_WORDS[5:],
        LICENSE_NOTICE_WORDS + LICENSE_NOTICE_WORDS,
        LICENSE_NOTICE_WORDS[:25],
        LICENSE_NOTICE_WORDS[20:] + LICENSE_NOTICE_WORDS[:20],
    ]
    assert matches(
        spark,
        map(" ".join, variants),
        [LicenseTemplate("own", " ".join(LICENSE_NOTICE_WORDS))],
    ) == [
        [(0, 42, 0, 1.0)],
        [(0, 37, 0, 37 / 40)],
        [(0, 40, 0, 38 / 40)],
        [(0, 35, 0, 35 / 40)],
        [(0, 40, 0, 1.0), (40, 80, 0, 1.0)],
        [],
        [],
    ]


def test_finds_notice_regardless_of_insertion_length(spark):
    split_notice = LICENSE_NOTICE_WORDS[:20] + ["more"] * 5 + LICENSE_NOTICE_WORDS[20:]
    variants = [
        split_notice,
        LICENSE_NOTICE_WORDS[:20] + ["more"] * 200 + LICENSE_NOTICE_WORDS[20:],
        LICENSE_NOTICE_WORDS[:33] + ["more"] * 9 + LICENSE_NOTICE_WORDS[33:],
        LICENSE_NOTICE_WORDS[:12]
        + ["more"] * 9
        + LICENSE_NOTICE_WORDS[12:26]
        + ["more"] * 9
        + LICENSE_NOTICE_WORDS[26:],
        LICENSE_NOTICE_WORDS[:20] + LICENSE_NOTICE_WORDS[14:],
        LICENSE_NOTICE_WORDS[:17] + LICENSE_NOTICE_WORDS[23:],
        split_notice + split_notice + LICENSE_NOTICE_WORDS,
        LICENSE_NOTICE_WORDS[:12] + ["more"] * 30 + LICENSE_NOTICE_WORDS[28:],
    ]
    assert matches(
        spark,
        map(" ".join, variants),
        [LicenseTemplate("own", " ".join(LICENSE_NOTICE_WORDS))],
    ) == [
        [(0, 45, 0, 1.0)],
        [(0, 240, 0, 1.0)],
        [(0, 49, 0, 1.0)],
        [(0, 58, 0, 1.0)],
        [(0, 46, 0, 1.0)],
        [(0, 34, 0, 34 / 40)],
        [(0, 45, 0, 1.0), (45, 90, 0, 1.0), (90, 130, 0, 1.0)],
        [],
    ]


def test_text_with_inserted_clause_matches_header_but_not_exact_phrase(spark):
    [bsd] = [template for template in TEMPLATES if template.label == "bsd"]
    clause = "permitted (subject to the limitations in the disclaimer below)"
    templates = [bsd, LicenseTemplate("phrase", bsd.text, 1.0)]
    assert matches(spark, [bsd.text.replace("permitted", clause)], templates) == [
        [(0, 29, 0, 1.0)]
    ]


def test_reports_all_overlapping_phrase_matches(spark):
    actual = matches(spark, ["no no no no"], [LicenseTemplate("own", "no no", 1.0)])
    assert actual == [[(0, 2, 0, 1.0), (1, 3, 0, 1.0), (2, 4, 0, 1.0)]]


def test_hash_collision_does_not_cause_false_match(spark):
    words = [f"w{i}" for i in range(400_000)]
    tokenized = TokenizedTexts(pa.array([" ".join(words)]), WHITESPACE)
    hashes, _ = license_scan._ngram_hashes(tokenized, 1)
    order = np.argsort(hashes)
    collision_index = np.flatnonzero(np.diff(hashes[order]) == 0)[0]
    word = words[order[collision_index]]
    colliding_word = words[order[collision_index + 1]]
    assert matches(
        spark, [word, colliding_word], [LicenseTemplate("own", word, 1.0)]
    ) == [[(0, 1, 0, 1.0)], []]


def test_returns_one_result_per_input_row(spark):
    scanned_df = scan_licenses(
        make_edge_case_documents_df(spark, "All rights reserved.")
    )
    assert_rows_equal(
        scanned_df.select("doc_id", "n_words", "matches.label"),
        [
            (1, 3, ["reserved"]),
            (1, 3, ["reserved"]),
            (None, 3, ["reserved"]),
            (2, 0, []),
        ],
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_scans_all_duplicate_rows_and_hash_partitions_only_by_route(spark):
    duplicates_df = spark.range(0, 300, 1, 6).selectExpr(
        "7 as doc_id", "'CC BY' as text"
    )
    scanned_df = scan_licenses(duplicates_df).select("doc_id", "matches.label")
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\((.*?)#\d+L, \d+\)", plan) == [
        "route",
        "route",
    ]
    assert_rows_equal(scanned_df, [(7, ["cc-by"])] * 300)


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="must have words"):
        scan_licenses(make_documents_df(spark, []), [LicenseTemplate("own", "?!")])
