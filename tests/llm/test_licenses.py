"""Tests for license scanning, checked against a brute-force phrase search. All text is synthetic."""

import re
from random import Random

import pytest

from tests.llm.corpus import documents, sorted_tuples, make_text
from tests.support import get_executed_plan
from wattledger.llm.license_templates import LicenseTemplate
from wattledger.llm.licenses import scan_licenses
from wattledger.llm.queries import license_scan

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_license_mentions(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_verbatim_mentions_match_brute_force_search(spark, tmp_path):
    rng = Random(0)
    fragments = [
        *LICENSE_PHRASES,
        *" ".join(LICENSE_PHRASES).split(),
        "MIT",
        "İ",
        "mİt",
        "CC-BY",
        "_NC_",
        "ncé",
        "2.0",
        "\n",
        "\xa0",
    ]
    rows = [
        (n, " ".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(200)
    ]
    rows += [
        (None, "cc by nc"),
        (1, None),
        (2, ""),
        *2 * [(3, f"{make_text(100_000, 0)} Under The MIT License")],
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = license_scan(spark, str(tmp_path)).collect()
    assert sorted_tuples(row[:6] for row in result) == sorted_tuples(
        (doc_id, *reference_license_mentions(text)) for doc_id, text in rows
    )
    for row in result:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == 1 if row.n_base else 0 <= row.score < 1


def test_fuzzy_match_requires_key_phrases(spark):
    texts = [
        "Permission is hereby granted, free of charge, to every person receiving a copy of this software",
        "Permission is hereby refused, free of charge, to any person obtaining a copy of this software",
        "hereby granted, free of charge, to any person obtaining a copy of this software",
        "Licensed under the GNU General Public License, version 3.",
        "The license to drive is under the mat.",
    ]
    notices = dict(
        scan_licenses(documents(spark, enumerate(texts)))
        .select("doc_id", "notices")
        .collect()
    )
    matches = [
        [(notice.label, notice.start, notice.verbatim) for notice in notices[doc_id]]
        for doc_id in range(len(texts))
    ]
    assert matches == [
        [("mit", 0, False)],
        [],
        [("mit", -2, False)],
        [("gpl-3", 1, True)],
        [],
    ]


@pytest.mark.parametrize(
    "who", ["any natural person", "any natural or legal person", "anyone"]
)
def test_notice_with_inserted_or_missing_words_matches_exactly_once(spark, who):
    text = f"Permission is hereby granted, free of charge, to {who} obtaining a copy of this software"
    (notice,) = scan_licenses(documents(spark, [(1, text)])).first().notices
    assert (notice.label, notice.verbatim) == ("mit", False) and 0.7 < notice.score < 1


def test_rare_words_are_weighted_higher_than_common_words(spark):
    texts = ["the zork grue", "x zork grue", "the x grue", *["the"] * 50]
    scanned_df = scan_licenses(
        documents(spark, enumerate(texts)),
        [LicenseTemplate("made-up", "the zork grue", ("grue",))],
        0.7,
    )
    assert sorted(
        row.doc_id for row in scanned_df.where("size(notices) > 0").collect()
    ) == [0, 1]


def test_scan_plan_has_no_shuffle_or_python_udf(spark, small_dir):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(license_scan(spark, small_dir))
    )


def test_accepts_empty_table_and_rejects_empty_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [LicenseTemplate("none", "...")])
