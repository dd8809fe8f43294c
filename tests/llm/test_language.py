"""Tests for language identification, using synthetic languages."""

import zlib
from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents
from tests.support import get_executed_plan, spark_conf
from wattledger.llm.kneser_ney import KneserNey, character_ngrams, build_symbol_table
from wattledger.llm.language import drop_unidentified, train_language_identifier
from wattledger.llm.queries import language_predictions

SYLLABLES = {
    "aa": "ka lo mi nu pe sto".split(),
    "bb": "ak ol im un ep ots".split(),
    "cc": "жа ло ми 𐐨у".split(),
}


def make_language_text(lang, seed, count=60):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    )


def extract_ngrams(*texts):
    return character_ngrams(pa.array(texts, pa.string()), build_symbol_table())


TRAINING_ROWS = [
    (n, make_language_text(lang, n), lang) for n in range(100) for lang in SYLLABLES
]
TRAINING_ROWS += [
    (None, None, "dd"),
    (1, "123", "ee"),
    (2, "no language", None),
    TRAINING_ROWS[0],
    (3, make_language_text("aa", -1), "bb"),
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_language_identifier(documents(spark, TRAINING_ROWS))


def verdicts(spark, identifier, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", identifier.identify("text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def reference_kneser_ney_probability(counts, ngram):
    """Recursively compute the interpolated Kneser-Ney probability of an n-gram from n-gram counts."""
    if not ngram:
        return 2**-16
    n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    lower_order_prob = reference_kneser_ney_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def reference_ngrams(text):
    return [f"   {text} "[start : start + 4] for start in range(len(text) + 1)]


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    train_text = make_language_text("aa", 0)
    test_text = "kalo xmi nupeo"
    model = KneserNey.of_counts(
        *np.unique(extract_ngrams(train_text).values, return_counts=True)
    )
    expected = [
        reference_kneser_ney_probability(Counter(reference_ngrams(train_text)), ngram)
        for ngram in reference_ngrams(test_text)
    ]
    assert 2 ** -model.bits(
        extract_ngrams("earlier", "1. KALO, xmi -- nupeo!")[1]
    ) == pytest.approx(expected, rel=1e-5)
    all_continuations = extract_ngrams("kalo")[0][3] >> 16 << 16 | np.arange(
        2**16, dtype=np.uint64
    )
    assert (2 ** -model.bits(all_continuations)).sum() == pytest.approx(1)


def test_held_out_texts_are_identified_and_not_rejected(spark, identifier):
    cases = [
        (lang, make_language_text(lang, 1000 + n, 3 + n))
        for n in range(40)
        for lang in SYLLABLES
    ]
    cases += [("aa", make_language_text("aa", 1).upper().replace(" ", "!! "))]
    cases += [
        (
            "bb",
            f"{make_language_text('aa', 2, 999)} {make_language_text('bb', 2, 200_000)}",
        )
    ]
    predictions = verdicts(spark, identifier, [text for _, text in cases])
    assert [prediction.lang for prediction in predictions] == [
        lang for lang, _ in cases
    ]
    assert all(
        0.5 <= prediction.score <= 1 and not prediction.rejected
        for prediction in predictions
    )


def test_rejects_noise_unknown_scripts_and_texts_without_letters(spark, identifier):
    noise = "".join(Random(0).choices(f"{ascii_lowercase}    ", k=400))
    predictions = verdicts(
        spark, identifier, [noise, "晨星 " * 50, None, "", "12 + ½ _"]
    )
    assert all(
        prediction.rejected and prediction.score < 0.5 for prediction in predictions
    )
    assert [prediction.lang in SYLLABLES for prediction in predictions[:2]] == [
        True,
        True,
    ]
    assert [tuple(prediction) for prediction in predictions[2:]] == [
        ("und", None, 0, True)
    ] * 3


def test_drop_unidentified_preserves_identified_rows(spark, identifier):
    docs = documents(
        spark,
        [
            (None, make_language_text("cc", 0)),
            *2 * [(1, make_language_text("aa", 0), "bb")],
            (2, "?"),
        ],
    )
    assert Counter(drop_unidentified(docs, identifier).collect()) == Counter(
        docs.where("text != '?'").collect()
    )


def test_models_exceeding_memory_limit_still_identify_languages(spark):
    sharded = train_language_identifier(documents(spark, TRAINING_ROWS), max_grams=450)
    predictions = verdicts(
        spark, sharded, [make_language_text(lang, -2) for lang in SYLLABLES]
    )
    assert [prediction.lang for prediction in predictions] == list(SYLLABLES)


def test_models_exceeding_memory_limit_match_unsharded_results(spark, identifier):
    sharded = train_language_identifier(documents(spark, TRAINING_ROWS), max_grams=450)
    assert len(sharded.models.groups) > len(identifier.models.groups) == 1
    assert sharded.calibrations == identifier.calibrations
    texts = [
        *(make_language_text(lang, -2) for lang in SYLLABLES),
        "kalo",
        "kalo",
        "xyz 晨星 " * 50,
        "12",
        "",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    with spark_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        predictions_df = sharded.with_verdicts(docs)
        rows = sorted(predictions_df.collect())
    assert predictions_df.columns == docs.columns and "Join" not in get_executed_plan(
        predictions_df
    )
    for row, expected in zip(rows, verdicts(spark, identifier, texts), strict=True):
        assert tuple(row.verdict) == pytest.approx(tuple(expected), abs=1e-5)
    actual, expected = (
        Counter(drop_unidentified(docs, model).collect())
        for model in (sharded, identifier)
    )
    assert actual == expected
    assert [
        row.doc_id for row in drop_unidentified(docs, sharded, ["cc", "und"]).collect()
    ] == [2]


def test_language_too_large_for_one_task_is_sharded_with_same_cross_entropy(spark):
    rng = Random(1)
    letters = [chr(0x4E00 + n) for n in range(700)]
    texts = ["".join(rng.choices(letters, k=300)) for _ in range(20)]
    docs = documents(
        spark, [(n, text, lang) for n, text in enumerate(texts) for lang in ("z", "y")]
    )
    unsharded = train_language_identifier(docs)
    sharded = train_language_identifier(docs, max_grams=1000)
    group_sizes = [
        sum(file.grams for part in group.values() for file in part.files)
        for group in sharded.models.groups
    ]
    counts = Counter(ngram for text in texts for ngram in reference_ngrams(text))
    assert max(group_sizes) <= 1000 < len(counts) and sum(group_sizes) == 2 * len(
        counts
    )

    test_texts = [texts[0][:12] + texts[1][:12], "unseen letters", *texts]
    predictions = verdicts(spark, sharded, test_texts)
    assert predictions == verdicts(spark, unsharded, test_texts) and {
        prediction.lang for prediction in predictions
    } == {"y"}
    for test_text, prediction in zip(test_texts[:2], predictions):
        expected = -np.log2(
            [
                reference_kneser_ney_probability(counts, ngram)
                for ngram in reference_ngrams(test_text)
            ]
        ).mean()
        assert prediction.cross_entropy == pytest.approx(expected, rel=1e-5)


def test_language_predictions_match_reference_kneser_ney(spark, tmp_path):
    rows = [
        (n, make_language_text(lang, n, 3), lang)
        for n, lang in enumerate(8 * ["aa", "bb"])
    ] + [(99, "ak lo", None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 3 != 1]
    counts = {
        lang: Counter(
            sum((reference_ngrams(row[1]) for row in train_rows if row[2] == lang), [])
        )
        for lang in ("aa", "bb")
    }
    for (_, text, _), row in zip(
        rows, sorted(language_predictions(spark, str(tmp_path)).collect()), strict=True
    ):
        bits_by_lang = {
            lang: -np.log2(
                [
                    reference_kneser_ney_probability(counts[lang], ngram)
                    for ngram in reference_ngrams(text)
                ]
            )
            for lang in counts
        }
        entropy, lang = min((bits.mean(), lang) for lang, bits in bits_by_lang.items())
        assert (row.lang_pred, row.cross_entropy) == (
            lang,
            pytest.approx(entropy, rel=1e-5),
        )


def test_ties_break_alphabetically_and_empty_training_set_predicts_und(spark):
    tied = train_language_identifier(
        documents(spark, [(1, "kalo", "z"), (2, "kalo", "y")])
    )
    assert verdicts(spark, tied, ["kalo"])[0].lang == "y"
    untrained = train_language_identifier(documents(spark, []))
    predictions = verdicts(spark, untrained, ["a", ""])
    assert [(prediction.lang, prediction.rejected) for prediction in predictions] == [
        ("und", False),
        ("und", True),
    ]
