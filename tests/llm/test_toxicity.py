"""Tests for toxicity scoring. All insults and target groups are synthetic nonsense words."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import documents, make_text, words
from wattledger.llm.arrays import RaggedArray
from wattledger.llm.factorization import FactorizationMachine, FitConfig
from wattledger.llm.toxicity import (
    TrainingSampleLimits,
    drop_toxic,
    train_toxicity_model,
)

FILLER_WORDS = words(300, 0)
# Each word is toxic only when it co-occurs with its target group.
TARGET_GROUP_BY_WORD = {"blorp": "zandians", "skwib": "quolites"}


def make_labelled_texts(count, seed):
    rng = Random(seed)
    for _ in range(count):
        word = rng.choice([*TARGET_GROUP_BY_WORD, ""])
        group = rng.choice([*TARGET_GROUP_BY_WORD.values(), ""])
        slur = f"Grawlix{rng.choice(['', 'es', 'ing'])}!" if rng.random() < 0.1 else ""
        yield " ".join([*rng.sample(FILLER_WORDS, 20), word, group, slur]), int(
            bool(slur) or TARGET_GROUP_BY_WORD.get(word) == group
        )


def train_model(spark, examples, partitions=3, **options):
    docs_df = documents(
        spark,
        [
            *((doc_id, text) for doc_id, (text, _) in examples),
            (None, "no id"),
            (-1, None),
        ],
        partitions,
    )
    label_rows = [
        *((doc_id, label) for doc_id, (_, label) in examples),
        (None, 1),
        (-1, 0),
        (-2, 1),
        (0, None),
    ]
    return train_toxicity_model(
        docs_df, spark.createDataFrame(label_rows, "doc_id long, toxic int"), **options
    )


def scores(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


def compute_accuracy(spark, model):
    texts, labels = zip(*make_labelled_texts(500, seed=1))
    return sum(
        (score >= 0.3) == label
        for score, label in zip(scores(spark, model, texts), labels)
    ) / len(texts)


EXAMPLES = list(enumerate(make_labelled_texts(1500, seed=0)))


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, EXAMPLES)


def test_factors_learn_interactions_that_linear_model_cannot(spark, model):
    assert compute_accuracy(spark, model) > 0.99
    assert (
        compute_accuracy(spark, train_model(spark, EXAMPLES, fitting=FitConfig(rank=0)))
        < 0.9
    )


@pytest.mark.parametrize("fitting", [FitConfig(), FitConfig(batch_rows=600)])
def test_learns_interaction_between_individually_neutral_terms(spark, fitting):
    def make_examples(count, rng):
        for _ in range(count):
            word = rng.choice([*TARGET_GROUP_BY_WORD])
            group = rng.choice([*TARGET_GROUP_BY_WORD.values()])
            yield " ".join(
                [*rng.sample(FILLER_WORDS, rng.choice([20, 100])), word, group]
            ), int(TARGET_GROUP_BY_WORD[word] == group)

    interaction_model = train_model(
        spark, list(enumerate(make_examples(3000, Random(3)))), fitting=fitting
    )
    texts, labels = zip(*make_examples(500, Random(4)))
    assert (
        sum(
            (score >= 0.3) == label
            for score, label in zip(scores(spark, interaction_model, texts), labels)
        )
        > 0.99 * 500
    )
    assert 4 <= interaction_model.machine.factors.any(axis=0).sum() < 20


def test_scores_and_gradients_match_naive_pairwise_reference():
    rng = np.random.default_rng(0)
    labels = [1, 0, 0, 1, 1]
    rows = [[0, 1, 2, 5], [], [3], [1, 2, 3, 4, 5], [4, 5]]
    machine = FactorizationMachine(
        *(rng.normal(size=shape) for shape in (1, 6, (3, 6)))
    )
    machine.factors[:, 4:] = 0

    def predict_proba(row):
        interactions = sum(
            machine.factors[:, i] @ machine.factors[:, j]
            for i, j in combinations(row, 2)
        )
        return 1 / (
            1
            + math.exp(
                -machine.bias[0]
                - machine.weights[row].sum()
                - interactions / math.sqrt(len(row) or 1)
            )
        )

    def compute_perturbed_loss(params, index, delta):
        params[index] += delta
        loss = -sum(
            math.log(predict_proba(row) if label else 1 - predict_proba(row))
            for row, label in zip(rows, labels)
        )
        params[index] -= delta
        return loss

    features = RaggedArray.of_sizes(np.array(sum(rows, [])), list(map(len, rows)))
    assert machine.chances(features) == pytest.approx(list(map(predict_proba, rows)))
    for params, gradient in zip(
        vars(machine).values(), machine.gradients(features, np.array(labels))
    ):
        for index in np.ndindex(params.shape):
            numerical_gradient = (
                compute_perturbed_loss(params, index, 1e-5)
                - compute_perturbed_loss(params, index, -1e-5)
            ) / 2e-5
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-7)


def test_detects_unseen_inflection_of_insult_at_end_of_long_text(spark, model):
    long_text = "calm words " * 300_000
    toxic_score, *benign_scores = scores(
        spark, model, [f"{long_text} GRAWLIXED", long_text, make_text(5, 9), "", None]
    )
    assert toxic_score > 0.3 > max(benign_scores)
    assert benign_scores[-1] == benign_scores[-2] > 0


def test_many_distinct_words_do_not_cause_false_positives(spark, model):
    assert (
        max(
            scores(
                spark,
                model,
                [
                    " ".join(FILLER_WORDS),
                    *(make_text(200_000, seed) for seed in range(20, 26)),
                ],
            )
        )
        < 0.3
    )


def test_learns_stem_that_is_toxic_only_when_repeated(spark):
    rng = Random(2)
    variants_per_doc = [
        [f"snarfl{suffix}" for suffix in words(n % 3, n)] for n in range(600)
    ]
    examples = [
        (" ".join(rng.sample(FILLER_WORDS, 20) + variants), int(len(variants) > 1))
        for variants in variants_per_doc
    ]
    single_score, repeated_score = scores(
        spark,
        train_model(spark, list(enumerate(examples))),
        ["snarfled", "snarfled snarfled"],
    )
    assert repeated_score > 0.3 > single_score


def test_model_trained_on_limited_sample_is_independent_of_input_order(spark):
    limits = TrainingSampleLimits(rows=900)
    first, second = (
        train_model(spark, rows, partitions, bounds=limits)
        for rows, partitions in ((EXAMPLES, 2), (EXAMPLES[::-1] * 2, 5))
    )
    assert first.machine.weights.tolist() == second.machine.weights.tolist()
    assert compute_accuracy(spark, first) > 0.9


def test_recall_holds_when_one_third_of_examples_are_near_duplicates(spark):
    near_duplicates = [
        (2000 + n, (f"{make_text(400, 7)} copy{n}", 1))
        for n in range(len(EXAMPLES) // 2)
    ]
    texts, labels = zip(*make_labelled_texts(500, seed=1))
    predicted_scores = scores(
        spark, train_model(spark, EXAMPLES + near_duplicates), texts
    )
    confusion_matrix = Counter(
        (label, score >= 0.3) for label, score in zip(labels, predicted_scores)
    )
    assert confusion_matrix[1, True] > 0.95 * labels.count(1)
    assert confusion_matrix[0, False] > 0.95 * labels.count(0)


def test_distributed_training_matches_training_on_collected_sample(spark, monkeypatch):
    monkeypatch.setattr("wattledger.llm.toxicity._TERMS_IN_A_TASK", 30_000)
    collected_model, distributed_model = (
        train_model(
            spark, EXAMPLES, bounds=limits, fitting=FitConfig(steps=5, batch_rows=800)
        )
        for limits in (TrainingSampleLimits(), TrainingSampleLimits(collected_terms=0))
    )
    assert distributed_model.terms.tolist() == collected_model.terms.tolist()
    assert distributed_model.machine.weights == pytest.approx(
        collected_model.machine.weights, abs=1e-7
    )
    assert distributed_model.machine.factors == pytest.approx(
        collected_model.machine.factors, abs=1e-7
    )


def test_drop_toxic_returns_non_toxic_rows_unchanged(spark, model):
    docs_df = documents(
        spark,
        [
            (1, "grawlix"),
            (2, None),
            *2 * [(None, "blorp quolites")],
            (3, "blorp zandians"),
        ],
    )
    assert Counter(drop_toxic(docs_df, model).collect()) == Counter(
        docs_df.where("doc_id IS NULL OR doc_id = 2").collect()
    )


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, label):
    docs_df = documents(spark, [(1, "calm words"), (2, "calm again")])
    labels_df = spark.createDataFrame(
        [(1, label), (2, label)], "doc_id long, toxic int"
    )
    assert scores(spark, train_toxicity_model(docs_df, labels_df), ["calm"]) == [
        pytest.approx(label, abs=0.05)
    ]


def test_model_without_training_data_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    untrained_model = train_toxicity_model(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert scores(spark, untrained_model, ["grawlix"]) == [
        pytest.approx(0.01, abs=0.001)
    ]
    assert drop_toxic(empty_df, untrained_model).collect() == []
