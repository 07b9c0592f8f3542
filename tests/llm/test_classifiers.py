"""Tests for language identification and quality scoring on held-out documents and edge cases."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skysieve.llm import queries
from skysieve.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from skysieve.llm.quality import fit_quality_model, score_quality
from skysieve.llm.rule_fit import fit_rules, holds
from skysieve.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    get_physical_plan,
    generate_text,
    runs_python,
    read_sample_rows,
    table,
    collect_row_counts,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"
QUALITY_LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def tampered_dir(spark, sample_dir, tmp_path_factory):
    """Copy the sample tables with corrupted labels in the held-out folds, to detect label leakage."""
    output_dir = tmp_path_factory.mktemp("tampered")
    for table_name, label_column, is_held_out, wrong_label in (
        ("documents", "lang", queries.in_fold(2, 4), F.lit("xx")),
        ("labels", "quality", queries.in_fold(0, 5), 1 - F.col("quality")),
    ):
        tampered_label = F.when(is_held_out, wrong_label).otherwise(F.col(label_column))
        tampered_df = read_table(spark, sample_dir, table_name).withColumn(
            label_column, tampered_label
        )
        tampered_df.repartition(3).write.parquet(f"{output_dir}/{table_name}.parquet")
    return str(output_dir)


def collect_sorted_by_doc_id(df):
    return df.toPandas().sort_values("doc_id", ignore_index=True)


@pytest.mark.parametrize(
    "languages, least_distance", [(2, 1), (4, 4), (7, 32), (40, 18)]
)
def test_decode_corrects_bit_errors(languages, least_distance):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2) + np.eye(
        languages
    ) * codewords.shape[1]
    assert distances.min() >= least_distance
    margins = codewords * 3.0
    margins[:, : (least_distance - 1) // 2] *= -1
    model = LanguageModel((), codewords, np.ones(codewords.shape), None)
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decode_ignores_zero_weight_bits():
    codewords = build_codewords(3)
    bit_weights = np.ones((3, 3))
    margins = codewords[:1] * np.array([-9.0, 2, 2])
    assert LanguageModel((), codewords, bit_weights, None).decode(margins).argmax() != 0
    bit_weights[0] = [0, 1.5, 1.5]
    assert LanguageModel((), codewords, bit_weights, None).decode(margins).argmax() == 0


def test_language_model_is_accurate_without_label_leakage(
    spark, sample_dir, tampered_dir
):
    predictions = collect_sorted_by_doc_id(
        queries.document_languages(spark, sample_dir)
    )
    held_out = predictions.merge(
        pd.DataFrame(read_sample_rows(sample_dir, "documents"))
    )[predictions.held_out]
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert predictions.score.between(0, 1).all()
    pd.testing.assert_frame_equal(
        collect_sorted_by_doc_id(queries.document_languages(spark, tampered_dir)),
        predictions,
    )


def test_identifies_similar_languages_with_capped_training_sample(spark):
    rng = Random(1)
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]
    syllables_by_lang = {
        f"l{n}": " ".join(rng.sample(syllables, 15)) for n in range(12)
    }
    rows = [
        (generate_text(rng, 30, lang_syllables), lang)
        for lang, lang_syllables in [*syllables_by_lang.items()] * 60
    ]
    model = fit_language_model(
        table(spark, rows[:600], LABELLED_TEXT_SCHEMA), documents_per_language=20
    )
    predictions_df = identify_languages(
        table(spark, rows[600:], LABELLED_TEXT_SCHEMA), model
    )
    assert predictions_df.filter("lang_pred = lang AND NOT ambiguous").count() >= 118


def test_identify_languages_handles_edge_cases(spark):
    training_rows = [
        ("aaa", "a"),
        ("bbb", "b"),
        (None, "a"),
        ("ccc", None),
        ("12", "b"),
    ] * 5
    model = fit_language_model(
        add_conflicting_columns(
            table(spark, training_rows, LABELLED_TEXT_SCHEMA), "language count"
        )
    )
    texts = [
        "AAA, aa!",
        "bb " * 50_000,
        "aaa " * 1_000 + "bbb " * 1_005,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "lang_pred score ambiguous"
    )
    predictions = collect_sorted_by_doc_id(identify_languages(docs_df, model))
    assert predictions.lang_pred[:2].tolist() == ["a", "b"]
    assert predictions.ambiguous[:3].tolist() == [False, False, True]
    has_no_letters = [not any(map(str.isalpha, text or "")) for text in texts]
    assert (
        (predictions.lang_pred == "und").tolist()
        == (predictions.score == 0).tolist()
        == has_no_letters
    )


@pytest.mark.parametrize(
    "training, expected", [([], ("und", 0.0)), ([("x", "l")], ("l", 1.0))]
)
def test_language_model_handles_fewer_than_two_languages(spark, training, expected):
    model = fit_language_model(table(spark, training, LABELLED_TEXT_SCHEMA))
    predictions_df = identify_languages(documents(spark, ["word", "word"]), model)
    assert collect_row_counts(predictions_df, "lang_pred", "score") == {expected: 2}
    assert identify_languages(documents(spark, []), model).collect() == []


def test_rule_model_is_sparse_learns_conjunction_and_matches_numpy(spark):
    rng = np.random.default_rng(1)
    train, held_out = ({name: rng.random(3_000) for name in "wxyz"} for _ in range(2))
    model = fit_rules(
        train, ((train["x"] > 0.6) & (train["y"] <= 0.5)) * 1.0, 30, 3, 0.05
    )
    assert 0 < len(model.weights) < 25 and " and " in str(model)

    held_out_df = spark.createDataFrame(pd.DataFrame(held_out))
    spark_probabilities = np.ravel(
        held_out_df.select(model.probability(F.struct("*"))).collect()
    )
    log_odds = model.intercept + sum(
        w * holds(rule, held_out) for rule, w in model.weights.items()
    )
    assert np.allclose(spark_probabilities, 1 / (1 + np.exp(-log_odds)))
    assert (
        (spark_probabilities > 0.5) == ((held_out["x"] > 0.6) & (held_out["y"] <= 0.5))
    ).mean() > 0.99


def test_quality_model_is_accurate_without_label_leakage(
    spark, sample_dir, tampered_dir
):
    scored_df = queries.quality_scores(spark, sample_dir)
    predictions = collect_sorted_by_doc_id(scored_df)
    held_out = predictions[predictions.held_out].merge(
        pd.DataFrame(read_sample_rows(sample_dir, "labels"))
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
    assert (
        predictions.predicted == (predictions.score >= 0.3)
    ).all() and not runs_python(scored_df)
    pd.testing.assert_frame_equal(
        collect_sorted_by_doc_id(queries.quality_scores(spark, tampered_dir)),
        predictions,
    )


def test_score_quality_handles_edge_cases(spark):
    rng = Random(1)
    texts = [
        generate_text(rng, 50).replace(" ", " ### " if n % 2 else " ")
        for n in range(80)
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS), "score predicted row words label"
    )
    docs_df = docs_df.union(docs_df)
    labels = [(n, 1 - n % 2) for n in range(60)] * 2 + [
        (None, 1),
        (3, None),
        (10**6, 0),
    ]
    scored_df = score_quality(
        docs_df,
        fit_quality_model(
            docs_df, table(spark, labels, QUALITY_LABELS_SCHEMA), max_examples=40
        ),
    )
    predictions = collect_sorted_by_doc_id(scored_df.drop("text"))
    assert len(predictions) == docs_df.count() and predictions.score.between(0, 1).all()
    assert (
        predictions.predicted[:160:2].tolist() == [1, 0] * 40
        and (predictions.row == "clutter").all()
    )
    assert predictions.score[160] == predictions.score[
        162
    ] and "Exchange" not in get_physical_plan(scored_df)


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_quality_model_handles_empty_or_single_class_labels(spark, labels, expected):
    docs_df = documents(spark, ["one", "two"])
    model = fit_quality_model(docs_df, table(spark, labels, QUALITY_LABELS_SCHEMA))
    assert collect_sorted_by_doc_id(
        score_quality(docs_df, model)
    ).score.tolist() == pytest.approx([expected] * 2)
    assert score_quality(documents(spark, []), model).collect() == []
