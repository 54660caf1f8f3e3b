import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from moraine.llm import jobs
from moraine.llm.language import WORD_FEATURE_ORDER, fit_language_model, with_language
from tests.llm.support import collect_by_doc_id, documents, edge_case_texts

TRAINING_SAMPLES = [
    ("en", "The thing with the weather is the thinking, in a way."),
    ("de", "Die Zeitung und die Rechnung—in der Übung."),
    ("de", None),
    ("ru", "Это простой текст."),
    (None, "zzz zzz"),
    ("xx", "123"),
]


@pytest.fixture(scope="module")
def model(spark):
    languages, texts = zip(*TRAINING_SAMPLES)
    return fit_language_model(documents(spark, texts, lang=languages))


def test_known_words_are_scored_by_log_frequency(model):
    assert model.languages == ["de", "en", "ru"]
    (_, de_in_score), (en_the_score, en_in_score), ru_scores = model.word_scores(
        ["the", "in"]
    )
    assert en_the_score - en_in_score == pytest.approx(math.log(3))
    assert de_in_score - en_in_score == pytest.approx(math.log(11 / 8))
    assert not ru_scores.any()


def test_backs_off_for_unseen_words_and_handles_edge_cases(spark, model):
    expected = {
        "WOHNUNG": "de",
        "nothing": "en",
        "ÜBUNG": "de",
        "я ок": "ru",
        "中文": "de",
        "12 — 😀": "und",
    }
    texts = [*expected, *edge_case_texts()]
    results = collect_by_doc_id(with_language(documents(spark, texts), model))
    assert {
        text: results[doc_id]["lang_pred"] for doc_id, text in enumerate(expected)
    } == expected
    assert results[texts.index("中文")]["score"] == pytest.approx(1 / 3)
    assert [
        (results[texts.index(text)]["lang_pred"], results[texts.index(text)]["score"])
        for text in (None, "")
    ] == [("und", 0)] * 2
    assert len(results) == len(texts) and all(
        0 <= row["score"] <= 1 for row in results.values()
    )


def test_model_keeps_only_most_frequent_entries(spark):
    model = fit_language_model(
        documents(spark, ["aa aa aa aa bb bb cc dd"], lang=["en"]),
        longest_gram=2,
        max_entries=3,
    )
    assert set(model.rows[WORD_FEATURE_ORDER]) == {"aa", "bb"} and all(
        len(rows) <= 3 for rows in model.rows.values()
    )


def test_predicts_held_out_languages(spark, sample_dir):
    results = collect_by_doc_id(jobs.language_predictions(spark, sample_dir))
    ground_truth = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    correct = [
        row["lang_pred"] == doc["lang"]
        for doc in ground_truth
        if (row := results[doc["doc_id"]])["held_out"]
    ]
    assert len(correct) > 30 and np.mean(correct) > 0.95


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert (
        with_language(documents(spark, ["any text"]), model).first().lang_pred == "und"
    )
    assert with_language(documents(spark, []), model).collect() == []
