"""Test language identification against a reference naive Bayes model and on held-out documents."""

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from coverbook.llm import language, queries
from coverbook.llm.documents import read_documents
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    SYLLABLES,
    document,
    documents,
    keeps_clashing_columns,
    documents_from_texts,
    edge_case_rows,
    generate_text,
    write_documents,
    with_clashing_columns,
)

LABELLED_DOCS = [
    document(n, generate_text(40, n, lang), lang)
    for n, lang in enumerate(["en", *SYLLABLES] * 15)
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        documents(spark, LABELLED_DOCS).repartition(3), bucket_bits=22
    )


def char_ngrams(text):
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        w[i : i + n] for w in padded for n in range(1, 5) for i in range(len(w) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def reference_posterior(text):
    counts = {lang: Counter() for lang in SYLLABLES}
    for _, doc_text, lang, *_ in LABELLED_DOCS:
        counts[lang].update(char_ngrams(doc_text))
    vocabulary = set().union(*counts.values())
    smoothing = language.SMOOTHING
    joint = {
        lang: sum(row[2] == lang for row in LABELLED_DOCS)
        * math.prod(
            (lang_counts[ngram] + smoothing)
            / (lang_counts.total() + smoothing * len(vocabulary))
            for ngram in char_ngrams(text)
            if ngram in vocabulary
        )
        for lang, lang_counts in counts.items()
    }
    best_lang = max(joint, key=joint.get)
    return best_lang, joint[best_lang] / sum(joint.values())


def test_scores_match_reference_naive_bayes(model):
    texts = ["e", "Er", "b, n", "ber ing", "по-ea", "SCH th 42", "中文"]
    for text, actual in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        lang, score = reference_posterior(text)
        assert (actual["lang_pred"], actual["score"]) == (
            lang,
            pytest.approx(score, abs=1e-3),
        )


def test_long_text_is_scored_in_full_regardless_of_batching(model):
    mostly_german = (
        generate_text(10_000, 1, "en") + " " + generate_text(30_000, 2, "de")
    )
    texts = ["e", mostly_german, "r", generate_text(5, 3, "ru")]
    batch_predictions = model.predict(pa.array(texts)).to_pylist()
    assert batch_predictions == [
        model.predict(pa.array([text]))[0].as_py() for text in texts
    ]
    assert batch_predictions[1]["lang_pred"] == "de"


def test_keeps_edge_case_rows_and_marks_texts_without_letters_undetermined(spark):
    rows = [*LABELLED_DOCS, *edge_case_rows(), document(99, "12 + 3 🙂", "xx")]
    docs = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS score"
    )
    trained = language.train(docs)
    actual = language.with_language(docs, trained).collect()
    assert trained.languages == sorted(SYLLABLES)
    assert len(actual) == len(rows) and keeps_clashing_columns(actual)
    for row in actual:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred == ((row.lang or "en") if has_letter else "und")
        assert row.score == pytest.approx(float(has_letter))
    assert language.filter_by_language_score(docs, trained).count() == len(rows) - 5


def test_filters_out_low_confidence_text(spark, model):
    filtered = language.filter_by_language_score(
        documents_from_texts(spark, ["中文", generate_text(9, 1, "de")]), model
    )
    assert collect_sorted(filtered, "doc_id") == [(1,)]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    untrained = language.train(documents(spark, []))
    docs = documents_from_texts(spark, ["word", "12"])
    assert (
        collect_sorted(language.with_language(docs, untrained), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted(
        language.filter_by_language_score(docs, untrained), "text"
    ) == [("word",)]


def test_held_out_labels_do_not_leak_into_training(spark, input_dir):
    rows = [
        document(doc_id, text, "leak" if zlib.crc32(b"%d" % doc_id) % 3 == 1 else lang)
        for doc_id, text, lang, *_ in LABELLED_DOCS
    ]
    actual = queries.predicted_languages(
        spark, write_documents(documents(spark, rows), input_dir)
    )
    expected = [
        (doc[0], row[2] == "leak", doc[2]) for doc, row in zip(LABELLED_DOCS, rows)
    ]
    assert collect_sorted(actual, "doc_id", "held_out", "lang_pred") == expected


def test_held_out_accuracy_on_sample(spark, sample_dir):
    held_out = queries.predicted_languages(spark, sample_dir).filter("held_out")
    pairs = collect_sorted(
        held_out.join(read_documents(spark, sample_dir), "doc_id"), "lang", "lang_pred"
    )
    assert (
        sum(lang == predicted for lang, predicted in pairs) >= 0.97 * len(pairs) > 200
    )
