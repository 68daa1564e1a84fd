"""Tests that each corpus pipeline stage transforms the output of the previous stage."""

from collections import Counter
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    COLUMNS,
    document,
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    split,
    write_documents,
    with_clashing_columns,
)

FOOTER = generate_text(40, "footer")
CLEAN_TEXTS = {n: generate_text(200, n, ("en", "de")[n % 2]) for n in range(48)}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    rows = [
        *(
            document(n, f"{text}\n{FOOTER}", ("en", "de")[n % 2], f"site {n % 12:02d}")
            for n, text in CLEAN_TEXTS.items()
        ),
        document(100, "1234 ### 5678"),
        # Becomes a near-duplicate only after the original's footer is removed.
        document(101, replace_words(CLEAN_TEXTS[0], 2, 1)),
        document(102, f"{FOOTER}\n"),
        *edge_case_rows(),
    ]
    data_dir = write_documents(
        with_clashing_columns(documents(spark, rows)), tmp_path_factory.mktemp("in")
    )
    inputs, files = [], []

    def record_and_run(stage, spark, docs, sf_dir):
        inputs.append(docs.collect())
        files.append(Path(urlparse(docs.inputFiles()[0]).path))
        return stage(spark, docs, sf_dir)

    wrapped_stages = {
        name: partial(record_and_run, stage) for name, stage in corpus_pipeline.STAGES
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", wrapped_stages.items())
        packed = corpus_pipeline.run(spark, data_dir).collect()
    assert all(list(rows[0].asDict()) == COLUMNS for rows in inputs[1:])
    assert [file.exists() for file in files] == [True, False, False, False, False]
    return dict(zip(wrapped_stages, [*inputs[1:], packed]))


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_language_id_drops_texts_without_a_language(stages):
    ids_with_words = Counter(row[0] for row in edge_case_rows() if split(row[1]))
    assert (
        ids(stages["language_id"]) == Counter([*CLEAN_TEXTS, 101, 102]) + ids_with_words
    )


def test_line_dedup_removes_footer_and_drops_footer_only_document(stages):
    assert ids(stages["line_dedup"]) + Counter([102]) == ids(stages["language_id"])
    assert {
        row.doc_id: row.text
        for row in stages["line_dedup"]
        if row.doc_id in CLEAN_TEXTS
    } == CLEAN_TEXTS
    assert all(row.n_chars == len(row.text) for row in stages["line_dedup"])


def test_near_dedup_drops_near_and_exact_duplicates(stages):
    assert ids(stages["line_dedup"]) - ids(stages["near_dedup"]) == {101: 1, 2**62: 1}


def test_source_mixing_upsamples_to_150_percent_with_at_most_two_epochs_per_source(
    stages,
):
    before, after = Counter(), Counter()
    for word_counts, stage in ((before, "near_dedup"), (after, "source_mixing")):
        for row in stages[stage]:
            word_counts[row.source] += len(split(row.text))
    assert after.total() == pytest.approx(1.5 * before.total(), abs=len(before))
    assert (
        after["site 00"] == 2 * before["site 00"]
        and after["site"] < 1.5 * before["site"]
    )


def test_packing_includes_every_mixed_row(stages):
    assert ids(row for row in stages["packing"] if row.start == 0) == ids(
        stages["source_mixing"]
    )
    assert all(len(row.ids) == 4 * row.length for row in stages["packing"])


def test_keeps_one_intact_copy_of_heavily_duplicated_article(spark, input_dir):
    article = "\n".join(generate_text(40, f"paragraph {n}") for n in range(6))
    texts = {
        **CLEAN_TEXTS,
        **dict.fromkeys(range(200, 224), article),
        224: replace_words(article, 2, 1),
    }
    rows = [
        document(n, f"{text}\n{FOOTER}", source=f"site {n % 12}")
        for n, text in texts.items()
    ]
    cleaned_df = corpus_pipeline.dedup_lines(spark, documents(spark, rows), input_dir)
    deduplicated_rows = corpus_pipeline.dedup_near_copies(
        spark, cleaned_df, input_dir
    ).collect()
    assert {row.doc_id: row.text for row in deduplicated_rows} == {
        **CLEAN_TEXTS,
        200: article,
    }


def test_empty_corpus_returns_no_rows(spark, input_dir):
    assert (
        corpus_pipeline.run(
            spark, write_documents(documents(spark, []), input_dir)
        ).collect()
        == []
    )
