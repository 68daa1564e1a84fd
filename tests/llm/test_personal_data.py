"""Tests for PII detection against reference regexes, and training against known ground truth.

All names, addresses, numbers and keys in this module are synthetic.
"""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from coverbook.llm import queries
from coverbook.llm.personal_data import (
    VotePatternCount,
    LabelModel,
    train,
    with_personal_data,
)
from tests.helpers import get_physical_plan, collect_sorted
from tests.llm.corpus import (
    document,
    documents,
    keeps_clashing_columns,
    documents_from_texts,
    edge_case_rows,
    has_python_operator,
    write_documents,
    with_clashing_columns,
)

EXTRA_PII_CASES = {
    "Please call (212) 555-0187 today": "Please call [local_phone] today",
    "SSN 219-09-9999.": "SSN [national_id].",
    "IBAN: DE02 1203 0000 0000 2020 51": "IBAN: [bank_account]",
    "was born on 1984-03-02 in town": "was born on [birth_date] in town",
    "who lives at 12 Maple Street.": "who lives at [address].",
    'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'token = "[secret]"',
    "mail kim [at] mailhost [dot] org": "mail [spelled_email]",
    "so Maria Okafor said no": "so [name] said no",
    "🙂 +1 (651) 555-8500 or é.a@b.org": "🙂 [phone] or é[email]",
}
TEXTS_WITHOUT_PII = [
    "the commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 is merged",
    "released on 2021-04-05 in New York",
    "order 000-00-0000 and 4111 1111 1111 1112 and 1.2.3.400",
    "Quiet Morning is a fine title",
]


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def generate_fuzz_texts():
    rng = random.Random(2)
    fragments = [
        *"@._-+( )é🙂\n",
        "a@b.c",
        "x",
        "1",
        "0255",
        "256",
        "1.2.3.4",
        "+49 30 1234567",
    ]
    fragments += ["4111111111111111", "4111-1111-1111-1111"]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1_500)]


@pytest.fixture(scope="module")
def marked(spark):
    honorific_texts = [f"ask dr. Zofia Quill about case {n}" for n in range(30)]
    heading_texts = [f"a Plain Heading{'s' * n} here" for n in range(300)]
    texts = [
        *generate_fuzz_texts(),
        *EXTRA_PII_CASES,
        *TEXTS_WITHOUT_PII,
        *honorific_texts,
        *heading_texts,
        "we met Zofia Quill",
    ]
    long_texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "1.2.3.4, " * 20_000,
    ]
    rows = [
        *(document(doc_id, text) for doc_id, text in enumerate(texts)),
        *(
            document(doc_id, text, source="endless")
            for doc_id, text in enumerate(long_texts)
        ),
        *edge_case_rows(),
    ]
    docs = with_clashing_columns(documents(spark, rows).repartition(4))
    result_df = with_personal_data(docs, train(docs))
    assert not has_python_operator(get_physical_plan(result_df))
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows) and keeps_clashing_columns(result_rows)
    return result_rows


def test_base_spans_match_reference_regexes(marked):
    kind_counts = Counter()
    for row in marked:
        if row.source != "endless":
            assert [
                tuple(span) for span in row.spans if span.kind in BASE_DETECTORS
            ] == find_base_spans(row.text)
            kind_counts.update(span.kind for span in row.spans)
    assert all(kind_counts[kind] > 50 for kind in BASE_DETECTORS)


def test_scans_long_tokens_and_many_spans_without_truncation(marked):
    long_text_spans = sorted(
        (row.doc_id, row.spans) for row in marked if row.source == "endless"
    )
    assert [len(spans) for _, spans in long_text_spans] == [0, 0, 1, 20_000]
    assert tuple(long_text_spans[3][1][-1]) == ("ip", 179_991, 179_998)


def test_classifier_redacts_extra_pii_types_and_preserves_clean_text(marked):
    redacted = {row.text: row.redacted for row in marked}
    assert {text: redacted[text] for text in EXTRA_PII_CASES} == EXTRA_PII_CASES
    assert [redacted[text] for text in TEXTS_WITHOUT_PII] == TEXTS_WITHOUT_PII
    assert redacted[None] == redacted[""] == ""


def test_detects_name_learned_from_honorific_when_all_labelers_abstain(marked):
    assert "we met [name]" in {row.redacted for row in marked}


def test_label_model_recovers_reliabilities_from_agreement_alone():
    rng = random.Random(3)
    true_reliabilities = [0.95, 0.9, 0.8, 0.7, 0.6, 0.85]

    def sample_votes(label):
        return tuple(
            rng.choice([0, 1]) * (label if rng.random() < p else -label)
            for p in true_reliabilities
        )

    counts = Counter(
        sample_votes(1 if rng.random() < 0.35 else -1) for _ in range(40_000)
    )
    model = LabelModel.fit(
        [VotePatternCount(0, votes, count) for votes, count in counts.items()]
    )
    assert model.reliabilities == pytest.approx(true_reliabilities, abs=0.02)
    assert model.priors[0] == pytest.approx(0.35, abs=0.02)


def test_query_orders_spans_by_kind_then_start(spark, input_dir):
    data_dir = write_documents(
        documents_from_texts(spark, ["1.2.3.4, a@b.c, SSN 219-09-9999", None]),
        input_dir,
    )
    pii_row, null_row = collect_sorted(queries.personal_data_spans(spark, data_dir))
    assert pii_row[:5] == (0, 1, 1, 0, 0) and null_row[:5] == (1, 0, 0, 0, 0)
    assert pii_row[5] == sha256(b"email:9:14,ip:0:7").hexdigest()
    assert (pii_row[6], null_row[6]) == ("email:9:14,ip:0:7,national_id:20:31", "")


def test_empty_input_trains_and_returns_no_rows(spark):
    docs = documents(spark, [])
    assert with_personal_data(docs, train(docs)).isEmpty()
