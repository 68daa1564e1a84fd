"""Helpers for building small synthetic text corpora."""

import random

import duckdb

from tests.helpers import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SYLLABLES = {
    "en": "th er ing wh ly ea ou ble sh nd",
    "de": "sch ung keit ü ö ei ber zu pf tz",
    "ru": "по ст ов ен ич ка ль ра ны ща",
}
# Column names that the operators use internally.
CLASHING_NAMES = (
    "row key text_hash line site cut new_text content hash range run place size row_id block lane"
    " turn label bucket set_id signature first last span number _slice _salt _position"
    " bytes text_bytes lines"
).split()


def generate_words(count, seed, lang="en"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(num_words, seed, lang="en"):
    return " ".join(generate_words(num_words, seed, lang))


def replace_words(text, count, seed):
    """Replace ``count`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for pos in random.Random(seed).sample(range(len(words)), count):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def document(doc_id, text, lang="en", source="site"):
    return (doc_id, text, lang, source, None if text is None else len(text))


def documents(spark, rows):
    return make_df(spark, SCHEMA, rows)


def documents_from_texts(spark, texts):
    return documents(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def edge_case_rows():
    """Return rows with nulls in every column, empty and long texts, and duplicate rows and IDs."""
    return [
        document(-5, None),
        document(-4, ""),
        document(-3, " \t\n\r\n"),
        document(-2, generate_text(60, "unlabelled"), lang=None, source=None),
        document(-1, "🙂 " + generate_text(60_000, "long")),
        document(None, generate_text(60, "nameless")),
        (None, None, None, None, None),
        *[document(2**62, generate_text(60, "repeated"))] * 2,
        document(2**62 + 1, generate_text(60, "one")),
        document(2**62 + 1, generate_text(60, "another")),
    ]


def with_clashing_columns(docs):
    return docs.selectExpr(
        "*", *(f"map('mine', 1) AS `{name}`" for name in CLASHING_NAMES)
    )


def keeps_clashing_columns(rows):
    return all(row[name] == {"mine": 1} for row in rows for name in CLASHING_NAMES)


def write_documents(docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def run_sql(sql, docs):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", docs.toArrow()).sql(sql).to_arrow_table()
        )


def split(text):
    """Split text into words as bytes, so that lowercasing and whitespace are ASCII-only."""
    return (text or "").encode().lower().split()


def shingles(words, width):
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def has_python_operator(plan):
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
