"""Small test corpora. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.helpers import make_arrow_table, assert_same_rows, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

COMMON_WORDS = "the of and to a in is that it for was on".split()
_SYLLABLES = "ba de fi go hu ka le mi no pu ré sö ti vu wa".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Null, blank and unusual texts, a duplicate row, a duplicate id with different texts, and null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "Word"),
    (9005, "ÉCOLE École x   İ 😀 日本語\x00\x1c end"),
    (9006, "twice the very same row"),
    (9006, "twice the very same row"),
    (9007, "one id"),
    (9007, "but another text altogether"),
    (None, "a row that has no id"),
    (None, None),
    (-5, "a b a b a b a b a b a b a b\nline\n\nline\n line"),
]


def generate_prose(seed, n_words):
    """Generate sentences of random pseudo-words, with about 25% drawn from `COMMON_WORDS`."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        if rng.random() < 0.25:
            word = rng.choice(COMMON_WORDS)
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        if not words or words[-1].endswith("."):
            word = word.capitalize()
        words.append(word + ("." if rng.random() < 0.08 else ""))
    return " ".join(words)


def junk(seed, n_words):
    """Generate low-quality text with symbols, all caps, pipe delimiters or repeated words."""
    words = generate_prose(seed, n_words).split()
    variants = [
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words if len(word) > 4],
        [word for word in words[: n_words // 10] for _ in range(10)],
    ]
    return " ".join(variants[seed % len(variants)])


def ascii_lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text):
    """Split `text` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(num_partitions)


def write_corpus(data_dir, **tables):
    """Write the corpus tables to `data_dir`; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def assert_matches_sql(df, query, data_dir):
    """Assert that `df` matches the DuckDB `query` on the columns that the query returns."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(query)
        assert df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(df.select(*expected.columns), expected.fetchall())
