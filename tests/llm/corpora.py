"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# The operators' intermediate and output column names, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key version anchor count row file digest identity fingerprint component ids length number evidence site payload "
    "score keep prior quality draw features others spans vector node message depth `a.b`"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " no break\x1c ",
    "ÅNGSTRÖM 漢字 😀 a\x00b",
    " lead  trail\n",
]


def generate_text(n_words, seed, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' as {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def write_table(data_dir, name, schema, rows):
    pq.write_table(make_arrow_table(schema, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]
