"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Syllables for four synthetic languages. Languages in the same family share some syllables.
SYLLABLES = {
    "en": "th er on an ing ed sh ly st en".split(),
    "de": "sch er ung ge ver keit ä ß st en".split(),
    "fr": "eau é oi que ment ier le re co ç".split(),
    "es": "ción ñ os que mente ado ll re co í".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row result doc variant spans bits key count start length ids shard part group words n_words"
    " score license position segment rank a.b"
).split()


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    lengths = (rng.randint(1, 4) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row))
        | {"n_chars": None if row[1] is None else len(row[1])}
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n\x0b\x0c\r", "en", None),
    (4, "ONE", None, "web"),
    (5, " É 😀 \x1c two\u0085\n", "fr", "web"),
    (6, generate_text(6, 250_000), "en", "web"),
    (7, "x" * 50_000, "en", "web"),
    (8, "again " * 300, "en", "web"),
    (9, generate_text(9, 80, "de"), "de", "web"),
    (9, generate_text(9, 80, "de"), "de", "web"),
    (9, generate_text(10, 80, "de"), "de", "web"),
    (-(2**63), generate_text(11, 60, "fr"), "fr", "web"),
    (None, generate_text(12, 70, "es"), "es", "web"),
]


def create_edge_case_documents(spark):
    """Create documents that cover edge cases.

    Includes nulls, empty and very long texts, a duplicate row, a duplicate id and conflicting
    column names.
    """
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
