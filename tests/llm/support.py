"""Helpers for building small test corpora. All words, pages and IDs are synthetic."""

import random
import re

import duckdb
import pyarrow as pa

from tagshelf.llm.corpus import WORD_PATTERN
from tests.support import assert_same_rows, get_sql_definition, collect_sorted_rows

# Column names that the operators use internally or return. Test inputs include them all to catch name collisions.
CONFLICTING_COLUMNS = (
    "doc row size first last hash spans lines words content chars chunk offset length start end draw block shard "
    "origin peers kept taken target whole rest epoch place others fingerprint n_words sections score ids count"
).split()

EDGE_CASE_DOCUMENTS = [
    (9001, None, "en", "web"),
    (9002, "", "en", "web"),
    (9003, " \t\r\n\v\f ", None, None),
    (9004, "one", "en", None),
    (9005, "no break wide \x00 nul 😀 İ ǅ é\r\n\r\nend\n", None, "web"),
    (
        9006,
        "this row comes twice and both times it says just the same thing",
        "en",
        "web",
    ),
    (
        9006,
        "this row comes twice and both times it says just the same thing",
        "en",
        "web",
    ),
    (9007, "an id that is used for two texts, of which this is the first", "en", "web"),
    (9007, "the second text under that id has quite other words in it", "en", ""),
    (None, "a row without an id is still a document like all the others", "en", "web"),
    (None, None, None, None),
    (
        -(2**63),
        "the smallest id that there can be belongs to this short text",
        "en",
        "Web",
    ),
]


def make_documents_df(spark, rows, num_partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``, plus ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, (*row, "en", "web"))) for row in rows], schema
    )
    extra_columns = (f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .selectExpr("*", *extra_columns)
    )


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "su", "tra", "vo", "pen", "dor", "ix"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def assert_matches_sql(spark, query, data_dir):
    conn = duckdb.connect()
    for table in ("documents", "pages"):
        conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    actual = query(spark, str(data_dir))
    expected = conn.sql(get_sql_definition(query))
    assert actual.columns == expected.columns
    assert_same_rows(collect_sorted_rows(actual), expected.fetchall())
