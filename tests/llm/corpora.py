"""Small test corpora. All texts defined here are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from tests.support import physical_plan, table

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "_row",
        "_source",
        "_draw",
        "_salt",
        "size",
        "words",
        "fingerprint",
        "root",
        "leads",
    ),
    *(
        "findings",
        "text_key",
        "bytes",
        "start",
        "length",
        "n_words",
        "kept",
        "score",
        "label",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\xa0break em space \x1c İß ſ K",
    "😀 乾物 é́ \x00 😀 乾物",
    "a\n\na\n \n \na\r\nb #*$%&|<> b",
    "it's  <|endoftext|>   spaced \n out ",
]


def prose(seed, n_words=120):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "sto", "vu", "dé", "an", "ish", "tor"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Build rows with unusual and very long texts, null IDs and sources, and a duplicate row and ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(12)),
        prose("long", 70_000),
        "la " * 30_000,
    ]
    rows = [
        (doc_id, text, [None, "a", "b", ""][doc_id % 4])
        for doc_id, text in enumerate(texts, -3)
    ]
    return [
        *rows,
        rows[10],
        (rows[11][0], prose("same id"), "a"),
        (None, prose("no id"), "a"),
        (None, None, None),
        (2**62, prose(3), "b"),
    ]


def make_documents(spark, rows):
    """Create a (doc_id, text, source) DataFrame with extra columns to expose naming conflicts."""
    extra_columns = [f"'extra' AS {name}" for name in (*CONFLICTING_COLUMNS, "`a.b`")]
    return table(spark, DOCUMENT_SCHEMA, rows).selectExpr("*", *extra_columns)


def make_numbered_documents(spark, texts):
    return make_documents(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )


def read_sample_rows(data_dir):
    docs = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return list(zip(*docs.to_pydict().values(), strict=True))


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def run_sql(data_dir, statement, table_name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return connection.sql(statement).to_arrow_table()


def assert_native_plan(df):
    plan = physical_plan(df)
    for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop"):
        assert node not in plan
