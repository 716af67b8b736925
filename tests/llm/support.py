"""Small test corpora and related helpers. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "key",
    "_work",
    "id",
    "words",
    "owner",
    "node",
    "label",
    "digest",
    "count",
)


def generate_prose(
    seed, n_words, syllables=("an", "th", "er", "on", "re", "in", "ed", "st")
):
    """Generate sentences of synthetic words, twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return "\n".join(f"{line.capitalize()}." for line in lines)


EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (9004, "ÉCOLE İ ß Σς \U0001f600 漢字\xa0x\x85y\x1cz\x00 é it's<|endoftext|> OK"),
    (9005, generate_prose("long", 60_000)),
    (9006, generate_prose("twice", 30)),
    (9006, generate_prose("twice", 30)),
    (9006, generate_prose("same id, other text", 30)),
    (None, generate_prose("no id", 30)),
    (None, generate_prose("twice", 30)),
    (None, None),
    (-7, "12345 !!!"),
]


def write_corpus(corpus_dir, **tables):
    """Write the tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            f"{corpus_dir}/{name}.parquet",
        )
    return str(corpus_dir)


def read_sample_docs(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def make_docs_with_extra_columns(spark, docs, *output_columns):
    """Build a documents DataFrame whose extra columns collide with internal and output names."""
    names = [*INTERNAL_COLUMN_NAMES, *output_columns]
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in names)]
    )
    return make_dataframe(spark, [(*doc, *names) for doc in docs], schema)


def assert_extra_columns_preserved(rows):
    assert {tuple(row[name] for name in INTERNAL_COLUMN_NAMES) for row in rows} == {
        INTERNAL_COLUMN_NAMES
    }


def to_multiset(rows):
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def uses_python_udf(df):
    return bool(re.search("Python|Arrow|Pandas", df._jdf.queryExecution().toString()))


def min_component_ids(ids, adjacency):
    """Return the minimum id in each row's connected component, given an adjacency matrix."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            members, frontier = {start}, [start]
            while frontier:
                unvisited = (
                    set(adjacency[frontier.pop()].nonzero()[0].tolist()) - members
                )
                members |= unvisited
                frontier += unvisited
            min_id = min(
                (ids[row] for row in members if ids[row] is not None), default=None
            )
            component_ids |= dict.fromkeys(members, min_id)
    return [component_ids[row] for row in range(len(ids))]
