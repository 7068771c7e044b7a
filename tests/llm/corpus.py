"""Small test corpora and DataFrame helpers. All text is synthetic."""

import random

import pyarrow.parquet as pq

from feedtrace.runtime import create_literal_df

SYLLABLES = "an re ti on the ing er ou ble ha st nd ly es ché über ñu".split()
SHORT_WORDS = "the of and to a in is that it was".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "digest content payload slot _salt _salts vertex row group kept score spans text_key copy a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r",
    "x",
    "\x00\x00",
    "ÉCOLE İstanbul ΟΔΟΣ é",
    "a  b   c 😀 你好",
]


def prose(rng: random.Random, num_words: int) -> str:
    sentences = []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(5, 16))
        words = [
            (
                rng.choice(SHORT_WORDS)
                if rng.random() < 0.35
                else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
            )
            for _ in range(sentence_length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= sentence_length
    return "".join(sentences).strip()


def make_df(spark, rows, schema, num_partitions=3):
    column_names = [field.split()[0].strip("`") for field in schema.split(", ")]
    return create_literal_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(num_partitions)


def make_documents_df(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text) pairs, with an extra column for each conflicting name."""
    schema = "doc_id long, text string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    return make_df(
        spark,
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows],
        schema,
        num_partitions,
    )


def read_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_tuples(df, *columns):
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=repr,
    )
