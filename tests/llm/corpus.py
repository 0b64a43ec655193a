"""Small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  TWO",
    "one two",
    "it's  we'll\n\n  'tis ''s  12,5%  　x  ",
    "ÉTÉ été 日本語のテキスト 🙂🙂 é \x00 \x1c\x85 ٣٤",
    '<|endoftext|> \\ "quoted"',
    "x" * 5_000,
    " ".join(f"w{i % 9973}" for i in range(60_000)),
    "the same text twice over",
    "the same text twice over",
]


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        new_words = [f"new{rng.randrange(10**9)}"]
        num_removed, inserted = rng.choice([(1, new_words), (0, new_words), (1, [])])
        words[position : position + num_removed] = inserted
    return words


def documents(
    spark: SparkSession,
    texts: list[str | None],
    ids: list[int | None] | None = None,
    **constants,
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and a string column for each constant."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array([value] * len(texts), pa.string())
        for name, value in constants.items()
    }
    return spark.createDataFrame(pa.table(columns))


def index_by_id(df: DataFrame) -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def lower_case_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )


def stored(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def compute_held_out_recalls(
    predictions: dict, labels: list[dict], label_col: str
) -> tuple[float, float]:
    """Return the recall for class 1 and class 0 on the held-out documents."""
    outcomes = [
        (row[label_col], predictions[row["doc_id"]]["predicted"])
        for row in labels
        if predictions[row["doc_id"]]["held_out"]
    ]
    return tuple(
        outcomes.count((label, label))
        / sum(true_label == label for true_label, _ in outcomes)
        for label in (1, 0)
    )
