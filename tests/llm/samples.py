"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import lit

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = "start end count fingerprint spans row turn block key host lane content n_tokens weight term kept".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "É é 😀 x\x0by\x1cz",
    "<|endoftext|> It's A.B... J̌, ΟΔΟΣ. 12 'S.",
]


def make_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshr", k=rng.randint(3, 8))) for _ in range(num_words)
    )


def table(spark, rows, schema="doc_id long, text string"):
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )
