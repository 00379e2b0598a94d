"""Small test corpora. All texts are synthetic, and the edge cases are intentionally malformed."""

import random
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from keepline.sources.tables import small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "12345 ... 678",
    "two words",
    "\x00nul\x00 and \x1c separators \x85 no\xa0break",
    "ΟΔΟΣ İstanbul straße é ﬁn",
    "漢字かな交じり文。" * 9,
    "\U0001f600\U0001f469‍\U0001f4bb " * 20,
    "a" * 700,
    "ab" * 400,
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = "row block home hash shingle size count digest identity found spans ids score toxic _input".split()


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "aeioubcdfgklmnprst"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, rng.randint(0, 1))
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of (id, text) rows, with extra columns that collide with the operators' internal names."""
    df = small_table(
        spark,
        ({id_column: row_id, "text": text} for row_id, text in rows),
        f"{id_column} bigint, text string",
    )
    extra_columns = {name: lit(name) for name in COLLIDING_COLUMNS if name != id_column}
    return df.withColumns({**extra_columns, "dotted.name": create_map(lit(1), lit(2))})


def load_texts(data_dir: str, table_name: str = "documents") -> dict:
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return dict(zip(pdf.iloc[:, 0], pdf["text"]))
