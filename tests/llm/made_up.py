"""Synthetic test documents and brute-force reference helpers shared across tests."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.workspace import create_local_dataframe

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "block component count digest failures group ids keep_id kept key label length n_words offset"
    " parts payload rank row runs score spans start word words"
).split()


def prose(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(_number_to_word(rng.randrange(vocabulary)) for _ in range(n_words))


def _number_to_word(number: int) -> str:
    return "".join(
        "ba de fi go ku la me ni po ru".split()[int(digit)] for digit in str(number)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "Two  Words",
    "two words\n",
    "Ünïcode İ ß 字字 🙂 no\u00a0break\u3000wide \x00 \x1f \u0085 e\u0301",
    "ünïcode İ ß 字字 🙂 no\u00a0break\u3000wide \x00 \x1f \u0085 e\u0301",
    "  it's\n\n<|endoftext|>  spaced   out \n\n\n over\r\nlines  ",
    prose(1, 80),
    prose(1, 80),
    prose(1, 80).upper(),
    "again " * 300,
    "x" * 20_000,
    prose(2, 30_000),
]


def documents(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def assign_doc_ids(texts: list[str | None]) -> dict[int, str | None]:
    """Key the texts by unordered, sparse document IDs, including negative values."""
    ids = random.Random(0).sample(range(-(2**40), 2**60, 2**38), len(texts) - 1)
    return dict(zip([-7, *ids], texts))


def make_dirty_documents(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame with colliding column names, a null ID and duplicate IDs."""
    last_id = list(texts)[-1]
    dirty_rows = [(None, "nameless"), (last_id, texts[last_id]), (last_id, None)]
    docs = create_local_dataframe(
        spark, [*texts.items(), *dirty_rows], "doc_id long, text string"
    )
    return with_clashing_columns(docs)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}
