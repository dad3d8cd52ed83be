"""Helpers for building small test corpora. All texts, including the edge cases, are synthetic."""

from __future__ import annotations

import os
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

EDGE_CASE_TEXTS = [
    *[None, "", " ", "\n\t\r\n", "a", "a a", "\0", "same", "same", "  padded  "],
    "x\x0by\x0cz\x1c\x85 w　 \n v",
    *[
        "It's I'LL they've 's'",
        "Cafe\u0301 J\u030c \u0301 <\u0338 İstanbul ΟΔΟΣ Straße ǅ ×÷ é.",
        "日本語のテキスト 🎉👩‍👩‍👧",
    ],
    *[
        "3.14159 1,000,000 ٣½",
        "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> </w> x</w>",
        "wait...?! (yes) a.b,c",
    ],
]


def prose(rng: Random, words: int) -> str:
    """Generate sentences that mix a few common stop words with mostly rare pseudo-words."""

    def generate_word() -> str:
        syllables = rng.choices(
            "ta ri mon ke lu sa en di po ve".split(), k=rng.randint(1, 4)
        )
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.3
            else "".join(syllables)
        )

    return " ".join(
        generate_word() + rng.choice([""] * 9 + ["."]) for _ in range(words)
    )


def documents(spark: SparkSession, texts, *extra_cols: str) -> DataFrame:
    """Build a multi-partition DataFrame of texts with ids from 0, plus extra columns to test name collisions."""
    df = make_df(spark, "doc_id BIGINT, text STRING", enumerate(texts)).repartition(3)
    return (
        df.withColumns({name: F.lit("caller's") for name in extra_cols})
        if extra_cols
        else df
    )


def collect_ordered_column(df: DataFrame, column: str) -> list:
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
