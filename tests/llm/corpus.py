"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from wordloom.llm.encoding import resolve_tokenizer_path
from wordloom.sources.tables import create_small_table

SYLLABLES = "ka lo mi ren tu sha vo ne dri pel an is".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul ΟΔΟΣ ẞ \N{KELVIN SIGN}",
    "no\xa0break   em　 wide \x85 next \x1c sep\x00nul \x01 \x01",
    "é ́ 中文 😀😀 👩‍👩‍👧 𐐀",
    "it's  'll 12,345.6 a.b,c... end. ,\r\n\r\n  tail  ",
    "a  <|endoftext|>  b<|endoftext|>",
]


def generate_prose(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random text with no repeated passages, twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def documents(spark: SparkSession, texts: list | dict) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_small_table(spark, list(rows), "doc_id bigint, text string")


def make_pages_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_table(spark, rows, "page_id bigint, url string, html string")


def add_noise_rows_and_columns(docs: DataFrame) -> DataFrame:
    """Add duplicate ids, null ids and conflicting column names, none of which may affect results."""
    null_id_docs = docs.limit(2).withColumn("doc_id", docs["doc_id"] + None)
    truncated_docs = docs.withColumn("text", docs["text"].substr(1, 3))
    conflicting_names = "words position count size row cut hits kept n_words fingerprint ids start sections"
    noisy_docs = docs.union(docs).union(null_id_docs).union(truncated_docs).coalesce(2)
    return noisy_docs.withColumns(
        dict.fromkeys(conflicting_names.split(), noisy_docs["doc_id"])
    )


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
