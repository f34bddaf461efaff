"""Small test corpora. All texts are synthetic, and some deliberately cover edge cases."""

import hashlib
import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopsignal.llm.corpus import SCHEMAS
from shopsignal.sql import load_sql_definition
from tests.support import make_arrow_table, make_df, numbered, to_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "A",
    "one two  three\tfour",
    "one two three four",
    " one two three four ",
    "one two three\x85four\x1cfive",
    "\x00 zero \x00",
    "İstanbul ΟΔΟΣ Straße ﬁn é K",
    "商品 テスト 한국어 مرحبا",
    "😀👨‍👩‍👧 𝒳 ﻿�",
    "it's they'RE we'll 'tis ''s '' 1'000",
    "<|endoftext|> a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>",
    "!!! ... ??? 12345 67.89",
]
EDGE_CASE_ROWS = [
    (1, "The same few words.", "en", "web", 19),
    (1, "The same few words.", "en", "web", 19),
    (2, "The same few words.", None, None, None),
    (3, "An id with two texts.", "en", "web", 21),
    (3, "Of which the greater stays.", "de", "news", 27),
    (4, None, "en", "web", None),
    (5, "", "", "", 0),
    (6, "Another text of its own.", "de", "news", -1),
    (None, "A text without an id.", "en", "web", 21),
    (None, None, None, None, None),
]
# Column names that the operators use themselves, for testing collisions with input columns.
CONFLICTING_COLUMN_NAMES = """
    block bucket chunks component component_id copies count digest epoch features fingerprint found gram ids keep_id
    kept label lane leader n_tokens order owner rank repository row score shard signatures size spans target
    text_sha256 token trusted weight
""".split()
# Stop words and syllables used to generate synthetic text for each language.
LANGUAGES = {
    "en": ("the of and to a in is was", "th er on an re he ing ly wh st"),
    "de": ("der die und in den ist das ein", "sch en ung ge ber keit ä tz ich ü"),
    "es": ("de la que el en los es una", "ción os ado ñ ll ez mente co í ja"),
}


def generate_prose(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate sentence-like text with ``num_words`` words."""
    stop_words, syllables = map(str.split, LANGUAGES[language])
    words = []
    for _ in range(num_words):
        word = (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choice([".", ",", *[""] * 12])
        )
    return " ".join(words)


def join_random_parts(rng: random.Random, parts: list[str], max_parts: int) -> str:
    return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def make_corpus_df(spark, texts, num_partitions: int = 3):
    """Build a documents DataFrame from the texts, with IDs starting at 1."""
    return make_df(
        spark, numbered((text,) for text in texts), "doc_id bigint, text string"
    ).repartition(num_partitions)


def with_conflicting_columns(documents_df):
    return documents_df.select(
        *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES), "*"
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(corpus_dir: Path, **tables) -> str:
    """Write the corpus tables as Parquet files. Omitted tables are written empty."""
    corpus_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def write_texts(corpus_dir: Path, texts) -> str:
    return write_corpus(
        corpus_dir, documents=numbered((text, None, None, None) for text in texts)
    )


def read_column_by_id(corpus_dir: str, column: str, table: str = "documents") -> dict:
    return dict(
        sorted(
            to_tuples(
                pq.read_table(
                    f"{corpus_dir}/{table}.parquet", columns=["doc_id", column]
                )
            )
        )
    )


def run_reference_sql(corpus_dir: str, query_name: str) -> list[tuple]:
    """Run the named SQL query on the corpus in DuckDB and return the sorted rows."""
    connection = duckdb.connect()
    connection.execute(
        f"create view documents as from '{corpus_dir}/documents.parquet'"
    )
    return to_tuples(
        connection.sql(
            f"from ({load_sql_definition(query_name)}) order by all"
        ).to_arrow_table()
    )
