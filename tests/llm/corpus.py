"""Synthetic text for the corpus tests, and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id bigint, text string"
DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"

SYLLABLES = {
    "north": ["ka", "ri", "tok", "nu", "hel", "va", "kii", "suo", "ja", "lak"],
    "south": ["de", "mé", "bo", "zza", "cio", "pe", "gli", "fa", "què", "do"],
    "east": ["ша", "ни", "ко", "вы", "ль", "да", "ре", "жу", "то", "мя"],
}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(n_words: int, seed: object, language: str = "north") -> str:
    """Generate deterministic synthetic text. Different seeds share words only by chance."""
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


# Covers null and duplicate IDs, a duplicate row, texts with no words, unusual whitespace, and one
# text that exceeds the chunk size.
EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "12 + 3.5 !!"),
    (904, "Über\u00a0ÀB  ΟΔΟΣ e\u0301 😀\x00 it's <|endoftext|>\x1c\u2028 İ"),
    (905, "one"),
    (906, generate_text(70, "twice")),
    (906, generate_text(70, "twice")),
    (906, generate_text(70, "same id")),
    (None, generate_text(70, "no id")),
    (None, None),
    (-(2**63), generate_text(70, "least id")),
    (2**63 - 1, generate_text(200_000, "long")),
]


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's intermediate columns, and one needing escaping."""
    default_names = ("key", "Found", "computed", "a.b `c`")
    return docs.withColumns(
        {name: lit("extra") for name in (*default_names, *column_names)}
    )
