"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "ly", "ed", "ea", "sh", "ou", "nd"],
    "de": ["sch", "ung", "ei", "ch", "ü", "keit", "ver", "ß", "zu", "pf"],
    "fr": ["eau", "é", "oi", "que", "è", "ç", "aux", "ier", "ê", "vi"],
}

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "document",
        "row",
        "id_hash",
        "text_hash",
        "fingerprint",
        "spans",
        "kept",
        "matches",
        "words",
        "size",
    ),
    *(
        "shard",
        "slot",
        "lot",
        "margin",
        "rejected",
        "guess",
        "host",
        "rule",
        "vector",
        "partition",
        "bits",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, any ``extra_schema`` columns and the conflicting columns."""
    return with_conflicting_columns(
        frame(
            spark,
            ", ".join(filter(None, ["doc_id long, text string", extra_schema])),
            rows,
        )
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long text, a null ID, a duplicate ID and a duplicate row."""
    duplicate_row = (904, generate_text(904, 90))
    return [
        *(
            (900, None),
            (901, ""),
            (902, " \t\n"),
            (903, generate_text(903, 30_000)),
            duplicate_row,
            duplicate_row,
        ),
        *(
            (None, generate_text(905, 40)),
            (906, generate_text(906, 30)),
            (906, "Ünï 検査 🔧\x00 A\u00a0B\x0bC"),
        ),
    ]
