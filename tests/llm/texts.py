"""Synthetic texts and pure-Python reference helpers shared by the corpus tests."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from foldspar.operators.aggregates import create_small_df

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Synthetic texts covering all ASCII whitespace, plus characters that only resemble it or the letters A-Z.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "One\x0btwo\x0cTHREE\r\nfour\x1cfive\x85six\xa0seven\u2028eight",
    "İSTANBUL Éé ΟΔΟΣ 日本語 😀😀 nul\x00byte",
    "w" * 5_000 + " " + "w" * 5_001,
]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "id",
    "row",
    "key",
    "count",
    "score",
    "label",
    "node",
    "size",
    "host",
    "payload",
    "listed_id",
    "a.b",
)


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+", fold_case=True):
    return re.findall(pattern, (text or "").translate(_LOWER if fold_case else {}))


def make_prose(seed, n_words, n_kinds=2_000):
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ba", "den", "ki", "lo", "mur", "né", "po", "ra", "sil", "tu"]
    word_ids = (int(n_kinds ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'other' AS `{name}`" for name in CLASHING_COLUMNS])


def documents(spark, rows):
    """Create a ``(doc_id, text)`` DataFrame with extra columns that test for name collisions."""
    return with_clashing_columns(table(spark, rows, "doc_id long, text string"))


def table(spark, rows, schema):
    return create_small_df(spark, list(rows), schema).coalesce(3)


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
