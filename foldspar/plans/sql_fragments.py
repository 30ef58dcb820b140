"""SQL fragments shared by the plans' DuckDB reference queries."""

from collections.abc import Iterable

# Unicode whitespace, listed explicitly because RE2's \s is ASCII only.
WHITE_SPACE = r"\s\x0B\x{85}\p{Z}"

STOP_WORDS = "'all', 'and', 'for', 'in', 'of', 'off', 'on', 'per', 'the', 'to', 'with'"


def format_each(template: str, items: Iterable[object], separator: str = ", ") -> str:
    """Format ``template`` with each item as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(item) for item in items)


def strict_timestamp_sql(text: str, *formats: str) -> str:
    """Build SQL that parses a timestamp using the first format that round-trips to the original string."""
    parse_exprs = (
        f"CASE WHEN strftime(try_strptime({text}, '{fmt}'), '{fmt}') = {text} "
        f"THEN try_strptime({text}, '{fmt}') END"
        for fmt in formats
    )
    return f"coalesce({', '.join(parse_exprs)})"


def label_encode_sql(expr: str) -> str:
    """Build SQL that label-encodes ``expr`` as its zero-based dense rank over all rows."""
    return f"(dense_rank() OVER (ORDER BY {expr} NULLS LAST) - 1)::INT"


def tokenize_sql(text: str) -> str:
    """Build SQL that splits ``text`` into lowercase tokens and removes stop words."""
    tokens = rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}_]{{2,}}')"
    return f"list_filter({tokens}, lambda term: term NOT IN ({STOP_WORDS}))"


def tfidf_sql(key: str, text: str) -> str:
    """Build the TF-IDF CTEs and final SELECT, to follow a WITH clause that defines ``documents``."""
    return f"""
counted AS (
    SELECT {key}, term, count(*)::INT AS tf
    FROM (SELECT {key}, unnest({tokenize_sql(text)}) AS term FROM documents) GROUP BY ALL
),
weighted AS (
    SELECT *, tf * (ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*) OVER (PARTITION BY term))) + 1)
        AS raw
    FROM counted
)
SELECT {key}, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY {key})) AS weight FROM weighted"""
