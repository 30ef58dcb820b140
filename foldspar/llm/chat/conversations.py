"""Format a DataFrame of conversation turns, and audit the output with a round-trip parse."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
)

from foldspar.functions.columns import ColumnLike, column
from foldspar.llm.batches import map_rows
from foldspar.llm.chat.formats import INSTRUCTION_FORMAT, ChatFormat
from foldspar.llm.frames import column_type_ddl, text_or_empty
from foldspar.operators.joins import join_lookup, estimate_table_bytes
from foldspar.operators.ordering import running_totals
from foldspar.sources.storage import checkpoint

PART_TURNS = 1024
PART_BYTES = 32 << 20

_TURN_OVERHEAD_BYTES = 64


def _turn_to_message(turn: dict) -> dict:
    return {"role": turn["role"], "content": turn["content"]}


def _render(parts_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Render each conversation part. Rows with only ``id`` and ``turns`` are treated as complete conversations."""

    def render_rows(rows: Iterator[dict]) -> Iterator[dict]:
        template = chat_format.compile()
        for row in rows:
            extra_messages = {
                turn["place"]: _turn_to_message(turn)
                for turn in row.get("others") or ()
            }
            rendered = template.render(
                [*map(_turn_to_message, row["turns"])],
                row.get("first", 0),
                row.get("total"),
                extra_messages,
            )
            yield {"id": row["id"], "part": row.get("part", 0), **rendered._asdict()}

    schema = f"id {column_type_ddl(parts_df, 'id')}, part long, text string, loss_spans array<struct<start: long, end: long>>"
    return map_rows(parts_df, render_rows, schema).withColumn(
        "is_divided", lit("part" in parts_df.columns)
    )


def _collect_sorted_turns() -> Column:
    turn = struct(isnull("turn").alias("is_unnumbered"), "turn", "role", "content")
    return sort_array(collect_list(turn)).alias("turns")


def _split_conversations(
    turns: DataFrame, static_indices: list[int], part_turns: int, part_bytes: int
) -> DataFrame:
    """Split into parts with ``turns``, start index ``first``, ``total`` and ``others`` (turns at static indices)."""
    cumulative_df = running_totals(
        turns.withColumn("one", lit(1)),
        ["one", "n_bytes"],
        ["turn", "role", "content"],
        ["id"],
    )
    part = expr(
        f"place DIV {part_turns} + (running_n_bytes - n_bytes) DIV {part_bytes}"
    )
    indexed_df = cumulative_df.withColumn("place", col("running_one") - 1).withColumn(
        "part", part
    )
    parts_df = indexed_df.groupBy("id", "part", "total").agg(
        _collect_sorted_turns(), F.min("place").alias("first")
    )
    if not static_indices:
        return parts_df
    referenced_df = indexed_df.filter(
        col("place").isin(static_indices) | expr("place - total").isin(static_indices)
    )
    lookup_df = referenced_df.groupBy("id").agg(
        collect_list(struct("place", "role", "content")).alias("others")
    )
    return join_lookup(parts_df, lookup_df, ["id"])


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    id_column: str = "conv_id",
    turn: ColumnLike = "turn",
    role: ColumnLike = "role",
    text: ColumnLike = "text",
    part_turns: int = PART_TURNS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render conversations, returning the id, ``part``, ``text``, ``loss_spans`` (in code points) and ``is_divided``.

    Each conversation produces one row unless it exceeds ``part_turns`` turns or ``part_bytes`` bytes. Oversized
    conversations go through a distributed sort and are rendered in parts; concatenating them in ``part`` order gives
    the full text. A single turn is never split. For a non-divisible template (see ``Template.render``), turn count
    alone never triggers a split; exceeding ``part_bytes`` raises an error, which a higher limit avoids.

    Turns are ordered by turn number (nulls last), then by role and text, and are not deduplicated. A null role or
    text is treated as empty, and rows with a null id form one conversation. Other columns are ignored, and empty
    input returns no rows.
    """
    template = chat_format.compile()
    input_df = turns.select(
        column(id_column).alias("id"),
        column(turn).alias("turn"),
        make_valid_utf8(text_or_empty(role)).alias("role"),
        make_valid_utf8(text_or_empty(text)).alias("content"),
    )
    input_df = input_df.withColumn(
        "n_bytes", octet_length("role") + octet_length("content") + _TURN_OVERHEAD_BYTES
    )
    sizes_df = input_df.groupBy("id").agg(
        count("*").alias("total"), F.sum("n_bytes").alias("n_bytes")
    )
    is_oversized = (col("n_bytes") > part_bytes) | (col("total") > part_turns) & lit(
        template.is_divisible
    )
    oversized_df = checkpoint(sizes_df.filter(is_oversized).drop("n_bytes"))
    lookup_bytes = estimate_table_bytes(oversized_df)
    input_df = join_lookup(input_df, oversized_df, ["id"], lookup_bytes)
    formatted_df = _render(
        input_df.filter("total IS NULL").groupBy("id").agg(_collect_sorted_turns()),
        chat_format,
    )
    if lookup_bytes:
        parts_df = _split_conversations(
            input_df.filter("total IS NOT NULL"),
            template.fixed_places,
            part_turns,
            part_bytes,
        )
        formatted_df = formatted_df.union(_render(parts_df, chat_format))
    return formatted_df.withColumnRenamed("id", id_column)


def audit_conversations(
    formatted_df: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    id_column: str = "conv_id",
) -> DataFrame:
    """Parse formatted text back into turns and compute checksums for comparison with the source.

    Returns, per conversation: ``n_turns``; ``turns_sha256``, over every turn's role and text, each newline-terminated;
    ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans; and ``formatted_chars``.
    Hashing is sequential, so the parts of a split conversation are streamed in order through a single task.
    """

    def audit_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for conversation_id, parts in groupby(rows, itemgetter("id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in parts:
                formatted_chars += len(part["text"])
                for role, content in chat_format.read_turns(part["text"]):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for span in part["loss_spans"]:
                    loss_text = chat_format.unescape(
                        part["text"][span["start"] : span["end"]]
                    )
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield {
                "id": conversation_id,
                "n_turns": n_turns,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_chars": loss_chars,
                "loss_sha256": loss_hash.hexdigest(),
                "formatted_chars": formatted_chars,
            }

    input_df = formatted_df.select(
        column(id_column).alias("id"), "part", "text", "loss_spans", "is_divided"
    )
    split_df = (
        input_df.filter("is_divided")
        .repartition("id")
        .sortWithinPartitions("id", "part")
    )
    schema = (
        f"id {column_type_ddl(input_df, 'id')}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"
    )
    audit_df = map_rows(input_df.filter("NOT is_divided"), audit_rows, schema).union(
        map_rows(split_df, audit_rows, schema)
    )
    return audit_df.withColumnRenamed("id", id_column)
