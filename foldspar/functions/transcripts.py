"""Conversions between transcripts, character IDs and acoustic model frame scores."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    concat,
    get,
    lit,
    raise_error,
    regexp_extract_all,
    size,
    transform,
    try_element_at,
    when,
)

from foldspar.functions.columns import (
    ColumnLike,
    evaluate_once,
    column,
    complex_literal,
    fill_null,
)
from foldspar.functions.strings import words

BLANK = "<pad>"
UNKNOWN = "<unk>"
WORD_SEPARATOR = "|"

# Padding value for label arrays, ignored by loss functions.
IGNORED_LABEL = -100


@dataclass(frozen=True)
class Alphabet:
    """An acoustic model's token vocabulary, in the order of its output scores."""

    tokens: tuple[str, ...]

    def __post_init__(self) -> None:
        if missing := [
            token
            for token in (BLANK, UNKNOWN, WORD_SEPARATOR)
            if token not in self.tokens
        ]:
            raise ValueError(f"the alphabet lacks the tokens {missing}")

    @property
    def blank(self) -> int:
        return self.tokens.index(BLANK)

    def decoder_labels(self) -> list[str]:
        """Return each token's label: a space for the separator, empty for the blank, ``<name>`` for special tokens."""
        replacements = {WORD_SEPARATOR: " ", BLANK: ""}
        labels = [replacements.get(token, token) for token in self.tokens]
        if duplicates := [
            label for label, count in Counter(labels).items() if count > 1
        ]:
            raise ValueError(f"decoder labels repeat: {duplicates}")
        return labels

    def token(self, index: ColumnLike) -> Column:
        return get(complex_literal(self.tokens, "array<string>"), column(index))

    def checked_frame(self, frame: ColumnLike) -> Column:
        """Return the frame's scores, failing the job unless there is exactly one score per token."""
        scores, expected = column(frame), len(self.tokens)
        message = concat(
            lit(f"the alphabet has {expected} labels but a frame has "),
            size(scores).cast("string"),
        )
        return when(size(scores) == expected, scores).otherwise(raise_error(message))

    def encode_transcripts(self, text: ColumnLike) -> Column:
        """Encode each code point as an ID. Spaces map to ``WORD_SEPARATOR``, out-of-vocabulary ones to ``UNKNOWN``."""
        char_to_id = {
            token: index for index, token in enumerate(self.tokens) if len(token) == 1
        }
        lookup = complex_literal(
            char_to_id | {" ": char_to_id[WORD_SEPARATOR]}, "map<string, int>"
        )
        characters = regexp_extract_all(column(text), lit("(?s)."), 0)
        return transform(
            characters,
            lambda char: fill_null(
                try_element_at(lookup, char), self.tokens.index(UNKNOWN)
            ),
        )

    def collapse_frame_predictions(self, scores: ColumnLike) -> Column:
        """Apply greedy CTC decoding: take each frame's argmax, merge consecutive repeats, then drop blanks."""

        def frame_argmax(frame: Column) -> Column:
            return (
                array_position(self.checked_frame(frame), array_max(frame)) - 1
            ).cast("int")

        def collapse(ids: Column) -> Column:
            return F.filter(
                ids,
                lambda token_id, i: (token_id != self.blank)
                & ~token_id.eqNullSafe(get(ids, i - 1)),
            )

        return evaluate_once(transform(column(scores), frame_argmax), collapse)

    def to_text(self, ids: ColumnLike) -> Column:
        """Decode token IDs to text without merging repeats, skipping blanks and ``IGNORED_LABEL``."""
        labels = complex_literal(self.decoder_labels(), "array<string>")
        return array_join(
            transform(column(ids), lambda token_id: get(labels, token_id)), ""
        )

    def to_words(self, ids: ColumnLike) -> Column:
        """Decode token IDs with ``to_text`` and split the result into non-empty words."""
        return words(self.to_text(ids))
