"""Executor-side text encoding with a pretrained tokenizer."""

from functools import lru_cache
from itertools import batched, chain, pairwise
from string import ascii_letters, ascii_lowercase

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from foldspar.llm.batches import lengths_to_offsets, flatten_bytes
from foldspar.llm.words import Words, split_words

# The cache of encoded words has two generations of this size.
_CACHED_WORDS = 400_000
_WORDS_PER_CALL = 500
_PROBE_TEXT = " Two  words,\tit's 12 3\r\n\x0b\x0c<a> é ́Σ .  ' s "
_PUNCTUATION = ".,;:!?#*"
_LETTER, _MARK = 1, 2
_BYTE_CLASSES = bytes(
    _LETTER * (chr(byte) in ascii_letters) + _MARK * (chr(byte) in _PUNCTUATION)
    for byte in range(256)
)


def _split_trailing_punctuation(words: Words) -> Words:
    """Split words where punctuation follows a letter, so that "end." and "end," reuse the cached ids of "end"."""
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_CLASSES), np.uint8
    )
    punctuation_offsets = np.flatnonzero(byte_classes[1:] == _MARK) + 1
    split_offsets = punctuation_offsets[
        byte_classes[punctuation_offsets - 1] == _LETTER
    ]
    insert_at = np.searchsorted(words.starts, split_offsets)
    starts = np.insert(words.starts, insert_at, split_offsets)
    ends = np.insert(words.ends, insert_at - 1, split_offsets)
    return Words(
        words.data,
        starts,
        ends,
        words.bounds + np.searchsorted(insert_at, words.bounds, "right"),
    )


class Encoder:
    """Encodes texts as token ids of the smallest dtype that fits the vocabulary. No special tokens are added.

    With ``by_word``, each distinct word is encoded once and cached, which is several times faster. The ids only match
    if the tokenizer discards whitespace and never merges across it; other tokenizers raise ``ValueError``.
    Two fast paths are enabled if they leave the ids of a probe text, which includes the added tokens, unchanged:
    trailing punctuation is split off, and words of only lowercase ASCII letters go directly to the tokenizer's model.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._by_word, self._shortcuts = by_word, True
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self.dtype = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        if by_word and not self._agrees_on(self._shortcut_probe()):
            self._shortcuts, self._recent = False, {}
        if by_word and not self._agrees_on(_PROBE_TEXT):
            raise ValueError(
                "this tokenizer depends on white space, so it cannot encode word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. ``texts`` must not contain nulls."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _shortcut_probe(self) -> str:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return " ".join(
            f"{piece} end{piece} U{piece}s{piece}{piece}1"
            for piece in [*ascii_lowercase, *_PUNCTUATION, *added_tokens]
        )

    def _agrees_on(self, text: str) -> bool:
        return np.array_equal(
            self._encode_by_word(pa.array([text]))[0],
            self._encode_whole(pa.array([text]))[0],
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, fold_case=False)
        if self._shortcuts:
            words = _split_trailing_punctuation(words)
        dictionary_array = words.strings().dictionary_encode()
        distinct_words = dictionary_array.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self._remember(distinct_words)
        encoded_words = pa.array(
            [self._recent[word] for word in distinct_words], pa.large_binary()
        )
        data, word_bounds = flatten_bytes(encoded_words.take(dictionary_array.indices))
        return data.view(self.dtype), word_bounds[words.bounds] // self.dtype.itemsize

    def _remember(self, words: list[bytes]) -> None:
        if len(self._recent) > _CACHED_WORDS:
            self._older, self._recent = self._recent, {}
        recent_cache = self._recent
        older_cache = self._older
        lowercase_words = []
        other_words = []
        for word in words:
            if word not in recent_cache:
                if word in older_cache:
                    recent_cache[word] = older_cache.pop(word)
                elif self._shortcuts and word.isalpha() and word.islower():
                    lowercase_words.append(word)
                else:
                    other_words.append(word)
        self._encode_new(lowercase_words, self._model_alone)
        self._encode_new(other_words, self._tokenizer)

    def _encode_new(self, words: list[bytes], tokenizer: Tokenizer) -> None:
        for batch in batched(words, _WORDS_PER_CALL):
            decoded = [word.decode() for word in batch]
            encoding = tokenizer.encode(
                decoded, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, self.dtype).tobytes()
            bounds = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * self.dtype.itemsize
            )
            self._recent.update(
                zip(batch, (ids[start:end] for start, end in pairwise(bounds.tolist())))
            )


@lru_cache(maxsize=1)
def shared_encoder(definition: str, by_word: bool) -> Encoder:
    """Return a process-wide encoder, so that its word cache is reused across tasks."""
    return Encoder(definition, by_word)
