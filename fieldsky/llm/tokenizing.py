"""Tokenize text with a ``tokenizers`` file, caching token IDs per word when the tokenizer supports it."""

import os
import re
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fieldsky.llm.words import as_list, decode_tokens, split_words

_PUNCTUATION_AFTER_LETTER_PATTERN = r"([a-z])([.,;:!?])"
# Latin and Cyrillic letters that each normalise to a single letter regardless of context.
_PLAIN_WORD_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿА-я]+")
_PROBE_TEXT = "Rain fell,  didn't it?\n\tAt 10:45... in São Paulo и Москве!"
_MAX_CACHED_CHARS = 15_000_000


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordCache(dict):
    """Cache of packed token IDs keyed by word, cleared when it exceeds its size limit."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self._encode, self._chars = encode, 0

    def __missing__(self, word: str) -> bytes:
        if self._chars > _MAX_CACHED_CHARS:
            self.clear()
            self._chars = 0
        self._chars += len(word)
        self[word] = ids = self._encode(word)
        return ids

    def encode_texts(self, texts: pa.Array) -> pa.BinaryArray:
        words = split_words(
            pc.replace_substring_regex(
                texts, _PUNCTUATION_AFTER_LETTER_PATTERN, r"\1 \2"
            )
        )
        encoded = pa.array(
            list(map(self.__getitem__, as_list(words.vocabulary))), pa.binary()
        )
        return decode_tokens(encoded, words.codes, words.counts)


@dataclass(frozen=True)
class TextEncoder:
    """Encode texts to the same token IDs as full-text tokenization, without adding special tokens."""

    tokenizer_json: str

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> _WordCache | None:
        """Return a word cache, or None if the tokenizer does not support per-word encoding.

        The tokenizer must use an end-of-word suffix, drop whitespace and split punctuation from letters.
        """
        model = self._tokenizer.model
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if (
            not getattr(model, "end_of_word_suffix", None)
            or normalizer is None
            or pre_tokenizer is None
        ):
            return None
        letters = filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(0x500)))
        translation_table = {
            ord(c): pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(c))[0][0]
            for c in letters
        }

        def encode_word(word: str) -> bytes:
            """Encode a word. A plain word is a single pre-token, so calling the model directly halves the cost."""
            if _PLAIN_WORD_PATTERN.fullmatch(word):
                return _pack_token_ids(
                    [
                        token.id
                        for token in model.tokenize(word.translate(translation_table))
                    ]
                )
            return self._encode(word)

        cache = _WordCache(encode_word)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join([_PROBE_TEXT, *(token.content for token in added_tokens)])
        return (
            cache
            if cache.encode_texts(pa.array([probe]))[0].as_py() == self._encode(probe)
            else None
        )

    def _encode(self, text: str) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's token IDs packed as little-endian unsigned 32-bit integers."""
        if self._memory is None:
            return pa.array(list(map(self._encode, as_list(texts))), pa.binary())
        return self._memory.encode_texts(texts)
