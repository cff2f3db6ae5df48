"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millrace.llm.batches import split_words

# Latin-1 letters (never combined by normalization), then punctuation that cannot start a contraction or special token.
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!\"#$%&()*+,\-./:;?]*)$"
_WORD_CACHE_SIZE = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer ``definition`` and its end-of-document token id.

    Set ``by_word`` only if the tokenizer discards whitespace and pre-tokenizes each run of letters separately.
    Texts are then encoded one distinct word at a time, which produces the same ids about ten times as fast.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | PathLike, end_id: int, by_word: bool = False
    ) -> Vocabulary:
        """Load a tokenizer file once on the driver, so executors do not need access to it."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def id_type(self) -> np.dtype:
        """Return the smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encoder(self, id_type: np.dtype) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts as packed token ids ending in ``end_id``. Nulls are treated as empty."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        end_id_bytes = np.array([self.end_id], id_type).tobytes()

        def encode_text(text: str) -> bytes:
            return np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, id_type
            ).tobytes()

        def encode_by_document(texts: pa.Array) -> pa.Array:
            return pa.array(
                [encode_text(text.as_py() or "") + end_id_bytes for text in texts],
                pa.binary(),
            )

        if not self.by_word:
            return encode_by_document
        encode_words = _word_encoder(tokenizer, id_type, encode_text)

        def encode_by_word(texts: pa.Array) -> pa.Array:
            words, offsets = split_words(texts)
            dict_encoded = words.dictionary_encode()
            ids_by_text = pa.LargeListArray.from_arrays(
                offsets,
                encode_words(dict_encoded.dictionary).take(dict_encoded.indices),
            )
            return pc.binary_join_element_wise(
                pc.binary_join(ids_by_text, b""), end_id_bytes, b""
            )

        return encode_by_word


def _word_encoder(
    tokenizer: Tokenizer, id_type: np.dtype, encode_text: Callable[[str], bytes]
) -> Callable[[pa.Array], pa.Array]:
    """Build a cached word encoder that passes the letters of plain words directly to the tokenizer's model.

    This bypasses offset tracking, which accounts for most of a tokenizer's run time.
    """

    def normalize_char(char: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(char) if tokenizer.normalizer else char
        )
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    translation_table = [normalize_char(chr(code)) for code in range(256)]
    ignores_case = all(
        translation_table[code] == translation_table[code + 32]
        for code in range(ord("A"), ord("Z") + 1)
    )
    packed_ids = [
        token_id.to_bytes(id_type.itemsize, "little")
        for token_id in range(tokenizer.get_vocab_size())
    ]
    tokenize = tokenizer.model.tokenize
    encode_fallback = lru_cache(_WORD_CACHE_SIZE >> 4)(encode_text)

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_letters(letters: str) -> bytes:
        return b"".join(
            [
                packed_ids[token.id]
                for token in tokenize(letters.translate(translation_table))
            ]
        )

    def encode_words(words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        letters = (pc.ascii_lower(letters) if ignores_case else letters).fill_null("")
        return pc.binary_join_element_wise(
            _encode_distinct(letters, encode_letters),
            _encode_distinct(punctuation.fill_null(words), encode_fallback),
            b"",
        )

    return encode_words


def _encode_distinct(values: pa.Array, encode_fn: Callable[[str], bytes]) -> pa.Array:
    dict_encoded = values.dictionary_encode()
    return pa.array(
        map(encode_fn, dict_encoded.dictionary.to_numpy(zero_copy_only=False)),
        pa.binary(),
    ).take(dict_encoded.indices)
