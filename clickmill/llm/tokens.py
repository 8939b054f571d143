"""Encode texts with a pretrained tokenizer into little-endian uint32 token ids."""

import json
import string
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickmill.llm.arrays import Ragged, spans
from clickmill.llm.batches import slices, to_strings

ID_BYTES = 4

# A tokenizer pipeline that lowercases, drops whitespace and encodes each run of letters separately.
_WORDWISE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Runs of Latin, Greek and Cyrillic letters that are stable across all Unicode versions in use.
_PLAIN_WORD_PATTERN = "^[a-zß-öø-ʯά-ώа-џ]+$"
# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_WORD_END = "</w>"
_WORDS_PER_CALL = 256


def pack_ids(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, "<u4").tobytes()


class TextEncoder:
    """Encodes texts with a tokenizer loaded from JSON, without adding special tokens.

    Tokenization is expensive and most words repeat, so if the tokenizer is known to encode words
    independently, each distinct word in a batch is tokenized only once.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        has_word_suffix = (
            getattr(tokenizer.model, "end_of_word_suffix", None) == _WORD_END
        )
        self._is_wordwise = has_word_suffix and _steps(tokenizer) == _WORDWISE_STEPS
        vocabulary = tokenizer.get_vocab()
        self._last_ids = [
            vocabulary[token] for token in vocabulary if token.endswith(_WORD_END)
        ]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text, or empty bytes for null."""
        batches = slices([pa.record_batch({"text": texts})])
        normalized = (
            self._fold(text) for batch in batches for text in to_strings(batch["text"])
        )
        words = pc.ascii_split_whitespace(
            pa.array(normalized, pa.string(), size=len(texts))
        )
        distinct = words.values.dictionary_encode()
        ids = self._word_ids(distinct.dictionary)
        starts = ids.starts
        word_indices = Ragged(distinct.indices.to_numpy(), np.diff(words.offsets))
        for row, indices in enumerate(word_indices.rows()):
            if words[row].is_valid:
                yield ids.values[spans(starts[indices], ids.sizes[indices])].tobytes()
            else:
                yield self._in_full(texts.slice(row, 1)).values.tobytes()

    def _fold(self, text: str) -> str | None:
        """Normalize text like the tokenizer; return None if it cannot be encoded word by word."""
        if not self._is_wordwise:
            return None
        # The tokenizer lowercases per character, so it does not apply the final-sigma rule.
        normalized = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        has_added_token = any(
            token in text or token in normalized for token in self._added
        )
        return (
            normalized
            if unicodedata.is_normalized("NFC", normalized) and not has_added_token
            else None
        )

    def _word_ids(self, words: pa.Array) -> Ragged:
        """Encode words, splitting trailing punctuation off plain ones to reduce distinct pieces."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        word_bytes = Ragged.from_binary(words, "u1")
        split_at = np.where(
            _is_plain_word(stems), pc.binary_length(stems), word_bytes.sizes
        )
        split_words = Ragged(
            word_bytes.values,
            np.column_stack([split_at, word_bytes.sizes - split_at]).ravel(),
        )
        pieces = split_words.to_binary().view(pa.string()).dictionary_encode()

        is_plain = _is_plain_word(pieces.dictionary)
        groups = pieces.dictionary.filter(is_plain), pieces.dictionary.filter(~is_plain)
        ids = Ragged.stack([self._merged(groups[0]), self._in_full(groups[1])])
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        ids = ids.take(positions[pieces.indices])
        return Ragged(ids.values, ids.sizes.reshape(-1, 2).sum(axis=1))

    def _merged(self, plain_words: pa.Array) -> Ragged:
        """Encode plain words, skipping all preprocessing except the byte-level mapping."""
        byte_to_char = np.arange(256, dtype="<u2")
        word_bytes = Ragged.from_binary(plain_words, "u1")
        byte_to_char[_NON_PRINTABLE_BYTES] = 0x100 + np.arange(
            len(_NON_PRINTABLE_BYTES)
        )
        chars = np.insert(byte_to_char[word_bytes.values], word_bytes.starts, ord(" "))
        tokenizer = Tokenizer(self._tokenizer.model)
        ids = []
        for chunk in np.split(
            chars, np.flatnonzero(chars == ord(" "))[::_WORDS_PER_CALL]
        ):
            words = chunk.tobytes().decode("utf-16-le").split()
            ids.append(
                np.array(
                    tokenizer.encode_batch_fast([words], True, False)[0].ids, "<u4"
                )
            )
        ends = np.flatnonzero(np.isin(ids := np.concatenate(ids), self._last_ids))
        return Ragged(ids, np.diff(ends, prepend=-1))

    def _in_full(self, texts: pa.Array) -> Ragged:
        rows = [
            self._tokenizer.encode(t, add_special_tokens=False).ids
            for t in to_strings(texts)
        ]
        return Ragged(
            np.fromiter(chain(*rows), "<u4"), np.fromiter(map(len, rows), np.int64)
        )


def _is_plain_word(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _steps(tokenizer: Tokenizer) -> list[dict]:
    stages = {
        "normalizers": tokenizer.normalizer,
        "pretokenizers": tokenizer.pre_tokenizer,
    }
    return [
        step
        for name, stage in stages.items()
        if stage is not None
        for step in json.loads(stage.__getstate__()).get(name, [])
    ]
