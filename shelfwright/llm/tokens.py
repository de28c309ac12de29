"""Applies a pretrained tokenizer inside tasks, encoding each distinct word only once."""

import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from shelfwright.llm import arrays
from shelfwright.llm.words import Words, split_words

_WORD_CACHE_SIZE = 1 << 20
_WORD_BATCH_SIZE = 256
# A rare word used to delimit the words batched into one tokenizer call.
_WORD_SEPARATOR = "^"
# A plain word is Latin letters plus optional trailing punctuation. Its stem is the lowercased letters.
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_TRAILING_PUNCTUATION}]*$"
_STEM = "^[a-zß-öø-ÿ]+$"
# Used to detect whether a tokenizer is sensitive to whitespace, case or neighbouring words.
_PROBE_TEXTS = [
    " New  York's 12 3,\n\tit 's e \N{COMBINING ACUTE ACCENT} (a) \r\n. .\x0b\x0cend ",
    " ".join(f"ÉTude{end}." for end in _TRAILING_PUNCTUATION),
    " ".join(f"{chr(code)} a{chr(code)}b" for code in range(0x21, 0x100)),
]


class Encoder:
    """A caching encoder that returns the same IDs as the tokenizer, without special tokens.

    Some tokenizers ignore whitespace and case, and split off punctuation. If the probe texts
    confirm this, texts are encoded word by word, and plain words as a stem plus punctuation. IDs
    are cached for the first million words seen, which covers all the frequent ones. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable parallelism because each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_str(tokenizer_json)
        self._whole.no_truncation()
        self._whole.no_padding()
        # Stems need no normalisation or regex splitting.
        self._for_stems = Tokenizer(self._whole.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        steps = [pre_tokenizers.WhitespaceSplit(), byte_level]
        self._for_stems.pre_tokenizer = pre_tokenizers.Sequence(steps)
        self._words, self._ids = pa.array([], pa.string()), _encode(self._whole, [])
        expected = _encode(self._whole, _PROBE_TEXTS).values.to_numpy()
        self.by_word = np.array_equal(
            self._encode_by_word(pa.array(_PROBE_TEXTS))[0], expected
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of ``texts`` and the offsets of each text."""
        if self.by_word:
            return self._encode_by_word(texts)
        id_lists = _encode(self._whole, texts.to_pylist())
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(np.int64)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        parts = _split_trailing_punctuation(words.vocabulary)
        return words.replace(
            arrays.to_list_array(*parts.replace(self._look_up(parts.vocabulary)))
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token IDs of each word in ``vocabulary``, encoding only cache misses."""
        vocab_idx = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        is_stem = pc.match_substring_regex(vocabulary.take(misses), _STEM).to_numpy(
            zero_copy_only=False
        )
        cache_idx[np.append(misses[is_stem], misses[~is_stem])] = len(
            self._words
        ) + np.arange(len(misses))
        stems = vocabulary.take(misses[is_stem])
        non_stems = vocabulary.take(misses[~is_stem])
        ids = pa.concat_arrays(
            [
                self._ids,
                *_encode_words(self._for_stems, stems),
                *_encode_words(self._whole, non_stems),
            ]
        )
        if len(self._words) < _WORD_CACHE_SIZE:
            self._words, self._ids = (
                pa.concat_arrays([self._words, stems, non_stems]),
                ids,
            )
        return ids.take(cache_idx)


def _encode(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.Array:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return pa.array((encode([text])[0].ids for text in texts), pa.list_(pa.uint32()))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Iterator[pa.Array]:
    """Encode each batch of words as one delimited text, which halves the encoding time.

    Falls back to encoding words individually if any word in the batch contains the separator.
    """
    separator_ids = _encode(tokenizer, [_WORD_SEPARATOR]).values.to_numpy()
    for batch in batched(words.to_numpy(zero_copy_only=False), _WORD_BATCH_SIZE):
        ids = _encode(
            tokenizer, [f" {_WORD_SEPARATOR} ".join([*batch, ""])]
        ).values.to_numpy()
        separators = np.flatnonzero((ids[:, None] == separator_ids).any(axis=1))
        if len(separators) == len(batch):
            yield arrays.to_list_array(
                np.delete(ids, separators),
                np.append(0, separators - np.arange(len(batch))),
            )
        else:
            yield _encode(tokenizer, batch)


def _split_trailing_punctuation(words: pa.Array) -> Words:
    """Split plain words into (stem, trailing punctuation) and other words into (word, "")."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    lowercased = pc.if_else(is_plain, pc.utf8_lower(words), words)
    stems = pc.if_else(
        is_plain, pc.ascii_rtrim(lowercased, _TRAILING_PUNCTUATION), lowercased
    )
    word_lengths, stem_lengths = (
        pc.binary_length(strings).to_numpy() for strings in (lowercased, stems)
    )
    offsets = arrays.sizes_to_offsets(
        np.column_stack([stem_lengths, word_lengths - stem_lengths])
    ).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), lowercased.buffers()[2]
    )
    parts = parts.dictionary_encode()
    return Words(
        parts.dictionary, parts.indices.to_numpy(), 2 * np.arange(len(words) + 1)
    )
