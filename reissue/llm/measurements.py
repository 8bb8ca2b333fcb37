"""Character, word and line statistics for texts. Words and lines are compared exactly, not by hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reissue.llm.ragged import RaggedArray, sizes_to_bounds, concat_ranges
from reissue.llm.words import (
    TokenizedTexts,
    is_between,
    is_whitespace,
    factorize_pairs,
    is_utf8_start_byte,
)

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has twice or more, the first included",
    "n_distinct_words": "different words",
    "n_lines": "lines with a word",
    "n_ended_lines": "lines whose last word ends in one of .!?\"'",
    "n_letters": "characters of A-Z and a-z, and all beyond ASCII",
    "n_capitals": "characters of A-Z",
    "n_digits": "characters of 0-9",
    "n_exclamations": "exclamation marks",
}


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every metric in ``MEASUREMENTS`` for each text. All metrics are 0 for a null text."""
    data = RaggedArray.from_binary(texts)
    words = TokenizedTexts.of(data)
    in_word = ~is_whitespace(data.values)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return RaggedArray(mask, data.bounds).sums()

    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": count_per_text(in_word & is_utf8_start_byte(data.values)),
        "n_symbols": count_per_text(_is_one_of(data.values, b"#*$%&|<>")),
        "n_letters": count_per_text(
            is_between(data.values | 0x20, "a", "z") | (data.values >= 0xC0)
        ),
        "n_capitals": count_per_text(is_between(data.values, "A", "Z")),
        "n_digits": count_per_text(is_between(data.values, "0", "9")),
        "n_exclamations": count_per_text(data.values == ord("!")),
        **_measure_words(
            RaggedArray(
                data.values[in_word], sizes_to_bounds(words.ends - words.starts)
            ).to_binary(),
            words.bounds,
        ),
        **_measure_lines(data, words),
    }
    return {name: metrics[name] for name in MEASUREMENTS}


def _measure_words(words: pa.Array, bounds: np.ndarray) -> dict[str, np.ndarray]:
    word_ids = _dictionary_encode_per_text(words, bounds)
    starts = concat_ranges(bounds[:-1], np.maximum(word_ids.sizes - 2, 0))
    trigram_ids = factorize_pairs(
        factorize_pairs(word_ids.values[starts], word_ids.values[starts + 1]),
        word_ids.values[starts + 2],
    )
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    in_repeat = np.zeros(len(words), bool)
    in_repeat[repeat_starts] = in_repeat[repeat_starts + 1] = in_repeat[
        repeat_starts + 2
    ] = True
    return {
        "n_repeat_words": RaggedArray(in_repeat, bounds).sums(),
        "n_distinct_words": _count_distinct(word_ids),
    }


def _measure_lines(texts: RaggedArray, words: TokenizedTexts) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts.to_binary(), b"\n")
    has_word = pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    line_ids = _dictionary_encode_per_text(
        lines.values.filter(has_word),
        sizes_to_bounds(has_word)[lines.offsets.to_numpy()],
    )
    last_bytes = texts.values[words.ends[words.line_bounds()[1:] - 1] - 1]
    return {
        "n_lines": line_ids.sizes,
        "n_dup_lines": line_ids.sizes - _count_distinct(line_ids),
        "n_ended_lines": RaggedArray(
            _is_one_of(last_bytes, b".!?\"'"), line_ids.bounds
        ).sums(),
    }


def _dictionary_encode_per_text(strings: pa.Array, bounds: np.ndarray) -> RaggedArray:
    """Assign an integer ID to each distinct (text, string) pair, in order of first occurrence."""
    codes = RaggedArray(strings.dictionary_encode().indices.to_numpy(), bounds)
    return RaggedArray(factorize_pairs(codes.owners, codes.values), bounds)


def _count_distinct(ids: RaggedArray) -> np.ndarray:
    return np.diff(np.append(-1, np.maximum.accumulate(ids.values))[ids.bounds])


def _is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])
