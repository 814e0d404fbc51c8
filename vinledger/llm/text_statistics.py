"""Document-level text statistics for quality filtering in any space-delimited language."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vinledger.llm.arrays import lengths_to_parent_indices, mix64, to_bytes
from vinledger.llm.texts import split_lines, split_words

Statistics = Iterator[tuple[str, np.ndarray]]

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "bracket": b"()[]{}<>",
    "symbol": b"#$%&*+/=@\\^_`|~",
    "non_ascii": bytes(range(128, 256)),
}
_SHORT_WORD, _LONG_WORD = 3, 15
_SENTENCE_ENDS = list(b".!?\"'")
_BYTES_PER_BATCH = 1 << 20


def _means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the mean of each text's values, or 0 if it has none."""
    return np.bincount(
        lengths_to_parent_indices(counts), values, len(counts)
    ) / np.maximum(counts, 1)


def _repetition_ratios(
    items: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items and the share of its most frequent item."""
    keys = lengths_to_parent_indices(counts).view(np.uint64) << 40 | mix64(items) >> 24
    keys, frequencies = np.unique(keys, return_counts=True)
    text_indices = (keys >> 40).view(np.int64)
    max_frequencies = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequencies, text_indices, frequencies)
    total = np.maximum(counts, 1)
    return (
        counts - np.bincount(text_indices, minlength=len(counts))
    ) / total, max_frequencies / total


def _dictionary_encode(strings: pa.Array) -> np.ndarray:
    return strings.dictionary_encode().indices.to_numpy().astype(np.uint64) + 1


def _byte_statistics(texts: pa.Array) -> Statistics:
    data, offsets = to_bytes(texts)
    histograms = np.zeros((len(texts), 256), np.int64)
    for row, text in enumerate(np.split(data, offsets[1:-1])):
        for start in range(0, len(text), _BYTES_PER_BATCH):
            histograms[row] += np.bincount(
                text[start : start + _BYTES_PER_BATCH], minlength=256
            )
    sizes = np.diff(offsets)
    yield "bytes", sizes
    for name, byte_values in _BYTE_CLASSES.items():
        yield f"{name}_share", histograms[:, list(byte_values)].sum(
            axis=1
        ) / np.maximum(sizes, 1)


def _word_statistics(texts: pa.Array) -> Statistics:
    words, counts = split_words(texts)
    lengths = pc.utf8_length(words).to_numpy().astype(np.float64)
    mean = _means(lengths, counts)
    yield "words", counts
    yield "word_length", mean
    yield "word_length_variance", _means(lengths**2, counts) - mean**2
    yield "short_word_share", _means(lengths <= _SHORT_WORD, counts)
    yield "long_word_share", _means(lengths >= _LONG_WORD, counts)

    word_ids = _dictionary_encode(words)
    duplicate_ratio, top_word_ratio = _repetition_ratios(word_ids, counts)
    yield "repeated_word_share", duplicate_ratio
    yield "commonest_word_share", top_word_ratio

    text_indices = lengths_to_parent_indices(counts)
    trigrams = mix64(mix64(word_ids[:-2]) ^ word_ids[1:-1]) ^ word_ids[2:]
    duplicate_ratio, _ = _repetition_ratios(
        trigrams[text_indices[:-2] == text_indices[2:]], np.maximum(counts - 2, 0)
    )
    yield "repeated_triple_share", duplicate_ratio


def _line_statistics(texts: pa.Array) -> Statistics:
    lines, counts = split_lines(texts)
    data, offsets = to_bytes(lines)
    yield "lines", counts
    yield "line_length", _means(np.diff(offsets), counts)
    yield "finished_line_share", _means(
        np.isin(data[offsets[1:] - 1], _SENTENCE_ENDS), counts
    )
    yield "repeated_line_share", _repetition_ratios(_dictionary_encode(lines), counts)[
        0
    ]


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics keyed by name, with one value per non-null text; all 0 for empty texts."""
    return {
        name: values
        for fn in (_byte_statistics, _word_statistics, _line_statistics)
        for name, values in fn(texts)
    }
