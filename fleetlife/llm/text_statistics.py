"""Language-independent document statistics for distinguishing prose from boilerplate and noise."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlife.llm import text
from fleetlife.llm.arrays import offsets_to_segment_ids, run_starts, mix64

STATISTICS = (
    "words",
    "letter_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "blank_share",
    "non_ascii_share",
    "mean_word_length",
    "word_length_deviation",
    "short_word_share",
    "long_word_share",
    "capitalised_word_share",
    "non_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_pair_share",
    "top_pair_share",
    "distinct_phrase_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
    "short_line_share",
    "bullet_line_share",
)
_SENTENCE_ENDS = ".!?。"
_PUNCTUATION = ".,;:!?'\"()-"


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. Ratios with a zero denominator are 0."""
    codes, offsets = text.code_points(texts)
    characters = codes.view("<U1")
    is_space = text.is_whitespace(codes)
    is_letter = np.strings.isalpha(characters)
    is_upper = np.strings.isupper(characters)
    is_digit = (codes >= 48) & (codes <= 57)
    is_punctuation = text.is_any_of(codes, _PUNCTUATION)

    def char_ratio(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, offsets[:-1], dtype=np.int32) / np.maximum(
            np.diff(offsets) - 1, 1
        )

    def mean_per_doc(values: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, values, len(texts)) / np.bincount(
            doc_idx, None, len(texts)
        ).clip(min=1)

    starts, ends = text.mask_to_spans(~is_space)
    word_offsets = np.searchsorted(starts, offsets)
    word_doc_idx = offsets_to_segment_ids(word_offsets)
    lengths = ends - starts
    word_hashes = text.hash_spans(
        text.code_points(pc.utf8_lower(texts))[0], starts, ends
    )
    ends_sentence = text.is_any_of(codes[ends - 1], _SENTENCE_ENDS)
    mean_length = mean_per_doc(lengths, word_doc_idx)

    bigrams = text.combine_hashes(word_hashes[:-1], word_hashes[1:])
    bigram_mask = word_doc_idx[:-1] == word_doc_idx[1:]
    fourgrams = text.combine_hashes(bigrams[:-2], bigrams[2:])
    fourgram_mask = word_doc_idx[:-3] == word_doc_idx[3:]
    bigram_doc_idx = word_doc_idx[1:][bigram_mask]

    line_starts = run_starts(np.searchsorted(np.flatnonzero(codes == 10), starts))
    line_doc_idx = word_doc_idx[line_starts]
    words_per_line = np.diff(line_starts, append=len(word_hashes))
    line_hashes = np.add.reduceat(word_hashes, line_starts)

    distinct_word_ratio, top_word_ratio = _diversity_ratios(
        word_hashes, word_doc_idx, len(texts)
    )
    distinct_bigram_ratio, top_bigram_ratio = _diversity_ratios(
        bigrams[bigram_mask], bigram_doc_idx, len(texts)
    )
    distinct_fourgram_ratio, _ = _diversity_ratios(
        fourgrams[fourgram_mask], word_doc_idx[3:][fourgram_mask], len(texts)
    )
    is_text_space = is_space.copy()
    is_text_space[offsets[1:] - 1] = False

    features = {
        "words": np.diff(word_offsets),
        "letter_share": char_ratio(is_letter),
        "upper_share": char_ratio(is_upper),
        "digit_share": char_ratio(is_digit),
        "punctuation_share": char_ratio(is_punctuation),
        "symbol_share": char_ratio(~(is_letter | is_digit | is_punctuation | is_space)),
        "blank_share": char_ratio(is_text_space),
        "non_ascii_share": char_ratio(codes > 127),
        "mean_word_length": mean_length,
        "word_length_deviation": np.sqrt(
            mean_per_doc((lengths - mean_length[word_doc_idx]) ** 2, word_doc_idx)
        ),
        "short_word_share": mean_per_doc(
            (lengths <= 3) & is_letter[starts], word_doc_idx
        ),
        "long_word_share": mean_per_doc(lengths >= 20, word_doc_idx),
        "capitalised_word_share": mean_per_doc(is_upper[starts], word_doc_idx),
        "non_word_share": mean_per_doc(
            ~is_letter[starts] & ~is_letter[ends - 1], word_doc_idx
        ),
        "sentence_end_share": mean_per_doc(ends_sentence, word_doc_idx),
        "distinct_word_share": distinct_word_ratio,
        "top_word_share": top_word_ratio,
        "stutter_share": mean_per_doc(
            (word_hashes[:-1] == word_hashes[1:])[bigram_mask], bigram_doc_idx
        ),
        "distinct_pair_share": distinct_bigram_ratio,
        "top_pair_share": top_bigram_ratio,
        "distinct_phrase_share": distinct_fourgram_ratio,
        "words_per_line": mean_per_doc(words_per_line, line_doc_idx),
        "distinct_line_share": _diversity_ratios(line_hashes, line_doc_idx, len(texts))[
            0
        ],
        "finished_line_share": mean_per_doc(
            ends_sentence[line_starts + words_per_line - 1], line_doc_idx
        ),
        "short_line_share": mean_per_doc(words_per_line <= 3, line_doc_idx),
        "bullet_line_share": mean_per_doc(
            ~is_letter[starts[line_starts]], line_doc_idx
        ),
    }
    return np.column_stack([features[name] for name in STATISTICS]).astype(np.float32)


def _diversity_ratios(
    hashes: np.ndarray, doc_idx: np.ndarray, num_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct-item ratio and the relative frequency of its most common item."""
    # Put the document index in the high bits so a single sort groups the items of all documents.
    keys = np.sort(doc_idx.view(np.uint64) << 40 | mix64(hashes) >> 24)
    group_starts = run_starts(keys)
    max_counts = np.zeros(num_docs, np.int64)
    np.maximum.at(
        max_counts, doc_idx[group_starts], np.diff(group_starts, append=len(keys))
    )
    item_counts = np.bincount(doc_idx, minlength=num_docs).clip(min=1)
    return (
        np.bincount(doc_idx[group_starts], minlength=num_docs) / item_counts,
        max_counts / item_counts,
    )
