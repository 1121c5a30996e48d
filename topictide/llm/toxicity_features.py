"""Dense features for the toxicity classifier, computed from the text alone."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topictide.llm.arrays import offsets_to_segment_ids
from topictide.llm.words import plain_form, split_on_whitespace

# A lexicon term is either a whole word or a stem (a word prefix plus a hyphen), which also matches inflected forms.
STEM_LENGTHS = (4, 5)

# Size of the sliding window used to measure bursts of abuse, so that long texts do not dilute the signal.
BURST_WINDOW_WORDS = 50

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi ton ta tes vous votre tú tus usted ustedes"
).split()

# Characters substituted for letters in obfuscated words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Each of these features is the fraction of a text's words that match the pattern.
WORD_SHAPE_PATTERNS = {
    "capitalised_rate": r"^\p{Lu}",
    "all_capitals_rate": r"^\p{Lu}{2,}\P{L}*$",
    "exclamation_rate": r"[!?]",
    "punctuation_rate": r"[[:punct:]]",
    "repeated_punctuation_rate": r"[[:punct:]]{2}",
    "obfuscation_rate": r"\pL[0-9@$!*#%]+\pL|(?:\pL[._-]){3}",
}

LEXICON_MEASURES = ("burst", "strongest", "density", "hits", "second_person_proximity")

FEATURES = (
    *(
        f"{lexicon}_{measure}"
        for lexicon in ("word", "stem")
        for measure in LEXICON_MEASURES
    ),
    "second_person_rate",
    *WORD_SHAPE_PATTERNS,
    "log_words",
)


def build_term_forms(words: pa.Array) -> list[pa.Array]:
    """Return the lexicon lookup keys: the normalized, deobfuscated words, followed by their stems of each length."""
    normalized = plain_form(words)
    for symbol, letter in LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, symbol, letter)
    stems = (pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS)
    return [normalized, *(pc.binary_join_element_wise(stem, "-", "") for stem in stems)]


def extract_text_features(
    texts: pa.Array, terms: pa.Array, weights: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Return one row of FEATURES per text. ``folds`` selects each text's column of ``weights[term, fold]``."""
    words = split_on_whitespace(texts)
    text_indices = offsets_to_segment_ids(words.offsets)
    word_counts = np.diff(words.offsets)
    # Multiples of 1/1024 sum exactly, so the cumulative sum gives a text the same features anywhere in any batch.
    weights = np.round(np.vstack([weights, np.zeros(weights.shape[1])]) * 1024) / 1024

    def find_positions(vocab_mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(vocab_mask)[words.codes])

    def rate_per_text(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices[positions], values, len(texts)) / np.maximum(
            word_counts, 1
        )

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, text_indices[positions], values)
        return result

    def compute_lexicon_features(forms: list[pa.Array]) -> list[np.ndarray]:
        term_indices = np.stack(
            [pc.index_in(form, terms).fill_null(-1).to_numpy() for form in forms]
        )
        positions = find_positions((term_indices >= 0).any(axis=0))
        hit_weights = weights[
            term_indices[:, words.codes[positions]], folds[text_indices[positions]]
        ].max(axis=0)
        positions = positions[hit_weights > 0]
        hit_weights = hit_weights[hit_weights > 0]
        window_starts = np.maximum(
            positions - BURST_WINDOW_WORDS + 1, words.offsets[text_indices[positions]]
        )
        cumulative_weights = np.cumsum(np.append(0, hit_weights))
        window_sums = (
            cumulative_weights[1:]
            - cumulative_weights[np.searchsorted(positions, window_starts)]
        )
        hit_counts = np.bincount(text_indices[positions], minlength=len(texts))
        proximity = _inverse_nearest_distance(
            positions, pronoun_positions, text_indices
        )
        return [
            max_per_text(positions, window_sums),
            max_per_text(positions, hit_weights),
            rate_per_text(positions, hit_weights),
            hit_counts,
            max_per_text(positions, proximity),
        ]

    normalized, *stems = build_term_forms(words.distinct)
    pronoun_positions = find_positions(
        pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS))
    )
    shape_rates = [
        rate_per_text(find_positions(pc.match_substring_regex(words.distinct, pattern)))
        for pattern in WORD_SHAPE_PATTERNS.values()
    ]
    columns = [
        *compute_lexicon_features([normalized]),
        *compute_lexicon_features(stems),
        rate_per_text(pronoun_positions),
        *shape_rates,
        np.log1p(word_counts),
    ]
    return np.stack(columns, axis=1)


def _inverse_nearest_distance(
    positions: np.ndarray, targets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the inverse distance from each position to the nearest target in the same text, or 0 if there is none."""
    if not len(targets):
        return np.zeros(len(positions))
    neighbours = targets.take(
        np.searchsorted(targets, positions) + np.array([[-1], [0]]), mode="clip"
    )
    return (
        (text_indices[neighbours] == text_indices[positions])
        / np.maximum(np.abs(neighbours - positions), 1)
    ).max(axis=0)
