"""Two interpolated Kneser-Ney models, one per class, that back off to shared counts.

Each model backs off from bigrams to unigrams to stems. Bigrams and unigrams use continuation
counts, so heavily duplicated passages carry little weight. At each level, a class retains its
discounted counts and passes the remaining mass to the next level. The final level is a shared
distribution estimated from the counts discounted from both classes.

The discount is an absolute term plus the count explained by the other class's rate. Rare n-grams,
and those only slightly more frequent because of topic or language, are therefore predicted from
the shared counts alone and provide no evidence for either class.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from perkwise.llm.texts import TokenizedTexts, hash_spans

STEM_LENGTH = 5
# Minimum discount on per-class counts, and the shared-count discount reserved for unseen items.
DISCOUNT, SHARED_DISCOUNT = 2.0, 0.75
# A class retains only the part of a count that exceeds this multiple of the other class's rate.
TOLERATED_RATIO = 5.0
# Assumed vocabulary size when spreading probability over unseen stems or a stem's unseen words.
UNSEEN_VOCAB_SIZE = 2**16


class Tokens(NamedTuple):
    """32-bit word and stem hashes for a batch of texts, with text boundaries in `offsets`."""

    words: np.ndarray
    stems: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Tokens:
        """Tokenize UTF-8 texts and hash their words and stems."""
        symbols, starts, ends, offsets = TokenizedTexts.of(texts)
        span_ends = np.stack([ends, np.minimum(ends, starts + STEM_LENGTH)])
        words, stems = (
            hash_spans(symbols.values, starts, span_ends).view(np.int64) >> 32
        )
        return cls(words, stems, offsets)

    def earlier(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one token, using 0 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[self.offsets < len(values)]] = 0
        return shifted


class LogProbTable(NamedTuple):
    """Log probabilities by key, one column per class. Missing keys default to the last row."""

    keys: pd.Index
    logs: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, probs: np.ndarray, default: np.ndarray | float
    ) -> LogProbTable:
        """Build a table by converting `probs` and `default` to log space."""
        rows = np.vstack([probs, np.broadcast_to(default, (1, 2))])
        return cls(pd.Index(keys.astype(np.int64)), np.log(rows).astype(np.float32))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Look up the log probabilities for each key."""
        return self.logs.take(self.keys.get_indexer(keys), axis=0)


@dataclass(frozen=True)
class ClassModels:
    """Both class models in backoff form. Lookups of missing bigrams and words return NaN."""

    pairs: LogProbTable
    backoffs: LogProbTable
    words: LogProbTable
    new_words: LogProbTable

    @classmethod
    def estimate(
        cls,
        contexts: np.ndarray,
        words: np.ndarray,
        stems: np.ndarray,
        counts: np.ndarray,
    ) -> ClassModels:
        """Fit both models from distinct (context, word) bigrams, stems and per-class counts."""
        context_keys, context_ids = np.unique(contexts, return_inverse=True)
        word_keys, first_idx, word_ids = np.unique(
            words, return_index=True, return_inverse=True
        )
        stem_keys, stem_ids = np.unique(stems[first_idx], return_inverse=True)

        class_bigram, bigram_backoff, _ = _discount_counts(counts, context_ids)
        class_word, word_backoff, word_mass = _discount_counts(
            _group_sums(word_ids, counts > 0)
        )
        class_stem, stem_backoff, stem_mass = _discount_counts(
            _group_sums(stem_ids, word_mass)
        )
        shared_word, shared_unseen_word = _smooth_counts(
            word_mass.sum(axis=1), stem_ids
        )
        shared_stem, shared_unseen_stem = _smooth_counts(stem_mass.sum(axis=1))

        p_stem = word_backoff * (class_stem + stem_backoff * shared_stem)
        p_word = class_word + p_stem[stem_ids] * shared_word
        rows = np.flatnonzero(class_bigram.any(axis=1))
        p_bigram = (
            class_bigram[rows]
            + bigram_backoff[context_ids[rows]] * p_word[word_ids[rows]]
        )
        backoff_ids = np.unique(context_ids[rows])
        p_unseen_stem = (
            word_backoff * stem_backoff * shared_unseen_stem / UNSEEN_VOCAB_SIZE
        )
        return cls(
            LogProbTable.of(
                _bigram_keys(contexts[rows], words[rows]), p_bigram, np.nan
            ),
            LogProbTable.of(
                context_keys[backoff_ids], bigram_backoff[backoff_ids], 1.0
            ),
            LogProbTable.of(word_keys, p_word, np.nan),
            LogProbTable.of(
                stem_keys, p_stem * shared_unseen_word[: len(stem_keys)], p_unseen_stem
            ),
        )

    def log_probabilities(
        self, contexts: np.ndarray, words: np.ndarray, stems: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each word given its context, one column per class."""
        log_probs = self.words.find(words)
        unseen = np.flatnonzero(np.isnan(log_probs[:, 0]))
        log_probs[unseen] = self.new_words.find(stems[unseen])
        log_bigram = self.pairs.find(_bigram_keys(contexts, words))
        return np.where(
            np.isnan(log_bigram), log_probs + self.backoffs.find(contexts), log_bigram
        )

    def log_likelihoods(self, tokens: Tokens) -> np.ndarray:
        """Return the log likelihood of each text, one column per class."""
        log_probs = self.log_probabilities(
            tokens.earlier(tokens.words), tokens.words, tokens.stems
        )
        lengths = np.diff(tokens.offsets)
        return _group_sums(
            np.repeat(np.arange(len(lengths)), lengths), log_probs, len(lengths)
        )


def _bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (contexts.astype(np.int64) << 32) + words


def _group_sums(
    group_ids: np.ndarray, values: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    sums = [np.bincount(group_ids, column, min_groups) for column in values.T]
    return np.column_stack(sums).astype(np.float64)


def _discount_counts(
    counts: np.ndarray, context_ids: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-class discounted probabilities, context backoff weights and removed count mass."""
    context_ids = np.zeros(len(counts), np.intp) if context_ids is None else context_ids
    totals = _group_sums(context_ids, counts, 1) + 1
    discounts = (TOLERATED_RATIO * totals / totals[:, ::-1])[context_ids]
    discounts *= counts[:, ::-1] + 1
    np.minimum(discounts + DISCOUNT, counts, out=discounts)
    probs = counts - discounts
    probs /= totals[context_ids]
    return probs, 1 - _group_sums(context_ids, probs, 1), discounts


def _smooth_counts(
    counts: np.ndarray, group_ids: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return within-group probabilities of seen and unseen items as two column vectors."""
    group_ids = np.zeros(len(counts), np.intp) if group_ids is None else group_ids
    p_seen = (counts - SHARED_DISCOUNT) / np.bincount(group_ids, counts)[group_ids]
    return (
        p_seen[:, None],
        (1 - np.bincount(group_ids, p_seen, 1))[:, None] / UNSEEN_VOCAB_SIZE,
    )
