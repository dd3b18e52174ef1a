"""Contamination checks that decide whether a document span leaks a benchmark item."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class LeakRules:
    """Leak detection thresholds. *Coverage* is the fraction of an item's words matched in order.

    A span leaks an item if it shares an n-gram of ``quoted_words`` words with the concatenated text
    and answer, if its coverage reaches ``copy_coverage``, or if its coverage reaches
    ``paraphrase_coverage`` and it covers ``answer_coverage`` of the answer. Common words can match
    by chance, so the coverage rules also require ``rare_share`` of the item's IDF-weighted
    vocabulary and at least ``fewest_words`` words matched in order (all words for a shorter item).

    If an item has no answer, its last ``closing_words`` words are used as the answer.
    """

    copy_coverage: float = 0.7
    paraphrase_coverage: float = 0.4
    answer_coverage: float = 0.6
    quoted_words: int = 13
    rare_share: float = 0.4
    fewest_words: int = 8
    closing_words: int = 5


class Leak(NamedTuple):
    coverage: float
    answer_found: bool


class LcsPattern:
    """Precomputed bitmasks for the bit-parallel longest common subsequence (Hyyrö, 2004)."""

    def __init__(self, terms: Sequence[int]):
        self.length = len(terms)
        self._places = defaultdict(int)
        for position, term in enumerate(terms):
            self._places[term] |= 1 << position

    def common_subsequence(self, text: Sequence[int]) -> int:
        unmatched = full_mask = (1 << self.length) - 1
        for term_mask in filter(None, map(self._places.get, text)):
            matches = unmatched & term_mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return self.length - unmatched.bit_count()


class ItemMatcher:
    """Matches spans against one benchmark item, given as the term IDs of its text and answer.

    A text with fewer than ``min_text_words`` words is too short to indicate a leak on its own, so
    its coverage is computed over the text and answer together.
    """

    def __init__(
        self,
        text: list[int],
        answer: list[int],
        idf: Sequence[float],
        rules: LeakRules,
        min_text_words: int = 1,
    ):
        self._rules = rules
        self._quotations = _runs(text + answer, rules.quoted_words)
        text = text if len(text) >= max(1, min_text_words) else text + answer
        self._text = LcsPattern(text)
        self._answer = LcsPattern(answer or text[-rules.closing_words :])
        self._weights = {term: float(idf[term]) for term in text}
        self._needed_weight = rules.rare_share * sum(self._weights.values())
        self._quotation_weight = min(
            map(self._weight_of, self._quotations), default=math.inf
        )

    def leak_in(self, span: list[int]) -> Leak | None:
        rules, weight = self._rules, self._weight_of(span)
        if weight < min(self._needed_weight, self._quotation_weight):
            return None
        text_lcs = self._text.common_subsequence(span)
        has_min_words = text_lcs >= min(rules.fewest_words, self._text.length)
        if not has_min_words and text_lcs + self._answer.length < rules.quoted_words:
            return None
        answer_lcs = self._answer.common_subsequence(span)
        answer_found = answer_lcs / self._answer.length >= rules.answer_coverage
        leak = Leak(text_lcs / self._text.length, answer_found)
        min_coverage = (
            rules.paraphrase_coverage if leak.answer_found else rules.copy_coverage
        )
        if (
            has_min_words
            and weight >= self._needed_weight
            and leak.coverage >= min_coverage
        ):
            return leak
        may_share_ngram = text_lcs + answer_lcs >= rules.quoted_words
        return (
            leak
            if may_share_ngram and self._quotations & _runs(span, rules.quoted_words)
            else None
        )

    def _weight_of(self, terms: Sequence[int]) -> float:
        return math.fsum(map(self._weights.get, self._weights.keys() & terms))


def _runs(terms: list[int], ngram_size: int) -> set[tuple[int, ...]]:
    return set(zip(*(terms[offset:] for offset in range(ngram_size))))
