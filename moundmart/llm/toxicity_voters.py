"""Lexicon and regex labelling functions (voters) for toxicity. Each is noisy on its own."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moundmart.llm.label_model import ABSTAIN, CLEAN, TOXIC
from moundmart.llm.lexicons import find_term_matches

# Abusive English words by category; `*` marks a stem. Other languages are learned from labels.
LEXICONS = {
    "stupidity": "idiot* moron* stupid* imbecil* dumb dumbass cretin* fool fools dimwit clown*",
    "contempt": "loser losers scum scumbag trash garbage worthless pathetic useless lowlife jerk",
    "disgust": "disgust* filth* vile revolting repulsive creep freak vermin ugly",
    "obscenity": "fuck* shit shitty bullshit asshole* bastard* bitch* crap piss",
}
# Regexes for personal attacks and obfuscated profanity.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so |an? )*(?:idiot|moron|stupid|loser|scum)",
    "threat": r"(?i)\b(?:i will|i'll|gonna) (?:kill|hurt|beat|destroy) you\b|\bkill yourself\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|screw you|i hate you|nobody likes you)\b",
    "disguise": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[i1]d[i1]0t|m0r[o0]n)",
}


class LexiconVoter(NamedTuple):
    """Votes toxic if `least` or more distinct words match, `silence` if none do, else abstains."""

    terms: Sequence[str]
    least: int = 1
    silence: int = ABSTAIN


class VoterEnsemble:
    """The built-in voters plus voters for `learned_terms`, which must be ranked best first."""

    def __init__(self, learned_terms: Sequence[str] = ()):
        self._lexicons = {
            name: LexiconVoter(terms.split()) for name, terms in LEXICONS.items()
        }
        builtin_terms = " ".join(LEXICONS.values()).split()
        stems = [term for term in learned_terms if term.endswith("*")]
        words = [term for term in learned_terms if not term.endswith("*")]
        self._lexicons |= {
            "several_known": LexiconVoter(builtin_terms, 2, CLEAN),
            "learned_words": LexiconVoter(words, 2, CLEAN),
            "learned_stems": LexiconVoter(stems, 2, CLEAN),
            "best_words": LexiconVoter(words[: len(words) // 4]),
            "best_stems": LexiconVoter(stems[: len(stems) // 4]),
            "several_of_all": LexiconVoter([*builtin_terms, *learned_terms], 2, CLEAN),
            "many_of_all": LexiconVoter([*builtin_terms, *learned_terms], 3, CLEAN),
        }
        self.names = [*self._lexicons, *PATTERNS]
        self.terms = pa.array(sorted({*builtin_terms, *learned_terms}))
        all_terms = self.terms.to_pylist()
        self._members = [
            np.isin(all_terms, voter.terms) for voter in self._lexicons.values()
        ]

    def poll(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text-by-voter vote matrix, and the row index and term id of each match."""
        rows, term_ids = find_term_matches(texts, self.terms)
        is_match, votes = term_ids >= 0, []
        for voter, in_lexicon in zip(self._lexicons.values(), self._members):
            match_counts = np.bincount(
                rows[(is_match & in_lexicon[term_ids]).any(axis=1)],
                minlength=len(texts),
            )
            fallback_votes = np.where(match_counts > 0, ABSTAIN, voter.silence)
            votes.append(np.where(match_counts >= voter.least, TOXIC, fallback_votes))
        for pattern in PATTERNS.values():
            votes.append(
                np.where(pc.match_substring_regex(texts, pattern), TOXIC, ABSTAIN)
            )
        return (
            np.column_stack(votes),
            np.repeat(rows, is_match.sum(axis=1)),
            term_ids[is_match],
        )
