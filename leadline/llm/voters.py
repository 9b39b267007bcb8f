"""Heuristic labeling functions for toxic text. They can be noisy: the label model learns their accuracy."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadline.llm.terms import WordSets

# Abusive terms by category. A trailing * matches any suffix.
LEXICONS = {
    "stupidity": "cretin* dimwit* dumb dumbass* halfwit* idiot* imbecil* moron* stupid",
    "name_calling": "clown clowns creep freak jerk jerks loser* lowlife* scumbag* weirdo*",
    "contempt": "despicable disgusting pathetic repulsive revolting useless worthless",
    "dehumanising": "filth garbage parasites scum subhuman* trash vermin",
    "profanity": "asshole* bastard* bitch* bullshit dickhead* fuck* motherfuck* shit shitty",
    "german": "abschaum arschloch dummkopf miststück scheiße trottel vollidiot*",
    "french": "abruti* connard* crétin* enfoiré* imbécile* merde salaud*",
    "spanish": "cabrón escoria estúpid* gilipollas imbécil mierda pendejo*",
}

# Phrase patterns, in RE2 syntax.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are)? (?:such |so |an? )*(?:idiot|moron|loser|stupid)\b",
    "hostile_order": r"(?i)\b(?:shut up|drop dead|go to hell|kill yourself|(?:kill|hurt) you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"(?:[A-Z]{2,}[ ,]+){3}[A-Z]{2,}!",
}


class Lexicon(NamedTuple):
    """Flags a text with at least ``quorum`` term matches, plus ``per_word`` per distinct word."""

    terms: Sequence[str]
    quorum: int = 1
    per_word: float = 0.0


@dataclass(frozen=True)
class Voters:
    """Named labeling functions: lexicons and regex patterns that flag the texts they match."""

    lexicons: Mapping[str, Lexicon]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def votes(self, texts: pa.Array, words: WordSets) -> np.ndarray:
        """Return a boolean label matrix with one row per text and columns in :attr:`names` order."""
        terms = sorted(
            {term for lexicon in self.lexicons.values() for term in lexicon.terms}
        )
        matches = words.count(terms)
        word_counts = np.bincount(words.owners, minlength=words.size)
        votes = [
            matches.times(np.isin(terms, lexicon_terms), words.size)
            >= quorum + np.floor(per_word * word_counts)
            for lexicon_terms, quorum, per_word in self.lexicons.values()
        ]
        for pattern in self.patterns.values():
            votes.append(
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            )
        return np.column_stack(votes)


DEFAULT_VOTERS = Voters(
    {name: Lexicon(terms.split()) for name, terms in LEXICONS.items()}, PATTERNS
)
