"""Weak supervision labeling functions for toxicity. Each either votes for a fixed class or abstains."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.terms import extract_terms

# Common abusive words by category and language. They are listed only so that texts using them can be filtered out.
LEXICONS = {
    "name_calling": (
        "idiot idiots moron morons imbecile imbeciles loser losers jerk jerks fool fools clown clowns dumbass dimwit "
        "halfwit nitwit cretin creep freak"
    ),
    "belittling": "stupid dumb idiotic moronic brainless pathetic worthless useless ugly disgusting repulsive vile",
    "dehumanising": "scum scumbag trash garbage filth vermin parasite parasites subhuman lowlife degenerate maggot",
    "profanity": "fuck fucking fucker motherfucker shit shitty bullshit bitch bastard asshole dickhead wanker crap",
    "german": "arschloch dummkopf vollidiot trottel depp abschaum drecksau mistkerl wichser schlampe scheiße",
    "french": "connard connasse abruti crétin imbécile salaud salope ordure enfoiré merde putain",
    "spanish": "idiota estúpido estúpida imbécil gilipollas cabrón pendejo escoria basura mierda puta",
}

# Regular expressions for hostile phrasing, matched independently of the lexicons.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a complete|a total|an utter)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|beat|destroy) you(?:rself)?|hope you die|drop dead)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[$*]{2}hole)",
    "shouting": r"\b(?:[A-Z]{3,}[ ,!]+){4}",
}

# Terms learned from labelled documents are bucketed into this many lexicons, so their votes can corroborate each other.
LEARNED_LEXICONS = 4

# Thresholds on lexicon matches per word: the minimum for a "dense" vote and the maximum for an "incidental" vote.
DENSE_SHARE, INCIDENTAL_SHARE = 0.01, 0.003

_LEXICON_NAMES = [*LEXICONS, *(f"learned_{i}" for i in range(LEARNED_LEXICONS))]

# Maps each labeling function to the class it votes for.
LABELING_FUNCTIONS = {
    **dict.fromkeys([*_LEXICON_NAMES, *PATTERNS, "repeated", "dense"], 1),
    "incidental": 0,
}


def get_lexicon_terms() -> tuple[np.ndarray, np.ndarray]:
    """Return the words in ``LEXICONS`` as terms, along with each term's lexicon index."""
    terms = extract_terms(pa.array(list(LEXICONS.values())))
    return terms.words, terms.owner


def apply_labeling_functions(texts: pa.Array, learned_terms: np.ndarray) -> np.ndarray:
    """Return one bitmask per text, with bit i set if the i-th entry of ``LABELING_FUNCTIONS`` votes."""
    lexicon_terms, lexicon_idx = get_lexicon_terms()
    lexicon_idx = np.append(
        lexicon_idx, len(LEXICONS) + learned_terms % LEARNED_LEXICONS
    )
    terms = extract_terms(texts)
    text_idx, term_idx = terms.find(np.append(lexicon_terms, learned_terms))
    lexicon_votes = np.zeros((len(_LEXICON_NAMES), len(texts)), bool)
    lexicon_votes[lexicon_idx[term_idx], text_idx] = True
    pattern_votes = [
        pc.match_substring_regex(texts, pattern).fill_null(False)
        for pattern in PATTERNS.values()
    ]
    hits = np.bincount(text_idx, minlength=len(texts))
    hit_rate = hits / np.maximum(terms.n_words, 1)
    votes = np.vstack(
        [
            lexicon_votes,
            *pattern_votes,
            hits > 1,
            hit_rate >= DENSE_SHARE,
            hit_rate <= INCIDENTAL_SHARE,
        ]
    )
    return (1 << np.arange(len(LABELING_FUNCTIONS))) @ votes
