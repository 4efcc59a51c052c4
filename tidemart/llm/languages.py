"""Language profiles: expected character class and common word frequencies in ordinary prose."""

from __future__ import annotations

from dataclasses import dataclass

from tidemart.llm.text import WHITESPACE

# Character classes, most frequent first. Unmatched characters fall into a final symbol class.
CHARACTER_CLASSES = {
    "letter": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "space": WHITESPACE,
    "punctuation": r".,;:!?'\"()¡¿…\p{Pd}\p{Pi}\p{Pf}",
    "capital": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
}

# Approximate relative frequencies of the classes above, then symbols, in Latin-script prose.
LATIN_CHARACTER_SHARES = (0.778, 0.16, 0.028, 0.025, 0.007, 0.002)

# The top 20 words in each language, most frequent first.
COMMON_WORDS = {
    "en": "the of and to a in is that for it was on with as be by at this are from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur",
    "it": "di e il la che in a per un del è non una con della le i si da al",
    "nl": "de van het een en in is dat op te voor zijn met die niet aan er om ook als",
    "pt": "de a o que e do da em um para é com não uma os no se na por mais",
}


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of a language's character classes and common words."""

    lang: str
    class_shares: tuple[float, ...]
    words: tuple[str, ...]
    word_shares: tuple[float, ...]


def build_zipf_profile(lang: str, words: str) -> LanguageProfile:
    """Build a profile from ranked words, estimating frequencies with the Zipf-Mandelbrot law."""
    ranked_words = tuple(words.split())
    word_shares = tuple(0.11 / (rank + 1) for rank in range(1, len(ranked_words) + 1))
    return LanguageProfile(lang, LATIN_CHARACTER_SHARES, ranked_words, word_shares)


PROFILES = tuple(
    build_zipf_profile(lang, words) for lang, words in COMMON_WORDS.items()
)
