"""The Porter2 English stemmer, based on M. F. Porter's published description of the algorithm.

Step numbers and the regions R1 and R2 follow that description. A ``y`` that acts as a
consonant is temporarily marked as ``Y`` during stemming.
"""

import re
from collections.abc import Mapping
from functools import lru_cache

# The algorithm's exceptional forms: words with irregular stems, and words left unchanged.
_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT = {"sky", "news", "howe", "atlas", "cosmos", "bias", "andes"}
_INVARIANT_SINGULARS = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}

# Suffix replacements for steps 2, 3 and 4.
_STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
# Suffixes that are replaced only when preceded by one of the given letters.
_REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_MAX_SUFFIX_LENGTH = 7

_VOWEL = re.compile("[aeiouy]")
_CONSONANT_Y = re.compile("(^|[aeiouy])y")
_BEFORE_R1 = re.compile("^(?:gener|commun|arsen)|[aeiouy][^aeiouy]|$")
_BEFORE_R2 = re.compile("[aeiouy][^aeiouy]|$")
_ENDS_IN_SHORT_SYLLABLE = re.compile(
    "(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$"
)
_VERB_ENDING = re.compile("(eed|ed|ing)(?:ly)?$")


@lru_cache(maxsize=1 << 18)
def stem(word: str) -> str:
    """Return the stem of a lowercase word."""
    if len(word) < 3 or word in _INVARIANT:
        return word
    if word in _IRREGULAR:
        return _IRREGULAR[word]
    word = _CONSONANT_Y.sub(r"\1Y", word.removeprefix("'"))
    r1 = _BEFORE_R1.search(word).end()
    r2 = _BEFORE_R2.search(word, r1).end()
    word = _drop_plural(word.removesuffix("'").removesuffix("'s"))
    if word in _INVARIANT_SINGULARS:
        return word
    word = _final_y_to_i(_drop_verb_ending(word, r1))
    word = _replace_suffix(word, _STEP_2, r1)
    word = _replace_suffix(word, _STEP_3, r2 if word.endswith("ative") else r1)
    word = _replace_suffix(word, _STEP_4, r2)
    return _drop_final_letter(word, r1, r2).replace("Y", "y")


def _drop_plural(word: str) -> str:
    """Step 1a: strip plural suffixes."""
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _drop_verb_ending(word: str, r1: int) -> str:
    """Step 1b: strip or replace ``-eed``, ``-ed``, ``-ing`` and their ``-ly`` forms."""
    suffix_match = _VERB_ENDING.search(word)
    if not suffix_match:
        return word
    root = word[: suffix_match.start()]
    if suffix_match[1] == "eed":
        return root + "ee" if len(root) >= r1 else word
    if not _VOWEL.search(root):
        return word
    if root.endswith(_DOUBLES):
        return root[:-1]
    is_short = len(root) <= r1 and _ENDS_IN_SHORT_SYLLABLE.search(root)
    return root + "e" if is_short or root.endswith(("at", "bl", "iz")) else root


def _final_y_to_i(word: str) -> str:
    """Step 1c: replace a final ``y`` with ``i`` after a non-initial consonant."""
    if len(word) > 2 and word[-1] in "yY" and not _VOWEL.match(word[-2]):
        return word[:-1] + "i"
    return word


def _replace_suffix(
    word: str, replacements: Mapping[str, str], region_start: int
) -> str:
    """Steps 2 to 4: replace the longest matching suffix if it lies in the region. Shorter matches are not tried."""
    for start in range(max(len(word) - _MAX_SUFFIX_LENGTH, 0), len(word) - 1):
        suffix = word[start:]
        if suffix in replacements:
            if start < region_start or (
                suffix in _REQUIRED_PRECEDING_LETTERS
                and word[start - 1] not in _REQUIRED_PRECEDING_LETTERS[suffix]
            ):
                return word
            return word[:start] + replacements[suffix]
    return word


def _drop_final_letter(word: str, r1: int, r2: int) -> str:
    """Step 5: drop a final ``e`` or reduce a final ``ll`` to ``l``, subject to the R1 and R2 rules."""
    root = word[:-1]
    if len(root) >= r2 and word.endswith(("e", "ll")):
        return root
    if (
        len(root) >= r1
        and word.endswith("e")
        and not _ENDS_IN_SHORT_SYLLABLE.search(root)
    ):
        return root
    return word
