"""The stemming rules of M. F. Porter, "An algorithm for suffix stripping" (1980).

The paper's conditions are evaluated on a word's consonant-vowel pattern, which maps each letter
to ``v`` (vowel) or ``c`` (consonant). The measure m of a stem is the number of ``vc`` pairs.
"""

import re
import string

# The paper's suffix tables for steps 2, 3 and 4, as suffix -> replacement.
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_LETTER_KINDS = str.maketrans(
    {letter: "v" if letter in "aeiou" else "c" for letter in string.ascii_lowercase}
    | {"y": "y"}
)
_SUFFIX_STEPS = [
    (tuple(sorted(rules, key=len, reverse=True)), rules, min_measure)
    for rules, min_measure in ((STEP_2, 1), (STEP_3, 1), (STEP_4, 2))
]


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Words of one or two letters are unchanged."""
    if len(word) < 3:
        return word
    word = _strip_participle(_strip_plural(word))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for suffixes, rules, min_measure in _SUFFIX_STEPS:
        if word.endswith(suffixes):
            suffix = next(filter(word.endswith, suffixes))
            base = word[: -len(suffix)]
            if _measure(base) >= min_measure and (suffix != "ion" or base[-1] in "st"):
                word = base + rules[suffix]
    return _normalize_ending(word)


def _strip_plural(word: str) -> str:
    if word.endswith(("sses", "ies")):
        return word[:-2]
    return word if word.endswith("ss") else word.removesuffix("s")


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) > 0 else word
    base = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in _cv_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(base[-1] * 2) and _cv_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _is_short(base) else base


def _normalize_ending(word: str) -> str:
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _is_short(base: str) -> bool:
    """Check for measure 1 and a consonant-vowel-consonant ending (last not w, x or y): 'hop'."""
    return (
        _measure(base) == 1
        and _cv_pattern(base).endswith("cvc")
        and base[-1] not in "wxy"
    )


def _measure(base: str) -> int:
    return _cv_pattern(base).count("vc")


def _cv_pattern(word: str) -> str:
    """Map letters to c or v. A y is a vowel only after a consonant, so consecutive ys alternate."""
    pattern = word.translate(_LETTER_KINDS)
    if "y" not in pattern:
        return pattern
    return re.sub("[cy]y", "cv", pattern).replace("y", "c")
