"""Normalise common text obfuscations: homoglyphs, leetspeak and invisible characters."""

import re
import unicodedata

# Maps each Latin letter to its Cyrillic, Greek and Latin homoglyphs (in lower or upper case),
# followed by its leetspeak digits and symbols. Since 1 can mean i or l, l is normalised to i.
HOMOGLYPHS = {
    "a": "аαɑ4@",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іιıl1!",
    "j": "јϳ",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оο0",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# Symbols are treated as letters only inside a word, and digits only in a word containing a letter.
_LOOSE_SYMBOLS = re.compile(r"[@$!](?<![@$!].)(?:(?<![^\W_].)[@$!]*|[@$!]*+(?![^\W_]))")
_NUMBER = re.compile(r" [0-9][0-9@$!]*+(?= )")


def normalise_text(text: str) -> str:
    """Return the text as normalised words separated by single spaces.

    Applies NFKC and case folding, removes invisible characters, and maps homoglyphs to Latin
    letters. Accents are preserved because they distinguish words. Numbers are replaced with ``#``.
    """
    text = unicodedata.normalize("NFKC", text).casefold()
    unique_chars = set(text)
    for character in unique_chars:
        if not character.isalnum() and character not in " @$!":
            category = unicodedata.category(character)
            if not category.startswith("M"):
                text = text.replace(character, "" if category == "Cf" else " ")
    text = _NUMBER.sub(" #", _LOOSE_SYMBOLS.sub(" ", f" {text} "))
    for character in unique_chars & _HOMOGLYPH_TO_LETTER.keys():
        text = text.replace(character, _HOMOGLYPH_TO_LETTER[character])
    while "  " in text:
        text = text.replace("  ", " ")
    return text.strip()
