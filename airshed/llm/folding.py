"""Normalises obfuscated spellings, such as homoglyphs and leetspeak, to a canonical form."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

# For each Latin letter, the Cyrillic, Greek and small capital letters that look like it.
HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "ВвЬьβΒʙ",
    "c": "сСϲᴄ¢",
    "d": "ԁđᴅ",
    "e": "еЕεΕєᴇ€",
    "g": "ɡɢ",
    "h": "һНнΗʜ",
    "i": "іІιΙıɪ",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏłŁʟ",
    "m": "мМΜᴍ",
    "n": "пηΝɴ",
    "o": "оОοΟσøØᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υμսᴜ",
    "v": "νѵᴠ",
    "w": "ωԝᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}
# Leetspeak substitutions: digits used as letters, and symbols used as letters within a word.
LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i", "|": "i"}

_SYMBOL_BEFORE_LETTER = re.compile(r"[@$!|](?=[@$]?[^\W_])")
_NUMBER_PATTERN = re.compile(r" [0-9]+(?= )")
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# "1" and "I" can each represent either "l" or "i", so both letters are normalised to "i".
_SKELETON_TABLE = bytes.maketrans(
    f"l{''.join(LEET_DIGITS)}".encode(), f"i{''.join(LEET_DIGITS.values())}".encode()
)


class _LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each mapping on first lookup."""

    def __init__(self, convert: Callable[[str], str]):
        self._convert = convert

    def __missing__(self, code_point: int) -> str:
        converted = self[code_point] = self._convert(chr(code_point))
        return converted


def _normalize_character(character: str) -> str:
    def map_char(char: str) -> str:
        if unicodedata.category(char) in ("Mn", "Mc", "Me", "Cf"):
            return ""
        return _HOMOGLYPH_TO_LATIN.get(char, char) if char.isalnum() else " "

    normalized = unicodedata.normalize(
        "NFKC", _HOMOGLYPH_TO_LATIN.get(character, character)
    )
    return "".join(
        map(map_char, _HOMOGLYPH_TO_LATIN.get(normalized, normalized).casefold())
    )


def _base_letter(letter: str) -> str:
    base, *marks = unicodedata.normalize("NFD", letter)
    if not marks or not unicodedata.combining(marks[0]):
        return letter
    return _HOMOGLYPH_TO_LATIN.get(base, base).replace("l", "i")


_PLAIN_LETTERS = _LazyTranslationTable(_normalize_character)
_BASE_LETTERS = _LazyTranslationTable(_base_letter)


def fold_text(text: str) -> str:
    """Normalise text to canonical words separated by single spaces.

    Folds case and styled or full-width forms, removes invisible characters, and maps homoglyphs and
    leetspeak to Latin letters. Digit-only tokens are treated as numbers and dropped. The result is
    intended for matching, not display: "L0ser" becomes "ioser".
    """
    substituted = _SYMBOL_BEFORE_LETTER.sub(
        _replace_leet_symbol, unicodedata.normalize("NFC", text)
    )
    normalized = _NUMBER_PATTERN.sub("", f" {substituted.translate(_PLAIN_LETTERS)} ")
    return b" ".join(normalized.encode().translate(_SKELETON_TABLE).split()).decode()


def strip_accents(folded_text: str) -> str:
    """Replace each accented letter in folded text with its base letter."""
    return folded_text.translate(_BASE_LETTERS)


def _replace_leet_symbol(found: re.Match) -> str:
    is_inside_word = found.string[max(found.start() - 1, 0)].isalnum()
    return LEET_SYMBOLS[found[0]] if is_inside_word or found[0] in "@$" else " "
