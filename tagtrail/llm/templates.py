"""Normalize text to a template with typed placeholders for numbers, names and units, and hash its sliding windows.

Each token is encoded as a 64-bit code: a hash of its case-folded form, with its type in the two lowest bits. The
type depends only on the token, so a passage has the same template in any context. Punctuation only separates
adjacent names or numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import xxhash

WORD, NUMBER, NAME, UNIT = range(4)
TYPE_BITS, PUNCTUATED_BIT = 3, 4
HASH_BITS = ~(TYPE_BITS | PUNCTUATED_BIT)
END_OF_TEXT = 0

# Scripts written without spaces: Thai, Lao, kana and common CJK ideographs. Each character is a token.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff"
LETTER_PATTERN = rf"[^\W\d_{UNSPACED_SCRIPT_RANGES}]"
NUMERAL_PATTERN = r"\d+(?:[.,]\d+)*(?:(?i:st|nd|rd|th)\b)?"
# A token is either a plain word, or a capitalised word, number or symbol with an optional trailing punctuation mark.
PUNCTUATION = '.,:;!?)"\n'
TOKEN_PATTERN = re.compile(
    rf"[a-z]++{LETTER_PATTERN}*|(?:{LETTER_PATTERN}+|{NUMERAL_PATTERN}|[$€£¥%°{UNSPACED_SCRIPT_RANGES}])[{PUNCTUATION}]?"
)

# Spelled-out numbers.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion half dozen""".split()
)

# Units of length, area, mass, volume, time, speed, money, proportion, energy and data. Only singular forms and
# irregular plurals are listed.
UNITS = frozenset(
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet
    ft yard yd mile acre hectare mg g kg milligram gram kilogram kilo ton tonne ounce oz pound lb ml l milliliter
    millilitre liter litre teaspoon tablespoon cup pint quart gallon millisecond sec second min minute hr hour day
    week month year decade mph kph $ € £ ¥ cent dollar euro yen yuan rupee peso % percent ° degree joule calorie kcal
    watt kilowatt kw kwh volt byte kilobyte megabyte gigabyte terabyte kb mb gb tb""".split()
)

# Words that often start a sentence or question. They are not classified as names even when capitalised.
SENTENCE_STARTERS = frozenset(
    """a after all also an and are as at before both but by calculate can compute did do does each every find for
    from given he her his how i if in is it its let my no now of on our she so solve some suppose that the their
    then there these they this those to was we were what when where which while who why will with you""".split()
)

HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
TOKEN_CACHE_SIZE = 300_000


class TokenView(NamedTuple):
    """A token sequence: the ``symbols`` used for matching, and the ``values`` that fill its placeholders."""

    symbols: np.ndarray
    values: np.ndarray

    def slots(self, start: int, length: int) -> list[int]:
        """Return the placeholder values in a window."""
        window = slice(start, start + length)
        return self.values[window][self.symbols[window] & TYPE_BITS != WORD].tolist()

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash each sliding window of ``length`` symbols."""
        hashes = np.zeros(max(len(self.symbols) - length + 1, 0), np.int64)
        for offset in range(length):
            hashes += self.symbols[offset : offset + len(hashes)]
            hashes *= HASH_MULTIPLIER
        return hashes


class TokenCodeCache(dict):
    """A bounded cache that maps tokens to their codes."""

    def __missing__(self, token: str) -> int:
        if len(self) >= TOKEN_CACHE_SIZE:
            self.clear()
        normalized = token.rstrip(PUNCTUATION).casefold()
        code = xxhash.xxh3_64_intdigest(
            normalized.encode()
        ) >> 1 & HASH_BITS | classify_token(token, normalized)
        if code & TYPE_BITS != WORD and token[-1] in PUNCTUATION:
            code |= PUNCTUATED_BIT
        self[token] = code
        return code

    def of_texts(self, texts: Iterable[str]) -> np.ndarray:
        """Encode texts as one array of token codes, with ``END_OF_TEXT`` after each text."""
        encoded = (
            chain(map(self.__getitem__, TOKEN_PATTERN.findall(text)), [END_OF_TEXT])
            for text in texts
        )
        return np.fromiter(chain.from_iterable(encoded), np.int64)


def classify_token(token: str, normalized: str) -> int:
    if token[0].isdigit() or normalized in NUMBER_WORDS:
        return NUMBER
    if normalized in UNITS or normalized.removesuffix("s") in UNITS:
        return UNIT
    is_capitalised = token.istitle() or token[0].isupper() and not token.isupper()
    return NAME if is_capitalised and normalized not in SENTENCE_STARTERS else WORD


def build_template_view(codes: np.ndarray) -> TokenView:
    """Keep words and collapse each run of any other token type, such as a full name, into one placeholder."""
    types = codes & TYPE_BITS
    continues_run = (types != WORD) & (
        types == np.append(WORD, codes & ~HASH_BITS)[:-1]
    )
    run_starts = np.flatnonzero(~continues_run)
    values = np.add.reduceat(codes & HASH_BITS, run_starts) | types[run_starts]
    return TokenView(np.where(types == WORD, codes, types)[run_starts], values)


def build_literal_view(codes: np.ndarray) -> TokenView:
    """Keep every token, to match duplicates in which a change of case prevents name detection."""
    return TokenView(codes & HASH_BITS, codes)
