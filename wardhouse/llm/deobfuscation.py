"""Transducers that reverse common identifier obfuscations while tracking source offsets.

All patterns are possessive or bounded, so they run in time linear in the length of the text.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import pairwise

# Unicode homoglyphs, keyed by the ASCII character they resemble.
HOMOGLYPHS = {
    "a": "аαɑ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "һ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "м",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хχ",
    "y": "у",
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    ".": "。·∙",
    "-": "−",
}

# The names of the digits 0 to 9 in English, German, French and Spanish, without accents.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier funf sechs sieben acht neun",
    "zero un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
AT_NAMES = ("at", "arroba", "arobase")
DOT_NAMES = ("dot", "punkt", "point", "punto")
# Top-level domains that distinguish an address like "name at host dot com" from ordinary prose.
COMMON_DOMAINS = (
    "ai app at au be biz br ca ch cn co com de dev edu es eu example fr gov info io it jp me mil "
    "mx net nl org pl ru se test uk us xyz"
).split()

Edit = tuple[int, int, str]

_HOMOGLYPH_TO_ASCII = {
    glyph: ascii_char for ascii_char, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_NAME_TO_DIGIT = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_NAME_TO_DIGIT["oh"] = "0"
_LETTER_TO_DIGIT = {"o": "0", "i": "1", "l": "1"}
_REPEAT_COUNTS = {"double": 2, "triple": 3}

_AT = "|".join(AT_NAMES)
_DOT = "|".join(DOT_NAMES)
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_ANY_DOT = rf"(?:\.| ?{_OPEN}(?:{_DOT}|\.){_CLOSE} ?| (?:{_DOT}|\.) )"
_NUMBER = rf"(?:(?<![0-9])[0-9]++|(?:{'|'.join(_NAME_TO_DIGIT)})(?![a-z]))"
_NUMBER_SEPARATOR = rf"(?:[ ,.()\[\]{{}}-]|{_DOT}|dash){{0,5}}+"

_NON_ASCII = re.compile(r"[^\x00-\x7f]")
_NUMBER_TOKEN = re.compile(rf"plus|\+|{_NUMBER}")
_NUMBER_RUN = re.compile(
    rf"(?<![a-z])(?:plus|\+|{_NUMBER})(?:{_NUMBER_SEPARATOR}{_NUMBER}){{2,}}+"
)
_REPEATED_DIGIT = re.compile(
    rf"\b({'|'.join(_REPEAT_COUNTS)})[ -]([0-9]|{'|'.join(_NAME_TO_DIGIT)})\b"
)
_LETTER_BESIDE_DIGIT = re.compile("[0-9](?:[.-]?[oil]|(?<=[oil].)|(?<=[oil][.-].))")
# A group containing only "i" is treated as a Roman numeral, as in "clause 4.1.2.ii".
_MIXED_GROUP = "(?:[oil]*+[0-9][0-9oil]*+|[ol]++)(?![a-z0-9])"
_MIXED_NUMBER = re.compile(f"(?<![a-z0-9]){_MIXED_GROUP}(?:[.-]{_MIXED_GROUP})*+")
_SPACED_CHARACTERS = re.compile(
    "(?<![a-z0-9])[a-z0-9](?: [a-z0-9@._+-](?![a-z0-9])){6,}+"
)
_SPOKEN_SEPARATOR = re.compile("(?:[ ,-]|dash)+")
_SPACED_AT = re.compile(
    rf" (?:{_AT}|@) (?=([a-z0-9-]{{1,63}}+(?:{_ANY_DOT}[a-z0-9-]{{1,63}}+){{1,8}}))"
)
_BRACKETED_SYMBOL = re.compile(rf"{_OPEN}(?:({_AT}|@)|{_DOT}|\.){_CLOSE} {{0,3}}")
_SPACED_DOT = re.compile(rf" (?:{_DOT}|\.) (?=[a-z0-9])")
_ESCAPED_SYMBOL = re.compile("&#0?64;|&#x40;|&commat;|%40|(&#0?46;|&#x2e;|&period;)")
_ARTICLES = (
    "a",
    "an",
    "the",
    "this",
    "that",
    "one",
    "some",
    "any",
    "no",
    "which",
    "what",
)


class Rewrite:
    """Text with span replacements applied and a mapping back to source offsets."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        parts, self._starts, self._ranges = [], [], []
        source_offset = output_length = 0
        for start, end, replacement in edits:
            parts += [source[source_offset:start], replacement]
            output_length += start - source_offset
            self._starts.append(output_length)
            output_length += len(replacement)
            self._ranges.append((output_length, start, end))
            source_offset = end
        self.text = "".join([*parts, source[source_offset:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty output span ``[start, end)`` back to its source span."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        edit_index = bisect_right(self._starts, position) - 1
        output_end, source_start, source_end = (
            self._ranges[edit_index] if edit_index >= 0 else (0, 0, 0)
        )
        if position < output_end:
            return source_start, source_end
        source_offset = source_end + position - output_end
        return source_offset, source_offset + 1


class Deobfuscated:
    """Text after all transducers: ASCII-folded where possible, lowercased and deobfuscated."""

    def __init__(self, source: str):
        self._steps = [fold_homoglyphs(source)]
        for transducer in (
            *(escaped_marks, spread_addresses),
            *(lookalike_digits, repeated_digits, spelled_digits),
            *(spaced_ats, bracketed_marks, spaced_dots),
        ):
            text = self._steps[-1].text
            self._steps.append(Rewrite(text, transducer(text)))
        self.text = self._steps[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty output span ``[start, end)`` back to its source span."""
        for step in reversed(self._steps):
            start, end = step.source_span(start, end)
        return start, end


def fold_homoglyphs(text: str) -> Rewrite:
    """Fold homoglyphs, accents and Unicode digits to lowercase ASCII; drop invisible characters."""
    length_changing_folds = {}
    if not text.isascii():
        for character in set(_NON_ASCII.findall(text)):
            folded = _fold_character(character)
            if len(folded) != 1:
                length_changing_folds[character] = folded.lower()
            elif folded != character:
                text = text.replace(character, folded)
    # Lowercasing bytes affects only A-Z, so character offsets are preserved.
    text = text.encode().lower().decode()
    matches = (
        re.finditer(f"[{''.join(sorted(length_changing_folds))}]", text)
        if length_changing_folds
        else ()
    )
    return Rewrite(
        text, ((*match.span(), length_changing_folds[match[0]]) for match in matches)
    )


def escaped_marks(text: str) -> Iterator[Edit]:
    """Decode escaped at signs and dots, such as ``&#64;`` and ``%40``."""
    if "&" in text or "%40" in text:
        for match in _ESCAPED_SYMBOL.finditer(text):
            yield *match.span(), "." if match[1] else "@"


def spread_addresses(text: str) -> Iterator[Edit]:
    """Remove the spaces from email addresses such as ``j o @ h o s t . o r g``."""
    if " @ " in text:
        for match in _SPACED_CHARACTERS.finditer(text):
            if "@" in match[0]:
                yield from (
                    (offset, offset + 1, "")
                    for offset in range(match.start() + 1, match.end(), 2)
                )


def lookalike_digits(text: str) -> Iterator[Edit]:
    """Replace letters used as digits, as in ``2O2`` and ``192.O.2.l7``.

    The number must contain at least as many real digits as letters.
    """
    if _LETTER_BESIDE_DIGIT.search(text):
        for match in _MIXED_NUMBER.finditer(text):
            letter_offsets = [
                offset
                for offset in range(*match.span())
                if text[offset] in _LETTER_TO_DIGIT
            ]
            if len(letter_offsets) <= sum(map(str.isdigit, match[0])):
                yield from (
                    (offset, offset + 1, _LETTER_TO_DIGIT[text[offset]])
                    for offset in letter_offsets
                )


def repeated_digits(text: str) -> Iterator[Edit]:
    """Expand repeats such as ``double five`` to ``five five`` and ``triple 5`` to ``555``."""
    if any(word in text for word in _REPEAT_COUNTS):
        for match in _REPEATED_DIGIT.finditer(text):
            separator = " " if match[2].isalpha() else ""
            yield *match.span(), separator.join([match[2]] * _REPEAT_COUNTS[match[1]])


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits, such as ``plus four four, two oh 7946`` to ``+44207946``.

    At least three consecutive number tokens are required.
    """
    for match in _NUMBER_RUN.finditer(text):
        tokens = list(_NUMBER_TOKEN.finditer(text, *match.span()))
        for token, next_token in pairwise([*tokens, None]):
            if token[0].isalpha():
                yield *token.span(), _NAME_TO_DIGIT.get(token[0], "+")
            if next_token and not (token[0] + next_token[0]).isdigit():
                if _SPOKEN_SEPARATOR.fullmatch(text, token.end(), next_token.start()):
                    yield token.end(), next_token.start(), ""


def spaced_ats(text: str) -> Iterator[Edit]:
    """Restore ``@`` in ``jo at host dot org`` and ``j.o @ host.org``, not ``look at host.org``."""
    for match in _SPACED_AT.finditer(text):
        local_part = text[max(0, match.start() - 64) : match.start()].rpartition(" ")[2]
        first_label, *other_labels = re.split(_ANY_DOT, match[1])
        is_domain = first_label not in _ARTICLES and any(
            label in COMMON_DOMAINS for label in other_labels
        )
        is_obfuscated = "@" in match[0] or re.search("[^a-z0-9.-]", match[1])
        if is_domain and (
            is_obfuscated or re.search("[a-z][._][a-z0-9]|[a-z][0-9]", local_part)
        ):
            yield *match.span(), "@"


def bracketed_marks(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(dot)``, ``{.}`` etc. and surrounding spaces with ``@`` or ``.``."""
    last_end = 0
    for match in _BRACKETED_SYMBOL.finditer(text):
        prefix = text[max(last_end, match.start() - 3) : match.start()]
        num_spaces = len(prefix) - len(prefix.rstrip(" "))
        last_end = match.end()
        yield match.start() - num_spaces, last_end, "@" if match[1] else "."


def spaced_dots(text: str) -> Iterator[Edit]:
    """Normalize spelled-out or space-padded dots, as in ``host dot org`` and ``10 . 0``."""
    return ((*match.span(), ".") for match in _SPACED_DOT.finditer(text))


def _fold_character(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Cf", "Mn", "Me"):
        return ""
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category == "Pd":
        return "-"
    decomposed = unicodedata.normalize(
        "NFKD", _HOMOGLYPH_TO_ASCII.get(character, character)
    )
    folded = "".join(
        _HOMOGLYPH_TO_ASCII.get(part, part)
        for part in decomposed
        if not unicodedata.combining(part)
    )
    return folded if folded.isascii() else character
