"""Detect credentials in text using regex rules and Shannon entropy.

The scan is one projection of built-in functions: no shuffle and no Python on the executors.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.spans import let, regexp_spans, prefix_scan
from wardhouse.llm.tables import sanitize_text


@dataclass(frozen=True)
class SecretRule:
    """A regex for a known secret format. ``group`` must capture at least ``min_length`` chars."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy threshold for runs of characters from ``alphabet``.

    A run is flagged if any substring of length ``window`` has at least ``min_bits`` per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.65),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 3.98
    ),
)

# Known high-entropy false positives. A pattern may match anywhere in a candidate.
ALLOW_LIST = (
    # Words, numbers, paths and slugs: no letter is adjacent to a digit.
    "^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]))",
    # UUIDs.
    "(?i:[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})",
    # Integrity checksums in lock files and script tags.
    "^sha(?:1|256|384|512)-",
    # Placeholders and sequential characters.
    "(?i:example|placeholder|changeme|dummy|xxxxxx|abcdefgh|01234567|12345678)",
)

# Fixed-point scale for entropy sums, so that incremental updates accumulate no rounding error.
_UNITS_PER_BIT = 1 << 40


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and ``entropy`` of findings in ``text``.

    Matches of ``rules`` are always reported, with null entropy. A high-entropy run of a character
    class is reported with its maximum window entropy in bits per character, unless the enclosing
    candidate matches ``allow_list`` or another finding contains it. Findings are sorted by start
    offset, then by kind in the order listed.

    Each row is scanned in full and independently, so duplicate rows are preserved and empty input
    produces empty output. Null or empty text has no findings. An existing ``secrets`` column is
    overwritten.
    """
    kinds = [detector.kind for detector in (*rules, *classes)]

    def scan(text: Column) -> Column:
        rule_matches = [_find_rule_matches(text, rule) for rule in rules]
        findings = F.concat(
            *rule_matches, _find_high_entropy_spans(text, classes, allow_list)
        )
        return _sort_findings(
            _drop_contained_findings(findings, kinds),
            kinds,
            lambda finding: [finding.start],
        )

    return docs.withColumn("secrets", let(sanitize_text(), scan))


def max_window_entropy(run: Column, character_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all full windows of ``run``.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over its character counts ``c``.
    Sliding the window by one character changes two counts, so only those two terms are updated.
    """
    alphabet = character_class.alphabet
    window = character_class.window
    terms = [round(c * math.log2(c or 1) * _UNITS_PER_BIT) for c in range(window + 1)]
    deltas = F.array(
        *(F.lit(terms[c + 1] - terms[c]).cast("long") for c in range(window))
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def scan(symbols: Column) -> Column:
        def slide_window(acc: Column, position: Column) -> Column:
            incoming = symbols[position]
            outgoing = F.get(symbols, position - window)
            increment = F.get(deltas, F.get(acc.counts, incoming))
            decrement = F.coalesce(
                F.get(deltas, F.get(acc.counts, outgoing) - 1), F.lit(0)
            )
            total = acc.total + increment - decrement
            counts = F.transform(
                acc.counts,
                lambda count, symbol: count
                + F.when(symbol == incoming, 1)
                .when(symbol == outgoing, -1)
                .otherwise(0),
            )
            min_total = F.least(acc.least, F.when(position >= window - 1, total))
            return F.when(incoming == outgoing, acc).otherwise(
                make_state(counts, total, min_total)
            )

        zero = F.lit(0).cast("long")
        initial = make_state(
            F.array_repeat(F.lit(0), len(alphabet)), zero, F.lit(None).cast("long")
        )
        final = F.aggregate(
            F.transform(symbols, lambda _, position: position), initial, slide_window
        )
        return math.log2(window) - final.least / (window * _UNITS_PER_BIT)

    return let(
        F.transform(F.split(run, ""), lambda c: F.position(c, F.lit(alphabet)) - 1),
        scan,
    )


def _finding_struct(kind: str, start: Column, end: Column, entropy: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        start.alias("start"),
        end.alias("end"),
        entropy.cast("double").alias("entropy"),
    )


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, rule.pattern, rule.group))
            >= rule.min_length
        )

    matches = regexp_spans(text, rule.pattern)
    if rule.min_length:
        matches = F.filter(matches, is_long_enough)
    return F.transform(
        matches,
        lambda match: _finding_struct(rule.kind, match.start, match.end, F.lit(None)),
    )


def _find_high_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Extract candidates in one pass over the text, then check them against each class."""
    if not classes:
        return F.array()
    alphabet = "".join(character_class.alphabet for character_class in classes)
    min_window = min(character_class.window for character_class in classes)
    candidates = regexp_spans(text, _run_pattern(alphabet, min_window))
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda candidate: ~candidate.value.rlike(allow_pattern)
        )

    def scan_candidate(candidate: Column) -> Column:
        return F.concat(
            *(
                _find_class_matches(candidate, character_class)
                for character_class in classes
            )
        )

    return F.flatten(F.transform(candidates, scan_candidate))


def _find_class_matches(candidate: Column, character_class: CharacterClass) -> Column:
    def score_run(run: Column) -> Column:
        start = candidate.start + run.start
        end = candidate.start + run.end
        return _finding_struct(
            character_class.kind,
            start,
            end,
            max_window_entropy(run.value, character_class),
        )

    pattern = _run_pattern(character_class.alphabet, character_class.window)
    runs = F.transform(regexp_spans(candidate.value, pattern), score_run)
    return F.filter(runs, lambda run: run.entropy >= character_class.min_bits)


def _run_pattern(alphabet: str, min_length: int) -> str:
    escaped_chars = "".join(
        rf"\x{{{ord(character):x}}}" for character in sorted(set(alphabet))
    )
    return f"(?<![{escaped_chars}])[{escaped_chars}]{{{min_length},}}"


def _drop_contained_findings(findings: Column, kinds: Sequence[str]) -> Column:
    """Drop entropy findings that are fully contained in another finding."""

    def sweep(sorted_findings: Column) -> Column:
        def drop_contained(max_ends: Column) -> Column:
            return F.filter(
                sorted_findings,
                lambda finding, i: finding.entropy.isNull()
                | (finding.end > F.coalesce(F.get(max_ends, i - 1), F.lit(0))),
            )

        return let(prefix_scan(sorted_findings.end, F.greatest), drop_contained)

    return let(
        _sort_findings(findings, kinds, lambda finding: [finding.start, -finding.end]),
        sweep,
    )


def _sort_findings(
    findings: Column, kinds: Sequence[str], key_fn: Callable[[Column], list[Column]]
) -> Column:
    """Sort findings by the integer keys from ``key_fn``, then by kind in ``kinds`` order."""

    def with_sort_key(finding: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), finding.kind)
        return F.struct(
            F.array(*key_fn(finding), rank).alias("key"), finding.alias("find")
        )

    return F.sort_array(F.transform(findings, with_sort_key))["find"]
