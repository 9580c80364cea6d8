"""Detect and redact credentials using regex patterns for known formats and entropy checks for unknown ones.

Implemented entirely with column expressions, so there are no Python UDFs and no shuffles.
"""

import codecs
import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.llm.columns import (
    nested_literal,
    let,
    cumulative_scan,
    sanitize_text,
    with_struct_fields,
)


@dataclass(frozen=True)
class SecretPattern:
    """Regex rule that flags leftmost, non-overlapping matches with at least ``min_length`` characters in ``group``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags a run of the ASCII ``alphabet`` if any ``window`` reaches ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def symbol(self) -> str:
        """Regex that matches a single character of the alphabet."""
        return f"[{re.escape(self.alphabet)}]"


@dataclass(frozen=True)
class AllowList:
    """Regexes that suppress entropy findings: ``values`` search the candidate, ``contexts`` the text just before it."""

    values: tuple[str, ...] = ()
    contexts: tuple[str, ...] = ()


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Ordered from narrowest to widest. Each threshold is slightly below the entropy of random strings in that class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)

DEFAULT_ALLOW_LIST = AllowList(
    values=(
        # Numbers, and uppercase, lowercase or capitalized words.
        r"^(?:[0-9_/+-]+|[A-Z_/+-]+|[A-Z]{0,3}[a-z_/+-]+)$",
        # Identifiers, slugs and paths: words of three or more letters, acronyms, short numbers and separators.
        r"^(?:[A-Za-z][a-z]{2,}+|[A-Z]{2,}(?=[A-Z][a-z]{2}|[_/+-]|$)|[0-9]{1,4}+(?![0-9a-z])"
        r"|[_/+-][a-z]{0,2}+(?![a-z])|[_/+-])++$",
        # Integrity hashes of scripts and packages.
        r"^sha(?:1|256|384|512)-",
        # UUIDs.
        r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        # Placeholders and sequential characters.
        r"(?i)example|sample|dummy|placeholder|changeme|redacted|xxxxx|abcdefgh|01234567|12345678",
    ),
    contexts=(
        # Checksums, revisions and inline data.
        r"(?i)\b(?:sha-?(?:1|224|256|384|512)|md5|checksum|digest|commit|revision|etag)\W{0,4}$",
        r";base64,$",
    ),
)
CONTEXT_CHARACTERS = 32


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = DEFAULT_ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column: an array of (kind, start, end, entropy), sorted by start and then by rule order.

    Offsets are zero-based code points, and ``end`` is exclusive. A pattern finding spans the full match, has null
    entropy and is never suppressed by the allow-list. An entropy finding spans the full run and reports its maximum
    window entropy. A run that also fits an earlier character class is evaluated by that class only. Spans of
    different kinds may overlap.

    Null and empty texts have no findings, and long texts are not truncated. Rows are scanned independently, so
    duplicate rows and null ids need no special handling. Other columns pass through, but an existing ``secrets``
    column is replaced.
    """

    def scan(text: Column) -> Column:
        rule_spans = [_pattern_spans(text, pattern) for pattern in patterns]
        rule_spans += [
            _entropy_spans(text, cls, char_classes[:i], allowed)
            for i, cls in enumerate(char_classes)
        ]
        kinds = F.lit([rule.kind for rule in (*patterns, *char_classes)])
        ranked_spans = F.transform(
            F.array(*rule_spans),
            lambda spans, rank: F.transform(spans, lambda span: _sort_key(span, rank)),
        )
        return F.transform(
            F.sort_array(F.flatten(ranked_spans)), lambda span: _to_finding(span, kinds)
        )

    return with_struct_fields(
        docs, F.struct(let(sanitize_text(), scan).alias("secrets"))
    )


def redact_secrets(scanned_df: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Replace ``secrets`` spans in ``text`` with ``marker``, merging overlaps. Texts without secrets are unchanged."""
    spans = F.col("secrets")

    def redact(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def redact_span(span: Column, index: Column) -> Column:
            prev_end = F.get(max_ends, index)
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), F.lit(marker)),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.shiftright(F.length(utf32), 2))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), tail)

    # UTF-32 is fixed-width, so a substring can be extracted by offset without scanning the preceding text.
    running_max = cumulative_scan(spans["end"], F.greatest)
    redacted = let(
        F.encode(sanitize_text(), "UTF-32"),
        lambda utf32: let(running_max, lambda ends: redact(utf32, ends)),
    )
    return scanned_df.withColumn(
        "text", F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))
    )


def max_window_entropy(value: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of ``value``.

    ``value`` must be at least one window long. For character counts c in a window of size w, the entropy is
    log w - sum(c log c) / w. The sum is updated incrementally: each step adjusts only the terms for the incoming
    and outgoing characters.
    """
    window = char_class.window
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    term_deltas = nested_literal(
        [curr - prev for prev, curr in pairwise(terms)], "array<double>"
    )
    ascii_to_index = nested_literal(
        [char_class.alphabet.find(chr(code)) for code in range(128)], "array<int>"
    )

    def min_window_sum(chars: Column) -> Column:
        def index_at(pos: Column) -> Column:
            code = F.ascii(F.substring(chars, pos, 1).cast("string"))
            return F.when(pos > 0, F.get(ascii_to_index, code)).otherwise(-1)

        def step(state: Column, pos: Column) -> Column:
            def update(incoming: Column, outgoing: Column) -> Column:
                counts = state["counts"]
                decrease = F.zeroifnull(F.get(term_deltas, F.get(counts, outgoing) - 1))
                increase = F.get(
                    term_deltas,
                    F.get(counts, incoming) - (incoming == outgoing).cast("int"),
                )
                total = state["total"] - decrease + increase
                updated = F.transform(
                    counts,
                    lambda n, i: n
                    + (i == incoming).cast("int")
                    - (i == outgoing).cast("int"),
                )
                min_total = F.when(pos >= window, F.least(state["least"], total))
                return F.struct(
                    updated.alias("counts"),
                    total.alias("total"),
                    min_total.alias("least"),
                )

            return let(
                index_at(pos),
                lambda new: let(index_at(pos - window), lambda old: update(new, old)),
            )

        initial_values = {"counts": [0] * len(char_class.alphabet), "total": 0.0}
        initial_state = nested_literal(
            initial_values, "counts array<int>, total double, least double"
        )
        return F.aggregate(F.sequence(F.lit(1), F.length(chars)), initial_state, step)[
            "least"
        ]

    return F.round(
        math.log2(window) - let(value.cast("binary"), min_window_sum) / window, 6
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return (value, start, before) for each match. ``start`` is the total length of all preceding matches and gaps."""

    def add_offsets(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )

        def build_match(value: Column, end: Column, gap: Column) -> Column:
            context = F.right(gap, F.lit(CONTEXT_CHARACTERS))
            return F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                context.alias("before"),
            )

        return let(
            cumulative_scan(lengths, operator.add),
            lambda ends: F.transform(
                values,
                lambda value, i: build_match(value, F.get(ends, i + 1), F.get(gaps, i)),
            ),
        )

    def locate_matches(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: add_offsets(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], rule.pattern, rule.group))
            >= rule.min_length
        )

    matches = F.filter(_find_matches(text, rule.pattern), is_long_enough)
    return F.transform(
        matches, lambda match: _to_span(match, F.lit(None).cast("double"))
    )


def _entropy_spans(
    text: Column,
    rule: CharacterClass,
    narrower_rules: Sequence[CharacterClass],
    allowed: AllowList,
) -> Column:
    def is_candidate(match: Column) -> Column:
        exclusions = [
            match["value"].rlike(f"^{other.symbol}++$") for other in narrower_rules
        ]
        exclusions += [match["value"].rlike(pattern) for pattern in allowed.values]
        exclusions += [match["before"].rlike(pattern) for pattern in allowed.contexts]
        return ~reduce(operator.or_, exclusions, F.lit(False))

    candidates = F.filter(
        _find_matches(text, f"(?<!{rule.symbol}){rule.symbol}{{{rule.window},}}"),
        is_candidate,
    )
    spans = F.transform(
        candidates,
        lambda match: _to_span(match, max_window_entropy(match["value"], rule)),
    )
    return F.filter(spans, lambda span: span["entropy"] >= rule.min_bits)


def _to_span(match: Column, entropy: Column) -> Column:
    start = match["start"]
    return F.struct(
        start.alias("start"),
        (start + F.length(match["value"])).alias("end"),
        entropy.alias("entropy"),
    )


def _sort_key(span: Column, rank: Column) -> Column:
    return F.struct(
        span["start"].alias("start"), rank.alias("rank"), span.alias("span")
    )


def _to_finding(ranked_span: Column, kinds: Column) -> Column:
    fields = (
        ranked_span["span"][name].alias(name) for name in ("start", "end", "entropy")
    )
    return F.struct(F.get(kinds, ranked_span["rank"]).alias("kind"), *fields)
