"""Licence detection using the Dice coefficient over word bigrams, with built-in Spark functions only.

For sets A and B, Dice is 2|intersection(A, B)| / (|A| + |B|). To reach a threshold t, the intersection must cover at
least t / (2 - t) of each set. This bound gives two lossless filters: a size filter compares only templates of a
similar size, and a prefix filter skips passages that contain no bigram from any template's prefix. Likewise, a sliding
window is compared only if it contains that fraction of a template's bigrams.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickfold.llm.columns import nested_literal, let, sanitize_text, with_struct_fields
from clickfold.llm.license_templates import TEMPLATES, LicenseTemplate
from clickfold.runtime import create_local_dataframe

# The templates are embedded as a literal in the query plan, which is sent to every task.
MAX_TEMPLATE_CHARACTERS = 4 << 20
# Delimiters for paragraphs (a line with no words, such as a bare comment marker), lines, and sentences.
PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?|]\s|\n")
# Spelling variants found in licences, mapped to their canonical form.
SPELLING_REPLACEMENTS = {"licenc": "licens", "https:": "http:", "&": " and "}
# Floating-point tolerance, so that a template scoring exactly the threshold is not pruned.
EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column to ``docs``: an array of (license, dice, shared_bigrams, passage), best match first.

    The full text and each of its paragraphs, lines and sentences are compared with the templates, ignoring case,
    punctuation and comment markers. A passage matches its most similar template if Dice reaches ``threshold``, and
    each licence is listed once, with its best passage. Ties go to more shared bigrams, then to the name sorting last.

    Each template is also compared with every sliding window of the same word count, across passage boundaries. Among
    overlapping window matches, the one with the highest product of Dice and shared bigrams is kept, so a licence is
    not also reported as a similar licence or one it contains. A window's passage is its matched words, normalised.

    Null and empty texts have no licences, and templates with fewer than two words never match. Rows are scanned
    independently without a shuffle, so duplicate rows and null ids need no special handling. Other columns pass
    through, but an existing ``licenses`` column is overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    min_overlap = threshold / (2 - threshold) - EPSILON
    template_rows = _prepare_templates(docs.sparkSession, templates)
    template_array = nested_literal(
        [row.asDict() for row in template_rows],
        "array<struct<license string, bigrams array<bigint>, length int>>",
    )
    passes_prefix_filter = _build_prefix_filter(template_rows, min_overlap)
    vocab = [
        F.lit(bigram)
        for bigram in sorted(
            {bigram for row in template_rows for bigram in row.bigrams}
        )
    ]

    def find_best_match(passage: Column) -> Column:
        def compare_templates(bigrams: Column) -> Column:
            def is_similar_in_size(template: Column) -> Column:
                sizes = F.size(bigrams), F.size(template["bigrams"])
                return F.least(*sizes) >= F.greatest(*sizes) * min_overlap

            matches = F.transform(
                F.filter(template_array, is_similar_in_size),
                lambda template: _match_template(passage, bigrams, template),
            )
            return F.when(passes_prefix_filter(bigrams), F.array_max(matches))

        return let(F.array_distinct(_bigrams(passage, F.xxhash64)), compare_templates)

    def find_window_matches(words: Column) -> Column:
        windows = let(
            _adjacent_pairs(words, F.xxhash64),
            lambda bigrams: _find_matching_windows(
                bigrams, template_array, vocab, min_overlap, threshold
            ),
        )
        return _remove_overlaps(windows, words)

    def scan_text(text: Column) -> Column:
        passages = F.array_distinct(
            F.concat(
                F.array(text),
                *(F.split(text, pattern) for pattern in PASSAGE_DELIMITERS),
            )
        )
        passage_matches = F.filter(
            F.transform(passages, find_best_match),
            lambda match: match["dice"] >= threshold,
        )
        window_matches = let(_tokenize(text), find_window_matches)
        licenses = let(
            F.sort_array(F.concat(passage_matches, window_matches), asc=False),
            _deduplicate_by_license,
        )
        return F.when(
            passes_prefix_filter(_bigrams(text, F.xxhash64)), licenses
        ).otherwise(F.array())

    return with_struct_fields(
        docs, F.struct(let(sanitize_text(), scan_text).alias("licenses"))
    )


def _bigrams(text: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Apply ``combine`` to each pair of adjacent words in the normalised text."""
    return let(_tokenize(text), lambda words: _adjacent_pairs(words, combine))


def _tokenize(text: Column) -> Column:
    text = F.lower(text)
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def _adjacent_pairs(
    words: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    return F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, index: combine(F.get(words, index), word),
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[Row]:
    """Return a (license, bigrams, length) row for each template that has at least one bigram.

    ``bigrams`` holds the distinct bigram hashes, longest words first. ``length`` counts bigrams including duplicates.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates exceed {MAX_TEMPLATE_CHARACTERS} characters; scan with a part at a time"
        )
    schema = StructType(
        [StructField(name, StringType()) for name in LicenseTemplate._fields]
    )
    templates_df = create_local_dataframe(
        spark, [template._asdict() for template in templates], schema
    )

    def hash_with_weight(first: Column, second: Column) -> Column:
        return F.struct(
            (F.length(first) * F.length(second)).alias("weight"),
            F.xxhash64(first, second).alias("hash"),
        )

    bigrams = F.array_distinct(
        F.sort_array(_bigrams(F.col("text"), hash_with_weight), asc=False)["hash"]
    )
    length = F.size(_bigrams(F.col("text"), F.xxhash64)).alias("length")
    return [
        row
        for row in templates_df.select(
            "license", bigrams.alias("bigrams"), length
        ).collect()
        if row.bigrams
    ]


def _build_prefix_filter(
    template_rows: Sequence[Row], min_overlap: float
) -> Callable[[Column], Column]:
    """Build a predicate that checks whether an array contains a bigram from any template's prefix.

    Each prefix has one more bigram than a match is allowed to miss, so the filter has no false negatives.
    """
    prefix_bigrams = {
        bigram
        for row in template_rows
        for bigram in row.bigrams[
            : len(row.bigrams) - math.ceil(len(row.bigrams) * min_overlap) + 1
        ]
    }
    literals = [F.lit(bigram) for bigram in sorted(prefix_bigrams)]
    return lambda bigrams: F.exists(bigrams, lambda bigram: bigram.isin(literals))


def _match_template(passage: Column, bigrams: Column, template: Column) -> Column:
    def build_match(num_shared: Column) -> Column:
        dice = 2 * num_shared / (F.size(bigrams) + F.size(template["bigrams"]))
        license_name = template["license"].alias("license")
        return F.struct(
            dice.alias("dice"),
            num_shared.alias("shared_bigrams"),
            license_name,
            passage.alias("passage"),
        )

    return let(F.size(F.array_intersect(bigrams, template["bigrams"])), build_match)


def _find_matching_windows(
    bigrams: Column,
    templates: Column,
    vocab: list[Column],
    min_overlap: float,
    threshold: float,
) -> Column:
    """Find all windows of ``bigrams`` that match a template of the same length. ``vocab`` is all template bigrams."""

    def min_shared_bigrams(template: Column) -> Column:
        return F.greatest(
            F.ceil(F.size(template["bigrams"]) * min_overlap).cast("int"), F.lit(1)
        )

    def search_templates(vocab_positions: Column) -> Column:
        def filter_candidates(doc_bigrams: Column) -> Column:
            return F.filter(
                templates,
                lambda template: F.size(
                    F.array_intersect(doc_bigrams, template["bigrams"])
                )
                >= min_shared_bigrams(template),
            )

        def find_matches(template: Column) -> Column:
            positions = F.filter(
                vocab_positions,
                lambda pos: F.array_contains(template["bigrams"], F.get(bigrams, pos)),
            )
            return let(
                positions,
                lambda positions: _match_candidate_windows(
                    positions,
                    bigrams,
                    template,
                    min_shared_bigrams(template),
                    threshold,
                ),
            )

        known_bigrams = F.array_distinct(
            F.transform(vocab_positions, lambda pos: F.get(bigrams, pos))
        )
        return F.flatten(
            F.transform(let(known_bigrams, filter_candidates), find_matches)
        )

    return let(
        F.array_compact(
            F.transform(bigrams, lambda bigram, pos: F.when(bigram.isin(vocab), pos))
        ),
        search_templates,
    )


def _match_candidate_windows(
    positions: Column,
    bigrams: Column,
    template: Column,
    min_shared: Column,
    threshold: float,
) -> Column:
    """Score the windows that cover at least ``min_shared`` template bigram ``positions`` and return the matches.

    Each match is trimmed to its first and last shared bigram. The struct fields are ordered so the best sorts last.
    """
    length = template["length"]
    template_bigrams = template["bigrams"]

    def match_from_position(first: Column, index: Column) -> Column:
        def score_window(start: Column) -> Column:
            def add_span(match: Column) -> Column:
                last = F.array_max(
                    F.filter(
                        F.slice(positions, index + 1, length),
                        lambda pos: pos < start + length,
                    )
                )
                score = (match["dice"] * match["shared_bigrams"]).alias("strength")
                fields = (
                    score,
                    match.alias("match"),
                    first.alias("first"),
                    (first - last - 1).alias("brevity"),
                )
                return F.when(match["dice"] >= threshold, F.struct(*fields))

            window = F.array_distinct(F.slice(bigrams, start + 1, length))
            return let(
                let(
                    window, lambda window: _match_template(F.lit(""), window, template)
                ),
                add_span,
            )

        min_end = F.get(positions, index + min_shared - 1)
        min_start = F.greatest(
            F.get(positions, index - 1) + 1, min_end - length + 1, F.lit(0)
        )
        max_start = F.least(first, F.size(bigrams) - length)
        starts = F.when(
            min_end.isNotNull() & (min_start <= max_start),
            F.sequence(min_start, max_start),
        ).otherwise(F.array())
        return F.array_compact(F.transform(starts, score_window))

    return F.flatten(F.transform(positions, match_from_position))


def _remove_overlaps(windows: Column, words: Column) -> Column:
    """Greedily select matches from ``windows`` by descending score, skipping any that overlap a selected match."""

    def make_mask(flag: str, count: Column) -> Column:
        return F.repeat(F.lit(flag), count).cast("binary")

    def add_if_disjoint(acc: Column, window: Column) -> Column:
        start = window["first"] + 1
        count = -window["brevity"]
        match = window["match"].withField(
            "passage", F.array_join(F.slice(words, start, count + 1), " ")
        )
        covered = F.overlay(acc["covered"], make_mask("1", count), start)
        updated = F.struct(
            covered.alias("covered"),
            F.array_append(acc["matches"], match).alias("matches"),
        )
        return F.when(
            F.substring(acc["covered"], start, count) == make_mask("0", count), updated
        ).otherwise(acc)

    empty_matches = F.array().cast(
        "array<struct<dice double, shared_bigrams int, license string, passage string>>"
    )
    initial = F.struct(
        make_mask("0", F.size(words)).alias("covered"), empty_matches.alias("matches")
    )
    return F.aggregate(F.sort_array(windows, asc=False), initial, add_if_disjoint)[
        "matches"
    ]


def _deduplicate_by_license(matches: Column) -> Column:
    def reorder_fields(match: Column) -> Column:
        return F.struct(
            *(
                match[name].alias(name)
                for name in ("license", "dice", "shared_bigrams", "passage")
            )
        )

    names = matches["license"]
    first_positions = F.transform(
        F.array_distinct(names), lambda name: F.array_position(names, name).cast("int")
    )
    return F.transform(
        first_positions, lambda pos: reorder_fields(F.element_at(matches, pos))
    )
