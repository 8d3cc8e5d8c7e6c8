"""License detection using the Dice coefficient of word bigrams and only built-in Spark functions.

Dice is 2|A∩B| / (|A| + |B|) for the bigram sets of a passage and a template. To reach a threshold
t, each set must have at least t / (2 - t) times the size of the other, and so must their overlap.
These bounds prune nearly all templates before any passage is compared, with no false negatives.
"""

import math
import re
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from farelake.llm.columns import let, literal, numbers, add_result_columns
from farelake.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)

MIN_DICE = 0.8

_WORD = r"[\p{L}\p{N}]+"
# Spellings that license texts use interchangeably.
_SPELLINGS = {"licence": "license", "https:": "http:"}
_SENTENCE_END = r"[.!?]\s"
_LINE_END = r"[\r\n]"
_EPSILON = 1e-9
_TEMPLATE_FIELDS = (
    "license: string, bigrams: array<string>, length: int, least: int, most: int"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
    text_column: str = "text",
) -> DataFrame:
    """Add the licenses detected in each text, without a join or shuffle.

    Texts are normalised to lowercase words. Each template is compared with every sentence, every
    line, the full text and a sliding window of the template's word count. This detects notices
    embedded in prose and licenses that span paragraphs, regardless of how they begin. Windows
    that match mostly the same words count as one passage.

    ``licenses`` lists each ``license`` that is the best match for some passage, with a ``dice`` of
    at least ``min_dice``. Entries are sorted by descending score, then descending template size,
    then name. The ``license`` and ``dice`` columns hold the first entry, except that any other
    license takes precedence over "all rights reserved". Both are null if nothing matches,
    including for null and empty texts.

    Rows are scanned independently and without truncation, so duplicate rows get identical results
    and empty input returns no rows. Added columns overwrite input columns of the same name.
    """
    prepared = [
        entry for entry in (_prepare_template(t, min_dice) for t in templates) if entry
    ]
    template_array = literal(prepared, f"array<struct<{_TEMPLATE_FIELDS}>>")
    template_bigrams = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )

    def scan_text(text: Column) -> Column:
        return let(_bigrams(text), lambda bigrams: scan_bigrams(text, bigrams))

    def scan_bigrams(text: Column, bigrams: Column) -> Column:
        shared_bigrams = array_distinct(
            F.filter(bigrams, lambda bigram: bigram.isin(template_bigrams))
        )
        return let(
            let(
                shared_bigrams,
                lambda shared: _filter_candidate_templates(template_array, shared),
            ),
            lambda candidates: when(
                F.size(candidates) > 0,
                _match_licenses(text, bigrams, candidates, min_dice),
            ),
        )

    matches = coalesce(let(_normalise_text(col(text_column)), scan_text), array())
    # Wrap the scan in a generator so it runs once, however many columns and filters reference it.
    scanned_df = add_result_columns(
        documents, explode(array(matches)).alias("licenses")
    )
    preferred = F.filter(
        "licenses", lambda entry: entry["license"] != ALL_RIGHTS_RESERVED
    )
    best = coalesce(get(preferred, 0), get("licenses", 0))
    return add_result_columns(
        scanned_df, best["license"].alias("license"), best["dice"].alias("dice")
    )


def _prepare_template(template: LicenseTemplate, min_dice: float) -> dict | None:
    """Return a template's ordered distinct bigrams and match size bounds, or None if it has none."""
    text = template.text.lower()
    for variant, canonical in _SPELLINGS.items():
        text = text.replace(variant, canonical)
    all_bigrams = [" ".join(pair) for pair in pairwise(re.findall(r"[^\W_]+", text))]
    bigrams = list(dict.fromkeys(all_bigrams))
    ratio = min_dice / (2 - min_dice)
    if not bigrams:
        return None
    return {
        "license": template.license,
        "bigrams": bigrams,
        "length": len(all_bigrams),
        "least": math.ceil(len(bigrams) * ratio - _EPSILON),
        "most": math.floor(len(bigrams) / ratio + _EPSILON),
    }


def _normalise_text(text: Column) -> Column:
    text = lower(coalesce(text, lit("")))
    for variant, canonical in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _bigrams(text: Column) -> Column:
    def pair_adjacent_words(words: Column) -> Column:
        indices = numbers(1, F.size(words) - 1)
        return transform(indices, lambda i: concat_ws(" ", words[i - 1], words[i]))

    return let(regexp_extract_all(text, lit(_WORD), 0), pair_adjacent_words)


def _overlap(bigrams: Column, template: Column) -> Column:
    return F.size(array_intersect(template["bigrams"], bigrams))


def _filter_candidate_templates(templates: Column, text_bigrams: Column) -> Column:
    """Keep the templates that share enough bigrams with the full text for a passage to match."""

    def is_candidate(template: Column) -> Column:
        min_overlap = template["least"]
        return (F.size(text_bigrams) >= min_overlap) & (
            _overlap(text_bigrams, template) >= min_overlap
        )

    return F.filter(templates, is_candidate)


def _matches(passage_bigrams: Column, templates: Column, min_dice: float) -> Column:
    """Return a passage's template matches as structs that sort best first."""

    def match_templates(bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            size = F.size(template["bigrams"])
            dice = 2 * _overlap(bigrams, template) / (F.size(bigrams) + size)
            license = template["license"].alias("license")
            return struct((-dice).alias("cost"), (-size).alias("brevity"), license)

        candidates = F.filter(
            templates, lambda t: F.size(bigrams).between(t["least"], t["most"])
        )
        return F.filter(
            transform(candidates, score_template),
            lambda m: -m["cost"] >= min_dice - _EPSILON,
        )

    return let(array_distinct(passage_bigrams), match_templates)


def _find_candidate_starts(hits: Column, template: Column) -> Column:
    """Return the starts of windows with enough ``hits`` (text positions of template bigrams)."""

    def starts_for_first_hit(hit_index: Column) -> Column:
        last_required_hit = hits[hit_index + template["least"] - 1]
        after_previous_hit = coalesce(get(hits, hit_index - 1) + 1, lit(0))
        min_start = greatest(
            after_previous_hit, last_required_hit - template["length"] + 1
        )
        return numbers(min_start, hits[hit_index])

    return flatten(
        transform(numbers(0, F.size(hits) - template["least"]), starts_for_first_hit)
    )


def _suppress_non_maxima(
    windows: Column, radius: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop each window that is suppressed by one of the ``radius`` windows on either side."""

    def is_local_maximum(window: Column, i: Column) -> Column:
        def is_suppressed_by(j: Column) -> Column:
            return j.between(0, F.size(windows) - 1) & suppresses(
                get(windows, j), window
            )

        return ~exists(
            numbers(1, radius),
            lambda offset: is_suppressed_by(i - offset) | is_suppressed_by(i + offset),
        )

    return F.filter(windows, is_local_maximum)


def _find_template_matches(
    bigrams: Column, template: Column, min_dice: float
) -> Column:
    """Return the best-matching windows within half a template length; ties go to the earliest."""
    radius = (template["length"] / 2).cast("int")

    def find_hits(positions: Column) -> Column:
        return F.filter(
            positions, lambda i: array_contains(template["bigrams"], bigrams[i])
        )

    def window_positions(start: Column) -> Column:
        return numbers(start, least(start + template["length"], F.size(bigrams)) - 1)

    def match_window(start: Column) -> Column:
        # Indexing is linear in the window length, whereas ``slice`` copies the whole text.
        window = transform(window_positions(start), lambda i: bigrams[i])
        matches = _matches(window, array(template), min_dice)
        return transform(
            matches, lambda m: struct(start.alias("start"), m.alias("match"))
        )

    def suppresses(other: Column, window: Column) -> Column:
        offset = other["start"] - window["start"]
        wins_tie = (other["match"] == window["match"]) & (offset < 0)
        return (F.abs(offset) <= radius) & (
            (other["match"] < window["match"]) | wins_tie
        )

    def with_hits(window: Column) -> Column:
        return window.withField("hits", find_hits(window_positions(window["start"])))

    starts = let(
        find_hits(numbers(0, F.size(bigrams) - 1)),
        lambda hits: _find_candidate_starts(hits, template),
    )
    windows = flatten(transform(starts, match_window))
    return transform(
        let(
            windows,
            lambda candidates: _suppress_non_maxima(candidates, radius, suppresses),
        ),
        with_hits,
    )


def _find_window_matches(bigrams: Column, templates: Column, min_dice: float) -> Column:
    """Return sliding-window matches, dropping those whose hits a better match mostly covers.

    Related licenses share nearly all of their wording, and would otherwise be reported together.
    """

    def suppresses(other: Column, window: Column) -> Column:
        other_hits, hits = other["hits"], window["hits"]
        overlaps = (other_hits[0] <= element_at(hits, -1)) & (
            hits[0] <= element_at(other_hits, -1)
        )
        shares_most_hits = 2 * F.size(array_intersect(hits, other_hits)) > F.size(hits)
        return overlaps & (other["match"] < window["match"]) & shares_most_hits

    def select_best_matches(windows: Column) -> Column:
        # At most one window per template and position, which bounds how many start within another.
        max_overlapping = F.size(templates) * array_max(templates["length"])
        return _suppress_non_maxima(
            windows, least(max_overlapping, F.size(windows)), suppresses
        )["match"]

    template_matches = transform(
        templates, lambda template: _find_template_matches(bigrams, template, min_dice)
    )
    return let(sort_array(flatten(template_matches)), select_best_matches)


def _match_licenses(
    text: Column, bigrams: Column, templates: Column, min_dice: float
) -> Column:
    """Find the best match for each passage, then keep the highest-scoring match per license."""

    def find_best_match(passage: Column) -> Column:
        return array_min(_matches(_bigrams(passage), templates, min_dice))

    def deduplicate_by_license(ranked: Column) -> Column:
        def build_entry(license: Column) -> Column:
            best = F.filter(ranked, lambda match: match["license"] == license)[0]
            return struct(license.alias("license"), (-best["cost"]).alias("dice"))

        return transform(array_distinct(ranked["license"]), build_entry)

    passages = concat(split(text, _SENTENCE_END), split(text, _LINE_END), array(text))
    window_matches = _find_window_matches(bigrams, templates, min_dice)
    best_matches = concat(transform(passages, find_best_match), window_matches)
    non_null_matches = F.filter(best_matches, lambda match: match.isNotNull())
    return let(sort_array(non_null_matches), deduplicate_by_license)
