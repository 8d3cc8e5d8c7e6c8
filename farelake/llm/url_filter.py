"""URL-based filtering of pages for a training corpus.

Explicit rules take precedence. All other URLs are classified by multinomial naive Bayes over the
segmented words of their host and path. The classifier is trained on labelled URLs or, if none are
given, on weak labels from the corpus itself: hosts containing a seed word are labelled as blocked.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    flatten,
    isnotnull,
    lit,
    log,
    map_from_entries,
    posexplode_outer,
    regexp_replace,
    sha1,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from farelake.llm.columns import join_results, url_host, url_path, add_result_columns
from farelake.llm.word_segmentation import Lexicon, extract_names, segment_names
from farelake.operators.joins import lookup_join
from farelake.sources.readers import records_to_dataframe
from farelake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Words that indicate gambling, adult, pill-selling, advertising and spam sites.
SEED_WORDS = (
    *("casino", "poker", "bets", "betting", "slots", "jackpot"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra", "cialis"),
    *("ads", "adserver", "spam", "warez", "phishing", "malware"),
)

# Minimum relative frequency given to each seed word, so that segmentation finds it.
_SEED_WORD_FREQUENCY = 1e-4
# Kept small because add-one smoothing would bias every rare word towards the minority class.
SMOOTHING = 0.01


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Log odds of being blocked: the ``prior``, and a ``weight`` per ``word`` in the vocabulary."""

    prior: float
    weights: DataFrame


def build_lexicon(pages: DataFrame, seed_words: Sequence[str] = SEED_WORDS) -> Lexicon:
    """Build a lexicon of document frequencies from the text and hosts of ``pages``.

    Sites repeat their own concatenated name on every page, which must not add it to the lexicon.
    A page's own host tokens are therefore counted only if they come from a hyphenated label.
    """
    host = url_host(col("url"))
    text_tokens = extract_names(regexp_replace("html", "<[^<>]*>", " "))
    hyphenated = F.filter(split(host, r"\."), lambda label: label.contains("-"))
    hyphenated_tokens = extract_names(concat_ws(".", hyphenated))
    words = concat(array_except(text_tokens, extract_names(host)), hyphenated_tokens)
    counts = materialize(
        pages.select(explode(words).alias("word")).groupBy("word").count()
    )

    is_seed = col("word").isin(*seed_words)
    seed_entries = collect_list(when(is_seed, struct("word", "count")))
    total, seed_counts = counts.agg(
        F.sum("count"), map_from_entries(seed_entries)
    ).first()
    total = max(total or 0, round(1 / _SEED_WORD_FREQUENCY))
    min_count = math.ceil(total * _SEED_WORD_FREQUENCY)
    seeds = [
        {"word": word, "count": max(seed_counts.get(word, 0), min_count)}
        for word in set(seed_words)
    ]
    seeds_df = records_to_dataframe(
        pages.sparkSession, seeds, "word string, count long"
    )
    return Lexicon(counts.filter(~is_seed).unionByName(seeds_df), total)


def classify_urls(
    pages: DataFrame,
    lexicon: Lexicon,
    rules: Sequence[UrlRule] = (),
    labelled: DataFrame | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked.

    Adds ``host`` and ``path``; their segmented ``host_words`` and ``path_words``;
    ``block_log_odds``; ``rule``, the host and path of the longest matching rule, or null; and
    ``verdict``. The verdict comes from the matching rule, or else is ``block`` if the log odds are
    positive. Block rules win ties. ``labelled`` provides training examples with a ``url`` and a
    boolean ``blocked`` column.

    A null URL, or one without ``://``, has an empty host and path and is scored with the prior.
    Each distinct host and path pair is segmented, trained on and scored once, regardless of its
    length or number of duplicates. If the training data has only one class, the classifier blocks
    nothing. Added columns overwrite input columns of the same name.
    """
    addresses = segment_urls(pages, lexicon)
    if labelled is None:
        has_seed_word = exists("host_words", lambda word: word.isin(*seed_words))
        examples = addresses.withColumn("blocked", has_seed_word)
    else:
        labels = labelled.select(_address_hash(), "blocked").distinct()
        examples = labels.join(segment_urls(labelled, lexicon), "address")
    scored = join_results(
        pages,
        _address_hash(),
        materialize(_score_addresses(addresses, fit_url_model(examples))),
    )

    url = col("url")
    parsed = add_result_columns(
        scored, url_host(url).alias("host"), url_path(url).alias("path")
    )
    rule = _longest_matching_rule(rules)
    model_verdict = when(col("block_log_odds") > 0, BLOCK).otherwise(ALLOW)
    verdict = coalesce(rule["verdict"], model_verdict)
    return add_result_columns(
        parsed, rule["name"].alias("rule"), verdict.alias("verdict")
    )


def segment_urls(urls: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``host_words`` and ``path_words`` per distinct ``address`` (hash of host and path)."""
    host_names = extract_names(url_host(col("url")))
    path_names = extract_names(url_path(col("url")))
    distinct_addresses = urls.select(
        _address_hash(),
        size(host_names).alias("in_host"),
        concat(host_names, path_names).alias("all"),
    ).distinct()
    names = distinct_addresses.select(
        "address", "in_host", posexplode_outer("all").alias("place", "name")
    )
    names = materialize(names)
    segmented = lookup_join(names, materialize(segment_names(names, lexicon)), ["name"])

    def collect_words(condition: Column) -> Column:
        sorted_segments = sort_array(
            collect_list(when(condition, struct("place", "words")))
        )
        return flatten(sorted_segments["words"])

    is_host = col("place") < col("in_host")
    word_aggs = [
        collect_words(is_host).alias("host_words"),
        collect_words(~is_host).alias("path_words"),
    ]
    return materialize(segmented.groupBy("address").agg(*word_aggs))


def fit_url_model(examples: DataFrame, smoothing: float = SMOOTHING) -> UrlModel:
    """Fit multinomial naive Bayes on ``host_words`` and ``path_words``, skipping null ``blocked``."""
    examples = examples.filter(isnotnull("blocked"))
    class_counts = [
        count_if("blocked").alias("bad"),
        count_if(~col("blocked")).alias("good"),
    ]
    words = examples.select("blocked", _explode_words())
    counts = materialize(words.groupBy("word").agg(*class_counts))
    num_blocked, num_allowed = examples.agg(*class_counts).first()
    totals = counts.agg(F.sum("bad"), F.sum("good"), count("*"))
    num_blocked_words, num_allowed_words, vocab_size = totals.first()
    if not (num_blocked and num_allowed and vocab_size):
        return UrlModel(0.0, counts.select("word", lit(0.0).alias("weight")))

    def log_likelihood(count_column: str, total: int) -> Column:
        return log((col(count_column) + smoothing) / (total + smoothing * vocab_size))

    weight = log_likelihood("bad", num_blocked_words) - log_likelihood(
        "good", num_allowed_words
    )
    prior = math.log(num_blocked / num_allowed)
    return UrlModel(prior, counts.select("word", weight.alias("weight")))


def _address_hash() -> Column:
    url = col("url")
    return unhex(sha1(concat(url_host(url), url_path(url)))).alias("address")


def _explode_words() -> Column:
    return explode(concat("host_words", "path_words")).alias("word")


def _score_addresses(addresses: DataFrame, model: UrlModel) -> DataFrame:
    words = addresses.select("address", _explode_words())
    # Sum as decimals so that the result does not depend on row order.
    weight_sum = (
        F.sum(col("weight").cast("decimal(12, 8)")).cast("double").alias("evidence")
    )
    scores = (
        lookup_join(words, model.weights, ["word"], "inner")
        .groupBy("address")
        .agg(weight_sum)
    )
    log_odds = (coalesce("evidence", lit(0.0)) + model.prior).alias("block_log_odds")
    return addresses.join(scores, "address", "left").select(
        *addresses.columns, log_odds
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``."""
    cases = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    ):
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        is_match = host_matches & col("path").startswith(rule.path)
        rule_name = lit(rule.host + rule.path).alias("name")
        cases.append(
            when(is_match, struct(rule_name, lit(rule.verdict).alias("verdict")))
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))
