"""Tests for word segmentation against brute force and URL classification on held-out synthetic sites."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, isnotnull, when

from farelake.llm import queries
from farelake.llm.sql import URL_RULE_VERDICTS
from farelake.llm.url_filter import (
    ALLOW,
    BLOCK,
    SMOOTHING,
    UrlRule,
    build_lexicon,
    classify_urls,
)
from farelake.llm.word_segmentation import Lexicon, split_name
from farelake.sources.readers import records_to_dataframe
from tests.compare import assert_same_rows, values
from tests.llm.corpus import run_corpus_sql, collect_sorted, pages

SPAM_WORDS = "casino poker jackpot bonus pills cheap lucky spins".split()
BENIGN_WORDS = "garden library museum recipes travel science school weather".split()
NEUTRAL_WORDS = "online best my world daily www com net page".split()


@pytest.fixture
def lexicon(spark):
    counts = [
        {"word": word, "count": 50}
        for word in SPAM_WORDS + BENIGN_WORDS + NEUTRAL_WORDS
    ]
    return Lexicon(records_to_dataframe(spark, counts, "word string, count long"), 5000)


def test_viterbi_finds_most_probable_segmentation():
    rng = random.Random(1)
    counts = {"".join(rng.choices("ab", k=rng.randint(1, 4))): n for n in range(1, 15)}

    def probability(words):
        return math.prod(counts.get(word, 10 ** -len(word)) / 100 for word in words)

    for name in (
        "".join(rng.choices("aabbc", k=size)) for size in [*range(1, 10)] * 10
    ):
        split_points = [
            c for n in range(len(name)) for c in combinations(range(1, len(name)), n)
        ]
        candidates = [
            [name[a:b] for a, b in pairwise([0, *points, len(name)])]
            for points in split_points
        ]
        actual = split_name(name, counts, 100)
        assert actual in candidates
        assert math.isclose(probability(actual), max(map(probability, candidates)))


@pytest.mark.usefixtures("both_plans")
def test_held_out_log_odds_match_naive_bayes(spark, lexicon):
    rng = random.Random(2)
    sites = {}
    for blocked in [True, False, False] * 100:
        topic_words = SPAM_WORDS if blocked else BENIGN_WORDS
        first, second, third = rng.sample(
            [*rng.sample(topic_words, 2), rng.choice(NEUTRAL_WORDS)], 3
        )
        words = [first, second, "com", third, "page"]
        sites[f"https://{first}{second}.com/{third.title()}Page/7"] = (words, blocked)
    train_urls = list(sites)[::2]
    test_urls = list(sites)[1::2]
    labels = [{"url": url, "blocked": sites[url][1]} for url in train_urls]
    train_df = records_to_dataframe(spark, labels, "url string, blocked boolean")
    test_df = pages(spark, [(url, None) for url in test_urls])

    word_counts = {True: Counter(), False: Counter()}
    for words, blocked in map(sites.get, train_urls):
        word_counts[blocked].update(words)
    vocabulary = {*word_counts[True], *word_counts[False]}

    def log_joint(words, blocked):
        total = word_counts[blocked].total() + SMOOTHING * len(vocabulary)
        likelihoods = [
            (word_counts[blocked][word] + SMOOTHING) / total
            for word in words
            if word in vocabulary
        ]
        return math.log(
            sum(sites[url][1] == blocked for url in train_urls) * math.prod(likelihoods)
        )

    for row in collect_sorted(classify_urls(test_df, lexicon, labelled=train_df)):
        words, blocked = sites[row["url"]]
        assert row["host_words"] + row["path_words"] == words
        log_odds = log_joint(words, True) - log_joint(words, False)
        assert row["block_log_odds"] == pytest.approx(log_odds, abs=1e-6)
        assert row["verdict"] == (BLOCK if blocked else ALLOW)


def test_learns_cooccurring_words_from_seed_words_without_labels(spark):
    names = [
        "luckyspinscasino",
        "pokerluckyspins",
        "spinsluckyslots",
    ] * 5 + BENIGN_WORDS * 4
    crawl = [
        (
            f"http://{name}.com/{i}",
            f"<p>{name}.com: lucky spins and {' '.join(BENIGN_WORDS)}",
        )
        for i, name in enumerate([*names, "luckyspins"])
    ]
    pages_df = pages(spark, crawl)
    predictions = collect_sorted(classify_urls(pages_df, build_lexicon(pages_df)))
    assert predictions[0]["host_words"] == ["lucky", "spins", "casino", "com"]
    assert [row["verdict"] for row in predictions] == [BLOCK] * 15 + [ALLOW] * 32 + [
        BLOCK
    ]


def test_url_edge_cases_and_rule_precedence(spark, lexicon):
    long_path = "/" + "gardenx" * 500 + "/a" * 3000
    expected = {
        None: ("", "", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "http://example.org": ("example.org", "", None, ALLOW),
        "http://example.org?to=/es/": ("example.org", "", None, ALLOW),
        "HTTP://É.Example.ORG/es/a#b?c": (
            "É.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "://com/de/x://a.org/\n": ("com", "/de/x://a.org/\n", "com/de/", BLOCK),
        "http://a.com/fr/": ("a.com", "/fr/", "com/fr/", BLOCK),
        f"http://10.0.0.1:80{long_path}": ("10.0.0.1:80", long_path, None, ALLOW),
    }
    rules = [*queries.URL_RULES, UrlRule(BLOCK, "com", "/fr/")]
    classified_df = classify_urls(
        pages(spark, [(url, None) for url in expected]), lexicon, rules
    )
    actual = values(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == list(expected.values())


def test_url_verdicts_apply_rules_then_fall_back_to_classifier(spark, source_dir):
    classified_df = queries.url_verdicts(spark, source_dir)
    rule_verdict = when(isnotnull("rule"), col("verdict")).alias("verdict")
    expected = run_corpus_sql(URL_RULE_VERDICTS, source_dir)
    assert_same_rows(
        classified_df.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
    is_spam_host = col("host").rlike("casino|bets|pills|adult|ads-|spam")
    model_verdicts_df = (
        classified_df.filter("rule IS NULL").select(is_spam_host, "verdict").distinct()
    )
    assert values(model_verdicts_df) == [(False, ALLOW), (True, BLOCK)]
