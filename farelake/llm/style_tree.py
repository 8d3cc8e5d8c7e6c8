"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

Pages from the same host are merged into one tree, where elements with the same DOM position and
style share a node. Boilerplate has low entropy across a site's pages, both in presentation (a
node's children) and in content (its text). These subtrees are pruned from every page.

A site's pages are never collected into a single task. The tree is a distributed aggregation of
counts, and each page is joined with only its own low-importance nodes.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    least,
    length,
    lit,
    log,
    make_valid_utf8,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.llm.batches import iter_slices
from farelake.llm.columns import url_host, add_result_columns
from farelake.llm.dom import Element, Page, parse_page, stable_hash, select_subtrees
from farelake.operators.joins import lookup_join
from farelake.sources.scratch import materialize

# Observation kinds that a page emits for a node: an occurrence, a style, a text phrase, or the
# source HTML of that text.
_OCCURS, _STYLE, _PHRASE, _SOURCE = range(4)
_OBSERVATION_SCHEMA = """
    site long, node long, kind byte, feature long, chars int, link_chars int, branch array<long>,
    pages long
"""

# Split phrases on numbers so boilerplate is still detected when a date or counter changes.
_NUMBER = re.compile(r"([0-9]+)")


@dataclass(frozen=True)
class PruningConfig:
    """Node importance weights and the threshold below which nodes are pruned."""

    # Fraction of the importance of the site's main node (the one with the most distinct text).
    threshold: float = 0.4
    # Weight of a subtree's content score relative to the presentation score of its root.
    attenuation: float = 0.9
    # Importance multiplier for nodes marked up as boilerplate (menus, ads, comments, etc.) or as
    # outside the article. Entropy alone cannot distinguish these from the article if they differ
    # on every page or the site has only one page. Set to 1 to ignore markup hints.
    furniture_weight: float = 0.1


def extract_main_text(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Add ``text``, the main text extracted from each row's ``html``, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Plain paragraphs, headings, lists and tables inside a declared
    article are kept or pruned with that article, so passages quoted by many articles are preserved.

    Null HTML produces empty text, long pages are not truncated, and invalid UTF-8 bytes become
    replacement characters. Rows whose ``url`` has no host are treated as one site. Duplicate rows
    get identical results, and a site containing only duplicate pages keeps its text. Existing
    columns with the same names are overwritten.
    """
    tree_df = build_site_style_tree(pages, pruning)
    noise_nodes_df = tree_df.where(col("importance") < pruning.threshold).select(
        "site", "node"
    )
    page_noise_df = _collect_noise_nodes_by_page(
        pages, materialize(noise_nodes_df), pruning
    )

    @arrow_udf("string")
    def extract_text(html: pa.Array, noise_nodes: pa.Array) -> pa.Array:
        pairs = (
            (page.as_py(), nodes.as_py() or ())
            for page, nodes in zip(html, noise_nodes)
        )
        texts = [
            _extract_pruned_text(parse_page(page), set(nodes), pruning)
            for page, nodes in pairs
        ]
        return pa.array(texts, pa.string())

    keyed_df = pages.select(struct("*").alias("page"), _site_hash(), _source_hash())
    joined_df = lookup_join(keyed_df, page_noise_df, ["site", "source"])
    page_with_text = col("page").withField(
        "text", extract_text(_to_valid_utf8("page.html"), "noise")
    )
    extracted_df = joined_df.select(page_with_text.alias("page")).select("page.*")
    return add_result_columns(
        extracted_df, length("text").cast("long").alias("n_chars")
    )


def build_site_style_tree(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return one row per ``site`` (a hash of the host) and ``node`` whose subtree contains text.

    ``presentation`` is the entropy of the node's styles across the ``pages`` that contain it.
    ``content`` is one minus the entropy of the phrase distribution across those pages, averaged
    over the subtree; link text scores zero. Both range from 0 to 1, and are 1 for a single page.
    ``importance`` combines them using the weights in ``PruningConfig``.
    """
    node_stats_df = materialize(_compute_node_stats(pages))
    is_candidate = (col("volume") > 0) & ~col("is_furniture")
    main_node = F.max(
        when(is_candidate, struct(col("volume") * col("unlinked"), "novelty"))
    )
    site_stats_df = node_stats_df.groupBy("site").agg(
        main_node["novelty"].alias("main_novelty")
    )
    # Normalize by the main node's novelty so sites with duplicate pages keep their articles.
    novelty = least(try_divide("novelty", "main_novelty"), lit(1.0))
    # Avoid classifying a page with a unique layout as a template just because it was crawled twice.
    node_score = when(col("sources") > 1, novelty).otherwise(1.0) * col("unlinked")
    exploded_df = lookup_join(node_stats_df, site_stats_df, ["site"]).withColumn(
        "top", explode("branch")
    )

    def get_root_value(column: Column | str) -> Column:
        value = col(column) if isinstance(column, str) else column
        return F.max(when(col("top") == col("node"), value))

    subtree_stats_df = exploded_df.groupBy("site", "top").agg(
        get_root_value("pages").alias("pages"),
        get_root_value("is_furniture").alias("is_furniture"),
        get_root_value("presentation").alias("presentation"),
        try_divide(F.sum(node_score * col("volume")), F.sum("volume")).alias("content"),
    )
    content = col("content")
    combined_score = content + (1 - pruning.attenuation) * (
        coalesce("presentation", content) - content
    )
    weight = when(col("is_furniture"), pruning.furniture_weight).otherwise(1.0)
    return subtree_stats_df.where(isnotnull("content")).select(
        "site",
        col("top").alias("node"),
        "pages",
        "presentation",
        "content",
        F.round(weight * combined_score, 9).alias("importance"),
    )


def _site_hash() -> Column:
    return xxhash64(url_host(col("url"))).alias("site")


def _source_hash() -> Column:
    return xxhash64("html").alias("source")


def _to_valid_utf8(html_column: str) -> Column:
    return make_valid_utf8(coalesce(html_column, lit("")))


def _collect_noise_nodes_by_page(
    pages: DataFrame, noise_nodes_df: DataFrame, pruning: PruningConfig
) -> DataFrame:
    """Collect each page's nodes that appear in ``noise_nodes_df``, keyed by site and source.

    Pages without noise nodes are omitted. Each array is bounded by the size of its page, regardless
    of how many layouts the site has.
    """

    @arrow_udf("array<long>")
    def find_candidates(html: pa.Array) -> pa.Array:
        nodes = [
            _find_undecided_nodes(parse_page(page.as_py()), pruning) for page in html
        ]
        return pa.array(nodes, pa.list_(pa.int64()))

    nodes_df = pages.select(
        _site_hash(),
        _source_hash(),
        explode(find_candidates(_to_valid_utf8("html"))).alias("node"),
    )
    matched_df = lookup_join(
        materialize(nodes_df), noise_nodes_df, ["site", "node"], "inner"
    )
    return materialize(
        matched_df.groupBy("site", "source").agg(collect_set("node").alias("noise"))
    )


def _compute_node_stats(pages: DataFrame) -> DataFrame:
    """Compute page count, branch, entropies, distinct text volume and non-link ratio per site and node."""
    schema = StructType.fromDDL(_OBSERVATION_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def count_observations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["html"]):
                counts = Counter()
                for site, source, html in zip(*batch[row_slice].to_pydict().values()):
                    counts.update(_extract_observations(site, source, parse_page(html)))
                yield pa.record_batch(
                    [*zip(*counts), list(counts.values())], schema=arrow_schema
                )

    features_df = (
        pages.select(_site_hash(), _source_hash(), _to_valid_utf8("html").alias("html"))
        .mapInArrow(count_observations, schema)
        .groupBy("site", "node", "kind", "feature", "chars", "branch")
        .agg(F.sum("pages").alias("n"), F.max("link_chars").alias("link_chars"))
    )

    def sum_for_kind(kind: int, value: Column) -> Column:
        return F.sum(when(col("kind") == kind, value))

    def compute_diversity(kind: int, weight: Column, n_samples: Column) -> Column:
        """Score diversity from 0 (all samples have the same features) to 1 (no feature repeats)."""
        mean_log = sum_for_kind(kind, weight * log("n")) / sum_for_kind(kind, weight)
        return F.round(
            1 - when(n_samples > 1, mean_log / log(n_samples)).otherwise(mean_log), 9
        )

    n, chars = col("n"), col("chars")
    return features_df.groupBy("site", "node").agg(
        sum_for_kind(_OCCURS, n).alias("pages"),
        sum_for_kind(_SOURCE, lit(1)).alias("sources"),
        (
            2 * sum_for_kind(_OCCURS, n * col("feature")) > sum_for_kind(_OCCURS, n)
        ).alias("is_furniture"),
        F.max("branch").alias("branch"),
        compute_diversity(_STYLE, n, sum_for_kind(_STYLE, n)).alias("presentation"),
        compute_diversity(_PHRASE, n * chars, sum_for_kind(_OCCURS, n)).alias(
            "novelty"
        ),
        sum_for_kind(_PHRASE, chars).alias("volume"),
        (
            1
            - sum_for_kind(_PHRASE, n * col("link_chars"))
            / sum_for_kind(_PHRASE, n * chars)
        ).alias("unlinked"),
    )


def _extract_observations(site: int, source: int, page: Page) -> set[tuple]:
    """Return a page's style tree observations as tuples in ``_OBSERVATION_SCHEMA`` field order."""
    observations = set()
    element_by_node = {}
    phrase_sizes = {}
    boilerplate = select_subtrees(page, lambda element: element.looks_like_furniture)
    for element in page.elements:
        element_by_node.setdefault(element.node, element)
        if element.children:
            style_hash = stable_hash(str(element.children))
            observations.add((site, element.node, _STYLE, style_hash, 0, 0, None))
    for node, element in element_by_node.items():
        is_boilerplate = element in boilerplate or (
            element.is_beside_article and not element.children
        )
        observations.add(
            (site, node, _OCCURS, int(is_boilerplate), 0, 0, element.branch)
        )
    for element, text, link_chars in page.blocks:
        observations.add((site, element.node, _SOURCE, source, 0, 0, None))
        for phrase in filter(None, _NUMBER.split(text)):
            sizes = (len(phrase), len(phrase) * link_chars // len(text))
            phrase_sizes[site, element.node, _PHRASE, stable_hash(phrase)] = sizes
    return observations | {(*key, *sizes, None) for key, sizes in phrase_sizes.items()}


def _is_prunable(element: Element) -> bool:
    is_exempt = element.leads_to_article or (element.in_article and element.is_plain)
    return element.parent is not None and not is_exempt


def _find_pruned_by_markup(page: Page, pruning: PruningConfig) -> set[Element]:
    """Return elements whose markup puts them below the threshold even at maximum entropy."""
    if pruning.furniture_weight >= pruning.threshold:
        return set()
    boilerplate = select_subtrees(page, lambda element: element.looks_like_furniture)
    return boilerplate | {
        element for element in page.elements if element.is_beside_article
    }


def _find_undecided_nodes(page: Page, pruning: PruningConfig) -> list[int]:
    """Return the nodes whose importance scores affect the page's extracted text."""
    candidates = {block.element for block in page.blocks} - _find_pruned_by_markup(
        page, pruning
    )
    for element in reversed(page.elements[1:]):
        if element in candidates:
            candidates.add(element.parent)
    return sorted({element.node for element in candidates if _is_prunable(element)})


def _extract_pruned_text(
    page: Page, noise_nodes: set[int], pruning: PruningConfig
) -> str:
    pruned = select_subtrees(
        page, lambda element: element.node in noise_nodes and _is_prunable(element)
    )
    pruned |= _find_pruned_by_markup(page, pruning)
    return "\n".join(block.text for block in page.blocks if block.element not in pruned)
