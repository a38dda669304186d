"""Extract the main text of web pages using a per-site style tree.

Implements Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The
:mod:`outlines <spotgrid.llm.outline>` of all pages of a host are merged into one tree. Template
elements have the same content and presentation on every page, while the main content varies in
both. Entropy measures this variation, both inside and outside an ``<article>``:

* A leaf's content importance is one minus the mean entropy of its text blocks across the site's
  pages, multiplied by the fraction of non-link text.
* A block within a varying leaf has low importance if it appears on most of the leaf's pages.
* An element's presentation importance is the entropy of its styles (its sequences of children).
* An element's composite importance is a weighted average of its own and its children's mean.

Low-importance branches are pruned from each page. Markup serves as a prior where entropy is not
enough. Comments and rotating ads vary as much as articles do, so elements marked as boilerplate are
down-weighted, and text outside the article is weighted against the article's varying text. A few
pages give little evidence, so article paragraphs get a prior that decays as the page count grows.

The tree is a table with one row per node, built by aggregation, so no task holds an entire site.
Pruning runs once per distinct layout. The HTML is parsed twice, which is cheaper than storing it.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from spotgrid.llm.arrays import iter_strings, split_text_batches
from spotgrid.llm.frames import StagingArea, broadcast_if_small, scratch_tables, staged
from spotgrid.llm.outline import Outline, Role
from spotgrid.llm.url_rules import url_host
from spotgrid.operators.tuning import join_skewed

# Weight of the children's importance for an element with one style; it decays with more styles.
ATTENUATION = 0.9
# Smoothing prior: the number of extra pages on which article text is assumed to differ.
PRIOR_PAGES = 2
# Importance multiplier for leaves that the markup identifies as boilerplate.
BOILERPLATE_WEIGHT = 0.2

# A skeleton is a page without its text. `declared` is the node's role from the markup, if any. A
# feature is a distinct text block of a leaf, and `prose` is its number of non-link characters.
_NODE_FIELDS = {
    "node": pa.int64(),
    "parent": pa.int32(),
    "style": pa.int64(),
    "declared": pa.int8(),
}
_FEATURE_FIELDS = {
    "node": pa.int64(),
    "feature": pa.int64(),
    "chars": pa.int32(),
    "prose": pa.int32(),
    "uses": pa.int32(),
    "is_label": pa.bool_(),
    "is_first": pa.bool_(),
}
_SKELETON_TYPE = pa.struct(
    {
        "site": pa.int64(),
        "layout": pa.int64(),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
        "features": pa.list_(pa.struct(_FEATURE_FIELDS)),
    }
)
_BLOCKS_TYPE = pa.list_(
    pa.struct({"leaf": pa.int32(), "key": pa.int64(), "text": pa.string()})
)


def extract_main_text(pages: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Return ``(page_id, url, text)`` for each input row of ``page_id``, ``url`` and ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by two newlines. Branches and blocks with importance below ``threshold`` are dropped. Content
    importance is relative to the site's most varied leaf, so a site of identical pages keeps its
    text. Headings and other labels repeat across articles, so they are scored with their leaf.

    Null or empty HTML yields empty text. Each page is parsed by a single task, regardless of size.
    A page without a host is treated as its own site. IDs do not affect the result, and a duplicate
    row counts as another page of its site.
    """
    if not 0 <= threshold <= 0.9:
        raise ValueError("The threshold must be from 0 to 0.9")
    html = F.col("html").cast("string")
    site = F.xxhash64(F.coalesce(F.nullif(url_host(F.col("url")), F.lit("")), html))
    pages = pages.select("page_id", "url", site.alias("site"), html.alias("text"))
    with scratch_tables(pages.sparkSession) as stage:
        parsed = pages.select("site", "text").mapInArrow(
            _build_skeletons, from_arrow_schema(_SKELETON_TYPE)
        )
        skeletons = stage(parsed)
        tree = build_style_tree(skeletons, threshold, stage)
        noise = staged(_find_noise_by_layout(skeletons, tree, threshold))

    def is_main_content(block: Column) -> Column:
        return ~F.get("noise", block["leaf"]) & ~F.array_contains(
            "template", block["key"]
        )

    schema = pages.select("page_id", "url").schema.add("layout", "long")
    blocks = pages.mapInArrow(
        _blocks, schema.add("blocks", from_arrow_type(_BLOCKS_TYPE))
    )
    noise = broadcast_if_small(
        noise, F.array_size("noise") + 8 * F.array_size("template")
    )
    text = F.array_join(F.filter("blocks", is_main_content)["text"], "\n\n")
    return blocks.join(noise, "layout").select("page_id", "url", text.alias("text"))


def build_style_tree(
    skeletons: DataFrame, threshold: float, stage: StagingArea
) -> DataFrame:
    """Merge the page skeletons of all sites into a table with one row per node.

    Each ``node`` has its number of ``styles`` and its ``presentation`` importance. Leaves also have
    ``content`` importance, mean ``size`` in characters, and the keys of their ``template`` blocks.
    Template blocks appear on most of a leaf's pages, so the list stays about one page's worth.
    """
    entropy = "1 - coalesce(try_divide(sum(pages * ln(pages)) / sum(pages), ln(sum(pages))), 0)"
    nodes = stage(
        skeletons.select(F.inline("nodes"))
        .groupBy("node", "declared", "style")
        .agg(F.count("*").alias("pages"))
        .groupBy("node", "declared")
        .agg(
            F.count("*").alias("styles"),
            F.sum("pages").alias("node_pages"),
            F.expr(entropy).alias("presentation"),
        )
    )
    features = stage(
        skeletons.select("site", F.inline("features"))
        .groupBy("site", "node", "feature", "chars")
        .agg(
            F.count("*").alias("leaf_pages"),
            F.count_if("is_first").alias("first_on"),
            F.sum("uses").alias("uses"),
            F.avg("prose").alias("prose"),
            F.bool_or("is_label").alias("is_label"),
        )
    )
    leaves = stage(_aggregate_leaves(features).join(nodes, "node"))
    # A block's page count is the exponential of its entropy. Scale the prior by the leaf's typical
    # count, because on a site of duplicate pages every block repeats that often.
    importance = F.expr(
        f"1 - leaf_pages / (node_pages + {PRIOR_PAGES} * exp(log_pages))"
    )
    templates = (
        features.where("leaf_pages > 1 AND NOT is_label")
        .join(leaves, "node")
        .where(importance < threshold)
        .groupBy("node")
        .agg(F.expr("collect_list(node ^ feature) AS template"))
    )
    return (
        nodes.select("node", "styles", "presentation")
        .join(_compute_content_importance(leaves, skeletons), "node", "left")
        .join(templates, "node", "left")
    )


def _aggregate_leaves(features: DataFrame) -> DataFrame:
    """Aggregate features by leaf, including the mean log of its blocks' site-wide page counts."""
    page_counts = features.groupBy("feature").agg(F.sum("first_on").alias("pages"))
    return (
        join_skewed(features, page_counts.where("pages > 1"), "feature", "left")
        .groupBy("site", "node")
        .agg(
            F.expr("sum(chars * ln(coalesce(pages, 1))) / sum(chars) AS log_pages"),
            F.expr("sum(prose) / sum(chars) AS prose"),
            F.expr("sum(chars * uses) AS all_chars"),
        )
    )


def _compute_content_importance(leaves: DataFrame, skeletons: DataFrame) -> DataFrame:
    """Return ``(node, content, size)`` for each leaf.

    A block that appears on ``n`` of ``m`` pages has entropy ``ln n / ln m``.
    """
    is_prose = (F.col("prose") > 0.5) & ~F.col("declared").eqNullSafe(
        Role.FURNITURE.value
    )
    min_log_pages = F.min(F.when(is_prose, F.col("log_pages"))).alias("least")
    site_stats = (
        skeletons.groupBy("site")
        .agg(F.count("*").alias("pages"), F.ln(F.count("*")).alias("most"))
        .join(leaves.groupBy("site").agg(min_log_pages), "site")
    )
    diversity = F.expr(
        "if(most - least > 1e-9, least((most - log_pages) / (most - least), 1), 1)"
    )
    other_pages = F.col("pages") - 1
    smoothed = (other_pages * diversity + PRIOR_PAGES) / (other_pages + PRIOR_PAGES)
    diversity = F.when(F.col("declared") == Role.ARTICLE.value, smoothed).otherwise(
        diversity
    )
    return join_skewed(leaves, site_stats, "site").select(
        "node",
        (diversity * F.col("prose")).alias("content"),
        F.expr("all_chars / node_pages size"),
    )


def _find_noise_by_layout(
    skeletons: DataFrame, tree: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(layout, noise, template)``: the nodes and blocks to remove from each layout."""
    layouts = skeletons.select("layout", "nodes").dropDuplicates(["layout"])
    layout_nodes = layouts.select("layout", F.posexplode("nodes").alias("place", "own"))
    node = F.struct(
        "place", "parent", "declared", "styles", "presentation", "content", "size"
    )
    return (
        join_skewed(layout_nodes.select("layout", "place", "own.*"), tree, "node")
        .groupBy("layout")
        .agg(
            F.sort_array(F.collect_list(node)).alias("nodes"),
            F.flatten(F.collect_list("template")).alias("template"),
        )
        .select(
            "layout", _prune_nodes(F.col("nodes"), threshold).alias("noise"), "template"
        )
    )


def _prune_nodes(nodes: Column, threshold: float) -> Column:
    @F.arrow_udf("array<boolean>")
    def flag_noise(layouts: pa.Array) -> pa.Array:
        noise_masks = [
            flag_noisy_nodes(layout.as_py(), threshold) for layout in layouts
        ]
        return pa.array(noise_masks, pa.list_(pa.bool_()))

    return flag_noise(nodes)


def flag_noisy_nodes(nodes: list[dict], threshold: float) -> list[bool]:
    """Flag the nodes of one layout that belong to a branch with low composite importance.

    ``nodes`` must list parents before children. Children are weighted by text size, and boilerplate
    does not lower the importance of its container. Ancestors of the leaf with the most important
    text are always kept, no matter how much template content they also contain.
    """
    importance = _compute_leaf_importance(nodes)
    sizes = [node["size"] or 0.0 for node in nodes]
    weighted_sums = [0.0] * len(nodes)
    main_leaf, main_weight = 0, 0.0
    for index, node in reversed(list(enumerate(nodes))[1:]):
        if node["content"] is not None:
            weight = importance[index] * sizes[index]
            if importance[index] >= threshold and weight >= main_weight:
                main_leaf, main_weight = index, weight
        elif sizes[index]:
            child_weight = ATTENUATION ** node["styles"]
            child_mean = weighted_sums[index] / sizes[index]
            importance[index] = (1 - child_weight) * node[
                "presentation"
            ] + child_weight * child_mean
        parent = node["parent"]
        if (
            node["declared"] != Role.FURNITURE
            or nodes[parent]["declared"] == Role.FURNITURE
        ):
            sizes[parent] += sizes[index]
            weighted_sums[parent] += sizes[index] * importance[index]
    while main_leaf > 0:
        importance[main_leaf], main_leaf = 1.0, nodes[main_leaf]["parent"]
    is_noise = [False] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        is_noise[index] = is_noise[node["parent"]] or importance[index] < threshold
    return is_noise


def _compute_leaf_importance(nodes: list[dict]) -> list[float]:
    """Return the role-weighted content importance of each node, or zero for non-leaf nodes."""
    importance = [node["content"] or 0.0 for node in nodes]
    weighted_sizes = [
        content * (node["size"] or 0.0) for content, node in zip(importance, nodes)
    ]
    in_article = [node["declared"] in (None, Role.ARTICLE) for node in nodes]
    article_size = sum(
        size for size, is_included in zip(weighted_sizes, in_article) if is_included
    )
    for index, node in enumerate(nodes):
        if node["declared"] == Role.FURNITURE:
            importance[index] *= BOILERPLATE_WEIGHT
        elif node["declared"] == Role.BESIDE and article_size:
            importance[index] *= weighted_sizes[index] / (
                weighted_sizes[index] + article_size
            )
    return importance


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed % 2**64) - 2**63


def _assign_node_keys(outline: Outline, site: int) -> tuple[int, list[tuple]]:
    """Return a page's layout hash and its nodes, with their keys in the site's style tree.

    Nodes share a key if they have the same parent key, role and style, and the same position among
    the same number of siblings with that style.
    """
    keys, nodes = [site] * len(outline.nodes), []
    for index, node in enumerate(outline.nodes):
        styles = [outline.nodes[child].style for child in node.children or ()]
        if styles:
            totals = Counter(styles)
            seen = dict.fromkeys(styles, 0)
            for child, style in zip(node.children, styles):
                seen[style] += 1
                path_segment = (
                    f"{style} {seen[style]}/{totals[style]} {outline.nodes[child].role}"
                )
                keys[child] = _hash(path_segment, keys[index])
        nodes.append(
            (keys[index], node.parent, _hash(" ".join(styles), len(styles)), node.role)
        )
    return _hash(repr(keys), site), nodes


def _build_skeletons(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse pages into skeletons, replacing their text with hashes."""
    for batch in split_text_batches(batches):
        skeletons = []
        for site, outline in zip(
            batch["site"].to_pylist(), map(Outline, iter_strings(batch["text"]))
        ):
            layout, nodes = _assign_node_keys(outline, site)
            block_counts = Counter(block[:2] for block in outline.blocks)
            features = []
            seen = set()
            for leaf, text, link_chars, is_label in outline.blocks:
                if count := block_counts.pop((leaf, text), 0):
                    stats = (len(text), len(text) - link_chars, count)
                    is_first = text not in seen
                    features.append(
                        (nodes[leaf][0], _hash(text, site), *stats, is_label, is_first)
                    )
                    seen.add(text)
            skeletons.append((site, layout, nodes, features))
        yield pa.RecordBatch.from_struct_array(pa.array(skeletons, _SKELETON_TYPE))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse pages into their layout hash and text blocks."""
    for batch in split_text_batches(batches):
        layouts, page_blocks = [], []
        for site, outline in zip(
            batch["site"].to_pylist(), map(Outline, iter_strings(batch["text"]))
        ):
            layout, nodes = _assign_node_keys(outline, site)
            blocks = (block[:2] for block in outline.blocks)
            page_blocks.append(
                [
                    (leaf, nodes[leaf][0] ^ _hash(text, site), text)
                    for leaf, text in blocks
                ]
            )
            layouts.append(layout)
        with_layout = batch.select(["page_id", "url"]).append_column(
            "layout", pa.array(layouts)
        )
        yield with_layout.append_column("blocks", pa.array(page_blocks, _BLOCKS_TYPE))
