"""Main-text extraction (boilerplate removal) using a site style tree.

The pages of a host are merged into one tree, stored with one row per node. Repeated elements are treated as
template and varying ones as content, so a node's importance combines two entropy scores, each normalized to [0, 1]:

- presentation: the entropy of the node's styles (sequences of children) across pages;
- content: one minus the entropy of each text block's distribution over pages, as a length-weighted average.

A branch's importance is the mean over its nodes, and low-importance branches are pruned from every page.
Repetition can't detect reader comments, rotating adverts or the menus of a single-page host. To handle those, a
node's importance is also zero where the page's markup identifies it as boilerplate. Paragraphs that the markup
identifies as article content are always kept.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoregap.llm.markup import outline
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.staging import stage

_NODE_KEY_EXPRS = {"site": "path[0]", "node": "element_at(path, -1)"}

# A page's layout: the distinct nodes on the paths to blocks that the markup leaves unclassified.
_LAYOUT_EXPR = (
    "array_distinct(flatten(filter(blocks, block -> block.furniture IS NULL).path))"
)


@dataclass(frozen=True)
class PruningConfig:
    """Thresholds for pruning a branch.

    Its importance must be below `threshold` times that of the site's node with the most importance-weighted text.
    Node weights decay by `attenuation` per level of depth. Text in the branch's important nodes must not exceed a
    `tolerance` fraction of either the branch's text or an average article.
    """

    threshold: float = 0.4
    attenuation: float = 0.9
    tolerance: float = 0.1


def outline_pages(pages: DataFrame) -> DataFrame:
    """Parse each page once and return its `page_id`, `url`, text `blocks` and `styles`."""
    host = F.lower(F.regexp_extract("url", "://([^/?#]*)", 1))
    site = F.coalesce(
        F.nullif(host, F.lit("")),
        F.concat(F.lit("/"), F.hex(F.xxhash64("page_id", "html"))),
    )
    parsed = pages.select("page_id", "url", outline(site, "html").alias("page"))
    return stage(parsed.select("page_id", "url", "page.*")).frame


def build_site_style_tree(outlines: DataFrame, template_pages: int = 32) -> DataFrame:
    """Compute `path`, `pages`, `characters`, `presentation`, `content` and `importance` per `site` and `node`.

    A block reaches the maximum entropy of 1 if it appears on all pages of its host, or on `template_pages` of them.
    Identical styles and blocks are pre-aggregated, so even a very large host is distributed across all tasks.
    """
    styles = with_columns(outlines.selectExpr("inline(styles)"), **_NODE_KEY_EXPRS)
    usage = aggregate(styles, ["site", "node", "path", "style"], pages="count(*)")
    style_stats = stage(
        aggregate(
            usage,
            ["site", "node", "path"],
            pages="sum(pages)",
            alike="sum(pages * ln(pages))",
        )
    )

    blocks = with_columns(
        outlines.selectExpr("inline(array_distinct(blocks))"), **_NODE_KEY_EXPRS
    )
    features = project(
        blocks, "node", "furniture", feature="xxhash64(text)", size="length(text)"
    )
    count_exprs = {"pages": "count(*)", "unmarked": "count_if(furniture IS NOT TRUE)"}
    feature_counts = aggregate(features, ["node", "feature", "size"], **count_exprs)
    content_stats = aggregate(
        feature_counts,
        ["node"],
        characters="sum(size * pages)",
        unmarked="sum(size * unmarked) / sum(size * pages)",
        repetition=f"sum(size * pages * ln(least(pages, {template_pages}))) / sum(size * pages)",
    )

    sites = stage(
        project(style_stats.frame.filter("node = site"), "site", site_pages="pages")
    )
    nodes = with_columns(
        style_stats.frame.join(sites.for_join(), "site").join(
            content_stats, "node", "left"
        ),
        presentation="coalesce(try_divide(ln(pages) - alike / pages, ln(site_pages)), 1)",
        content=f"greatest(1 - coalesce(try_divide(repetition, ln(least(site_pages, {template_pages}))), 0), 0)",
    )
    importance = "round(unmarked * (1 - (1 - presentation) * (1 - content)), 9)"
    return with_columns(nodes, importance=importance).drop(
        "alike", "unmarked", "repetition"
    )


def find_noisy_branches(
    tree: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return the `site` and root node (`branch`) of each low-importance branch that occurs on more than one page."""
    nodes = stage(tree.filter("characters > 0")).frame
    reference_importance = "max(struct(importance * characters, importance)).importance"
    cutoffs = stage(
        aggregate(nodes, ["site"], bar=f"{config.threshold}D * {reference_importance}")
    )
    classified = with_columns(
        nodes.join(cutoffs.for_join(), "site"),
        important="if(importance >= bar, characters, 0)",
    )
    branch_nodes = classified.selectExpr(
        "*", "posexplode(reverse(path)) AS (levels, branch)"
    )
    weight = f"characters * pow({config.attenuation}D, levels)"
    branches = aggregate(
        branch_nodes,
        ["site", "branch", "bar"],
        pages="max(pages)",
        importance=f"sum({weight} * importance) / sum({weight})",
        important_share="sum(important) / sum(characters)",
        important_per_page="sum(important) / max(pages)",
        article="sum(important / site_pages)",
    )
    branch_stats = stage(
        branches.filter("pages > 1 AND importance < bar OR branch = site")
    ).frame
    candidates = branch_stats.filter(
        f"branch != site AND important_share <= {config.tolerance}"
    ).drop("article")
    noisy = candidates.join(
        branch_stats.filter("branch = site").select("site", "article"), "site"
    )
    return noisy.filter(f"important_per_page <= {config.tolerance} * article").select(
        "site", "branch"
    )


def with_page_branches(outlines: DataFrame, branches: DataFrame) -> DataFrame:
    """Add a column listing the `branches` that contain each page's unclassified blocks, or null if there are none.

    Branches are collected once per layout, so list size is bounded by the page, however many branches its host has.
    """
    pages = with_columns(outlines, layout=f"xxhash64({_LAYOUT_EXPR})")
    nodes = project(pages, "layout", branch=f"explode({_LAYOUT_EXPR})").distinct()
    matched_nodes = nodes.join(
        stage(branches.select("branch")).for_join(), "branch", "left_semi"
    )
    layouts = stage(
        aggregate(matched_nodes, ["layout"], branches="collect_list(branch)")
    )
    return pages.join(layouts.for_join(), "layout", "left").drop("layout")


def extract_main_text(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return each row's `page_id`, `url`, the main `text` of its full `html`, and `n_chars` (length in code points).

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in page order.
    Null or empty HTML yields empty text. A page without a host is treated as its own site. Duplicate rows are
    preserved, and if all of a site's pages are identical, only boilerplate flagged by the markup is removed. Other
    columns are ignored, and empty input yields an empty result.
    """
    outlines = outline_pages(pages)
    annotated = with_page_branches(
        outlines, find_noisy_branches(build_site_style_tree(outlines), config)
    )
    main_blocks = "filter(blocks, block -> NOT coalesce(block.furniture, arrays_overlap(block.path, branches), false))"
    texts = project(
        annotated, "page_id", "url", text=f"array_join({main_blocks}.text, ' ')"
    )
    return with_columns(texts, n_chars="bigint(length(text))")
