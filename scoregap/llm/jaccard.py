"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Shingles are sorted globally, rarest first, and pivots split that order into fragments. Each document is split into
one segment per fragment. The overlap of two documents is counted per fragment and summed per pair, so a long
document is never shuffled whole for each of its candidate pairs.

Candidate pairs are pruned by filters that produce no false negatives:

- exact duplicates are collapsed into one representative;
- a document with too many shingles unique to it cannot meet the threshold with any other;
- similar documents must share one of their rarest shingles, with enough remaining after it in both (prefix and
  positional filtering).

Shingles are compared by a 58-bit hash, and texts by a 128-bit hash.
"""

import json
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from scoregap.functions.text import quoted
from scoregap.llm.components import connected_components
from scoregap.llm.hot_keys import aggregate_for_skew_join
from scoregap.llm.shingles import count_shared_shingles, shingle_set
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.staging import StagedTable, stage

# Global sort key for shingles: log-scaled document frequency, then hash.
_SHINGLE_RANK_EXPR = (
    "shiftleft(bigint(ceil(log2(holders))) - 32, 58) + shiftrightunsigned(shingle, 6)"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their sets of `width`-word shingles have a Jaccard similarity of at least `percent`."""

    width: int = 5
    percent: int = 75
    fragments: int = 8

    def __post_init__(self):
        if not (self.width > 0 and 0 < self.percent <= 100 and self.fragments > 0):
            raise ValueError(
                "width and fragments must be positive, and percent from 1 to 100"
            )

    def reached(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for whether sets with the given overlap and sizes meet the similarity threshold."""
        return f"({overlap}) * {100 + self.percent}L >= {self.percent}L * ({size} + {other_size})"


@dataclass(frozen=True)
class ShingleIndex:
    """A corpus indexed for the similarity join.

    `members` holds every `doc_id` with its `n_shingles` and `original_id`, the lowest id with the same text.
    `ordered` holds the shared shingles of candidate originals as sorted `ranks`, which `pivots` split into fragments.
    `meetings` is the prefix index: the documents that share each rare shingle, with their `size` and the number of
    shingles remaining from that position (`left`).
    """

    similarity: SimilarityConfig
    members: DataFrame
    ordered: StagedTable
    pivots: list[int]
    meetings: StagedTable

    def _segments(self, pairs: StagedTable, id_col: str) -> DataFrame:
        doc_ids = pairs.for_join(project(pairs.frame, doc_id=id_col).distinct())
        bounds = pairwise([-(2**63), *self.pivots, 2**63 - 1])
        segments_sql = ", ".join(
            f"filter(ranks, rank -> rank >= {low}L AND rank < {high}L)"
            for low, high in bounds
        )
        documents = self.ordered.frame.join(doc_ids, "doc_id", "left_semi")
        explode_expr = (
            f"posexplode(array({segments_sql})) AS (fragment, {id_col}_ranks)"
        )
        return documents.selectExpr(
            f"doc_id AS {id_col}", f"size AS {id_col}_size", explode_expr
        ).filter(f"size({id_col}_ranks) > 0")

    def _count_overlaps(self, candidates: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and return the pairs that meet the threshold."""
        pairs = stage(candidates.distinct())
        segments = pairs.frame.join(self._segments(pairs, "doc_id"), "doc_id")
        segment_pairs = segments.join(
            self._segments(pairs, "other_id"), ["other_id", "fragment"]
        )
        keys = [*candidates.columns, "doc_id_size", "other_id_size"]
        overlaps = aggregate(
            segment_pairs,
            keys,
            overlap="sum(size(array_intersect(doc_id_ranks, other_id_ranks)))",
        )
        matches = overlaps.filter(
            self.similarity.reached("overlap", "doc_id_size", "other_id_size")
        )
        return project(
            matches,
            *candidates.columns,
            "overlap",
            union_size="doc_id_size + other_id_size - overlap",
        )

    def _candidates_between(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs whose documents differ in `group_id`. `other_id` has the smaller shingle set.

        Documents are first joined to per-group bounds, so pairs within a group are never generated.
        """
        meets_threshold = self.similarity.reached
        smaller_side = project(
            postings.filter(meets_threshold("left", "size", "size")),
            "rank",
            other_group="group_id",
            other_id="doc_id",
            other_size="size",
            other_left="left",
        )
        group_bounds = aggregate_for_skew_join(
            smaller_side,
            ["rank", "other_group"],
            least="min(other_size)",
            most="max(other_left)",
        )
        candidates = postings.join(group_bounds, "rank").filter(
            f"group_id != other_group AND least <= size AND {meets_threshold('least(left, most)', 'size', 'least')}"
        )
        return candidates.join(smaller_side, ["rank", "other_group"]).filter(
            "(other_size < size OR other_size = size AND other_id < doc_id) AND "
            + meets_threshold("least(left, other_left)", "size", "other_size")
        )

    def links(self) -> DataFrame:
        """Return each matching pair of distinct texts once, as `doc_id`, `other_id`, `overlap` and `union_size`.

        Ids refer to originals; see `members` for their exact duplicates. A near-duplicate cluster produces one row
        per pair, so prefer `classes` unless you need the pairs themselves.
        """
        candidates = self._candidates_between(
            with_columns(self.meetings.frame, group_id="doc_id")
        )
        return self._count_overlaps(candidates.select("doc_id", "other_id"))

    def classes(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id`, the lowest id in its connected component.

        Each document is first compared with the hubs of its rare shingles, which connects a near-duplicate cluster
        with one comparison per member. All remaining candidate pairs that could merge two clusters are then compared.
        """
        postings = self.meetings.frame
        hub_filter = self.similarity.reached(
            "least(left, hub_left)", "size", "hub_size"
        )
        hub_pairs = project(
            postings.filter(f"doc_id != hub_doc_id AND {hub_filter}"),
            "doc_id",
            other_id="hub_doc_id",
        )
        groups = connected_components(
            self._count_overlaps(hub_pairs).select("doc_id", "other_id")
        )
        candidates = self._candidates_between(
            _with_component(postings, "doc_id", groups, "group_id")
        )
        cross_group_edges = self._count_overlaps(
            candidates.select("doc_id", "other_id", "group_id", "other_group")
        )
        merged = connected_components(
            cross_group_edges.select("group_id", "other_group")
        )
        labelled = _with_component(
            _with_component(self.members, "original_id", groups, "group_id"),
            "group_id",
            merged,
            "component_id",
        )
        return labelled.select("doc_id", "n_shingles", "component_id")


def _with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component id of `node_col` as `output_col`, defaulting to the node's own id."""
    joined = df.join(
        project(components, **{node_col: "node", output_col: "component_id"}),
        node_col,
        "left",
    )
    return with_columns(joined, **{output_col: f"coalesce({output_col}, {node_col})"})


def _find_exact_duplicates(documents: DataFrame) -> tuple[StagedTable, int]:
    """Return `doc_id` and `original_id` for exact duplicates of a lower id, and the total size of all texts in bytes."""
    hash_exprs = {"digest": "xxhash64(1, text)", "check": "xxhash64(2, text)"}
    hashes = stage(
        project(documents, "doc_id", **hash_exprs, bytes="octet_length(text)"),
        bytes="coalesce(sum(bytes), 0)",
    )
    originals = aggregate_for_skew_join(
        hashes.frame, [*hash_exprs], original_id="min(doc_id)", last_id="max(doc_id)"
    )
    joined = hashes.frame.join(originals.filter("original_id < last_id"), [*hash_exprs])
    duplicates = stage(
        joined.filter("doc_id > original_id").select("doc_id", "original_id").distinct()
    )
    hashes.release()
    return duplicates, hashes.measures["bytes"]


def _rank_shingles(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[StagedTable, list[int]]:
    """Return each document's `size` and sorted shared-shingle `ranks`, and pivots that partition the ranks evenly."""
    shingle_sets = stage(
        documents.select("doc_id", shingle_set("text", config.width).alias("shingles"))
    )
    postings = project(
        shingle_sets.frame, "doc_id", size="size(shingles)", shingle="explode(shingles)"
    )
    frequencies = aggregate_for_skew_join(
        postings, ["shingle"], holders="count(*)"
    ).filter("holders > 1")
    ranked = project(
        postings.join(frequencies, "shingle"), "doc_id", "size", rank=_SHINGLE_RANK_EXPR
    ).repartition("doc_id")
    rank_lists = aggregate(
        ranked,
        ["doc_id", "size"],
        ranks="sort_array(array_distinct(collect_list(rank)))",
    )
    quantiles = ", ".join(
        f"{fragment / config.fragments}D" for fragment in range(config.fragments)
    )
    ordered = stage(
        rank_lists.filter(f"size(ranks) * 100L >= size * {config.percent}L"),
        pivots=f"to_json(approx_percentile(ranks[pmod(hash(doc_id), size(ranks))], array({quantiles}), 100))",
    )
    shingle_sets.release()
    return ordered, sorted(set(json.loads(ordered.measures["pivots"] or "[]")[1:]))


def _build_prefix_index(ordered: DataFrame, config: SimilarityConfig) -> StagedTable:
    """Index documents by their prefix: the shingles ranked early enough to be the first one shared with a match.

    Among shingles with identical posting lists, only the first is kept. Each is assigned a hub: the document in its
    posting list with the fewest rarer shingles, which is the most likely to be similar to the others.
    """
    prefix_expr = f"slice(ranks, 1, int(size(ranks) - (size * {config.percent}L + 99) DIV 100 + 1))"
    prefixes = ordered.selectExpr(
        "doc_id",
        "size",
        "size(ranks) AS shared",
        f"posexplode({prefix_expr}) AS (place, rank)",
    )
    postings = project(prefixes, "rank", "doc_id", "size", left="shared - place")
    hub_sort_key = "shiftleft(bigint(size - left), 32) + hash(doc_id)"
    hub_exprs = {
        f"hub_{name}": f"min_by({name}, {hub_sort_key})"
        for name in ("doc_id", "size", "left")
    }
    shingles = aggregate(
        postings,
        ["rank"],
        holders="count(*)",
        company="bit_xor(xxhash64(doc_id))",
        **hub_exprs,
    )
    min_rank_exprs = {name: f"min_by({name}, rank)" for name in ("rank", *hub_exprs)}
    deduplicated = aggregate(
        shingles.filter("holders > 1"), ["company", "holders"], **min_rank_exprs
    )
    return stage(postings.join(deduplicated.select(*min_rank_exprs), "rank"))


def build_shingle_index(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> ShingleIndex:
    """Index documents with an integer `doc_id` and a `text` column for use with `links` or `classes`.

    Texts are never truncated. A text that is null or has no words has no shingles and matches nothing, not even an
    identical text. The `percent` threshold is inclusive. Each id must identify one text; duplicate rows count once.
    Rows with a null id and all other columns are ignored. Empty input returns empty results.
    """
    documents = project(documents, doc_id="bigint(doc_id)", text="string(text)").filter(
        "doc_id IS NOT NULL"
    )
    duplicates, text_bytes = _find_exact_duplicates(documents)
    originals = documents.join(duplicates.for_join(), "doc_id", "left_anti")
    shingle_counts = stage(
        count_shared_shingles(originals, config.width, text_bytes)
    ).frame
    candidate_ids = shingle_counts.filter(
        f"n_shingles > 0 AND n_shared * 100 >= n_shingles * {config.percent}"
    ).select("doc_id")
    ordered, pivots = _rank_shingles(
        documents.join(stage(candidate_ids).for_join(), "doc_id", "left_semi"), config
    )
    original_members = project(
        shingle_counts, "doc_id", "n_shingles", original_id="doc_id"
    )
    duplicate_members = duplicates.frame.join(
        original_members.drop("doc_id"), "original_id"
    )
    members = original_members.unionByName(
        with_columns(
            duplicate_members, original_id="if(n_shingles = 0, doc_id, original_id)"
        )
    )
    return ShingleIndex(
        config, members, ordered, pivots, _build_prefix_index(ordered.frame, config)
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, for the lowest id in each cluster. Rows with a null id are retained."""
    clusters = build_shingle_index(documents, config).classes()
    near_duplicate_ids = stage(
        clusters.filter("doc_id != component_id").select("doc_id")
    )
    deduplicated = documents.join(near_duplicate_ids.for_join(), "doc_id", "left_anti")
    repeated_ids = stage(
        aggregate(documents, ["doc_id"], rows="count(doc_id)")
        .filter("rows > 1")
        .select("doc_id")
    )
    if repeated_ids.rows:
        unique_rows, repeated_rows = (
            deduplicated.join(repeated_ids.for_join(), "doc_id", how)
            for how in ("left_anti", "left_semi")
        )
        deduplicated = unique_rows.unionByName(repeated_rows.dropDuplicates(["doc_id"]))
    return deduplicated.select(*map(quoted, documents.columns))
