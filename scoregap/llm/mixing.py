"""Mix sources to target weights using capped water-filling.

The plan has one row per source, and a document's copy count is derived from that row and a seeded hash of its id.
Texts are therefore never sorted or grouped, and the mix is deterministic regardless of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoregap.functions.text import quoted
from scoregap.llm.numbering import with_global_row_number
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.staging import stage

# Null-safe join key: documents with a null source are treated as a separate source.
_SOURCE_KEY = "coalesce(concat('=', source), '')"


@dataclass(frozen=True)
class MixingConfig:
    """Settings for a mix of `scale` times the corpus word count, repeating each source at most `max_epochs` times.

    A source's fractional epoch is sampled from buckets of about `bucket_rows` documents.
    """

    max_epochs: float = 3.0
    scale: float = 1.0
    seed: int = 0
    bucket_rows: int = 2048


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size`, the number of words split on ASCII whitespace (0 for null text)."""
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    )
    return stage(
        documents.select("doc_id", "source", word_count.cast("long").alias("size"))
    ).frame


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with nulls last."""
    order = F.asc_nulls_last("source")
    sources = with_global_row_number(
        sizes.select("source")
        .distinct()
        .repartitionByRange(order)
        .sortWithinPartitions(order)
    )
    weight_literals = ", ".join(f"{float(weight)}D" for weight in cycle)
    return project(
        sources,
        "source",
        weight=f"array({weight_literals})[int(number % {len(cycle)})]",
    )


def _allocate_budget(sources: DataFrame, budget: float) -> str:
    """Return a SQL expression for each source's target: its weight times a common level, limited to its `cap`.

    Sources above their cap are clamped, and the level is raised to redistribute the excess to the others by weight.
    This repeats until no further source exceeds its cap. If all are clamped, the mix is smaller than the budget.
    """
    level = 0.0
    while True:
        is_capped = f"weight * {level}D >= cap"
        sum_exprs = (
            f"sum(if({is_capped}, cap, 0D))",
            f"sum(if({is_capped}, 0D, weight))",
        )
        capped_words, uncapped_weight = sources.selectExpr(*sum_exprs).first()
        if (
            not uncapped_weight
            or (next_level := (budget - capped_words) / uncapped_weight) <= level
        ):
            return f"least(weight * {level}D, cap)"
        level = next_level


def _sample_to_quota(bucket: pd.DataFrame) -> pd.DataFrame:
    """Greedily fill the quota in hash order, then add the smallest skipped document if that reduces the error."""
    remaining = bucket.missing.iloc[0]
    selected = []
    skipped = []
    for sample_hash, size in bucket.groupby("draw")["size"].sum().items():
        if size <= remaining:
            selected.append(sample_hash)
            remaining -= size
        else:
            skipped.append((size, sample_hash))
    if skipped and min(skipped)[0] < 2 * remaining:
        selected.append(min(skipped)[1])
    return bucket[["source_key", "bucket"]].head(1).assign(chosen=[selected])


@dataclass(frozen=True)
class MixPlan:
    """A plan with one row per source: `source_size`, `target`, full `epochs` and which documents get an extra copy."""

    sources: DataFrame
    seed: int

    def _with_copies(self, documents: DataFrame) -> DataFrame:
        document_struct = f"struct({', '.join(map(quoted, documents.columns))})"
        keyed = project(
            documents,
            document=document_struct,
            source_key=_SOURCE_KEY,
            draw=_sampling_hash(self.seed),
        )
        bucket = "pmod(draw, buckets)"
        has_extra_copy = f"{bucket} < last_bucket OR {bucket} = last_bucket AND array_contains(chosen, draw)"
        return with_columns(
            keyed.join(self.sources, "source_key"),
            copies=f"epochs + if({has_extra_copy}, 1, 0)",
        )

    def report(self, sizes: DataFrame) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken`, `copies` and `source` for each document."""
        planned = self._with_copies(sizes)
        columns = (
            "document.doc_id",
            "document.size",
            "source_size",
            "target",
            "document.size * copies AS taken",
        )
        return project(planned, *columns, "copies", "document.source")

    def apply(self, documents: DataFrame) -> DataFrame:
        """Repeat each document by its planned copy count, preserving all columns."""
        repeated = project(
            self._with_copies(documents),
            "document",
            copy="explode(array_repeat(0, int(copies)))",
        )
        return repeated.select("document.*")


def _sampling_hash(seed: int) -> str:
    return f"xxhash64({seed}L, doc_id)"


def plan_mix(
    sizes: DataFrame, weights: DataFrame, settings: MixingConfig = MixingConfig()
) -> MixPlan:
    """Plan a mix from the output of `compute_document_sizes` and a `weight` per `source`.

    Each document is included once per full epoch of its source, and a seeded sample gets one extra copy. Documents
    are never truncated, so a source misses its target by at most half a document. Null counts as a separate source.
    Sources with no words or no positive weight are excluded, and duplicate weight rows are summed. Rows with the same
    id, including null, are sampled together. Other columns are ignored, and empty input produces an empty mix.
    """
    sizes = project(
        sizes, "size", source_key=_SOURCE_KEY, draw=_sampling_hash(settings.seed)
    )
    weights = aggregate(
        with_columns(weights, source_key=_SOURCE_KEY),
        ["source_key"],
        weight="sum(double(weight))",
    )
    bucket_count = f"ceil(count(*) / {settings.bucket_rows})"
    totals = aggregate(
        sizes, ["source_key"], source_size="sum(size)", buckets=bucket_count
    )
    limits = {
        "weight": "greatest(nanvl(weight, 0D), 0D)",
        "cap": f"source_size * {float(settings.max_epochs)}D",
    }
    source_stats = stage(
        with_columns(totals.join(weights, "source_key", "left"), **limits),
        words="sum(source_size)",
    )
    target = _allocate_budget(
        source_stats.frame, (source_stats.measures["words"] or 0) * settings.scale
    )
    epochs = f"coalesce(floor(try_divide({target}, source_size)), 0)"
    sources = with_columns(
        source_stats.for_join(),
        target=target,
        epochs=epochs,
        fraction=f"{target} - {epochs} * source_size",
    )

    bucketed = with_columns(
        sizes.join(sources, "source_key"), bucket="pmod(draw, buckets)"
    )
    buckets = aggregate(
        bucketed, ["source_key", "bucket", "fraction"], words="sum(size)"
    )
    quotas = with_columns(
        buckets,
        missing="fraction - (sum(words) OVER (PARTITION BY source_key ORDER BY bucket) - words)",
    )
    last_buckets = stage(
        quotas.where("missing > 0 AND missing <= words").select(
            "source_key", "bucket", "missing"
        )
    )
    candidates = bucketed.select("source_key", "bucket", "draw", "size").join(
        last_buckets.for_join(), ["source_key", "bucket"]
    )
    schema = "source_key string, bucket long, chosen array<long>"
    selected = candidates.groupBy("source_key").applyInPandas(_sample_to_quota, schema)
    plan = with_columns(source_stats.frame, target=target, epochs=epochs).join(
        selected, "source_key", "left"
    )
    return MixPlan(
        stage(plan.withColumnRenamed("bucket", "last_bucket")).for_join(), settings.seed
    )
