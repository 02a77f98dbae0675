"""Score distribution drift between yearly batches, used to detect rescaled or corrupted deliveries."""

from pyspark.sql import DataFrame, SparkSession

from scoregap.functions.exact import mean, scale_total, sum_totals, to_total
from scoregap.layers.silver import cleaned_candidates
from scoregap.operators.frames import aggregate, with_columns
from scoregap.operators.ordering import add_cumulative_weights
from scoregap.operators.staging import stage
from scoregap.schema import SCORES

_BATCH_KEYS = ["batch_year", "subject"]


def drift_between_batches(silver: DataFrame) -> DataFrame:
    """Compute `mean_change` and `max_share_gap` per batch year and subject, relative to the previous available batch.

    `max_share_gap` is the exact Kolmogorov-Smirnov distance. Rows are first counted per score. Each relative frequency
    is added in its own batch's comparison and subtracted in the next batch's, so the running sum is the CDF difference.
    """
    scores_df = silver.unpivot("batch_year", list(SCORES), "subject", "score")
    counts_df = stage(
        aggregate(scores_df, [*_BATCH_KEYS, "score"], rows="count(*)")
    ).frame
    mean_expr = mean(sum_totals(scale_total(to_total("score"), "rows")), "sum(rows)")
    window = "OVER (PARTITION BY subject ORDER BY batch_year)"
    batches_df = with_columns(
        aggregate(counts_df, _BATCH_KEYS, row_count="sum(rows)", mean=mean_expr),
        previous_year=f"lag(batch_year) {window}",
        next_year=f"lead(batch_year) {window}",
        mean_change=f"mean - lag(mean) {window}",
    )
    batches_df = stage(batches_df).for_join()
    current_args = "if(previous_year IS NULL, NULL, batch_year), rows / row_count"
    next_args = "next_year, -rows / row_count"
    stack_expr = f"stack(2, {current_args}, {next_args}) AS (batch_year, share)"
    signed_shares_df = counts_df.join(batches_df, _BATCH_KEYS).selectExpr(
        "subject", "score", stack_expr
    )
    deltas_df = aggregate(
        signed_shares_df.filter("batch_year IS NOT NULL"),
        [*_BATCH_KEYS, "score"],
        step="sum(share)",
    )
    ks_expr = "least(max(abs(rows_below + step)), 1D)"
    ks_df = aggregate(
        add_cumulative_weights(deltas_df, _BATCH_KEYS, "score", "step"),
        _BATCH_KEYS,
        max_share_gap=ks_expr,
    )
    return batches_df.join(ks_df, _BATCH_KEYS, "left").drop("mean", "next_year")


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score drift per subject between consecutive batches of the cleaned `candidates` table."""
    return drift_between_batches(cleaned_candidates(spark, data_dir))
