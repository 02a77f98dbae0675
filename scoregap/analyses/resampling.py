"""Poisson resampling inside Spark tasks. The module is pickled by value, so executors don't need this package."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def draw_poisson_samples(
    means: np.ndarray, seeds: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return a row of `num_samples` Poisson samples for each mean, determined only by that mean and its seed.

    Hashing the seed and sample index gives uniform values, which go through one inverse CDF table per distinct mean.
    """
    counters = seeds.astype(np.uint64)[:, None] + np.arange(
        num_samples, dtype=np.uint64
    )
    samples = pd.util.hash_array(counters.ravel()).reshape(counters.shape) / 2.0**64
    for mean in np.unique(means):
        half_width = int(10 * np.sqrt(mean)) + 10
        support = np.arange(max(mean - half_width, 0), mean + half_width)
        cumulative = np.cumsum(np.exp(np.cumsum(np.log(mean / np.maximum(support, 1)))))
        samples[means == mean] = support[
            np.searchsorted(cumulative / cumulative[-1], samples[means == mean])
        ]
    return samples


def resample_totals(
    batches: Iterator[pd.DataFrame], parts: Sequence[str], resamples: int
) -> Iterator[pd.DataFrame]:
    """Yield each resample's row counts and sums of `parts` from score frequencies. Resample 0 is the original data."""
    resample_ids = np.arange(resamples + 1)
    for batch in batches:
        for (year, cohort), group in batch.groupby(["ano", "cohort"]):
            counts = group["rows"].to_numpy()
            weights = np.column_stack(
                [
                    counts,
                    draw_poisson_samples(counts, group["seed"].to_numpy(), resamples),
                ]
            )
            sums = {
                part: np.einsum("c,cr->r", group[part].to_numpy(), weights)
                for part in parts
            }
            yield pd.DataFrame(
                {
                    "ano": year,
                    "cohort": cohort,
                    "resample": resample_ids,
                    "rows": weights.sum(0),
                    **sums,
                }
            )
