"""Per-task nearest neighbour search: score a block of queries against a shard of posting lists."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoregap.llm.batches import chunk_by_size, position_in_run
from scoregap.llm.vectors import to_matrix

HITS_SCHEMA = "query_id long, vec_id long, score double"


def _group_rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    lists = table["lists"].combine_chunks()
    list_ids = lists.flatten().to_numpy()
    rows = pc.list_parent_indices(lists).to_numpy()
    return {
        list_id: rows[list_ids == list_id] for list_id in np.unique(list_ids).tolist()
    }


def _limit_duplicates(vectors: pa.Table, width: int, max_copies: int) -> pa.Table:
    """Keep at most `max_copies` rows per distinct vector, preferring the lowest ids."""
    vector_bytes = to_matrix(vectors["embedding"], width).view(f"V{8 * width}").ravel()
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((vectors["vec_id"].to_numpy(), group_ids))
    return vectors.take(order[position_in_run(group_ids[order]) < max_copies])


class _Shard:
    """A shard's vectors, with the row indices and submatrix of each posting list."""

    def __init__(self, vectors: pa.Table, width: int):
        self.ids = vectors["vec_id"].to_numpy()
        self.matrix = to_matrix(vectors["embedding"], width)
        self.largest = np.abs(self.matrix).max(initial=0)
        self.lists = {
            list_id: (rows, self.matrix[rows])
            for list_id, rows in _group_rows_by_list(vectors).items()
        }

    def _rough_scores(
        self, query_matrix: np.ndarray, queries_by_list: dict[int, np.ndarray]
    ) -> np.ndarray:
        """Compute each query's inner products with the vectors in its probed lists. All other vectors score -inf."""
        scores = np.full((len(query_matrix), len(self.ids)), -np.inf)
        for list_id in queries_by_list.keys() & self.lists.keys():
            members, matrix = self.lists[list_id]
            scores[np.ix_(queries_by_list[list_id], members)] = (
                query_matrix[queries_by_list[list_id]] @ matrix.T
            )
        return scores

    def search(self, queries: pa.Table, count: int) -> pa.Table:
        """Find the top `count` hits per query. Candidates from matrix multiplication are rescored by summing in
        dimension order, so identical vectors tie and a vector gets the same score in every shard that contains it.
        """
        query_ids = queries["vec_id"].to_numpy()
        query_matrix = to_matrix(queries["embedding"], self.matrix.shape[1])
        approx_scores = self._rough_scores(query_matrix, _group_rows_by_list(queries))
        approx_scores[query_ids[:, None] == self.ids] = -np.inf
        kth_scores = (
            np.partition(approx_scores, -count)[:, -count]
            if len(self.ids) >= count
            else -np.inf
        )
        tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * self.largest
        rows, columns = np.nonzero(
            (approx_scores >= (kth_scores - tolerance)[:, None])
            & (approx_scores > -np.inf)
        )
        products = (
            query_dim[rows] * vector_dim[columns]
            for query_dim, vector_dim in zip(query_matrix.T, self.matrix.T, strict=True)
        )
        scores = sum(products, np.zeros(len(rows)))
        order = np.lexsort((self.ids[columns], -scores, rows))
        top_k = order[position_in_run(rows[order]) < count]
        return pa.table(
            {
                "query_id": query_ids[rows[top_k]],
                "vec_id": self.ids[columns[top_k]],
                "score": scores[top_k],
            }
        )


def search_top_k(
    queries: pa.Table, vectors: pa.Table, width: int, count: int
) -> pa.Table:
    """Return each query's top `count` hits among the vectors that share one of its `lists`, excluding self-matches.

    Both inputs have `vec_id`, `embedding` and `lists`, and the result follows `HITS_SCHEMA`. Ties are broken by lowest
    id, so only the first `count + 1` copies of a vector can ever be returned, and the rest are not scored.
    """
    shard = _Shard(_limit_duplicates(vectors, width, count + 1), width)
    chunks = chunk_by_size(np.full(len(queries), len(shard.ids)))
    return pa.concat_tables(shard.search(queries[chunk], count) for chunk in chunks)
