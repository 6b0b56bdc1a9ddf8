"""Matrix products over one tile of sparse vectors, run inside a task.

A tile is a pandas DataFrame with the columns ``item``, ``features`` and ``weights``. This module is
pickled by value for the executors, so it imports nothing else from the package.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator

# Weight of the mean-centred cosine similarity in an edge's affinity score.
_DEVIATION_WEIGHT = 0.5


def _get_feature_index(tile: pd.DataFrame) -> pd.Index:
    return pd.Index(np.concatenate(tile["features"].to_list()))


def _to_dense_matrix(
    tile: pd.DataFrame, columns: pd.Index, fill_value: float = 0.0
) -> np.ndarray:
    """Convert the tile to a dense matrix over ``columns``, dropping all other features."""
    rows = np.repeat(np.arange(len(tile)), tile["features"].map(len))
    col_indices = columns.get_indexer(_get_feature_index(tile))
    mask = col_indices >= 0
    matrix = np.full((len(tile), len(columns)), fill_value)
    matrix[rows[mask], col_indices[mask]] = np.concatenate(tile["weights"].to_list())[
        mask
    ]
    return matrix


def dot_products(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Compute pairwise dot products, with a row per left vector and a column per right vector."""
    shared_features = _get_feature_index(left).intersection(_get_feature_index(right))
    return (
        _to_dense_matrix(left, shared_features)
        @ _to_dense_matrix(right, shared_features).T
    )


def best_matches(probes: pd.DataFrame, members: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return each probe's ``k`` nearest neighbours in ``members``, excluding itself.

    Similarities are compared at nine decimal places, with ties broken by the smallest item.
    """
    if probes.empty or members.empty:
        return pd.DataFrame()
    members = members.sort_values("item")
    cosines = dot_products(probes, members)
    top_indices = np.argsort(-cosines.round(9), axis=1, kind="stable")[:, : k + 1]
    matches = pd.DataFrame(
        {
            "item": probes["item"].to_numpy().repeat(top_indices.shape[1]),
            "other": members["item"].to_numpy()[top_indices.ravel()],
            "similarity": np.take_along_axis(cosines, top_indices, axis=1).ravel(),
        }
    )
    return (
        matches[matches["item"] != matches["other"]].groupby("item", sort=False).head(k)
    )


def overlap_cosines(
    left: pd.DataFrame, right: pd.DataFrame, min_shared: int
) -> pd.DataFrame:
    """Compute cosine similarity over shared features only, where left item < right item."""
    if left.empty or right.empty:
        return pd.DataFrame()
    columns = _get_feature_index(left).intersection(_get_feature_index(right))
    x = _to_dense_matrix(left, columns, np.nan)
    y = _to_dense_matrix(right, columns, np.nan)
    has_x = np.isfinite(x).astype(float)
    has_y = np.isfinite(y).astype(float)
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    left_items = left["item"].to_numpy()
    right_items = right["item"].to_numpy()
    shared_counts = has_x @ has_y.T
    i, j = np.nonzero(
        (shared_counts >= min_shared) & (left_items[:, None] < right_items[None, :])
    )
    norms = np.sqrt((x**2 @ has_y.T)[i, j]) * np.sqrt((has_x @ (y**2).T)[i, j])
    return pd.DataFrame(
        {
            "item": left_items[i],
            "other": right_items[j],
            "shared": shared_counts[i, j].astype("int64"),
            "similarity": (x @ y.T)[i, j] / np.where(norms > 0, norms, np.nan),
        }
    )


def _top_k_mask(
    scores: np.ndarray, candidate_mask: np.ndarray, count: int
) -> np.ndarray:
    order = np.argsort(
        np.where(candidate_mask, -scores.round(9), np.inf), axis=1, kind="stable"
    )
    return candidate_mask & (order.argsort(axis=1) < count)


def local_joins(
    batches: Iterator[pa.RecordBatch],
    k: int,
    width: int,
    mean_square: float,
    scored: Accumulator,
) -> Iterator[pa.RecordBatch]:
    """Compare each row's new ``members`` with all its members, adding the pair count to ``scored``.

    Emit each member's top ``k`` neighbours by cosine similarity and top ``width`` by affinity.
    Affinity adds a mean-centred cosine term so that vectors near the mean do not become hubs.
    """
    for batch in batches:
        items, is_new, mean_dots, features, weights = (
            batch["members"].flatten().flatten()
        )
        item_codes = items.dictionary_encode().indices.to_numpy()
        is_new = is_new.to_numpy(zero_copy_only=False)
        mean_dots = mean_dots.to_numpy()
        lengths = features.value_lengths().to_numpy()
        term_offsets = np.append(0, np.cumsum(lengths))
        features = features.flatten().to_numpy()
        weights = weights.flatten().to_numpy()
        member_offsets = np.append(0, np.cumsum(batch["members"].value_lengths()))
        edges = []
        for start, end in zip(member_offsets, member_offsets[1:]):
            terms = slice(term_offsets[start], term_offsets[end])
            columns = np.unique(features[terms], return_inverse=True)[1]
            vectors = np.zeros((end - start, columns.max() + 1))
            vectors[np.repeat(np.arange(end - start), lengths[start:end]), columns] = (
                weights[terms]
            )
            unique_indices = np.flatnonzero(np.diff(item_codes[start:end], prepend=-1))
            vectors = vectors[unique_indices]
            rows = start + unique_indices

            new_mask, dots = is_new[rows], mean_dots[rows]
            cosines = np.zeros((len(rows), len(rows)))
            cosines[new_mask] = vectors[new_mask] @ vectors.T
            cosines[:, new_mask] = cosines[new_mask].T
            pair_mask = (new_mask[:, None] | new_mask) & ~np.eye(len(rows), dtype=bool)
            scored.add(int(pair_mask.sum()) // 2)

            norms = np.sqrt(np.maximum(1 - 2 * dots + mean_square, 1e-9))
            centred_cos = (cosines - dots[:, None] - dots + mean_square) / np.outer(
                norms, norms
            )
            affinities = cosines + _DEVIATION_WEIGHT * centred_cos
            mask = _top_k_mask(cosines, pair_mask, k) | _top_k_mask(
                affinities, pair_mask, width
            )
            i, j = np.nonzero(mask)
            edges.append((rows[i], rows[j], cosines[i, j], affinities[i, j]))
        if edges:
            src_indices, dst_indices, *scores = map(np.concatenate, zip(*edges))
            names = ["item", "other", "similarity", "affinity"]
            yield pa.record_batch(
                [items.take(src_indices), items.take(dst_indices), *scores], names
            )
