"""Full complete-linkage trees on great-circle distance, one grouped Arrow step per group.

The whole tree and its cophenetic fit need every pair of an area. Both use the nearest-neighbour-chain
algorithm. Only small groups keep the distances of all pairs; others work them out again, a block at a
time, so memory grows with the points and not with the pairs. Groups above a size guard are refused.
Hubs don't need the tree: see diameter_clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from hubplan.functions.geo import haversine_np

MAX_GROUP_POINTS = 20000
#: Points up to which a group keeps the distances of all pairs, and distances that others work out at once.
KEPT_POINTS, BLOCK = 1024, 1 << 17

#: Distances between the points of two lists of positions, as a matrix.
Distances = Callable[[np.ndarray, np.ndarray], np.ndarray]


def distance_matrix(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    return haversine_np(lat[:, None], lon[:, None], lat[None, :], lon[None, :])


def known(d0: np.ndarray) -> Distances:
    return lambda a, b: d0[np.ix_(a, b)]


def distances(lat: np.ndarray, lon: np.ndarray) -> Distances:
    if len(lat) <= KEPT_POINTS:
        return known(distance_matrix(lat, lon))
    return lambda a, b: haversine_np(lat[a][:, None], lon[a][:, None], lat[b][None, :], lon[b][None, :])


def _blocks(apart: Distances, a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    step = max(1, BLOCK // len(b))
    for i in range(0, len(a), step):
        yield apart(a[i:i + step], b)


def nn_chain(n: int, apart: Distances):
    """Complete-linkage merges as (slot_a, slot_b, height) in an order valid for replay.

    Ties prefer the previous chain element, then the lowest index.
    """
    everyone, slot = np.arange(n), np.arange(n)
    members = {i: everyone[i:i + 1] for i in range(n)}
    active = np.ones(n, dtype=bool)
    merges = []
    chain: list[int] = []
    while len(members) > 1:
        if not chain:
            chain.append(int(np.flatnonzero(active)[0]))
        a = chain[-1]
        farthest = np.zeros(n)
        for block in _blocks(apart, members[a], everyone):
            np.maximum(farthest, block.max(axis=0), out=farthest)
        row = np.where(active, 0.0, np.inf)
        np.maximum.at(row, slot, farthest)
        row[a] = np.inf
        b = int(np.argmin(row))
        if len(chain) >= 2 and row[chain[-2]] <= row[b]:
            b = chain[-2]
        if len(chain) >= 2 and b == chain[-2]:
            chain.pop()
            chain.pop()
            lo, hi = min(a, b), max(a, b)
            merges.append((lo, hi, float(row[b])))
            slot[members[hi]] = lo
            members[lo] = np.concatenate([members[lo], members.pop(hi)])
            active[hi] = False
        else:
            chain.append(b)
    order = sorted(range(len(merges)), key=lambda i: merges[i][2])  # stable: children stay first
    return [merges[i] for i in order]


def linkage_table(d0: np.ndarray) -> np.ndarray:
    """The merge table of points with the given distance matrix."""
    return merge_table(len(d0), known(d0))


def merge_table(n: int, apart: Distances) -> np.ndarray:
    """SciPy-style (left, right, height, size) rows; leaves 0..n-1, merge k is cluster n+k."""
    label = np.arange(n)
    size = np.ones(n, dtype=int)
    out = []
    for k, (sa, sb, h) in enumerate(nn_chain(n, apart)):
        out.append((int(label[sa]), int(label[sb]), h, int(size[sa] + size[sb])))
        size[sa] += size[sb]
        label[sa] = n + k
    return np.array(out, dtype=float).reshape(-1, 4)


def cophenetic_corr(n: int, apart: Distances):
    """Pearson correlation of pair distance with the height at which the pair first joins."""
    if n < 3:
        return None
    merges = nn_chain(n, apart)

    def joined() -> Iterator[tuple[float, np.ndarray]]:
        members = {i: np.array([i]) for i in range(n)}
        for sa, sb, h in merges:
            a, b = members[sa], members.pop(sb)
            yield from ((h, block) for block in _blocks(apart, a, b))
            members[sa] = np.concatenate([a, b])

    sums = np.array([(x.sum(), h * x.size, x.min(), x.max()) for h, x in joined()])
    if sums[:, 2].min() == sums[:, 3].max() or merges[0][2] == merges[-1][2]:
        return None
    mean_x, mean_h = sums[:, :2].sum(axis=0) / (n * (n - 1) / 2)
    xx, hh, xh = np.array([(((x - mean_x) ** 2).sum(), (h - mean_h) ** 2 * x.size, (h - mean_h) * (x - mean_x).sum()) for h, x in joined()]).sum(axis=0)
    return float(xh / np.sqrt(xx * hh))


def _guard(n: int, what: str):
    if n > MAX_GROUP_POINTS:
        raise ValueError(f"{what}: {n} points exceed the per-group limit of {MAX_GROUP_POINTS}")


def group_tree(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    pdf = pdf.sort_values("id").reset_index(drop=True)
    _guard(len(pdf), "linkage tree")
    t = merge_table(len(pdf), distances(pdf["lat"].to_numpy(float), pdf["lon"].to_numpy(float)))
    ids = pdf["id"].to_numpy()

    def member(label):
        return int(ids[int(label)]) if label < len(ids) else None

    out = pd.DataFrame({
        "step": np.arange(1, len(t) + 1, dtype="int32"),
        "left": t[:, 0].astype("int32"), "right": t[:, 1].astype("int32"),
        "left_listing": pd.array([member(x) for x in t[:, 0]], dtype="Int64"),
        "right_listing": pd.array([member(x) for x in t[:, 1]], dtype="Int64"),
        "height_km": t[:, 2], "size": t[:, 3].astype("int32"),
    })
    for k in keys:
        out[k] = pdf[k].iloc[0]
    return out[keys + ["step", "left", "right", "left_listing", "right_listing", "height_km", "size"]]


def group_cophenetic(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    _guard(len(pdf), "cophenetic fit")
    pdf = pdf.sort_values("id").reset_index(drop=True)
    apart = distances(pdf["lat"].to_numpy(float), pdf["lon"].to_numpy(float))
    row = {k: pdf[k].iloc[0] for k in keys}
    row["cophenetic"] = cophenetic_corr(len(pdf), apart)
    return pd.DataFrame([row])
