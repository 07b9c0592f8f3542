"""Per-task time series simplification: select a chunk's vertices, or merge adjacent spans.

Both return points flagged ``kept`` if they are vertices, ``pinned`` if they must not be removed, and
``at_end`` if they are on the convex hulls of the span's first or last two segments, which the next
merge needs.
"""

from itertools import pairwise

import numpy as np
import pandas as pd

from skysieve.functions.times import MAX_GAP_SECONDS, MICROS_PER_SECOND

POINTS_SCHEMA = """satellite_id string, metric string, span long, micros long, value double,
    kept boolean, pinned boolean, at_end boolean"""

# Accepts a reading exactly at the error bound despite floating-point rounding.
_FLOAT_TOLERANCE = 5e-10


def simplify_chunk(chunk: pd.DataFrame, metric: str, max_error: float) -> pd.DataFrame:
    """Simplify one metric's series for a chunk of consecutive records."""
    points = (
        chunk.sort_values("micros")
        .rename(columns={metric: "value"})
        .assign(metric=metric)
    )
    micros = points["micros"].to_numpy()
    vertices = _select_vertices(micros, points["value"].to_numpy(), max_error)
    return _vertices_with_boundary_hulls(
        points, vertices, _gap_endpoint_mask(_gap_mask(micros))
    )


def simplify_span_boundaries(
    boundary_points: pd.DataFrame, max_error: float, fan_in: int
) -> pd.DataFrame:
    """Drop vertices at the boundaries of adjacent spans until no single vertex can be removed."""
    points = boundary_points.sort_values("micros")
    micros, values, spans = (
        points[name].to_numpy() for name in ("micros", "value", "span")
    )
    pinned = points["pinned"].to_numpy() | _gap_endpoint_mask(
        _gap_mask(micros) & (np.diff(spans) > 0)
    )
    vertices = []
    for index in np.flatnonzero(points["kept"]):
        while len(vertices) > 1 and not pinned[vertices[-1]]:
            segment = slice(vertices[-2], index + 1)
            if (
                np.abs(_chord_residuals(micros[segment], values[segment])).max()
                > max_error + _FLOAT_TOLERANCE
            ):
                break
            vertices.pop()
        vertices.append(index)
    return _vertices_with_boundary_hulls(
        points.assign(span=spans // fan_in), vertices, pinned
    )


def _vertices_with_boundary_hulls(
    points: pd.DataFrame, vertices: list[int], pinned: np.ndarray
) -> pd.DataFrame:
    """Return the vertices and the convex hulls of the points covered by the outermost segments.

    A line is within the error bound for a set of points if and only if it is for their convex hull.
    """
    micros = points["micros"].to_numpy()
    values = points["value"].to_numpy()
    is_vertex, is_boundary = np.zeros((2, len(points)), bool)
    is_vertex[vertices] = is_boundary[vertices[:1]] = True
    for first, last in {*pairwise(vertices[:3]), *pairwise(vertices[-3:])}:
        for signed_values in (values, -values):
            is_boundary[
                _upper_hull(micros, signed_values, np.arange(first, last + 1))
            ] = True
    if len(vertices) > 5:
        pinned[[vertices[2], vertices[-3]]] = True
    output = points[["satellite_id", "metric", "span", "micros", "value"]]
    return output.assign(kept=is_vertex, pinned=pinned, at_end=is_boundary)[
        is_vertex | is_boundary
    ]


def _upper_hull(
    micros: np.ndarray, values: np.ndarray, indices: np.ndarray
) -> list[int]:
    hull, stack = [indices[0], indices[-1]], [indices]
    while stack:
        indices = stack.pop()
        residuals = _chord_residuals(micros[indices], values[indices])[1:-1]
        interior = indices[1:-1]
        if residuals.max(initial=0) > _FLOAT_TOLERANCE / 100:
            farthest = interior[residuals.argmax()]
            above = interior[residuals > 0]
            hull.append(farthest)
            stack.append(np.append(indices[0], above[above <= farthest]))
            stack.append(np.append(above[above >= farthest], indices[-1]))
    return hull


def _chord_residuals(micros: np.ndarray, values: np.ndarray) -> np.ndarray:
    run, rise = micros - micros[0], values - values[0]
    return rise - run * (rise[-1] / run[-1])


def _gap_mask(micros: np.ndarray) -> np.ndarray:
    return np.diff(micros) > MAX_GAP_SECONDS * MICROS_PER_SECOND


def _gap_endpoint_mask(gaps: np.ndarray) -> np.ndarray:
    return np.append(gaps, False) | np.append(False, gaps)


def _select_vertices(
    micros: np.ndarray, values: np.ndarray, max_error: float
) -> list[int]:
    """Select vertex indices by greedily taking the longest valid segment, so that none is redundant."""
    split_indices = np.flatnonzero(_gap_mask(micros)) + 1
    vertices = []
    for start, stop in zip([0, *split_indices], [*split_indices, len(micros)]):
        vertices.append(start)
        while (anchor := vertices[-1]) < stop - 1:
            vertices.append(
                anchor
                + _find_farthest_reachable(
                    micros[anchor:stop], values[anchor:stop], max_error
                )
            )
    return vertices


def _find_farthest_reachable(
    micros: np.ndarray, values: np.ndarray, max_error: float, lookahead: int = 64
) -> int:
    """Find the last point whose chord from the first is within ``max_error`` of all points between.

    Every point narrows the range of admissible slopes. The search ends once it is empty.
    """
    while True:
        run = micros[1:lookahead] - micros[0]
        rise = values[1:lookahead] - values[0]
        min_slope = np.maximum.accumulate((rise - max_error - _FLOAT_TOLERANCE) / run)
        max_slope = np.minimum.accumulate((rise + max_error + _FLOAT_TOLERANCE) / run)
        if lookahead >= len(micros) or min_slope[-1] > max_slope[-1]:
            slope = rise / run
            return np.flatnonzero((min_slope <= slope) & (slope <= max_slope))[-1] + 1
        lookahead *= 4
