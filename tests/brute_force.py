"""Brute-force reference implementations that share no code with the library."""

import math

import numpy as np

FLATTENING = 1 / 298.257223563
E2 = FLATTENING * (2 - FLATTENING)
EQUATOR_RADIUS_KM = 6378.137
BLOCK = 64


def extract_rings(geom):
    polygons = geom["coords"] if geom else []
    return [
        np.array([(v["x"], v["y"]) for v in ring])
        for polygon in polygons
        for ring in polygon
    ]


def edges_of(geom):
    """Return an array of (x0, y0, x1, y1) edges for a geometry or a list of closed rings."""
    rings = geom if isinstance(geom, list) else extract_rings(geom)
    edges = np.vstack(
        [np.empty((0, 4)), *(np.hstack([ring[:-1], ring[1:]]) for ring in rings)]
    )
    return edges[(edges[:, :2] != edges[:, 2:]).any(axis=1)]


def bounds(edges):
    x, y = edges[:, ::2], edges[:, 1::2]
    min_args = {"initial": np.inf}
    max_args = {"initial": -np.inf}
    return np.array(
        [x.min(**min_args), y.min(**min_args), x.max(**max_args), y.max(**max_args)]
    )


def intersect_boxes(*boxes):
    """Return the intersection of the bounding boxes, or None if it is empty."""
    low = np.max(boxes, axis=0)[:2]
    high = np.min(boxes, axis=0)[2:]
    return np.concatenate([low, high]) if (low <= high).all() else None


def inside(edges, x, y):
    """Run a vectorized point-in-polygon test using the even-odd rule."""
    is_inside, (south, north) = np.zeros(len(x), bool), np.sort(edges[:, 1::2]).T
    for block in np.array_split(np.argsort(y), len(y) // BLOCK + 1):
        if len(block):
            px, py = x[block, None], y[block, None]
            x0, y0, x1, y1 = edges[
                (north >= py.min()) & (south <= py.max()) & (south < north)
            ].T
            crossed = ((y0 > py) != (y1 > py)) & (
                px < x0 + (py - y0) * (x1 - x0) / (y1 - y0)
            )
            is_inside[block] = crossed.sum(axis=1) % 2
    return is_inside


def covers(shapes, x, y):
    """Return whether a point lies in the intersection of all shapes, including its boundary."""
    angles = (np.arange(720) + 0.3) * math.pi / 360
    probes = x + 1e-10 * np.cos(angles), y + 1e-10 * np.sin(angles)
    return bool(np.all([inside(edges, *probes) for edges in shapes], axis=0).any())


def boundary(groups):
    """Union the shapes in each group and return the boundary edges of the groups' intersection.

    Edges are split at every intersection, and each segment is classified by testing a point on
    either side. The returned edges are oriented with the interior on their left.
    """
    bbox = intersect_boxes(*(bounds(np.vstack(group)) for group in groups))
    if bbox is None:
        return np.empty((0, 4))
    edges = _filter_edges_by_box(
        np.vstack([edges for group in groups for edges in group]), bbox
    )
    blocks = np.array_split(edges, len(edges) // BLOCK + 1)
    segments = np.vstack(
        [
            _split_edges(block, _filter_edges_by_box(edges, bounds(block)))
            for block in blocks
        ]
    )
    direction = segments[:, 2:] - segments[:, :2]
    sample_points = segments[:, :2] + direction * math.pi / 6
    normal = 1e-10 * direction[:, ::-1] * [-1, 1] / np.hypot(*direction.T)[:, None]
    left, right = (
        np.all(
            [
                np.any([inside(shape, *side.T) for shape in group], 0)
                for group in groups
            ],
            0,
        )
        for side in (sample_points + normal, sample_points - normal)
    )
    oriented = np.vstack(
        [segments[left & ~right], segments[right & ~left][:, [2, 3, 0, 1]]]
    )
    return oriented[
        np.unique(np.round(oriented + 1e-10 / 3, 9), axis=0, return_index=True)[1]
    ]


def union(shapes):
    """Dissolve shapes into one so that internal borders add no vertices to later edge splits."""
    return boundary([shapes]) if len(shapes) > 1 else shapes[0]


def _filter_edges_by_box(edges, box):
    low = np.minimum(edges[:, :2], edges[:, 2:])
    high = np.maximum(edges[:, :2], edges[:, 2:])
    overlaps_x, overlaps_y = ((low <= box[2:] + 1e-9) & (high >= box[:2] - 1e-9)).T
    return edges[overlaps_x & overlaps_y]


def _split_edges(edges, splitters):
    """Split edges wherever a splitter edge crosses them or ends on them."""
    (start, end), (other_start, other_end) = (
        e.copy().view(complex).T for e in (edges, splitters)
    )
    length = abs(end - start)[:, None]
    direction = (end - start)[:, None] / length
    a = (other_start - start[:, None]) / direction
    b = (other_end - start[:, None]) / direction
    a_on_line = abs(a.imag) < 1e-12
    b_on_line = abs(b.imag) < 1e-12
    crosses = (a.imag * b.imag < 0) & ~a_on_line & ~b_on_line
    crossings = a.real + (b - a).real * a.imag / np.where(crosses, (a - b).imag, 1)
    split_offsets = np.hstack(
        [a.real * a_on_line, b.real * b_on_line, crossings * crosses]
    )
    is_interior = (split_offsets > 1e-11) & (split_offsets < length - 1e-11)

    segments = [edges[~is_interior.any(axis=1)]]
    for i in np.flatnonzero(is_interior.any(axis=1)):
        offsets = np.sort(split_offsets[i, is_interior[i]])
        offsets = offsets[np.diff(offsets, prepend=0) > 1e-11]
        vertices = [start[i], *start[i] + offsets * direction[i], end[i]]
        segments.append(np.column_stack([vertices[:-1], vertices[1:]]).view(float))
    return np.vstack(segments)


def km2(*groups):
    """Return the ellipsoidal area, in km^2, covered by at least one shape of every group."""
    if len(groups) > 1:
        groups = [[union(group)] for group in groups]
    return abs(km2_under_geodesics(boundary(groups)))


def km2_under_geodesics(edges):
    """Integrate the signed area between each edge's geodesic and the equator and return the sum."""
    lon0, lat0, lon1, lat1 = np.radians(edges).T[:, :, None]
    nodes, weights = np.polynomial.legendre.leggauss(16)
    fraction, sphere_dlon = (nodes + 1) / 2, lon1 - lon0
    for _ in range(6):
        w0, w1 = (
            t * np.sinc(t * sphere_dlon / math.pi) for t in (1 - fraction, fraction)
        )
        tan_lat = (np.tan(lat0) * w0 + np.tan(lat1) * w1) / np.sinc(
            sphere_dlon / math.pi
        )
        lon_weights = np.sqrt(1 - E2 / (1 + (1 - E2) * tan_lat**2)) * weights / 2
        sphere_dlon = (lon1 - lon0) / lon_weights.sum(axis=1, keepdims=True)
    sin_lat = np.sin(np.arctan(tan_lat))
    authalic_q = (1 - E2) * (
        sin_lat / (1 - E2 * sin_lat**2) + np.arctanh(E2**0.5 * sin_lat) / E2**0.5
    )
    return EQUATOR_RADIUS_KM**2 / 2 * (authalic_q * lon_weights * sphere_dlon).sum()


def plane_area(edges):
    x0, y0, x1, y1 = (edges - np.tile(edges[:1, :2], 2)).T
    return (x0 * y1 - x1 * y0).sum() / 2


def distance(edges, x, y):
    start = edges[:, :2] - [x, y]
    delta = edges[:, 2:] - edges[:, :2]
    t = np.clip(
        -(start * delta).sum(axis=1) / np.maximum((delta**2).sum(axis=1), 1e-300), 0, 1
    )
    return np.hypot(*(start + t[:, None] * delta).T).min()


def circle(lon, lat, area):
    radius = math.sqrt(area / math.pi) / (math.cos(math.radians(lat)) * 111.32)
    angles = np.radians([*range(0, 360, 3), 0])
    return edges_of(
        [[lon, lat] + radius * np.column_stack([np.cos(angles), np.sin(angles)])]
    )


def douglas_peucker(path, tolerance):
    chord = np.hstack([path[0], path[-1]])[None]
    distances = [distance(chord, *point) for point in path[1:-1]]
    if not distances or max(distances) <= tolerance:
        return path[[0, -1]]
    split = 1 + int(np.argmax(np.round(distances, 12)))
    left = douglas_peucker(path[: split + 1], tolerance)
    right = douglas_peucker(path[split:], tolerance)
    return np.vstack([left[:-1], right])


def simplified_rings(geom, tolerance):
    valid_rings = []
    for rings in geom["coords"] if geom else []:
        simplified = [
            douglas_peucker(ring, tolerance)
            for ring in extract_rings({"coords": [rings]})
        ]
        if len(simplified[0]) >= 4:
            valid_rings += [ring for ring in simplified if len(ring) >= 4]
    return valid_rings


def components(nodes, edges):
    """Map each node to the minimum node in its connected component."""
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            smaller, larger = sorted([component[a], component[b]], key=len)
            larger |= smaller
            component.update(dict.fromkeys(smaller, larger))
    min_node = {
        id(members): min(members)
        for members in {id(m): m for m in component.values()}.values()
    }
    return {node: min_node[id(members)] for node, members in component.items()}


def dummies(table, column):
    values = table[column].astype(str)
    return {f"{column}_{level}": values == level for level in sorted(set(values))[1:]}


def least_squares(columns, outcome):
    """Fit a dense OLS model, dropping columns that are collinear with earlier ones.

    Returns the estimate and standard errors (classical and HC0 to HC3) for each retained column,
    followed by R squared and the rank.
    """
    y = np.asarray(outcome, float)
    basis = np.empty((len(y), len(columns)), order="F")
    names = []
    for name, values in columns.items():
        orthogonal = original = np.broadcast_to(np.asarray(values, float), y.shape)
        for _ in range(2):
            orthogonal = orthogonal - basis[:, : len(names)] @ (
                orthogonal @ basis[:, : len(names)]
            )
        if np.linalg.norm(orthogonal) > 1e-7 * np.linalg.norm(original):
            basis[:, len(names)] = orthogonal / np.linalg.norm(orthogonal)
            names.append(name)
    x = np.column_stack(
        [np.broadcast_to(np.asarray(columns[n], float), y.shape) for n in names]
    )
    x_pinv = np.linalg.pinv(x)
    estimates, (n, rank) = x_pinv @ y, x.shape
    residual = y - x @ estimates
    one_minus_h = 1 - (x * x_pinv.T).sum(axis=1)
    std_errors = np.full((5, rank), np.nan)
    if n > rank:
        resid_sq = np.where(one_minus_h > 1e-9, residual**2, 0)
        one_minus_h = np.maximum(one_minus_h, 1e-9)
        classical = np.full(n, resid_sq.sum() / (n - rank))
        hc1 = resid_sq * n / (n - rank)
        weights = [
            classical,
            resid_sq,
            hc1,
            resid_sq / one_minus_h,
            resid_sq / one_minus_h**2,
        ]
        std_errors = np.sqrt(np.array(weights) @ x_pinv.T**2)
    r2 = 1 - residual @ residual / (n * y.var()) if y.min() < y.max() else np.nan
    return dict(zip(names, np.vstack([estimates, std_errors]).T)), r2, rank


def density(values, x):
    scaled_iqr = np.subtract(*np.percentile(values, [75, 25])) / 1.34 or np.inf
    bandwidth = 0.9 * min(np.std(values, ddof=1), scaled_iqr) * len(values) ** -0.2
    kernels = np.exp(-(((x[:, None] - np.asarray(values)) / bandwidth) ** 2) / 2)
    result = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    return np.where(result < 1e-12, 0, result), bandwidth
