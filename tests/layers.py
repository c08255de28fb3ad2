"""Small synthetic town layers and brute-force planar geometry helpers for verifying results."""

import random
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise, product

Point = tuple[float, float]
RingKey = tuple[str, int, int]

_ORIGIN = (198_000, 750_000)
_SIDE_LENGTH = 3200


def town(name: str, *polygons: Sequence[Sequence[Point]]) -> dict:
    """Build a town layer row from polygons, each a list of rings without their closing points."""
    geometry = [
        [
            [{"x": float(x), "y": float(y)} for x, y in [*ring, ring[0]]]
            for ring in polygon
        ]
        for polygon in polygons
    ]
    return {"town": name, "geometry": geometry}


def square(x: float, y: float, side: float) -> list[Point]:
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]


def make_town_grid(
    size: int, rng: random.Random, names: Sequence[str] = ()
) -> list[dict]:
    """Generate a square grid of towns with jagged shared borders, holes and exclaves.

    Coordinates are coarse, so many triangles have equal areas. Each ring has a random start vertex
    and winding order.
    """
    borders: dict[tuple, list[Point]] = {}

    def get_border(start: tuple[int, int], end: tuple[int, int]) -> list[Point]:
        if (end, start) in borders:
            return borders[end, start][::-1]
        dx, dy = end[0] - start[0], end[1] - start[1]
        x, y = (origin + _SIDE_LENGTH * cell for origin, cell in zip(_ORIGIN, start))
        offsets = [0, *(rng.choice([-80, 0, 0, 40, 80]) for _ in range(15)), 0]
        borders[start, end] = [
            (x + dx * step * 200 + dy * offset, y + dy * step * 200 + dx * offset)
            for step, offset in enumerate(offsets)
        ]
        return borders[start, end]

    def randomize_ring(ring: list[Point]) -> list[Point]:
        start = rng.randrange(len(ring))
        return (ring[start:] + ring[:start])[:: rng.choice([1, -1])]

    geometries: list[list] = [[] for _ in range(size * size)]
    for i, (column, row) in enumerate(product(range(size), repeat=2)):
        corners = square(column, row, 1)
        exterior = [
            p
            for a, b in pairwise([*corners, corners[0]])
            for p in get_border(a, b)[:-1]
        ]
        x, y = exterior[0]
        hole = [
            (x + 900, y + 900),
            (x + 1200, y + 850),
            *square(x + 900, y + 900, 600)[1:],
        ]
        has_hole = i % 3 != 2
        geometries[i].insert(
            0, [randomize_ring(exterior), *([randomize_ring(hole)] if has_hole else [])]
        )
        if i % 3 == 1:
            geometries[i - 1].append([randomize_ring(hole)])
    all_names = [*names, *(f"TOWN {i}" for i in range(len(names), len(geometries)))]
    return [town(name, *polygons) for name, polygons in zip(all_names, geometries)]


def open_rings(towns: Sequence[dict]) -> dict[RingKey, list[Point]]:
    """Return rings without closing points, keyed by town and 1-based polygon and ring index."""
    return {
        (row["town"], polygon_idx, ring_idx): [
            (point["x"], point["y"]) for point in ring[:-1]
        ]
        for row in towns
        for polygon_idx, polygon in enumerate(row["geometry"], 1)
        for ring_idx, ring in enumerate(polygon, 1)
    }


def edges(ring: Sequence[Point]) -> Iterator[tuple[Point, Point]]:
    return pairwise([*ring, ring[0]])


def signed_area(a: Point, b: Point, c: Point) -> float:
    return ((b[0] - a[0]) * (c[1] - a[1]) - (c[0] - a[0]) * (b[1] - a[1])) / 2


def edges_cross(first: tuple[Point, Point], second: tuple[Point, Point]) -> bool:
    """Return whether two edges cross at a point interior to both."""
    return all(
        signed_area(*line, other[0]) * signed_area(*line, other[1]) < 0
        for line, other in ((first, second), (second, first))
    )


def touches(ring: Sequence[Point], point: Point) -> bool:
    return any(
        signed_area(a, b, point) == 0 and min(a, b) <= point <= max(a, b)
        for a, b in edges(ring)
    )


def holds(ring: Sequence[Point], point: Point) -> bool:
    """Return whether a ring contains a point, using even-odd ray casting in exact arithmetic."""
    x, y = map(Fraction, point)
    crossing_ys = [
        Fraction(ay) + (x - Fraction(ax)) * Fraction(by - ay) / Fraction(bx - ax)
        for (ax, ay), (bx, by) in edges(ring)
        if (ax > x) != (bx > x)
    ]
    return sum(crossing_y > y for crossing_y in crossing_ys) % 2 == 1
