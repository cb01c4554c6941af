"""Brute-force reference implementations of the library's optimized algorithms."""

import math


def find_connected_components(edges) -> list[tuple]:
    """Return (node, smallest node in its component, component size) for each non-isolated node."""
    components = {}
    for a, b in edges:
        if a != b and b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def distance_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance in metres between two (latitude, longitude) pairs."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(haversine)))
