"""The cube method of balanced sampling (Deville and Tillé, 2004), run within a single task.

The inclusion probabilities form a point in the unit hypercube, and a sample is a vertex. The flight
phase is a random walk towards a vertex that preserves the expected sample count, the expected total
size and the expectation of each probability. With these two balancing constraints it can continue
until two units remain undecided. The final flight phase stops slightly earlier, so that the landing
phase has enough candidate vertices to find a well-balanced one.
"""

import numpy as np

NUM_CONSTRAINTS = 2
MAX_LANDING_UNITS = 12

_ROUNDING_TOLERANCE = 1e-9


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    max_undecided: int = NUM_CONSTRAINTS,
) -> np.ndarray:
    """Drive all but at most ``max_undecided`` probabilities to 0 or 1.

    Each step updates adjacent undecided units in triples, vectorized over all triples.
    """
    probs = probs.copy()
    while len(undecided := _undecided_indices(probs)) > max_undecided:
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        # This spans the null space of the two constraints, unless the three sizes are equal.
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = 1, -1, 0
        probs[triples] = _random_walk_step(probs[triples], direction, rng)
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the undecided units, minimizing total size error with a count error below one."""
    undecided = _undecided_indices(probs)
    vertices = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deltas = vertices - probs[undecided]
    preserves_count = np.abs(deltas.sum(axis=1)) < 1 - _ROUNDING_TOLERANCE
    size_errors = np.where(preserves_count, np.abs(deltas @ sizes[undecided]), np.inf)
    rounded = probs.copy()
    rounded[undecided] = vertices[size_errors.argmin()]
    return rounded


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _random_walk_step(
    probs: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward to a face of the cube, with zero expected displacement."""

    def max_step(vector: np.ndarray) -> np.ndarray:
        distance_to_face = np.where(vector > 0, 1 - probs, probs)
        unbounded = np.full_like(probs, np.inf)
        return np.divide(
            distance_to_face, np.abs(vector), out=unbounded, where=vector != 0
        ).min(axis=1)

    forward = max_step(direction)
    backward = max_step(-direction)
    step = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + step[:, None] * direction
    return np.where(
        np.abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
        updated.round(),
        updated,
    )
