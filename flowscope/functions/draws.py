"""Deterministic pseudorandom values derived from a seed and a row id.

Unlike ``rand``, they are stable under any partitioning, batching or task retry.
"""


def random_key(id_column: str, seed: int) -> str:
    """Return SQL for a uniform 63-bit integer, usable as a random sort key."""
    return f"shiftrightunsigned(xxhash64(bigint({int(seed)}), {id_column}), 1)"


def random_fraction(id_column: str, seed: int) -> str:
    """Return SQL for a uniform double in [0, 1) that increases with :func:`random_key`."""
    return f"(shiftright({random_key(id_column, seed)}, 10) / {2**53}D)"
