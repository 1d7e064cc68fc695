"""Deterministic pseudorandom values generated by hashing key expressions.

Unlike ``rand``, a hash does not depend on partitioning or row order. The same seed therefore gives the
same result on any cluster, and a retried task generates the same values.
"""

from linkrank.functions.columns import double_literal


def uniform(*keys: object) -> str:
    """Return SQL for a uniform value in [0, 1) determined by the key expressions."""
    return f"(shiftrightunsigned({token(*keys)}, 11) * {double_literal(2.0**-53)})"


def choice(num_options: str, *keys: object) -> str:
    """Return SQL for an integer in [0, ``num_options``) determined by the key expressions."""
    return f"pmod({token(*keys)}, {num_options})"


def token(*keys: object) -> str:
    """Return SQL for a 64-bit hash of the key expressions."""
    return f"xxhash64({', '.join(str(key) for key in keys)})"
