"""Default parameters, and validators that reject invalid values before any work starts."""

from collections.abc import Collection

DEFAULT_DAMPING = 0.85
DEFAULT_STEPS = 10
DEFAULT_WALKS = 10
DEFAULT_SEED = 42


def check_damping(damping: float) -> None:
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")


def check_count(name: str, value: int, minimum: int) -> None:
    if not isinstance(value, int) or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, got {value}"
        )


def check_positive(name: str, value: float) -> None:
    if not value > 0:
        raise ValueError(f"{name} must be positive, got {value}")


def check_choice(name: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, got {value!r}")


def check_iteration_params(steps: int, damping: float) -> None:
    check_count("steps", steps, 0)
    check_damping(damping)


def check_walk_params(walks: int, damping: float, max_hops: int | None = None) -> None:
    check_count("walks", walks, 1)
    check_damping(damping)
    if max_hops is not None:
        check_count("max_hops", max_hops, 0)


def check_convergence_params(error: float, damping: float) -> None:
    check_positive("error", error)
    check_damping(damping)
    if damping == 1:
        raise ValueError("with damping 1 the ranks need not settle")
