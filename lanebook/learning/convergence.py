"""Convergence warnings for models that hit the iteration limit before reaching their tolerance."""

import warnings

MAX_ITERATIONS = 500


class NotConverged(RuntimeWarning):
    """Warning issued when a model is returned without having converged."""


def warn_if_not_converged(model_name: str, iterations: int) -> None:
    """Warn if training reached ``MAX_ITERATIONS``."""
    if iterations >= MAX_ITERATIONS:
        message = f"The {model_name} did not converge in {iterations} iterations."
        warnings.warn(message, NotConverged, stacklevel=3)
