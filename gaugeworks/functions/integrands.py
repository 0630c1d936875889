"""Functions to integrate. An integrand maps an array of x values to an array of y values."""

import math
from collections.abc import Callable

import numpy as np

Integrand = Callable[[np.ndarray], np.ndarray]


def standard(x: np.ndarray) -> np.ndarray:
    """Evaluate the default integrand. Undefined for negative x."""
    return 20.4 + x**1.2 / 3.1 - x / math.log(3)


def steeper(x: np.ndarray) -> np.ndarray:
    """Evaluate a faster-growing variant of the default with no constant term. Undefined for negative x."""
    return x**1.4 / 3.1 - x / math.log(3)


def line(x: np.ndarray) -> np.ndarray:
    """Evaluate a linear function, which the trapezoid rule integrates exactly on any grid."""
    return 2 * x + 1
