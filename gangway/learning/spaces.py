"""Hyperparameter search spaces.

Every range maps to and from the unit interval, so a sampler can treat each set of
hyperparameters as a point in the unit hypercube.
"""

import math
from dataclasses import dataclass
from typing import Any


def _option_from_unit(options: range | tuple, unit: float) -> Any:
    return options[min(int(unit * len(options)), len(options) - 1)]


def _option_to_unit(options: range | tuple, value: Any) -> float:
    return (options.index(value) + 0.5) / len(options)


@dataclass(frozen=True)
class IntRange:
    """Integers from ``low`` to ``high``, inclusive."""

    low: int
    high: int
    step: int = 1

    def value_at(self, unit: float) -> int:
        return _option_from_unit(range(self.low, self.high + 1, self.step), unit)

    def unit_of(self, value: int) -> float:
        return _option_to_unit(range(self.low, self.high + 1, self.step), value)


@dataclass(frozen=True)
class FloatRange:
    """Floats from ``low`` to ``high``, on a linear or logarithmic scale."""

    low: float
    high: float
    log: bool = False

    def value_at(self, unit: float) -> float:
        if self.log:
            return min(self.high, self.low * (self.high / self.low) ** unit)
        return min(self.high, self.low + (self.high - self.low) * unit)

    def unit_of(self, value: float) -> float:
        if self.log:
            return math.log(value / self.low) / math.log(self.high / self.low)
        return (value - self.low) / (self.high - self.low)


@dataclass(frozen=True)
class Choice:
    """A categorical hyperparameter with a fixed set of options."""

    options: tuple

    def value_at(self, unit: float) -> Any:
        return _option_from_unit(self.options, unit)

    def unit_of(self, value: Any) -> float:
        return _option_to_unit(self.options, value)


SearchSpace = dict[str, IntRange | FloatRange | Choice]
