"""Learning curves for early stopping on validation accuracy."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class CurvePoint:
    """Training and validation metrics after ``round_no`` boosting rounds."""

    round_no: int
    validation_rows: int
    train_loss: float
    validation_accuracy: float | None


def best_point(curve: Sequence[CurvePoint]) -> CurvePoint:
    """Return the earliest point with the highest validation accuracy."""
    return max(curve, key=lambda point: point.validation_accuracy or 0.0)


def should_stop_early(curve: Sequence[CurvePoint], patience: int) -> bool:
    return curve[-1].round_no - best_point(curve).round_no >= patience
