"""Evaluate and tune a soft-voting ensemble using its members' probabilities on labelled data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
)

from gangway.functions.voting import (
    weighted_mean_probability,
    is_correct,
    member_column,
    is_positive_vote,
)
from gangway.learning import LABEL
from gangway.runtime import materialize

Weights = Mapping[str, float]


@dataclass(frozen=True)
class ScoredWeights:
    """Vote weights and the number of correct predictions they produce."""

    weights: Weights
    correct: int


def _evaluate_weights(
    scores_df: DataFrame, candidates: Sequence[Weights]
) -> list[ScoredWeights]:
    """Count the correct predictions for each candidate set of weights in a single pass."""
    members = list(candidates[0])
    weight_matrix = lit(
        [[float(candidate[member]) for member in members] for candidate in candidates]
    )
    vote = is_positive_vote(
        weighted_mean_probability(
            {member: col("weights")[i] for i, member in enumerate(members)}
        )
    )
    correct_counts = dict(
        scores_df.select("*", posexplode(weight_matrix).alias("option", "weights"))
        .groupBy("option")
        .agg(count_if(is_correct(vote, LABEL)))
        .collect()
    )
    return [
        ScoredWeights(candidate, correct_counts.get(i, 0))
        for i, candidate in enumerate(candidates)
    ]


def hill_climb_weights(
    scores_df: DataFrame,
    initial_weights: Weights,
    step: float = 0.25,
    max_weight: float = 2.0,
    max_iterations: int = 20,
) -> list[ScoredWeights]:
    """Adjust one weight at a time by ``step`` until accuracy stops improving.

    Returns the initial weights and the result of each iteration. Weights stay between 0 and
    ``max_weight``. Ties go to the member listed first, then to a decrease over an increase.
    """
    scores_df = materialize(
        scores_df.select(LABEL, *map(member_column, initial_weights))
    )
    history = _evaluate_weights(scores_df, [initial_weights])
    while len(history) <= max_iterations:
        current = history[-1]
        candidates = [
            {**current.weights, member: new_weight}
            for member, weight in current.weights.items()
            for new_weight in (round(weight - step, 12), round(weight + step, 12))
            if 0 <= new_weight <= max_weight
        ]
        results = _evaluate_weights(scores_df, candidates) if candidates else []
        best = max([current, *results], key=lambda result: result.correct)
        if best is current:
            break
        history.append(best)
    return history


def member_contributions(scores_df: DataFrame, weights: Weights) -> DataFrame:
    """Run a leave-one-out ablation of the ensemble members.

    Returns each member's standalone accuracy, the ensemble accuracy with and without it, and the
    number of predictions that change when it is removed.
    """
    votes = {"vote": is_positive_vote(weighted_mean_probability(weights))}
    for member in weights:
        other_weights = {
            other: weight for other, weight in weights.items() if other != member
        }
        votes[f"alone_{member}"] = is_positive_vote(
            weighted_mean_probability({member: weights[member]})
        )
        votes[f"without_{member}"] = (
            is_positive_vote(weighted_mean_probability(other_weights))
            if other_weights
            else lit(False)
        )
    accuracy_exprs = {name: avg(is_correct(name, LABEL).cast("int")) for name in votes}
    member_summaries = [
        struct(
            lit(member).alias("model_name"),
            count("*").alias("scored_rows"),
            accuracy_exprs[f"alone_{member}"].alias("accuracy_alone"),
            accuracy_exprs[f"without_{member}"].alias("accuracy_without"),
            accuracy_exprs["vote"].alias("accuracy_vote"),
            count_if(col(f"without_{member}") != col("vote")).alias("decisive_rows"),
        )
        for member in weights
    ]
    summary_df = scores_df.withColumns(votes).agg(
        array(*member_summaries).alias("members")
    )
    return summary_df.select(inline("members"))
