"""Weak supervision: combines rules that vote or abstain into one probability.

Every rule votes 1, -1 or 0 (abstains).  False cases come in kinds that not
every rule notices, so the model has one group of true cases and, for each
rule, one group of false cases.  Expectation-maximisation estimates, without
labels, how often each rule refuses the cases of each group.  Rows with the
same votes count as one weighted pattern.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm.stage import stored

#: Refusal rates at the start: of true cases, by a group's own rule, and by the others.
TRUE, OWN, OTHER = 0.005, 0.9, 0.3
LIMIT = 0.002


@dataclass(frozen=True)
class LabelModel:
    """Share of each group of cases (the true ones first), and how often each rule refuses them."""

    shares: list[float]
    refused: list[dict[str, float]]

    def weights(self, votes: dict[str, Column]) -> list[Column]:
        """Likelihood of the votes under each group, times the group's share."""
        out = []
        for share, refused in zip(self.shares, self.refused):
            weight = F.lit(share)
            for rule, vote in votes.items():
                weight = weight * F.when(vote == -1, refused[rule]).when(vote == 1, 1 - refused[rule]).otherwise(1.0)
            out.append(weight)
        return out

    def posterior(self, votes: dict[str, Column]) -> Column:
        """Probability that the case with these votes is true."""
        true, *false = self.weights(votes)
        return true / sum(false, true)


def vote_patterns(votes: DataFrame, rules: list[str]) -> DataFrame:
    """Different vote patterns with the number `n` of their rows."""
    return stored(votes.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1), "votes")


def fit_label_model(patterns: DataFrame, rules: list[str], share: float = 0.8,
                    rounds: int = 50, tolerance: float = 1e-4) -> LabelModel:
    """The model that best explains the patterns; `share` of true cases is where the search starts.

    Only the number of rows for each combination of votes is read, at most
    3 ** rules numbers, so the estimate costs the same for any number of rows.
    """
    counts = [({r: row[r] for r in rules}, row["n"])
              for row in patterns.groupBy(*rules).agg(F.sum("n").alias("n")).orderBy(*rules).collect()]
    total = sum(n for _, n in counts)
    groups = range(len(rules) + 1)
    model = LabelModel(
        [share] + [(1 - share) / len(rules)] * len(rules),
        [dict.fromkeys(rules, TRUE)] + [{r: OWN if r == own else OTHER for r in rules} for own in rules])
    for _ in range(rounds if total else 0):
        # Each estimate starts from one imagined case at the model's last rate.
        cases = list(model.shares)
        refused = [dict(rates) for rates in model.refused]
        voted = [dict.fromkeys(rules, 1.0) for _ in groups]
        for votes, n in counts:
            weights = [share * math.prod(rates[r] if v == -1 else 1 - rates[r] for r, v in votes.items() if v)
                       for share, rates in zip(model.shares, model.refused)]
            for g in groups:
                part = n * weights[g] / sum(weights)
                cases[g] += part
                for r, v in votes.items():
                    refused[g][r] += part * (v == -1)
                    voted[g][r] += part * (v != 0)
        fitted = LabelModel(
            [c / (total + 1) for c in cases],
            [{r: min(1 - LIMIT, max(LIMIT, refused[g][r] / voted[g][r])) for r in rules} for g in groups])
        change = max(abs(a - b) for a, b in zip(model.shares, fitted.shares))
        model = fitted
        if change < tolerance:
            break
    return model
