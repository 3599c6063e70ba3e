"""Label model: how reliable are overlapping labellers, and what is the likely truth?

Expectation-maximisation over vote patterns.  The number of different patterns is
small however many rows voted, so it runs on their counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import exp, log

YES, NO, ABSTAIN = 1, 0, -1


def posteriors(patterns: Mapping[tuple[int, ...], float], prior: float = 0.1,
               accuracy: float = 0.8, rounds: int = 50,
               finds: Sequence[float] | None = None) -> dict[tuple[int, ...], float]:
    """Probability of a true YES for each pattern of votes.

    ``patterns`` maps a tuple of votes (one per labeller) to how often it occurs.
    Labellers count as independent given the truth; an abstention says nothing.
    Each labeller has its own rates of YES for true and for false rows, drawn
    towards ``accuracy`` by a few made-up votes so that none can turn around.
    ``finds`` instead gives each labeller's expected share of true rows that it finds, for
    labellers that look for one kind of case each and whose NO therefore says little.
    """
    width = max(map(len, patterns), default=0)
    expected = list(finds) if finds is not None else [accuracy] * width
    hit, alarm = expected[:width], [0.05 if finds is not None else 1 - accuracy] * width
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in patterns:
            odds = log(prior / (1 - prior))
            for k, vote in enumerate(votes):
                if vote != ABSTAIN:
                    p, q = (hit[k], alarm[k]) if vote == YES else (1 - hit[k], 1 - alarm[k])
                    odds += log(p / q)
            belief[votes] = 1 / (1 + exp(-max(-50.0, min(50.0, odds))))
        total = sum(patterns.values())
        prior = (1 + sum(n * belief[v] for v, n in patterns.items())) / (10 + total)
        for k in range(width):
            said = [(v[k], n, belief[v]) for v, n in patterns.items() if v[k] != ABSTAIN]
            weight = 0.05 * sum(n for _, n, _ in said) + 2
            true = sum(n * b for _, n, b in said)
            false = sum(n * (1 - b) for _, n, b in said)
            hit[k] = (sum(n * b for v, n, b in said if v == YES) + expected[k] * weight) / (
                true + weight)
            alarm[k] = (sum(n * (1 - b) for v, n, b in said if v == YES)
                        + 0.01 * weight) / (false + weight)
            hit[k], alarm[k] = min(hit[k], 0.999), max(alarm[k], 0.0005)
            if alarm[k] >= hit[k]:
                alarm[k] = hit[k] / 2
    return belief
