"""Proportional budget allocation: capped fractional shares and integer Sainte-Laguë apportionment."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction

Amount = int | Fraction


def allocate_capped_shares(
    budget: Amount, weights: Sequence[Amount], caps: Sequence[Amount]
) -> list[Fraction]:
    """Allocate a budget by weight, redistributing any excess over a cap to the shares still below theirs."""
    shares = [Fraction(0)] * len(weights)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weights)
    eligible_indices = (i for i, weight in enumerate(weights) if weight > 0)
    for i in sorted(eligible_indices, key=lambda i: Fraction(caps[i]) / weights[i]):
        shares[i] = min(
            Fraction(caps[i]), remaining_budget * weights[i] / remaining_weight
        )
        remaining_budget = remaining_budget - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def sainte_lague(seats: int, votes: Sequence[Amount], caps: Sequence[int]) -> list[int]:
    """Allocate each seat to the party with the highest quotient votes / (2 * allocated seats + 1).

    Ties go to the lowest index. Parties at their cap or without votes are skipped, so some seats may
    remain unallocated. Running time does not grow with the number of seats unless a cap is reached.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    # Allocate the highest quotients in bulk by rounding the shares of a slightly smaller seat count.
    bulk_seats = max(0, seats - len(votes))
    allocated = [
        min(cap, math.floor(Fraction(vote * bulk_seats) / total_votes + Fraction(1, 2)))
        for vote, cap in zip(votes, caps)
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * allocated[party] + 1), party

    heap = sorted(
        make_heap_entry(party)
        for party, vote in enumerate(votes)
        if vote and allocated[party] < caps[party]
    )
    remaining_seats = seats - sum(allocated)
    while heap and remaining_seats:
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        remaining_seats -= 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return allocated
