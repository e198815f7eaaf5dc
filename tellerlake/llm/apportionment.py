"""Proportional allocation by weight, using exact arithmetic."""

import heapq
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a party's cap to the others.

    The shares sum to less than ``total`` only if every party with a nonzero weight is at its cap.
    """
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    eligible_parties = [party for party, weight in enumerate(weights) if weight]
    for party in sorted(
        eligible_parties, key=lambda party: caps[party] / weights[party]
    ):
        shares[party] = min(
            total * weights[party] / remaining_weight, Fraction(caps[party])
        )
        total -= shares[party]
        remaining_weight -= weights[party]
    return shares


def apportion_sainte_lague(votes: Sequence[Fraction], seats: int) -> list[int]:
    """Allocate seats by highest Sainte-Laguë quotient, ``votes / (2 * allocated + 1)``.

    Ties go to the lowest index. Quotients above a safe divisor are allocated in bulk, so runtime is
    independent of the seat count. Increasing ``seats`` never reduces a party's allocation.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    bulk_seats = max(seats - len(votes), 0)
    allocated = [
        (2 * bulk_seats * party_votes + total_votes) // (2 * total_votes)
        for party_votes in votes
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party], 2 * allocated[party] + 1), party

    heap = sorted(map(make_heap_entry, range(len(votes))))
    for _ in range(seats - sum(allocated)):
        party = heap[0][1]
        allocated[party] += 1
        heapq.heapreplace(heap, make_heap_entry(party))
    return allocated
