"""Forward-backward over many label sequences at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Chains(NamedTuple):
    """``likely``: label probabilities at each place; ``moves``: expected number of each
    transition; ``log_sum``: natural logarithm of each sequence's total weight."""

    likely: np.ndarray | None
    moves: np.ndarray
    log_sum: np.ndarray


def forward_backward(emit: np.ndarray, first: np.ndarray, move: np.ndarray, start: np.ndarray | float = 1.0,
                     backward: bool = True, moves: bool = False) -> Chains:
    """Sum over all label paths of the sequences ``first[s]:first[s + 1]``, rescaled at every step.

    ``emit[i, k]`` weighs label k at place i, ``move[j, k]`` a step from j to k
    and ``start`` the first label.  All sequences advance together, the longest
    first, so each step is one array operation.  An empty sequence weighs 1.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, longest = first[:-1][order], int(sizes.max(initial=0))
    alive = np.searchsorted(-sizes[order], -np.arange(longest), side="left")
    move = move.astype(emit.dtype)
    log_sum, counted = np.zeros(len(sizes)), np.zeros(move.shape)
    ahead = np.empty_like(emit) if backward else None
    now = None
    for t in range(longest):
        at = begin[: alive[t]] + t
        now = emit[at] * start if now is None else (now[: alive[t]] @ move) * emit[at]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        log_sum[: alive[t]] += np.log(scale)
        if backward:
            ahead[at] = now
    by_sequence = np.empty_like(log_sum)
    by_sequence[order] = log_sum
    if not backward or not longest:
        return Chains(ahead, counted, by_sequence)

    back = np.ones((alive[-1], emit.shape[1]), emit.dtype)
    for t in range(longest - 1, 0, -1):
        at = begin[: alive[t]] + t
        arriving = emit[at] * back
        before = arriving @ move.T
        if moves:
            weight = (ahead[at - 1] * before).sum(axis=1, keepdims=True)
            counted += (ahead[at - 1] / weight).T @ arriving * move
        ahead[at] *= back
        before /= before.sum(axis=1, keepdims=True)
        back = np.ones((alive[t - 1], emit.shape[1]), emit.dtype)
        back[: alive[t]] = before
    ahead[begin[: alive[0]]] *= back
    ahead /= ahead.sum(axis=1, keepdims=True)
    return Chains(ahead, counted, by_sequence)
