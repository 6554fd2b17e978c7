"""Context-tree weighting over bytes.

A byte is coded as eight binary decisions. Each decision has, for every context
of 0 to ``DEPTH`` preceding bytes, a Krichevsky-Trofimov estimate from the counts
of its two outcomes there. The weighting mixes these estimates: a context's own
estimate and the split into longer contexts each get the weight that they have
earned on the training text.

Every context of the training text counts. Contexts of up to ``SHARED`` bytes are few
by definition. The longer ones are worked out in parts, one or more for each of their
last ``SHARED + 1`` bytes, which need no more of each other than one sum per decision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fundlens.llm.shingles import mixed

DEPTH = 5
SHARED = 1

#: Stands ``DEPTH`` times before each text as the context of its first bytes; never coded itself.
START = 13


def gram_keys(coded: np.ndarray) -> np.ndarray:
    """For each coded byte, the ``DEPTH`` before it and itself as one integer."""
    n = len(coded) - DEPTH
    keys = np.zeros(n, np.int64)
    for i in range(DEPTH + 1):
        keys <<= 8
        keys |= coded[i : i + n]
    return keys[coded[DEPTH:] != START]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.ones_like(x)
    for i in range(8):
        shift *= np.where(x < 1e6, x + i, 1.0)
    y = np.where(x < 1e6, x + 8, x)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimator gives a whole sequence of decisions."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


@dataclass
class _Nodes:
    """The decisions after ``bit`` bits of a byte in the contexts of one depth, in key order."""

    keys: np.ndarray
    ones: np.ndarray
    total: np.ndarray


def _nodes(keys: np.ndarray, counts: np.ndarray, bit: int) -> _Nodes:
    prefix = keys >> (8 - bit)
    starts = np.flatnonzero(np.diff(prefix, prepend=-1))
    ones = counts * ((keys >> (7 - bit)) & 1)
    return _Nodes(prefix[starts], np.add.reduceat(ones, starts).astype(float), np.add.reduceat(counts, starts).astype(float))


def levels_of(grams: np.ndarray, counts: np.ndarray, depths: range = range(DEPTH + 1)) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each depth, sorted keys of context and byte with their counts."""
    levels = []
    for depth in depths:
        keys, at = np.unique(grams & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        levels.append((keys, np.bincount(at, counts, len(keys)).astype(np.int64)))
    return levels


def _parents(nodes: list[_Nodes], bit: int) -> list[np.ndarray]:
    """For each depth but 0, where the nodes' next shorter contexts stand; the first entry is empty."""
    masks = [(1 << (8 * (depth - 1) + bit)) - 1 for depth in range(1, len(nodes))]
    shorter = zip(nodes, nodes[1:], masks, strict=False)
    return [np.zeros(0, np.int64), *(np.searchsorted(above.keys, node.keys & mask) for above, node, mask in shorter)]


def _alone(node: _Nodes) -> np.ndarray:
    return _log_estimate(node.total - node.ones, node.ones)


def _shared_ids(node: _Nodes, bit: int) -> np.ndarray:
    """Nodes of depth ``SHARED`` numbered across all bits, in order."""
    return node.keys | (1 << (8 * SHARED + bit))


def longer_contexts(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What one part adds to the split of each node of depth ``SHARED``: its number and a log-probability."""
    levels, ids, sums = levels_of(grams, counts), [], []
    for bit in range(8):
        nodes = [_nodes(*level, bit) for level in levels]
        parents, inner = _parents(nodes, bit), _alone(nodes[-1])
        for d in range(DEPTH - 1, SHARED - 1, -1):
            split = np.bincount(parents[d + 1], inner, len(nodes[d].keys))
            inner = np.logaddexp(_alone(nodes[d]), split) - np.log(2)
        ids.append(_shared_ids(nodes[SHARED], bit))
        sums.append(split)
    return np.concatenate(ids), np.concatenate(sums)


class ContextTree:
    """Fitted from ``levels``: for each depth, sorted keys of context and byte with their counts.

    Where the levels below ``SHARED`` hold one part only, ``longer`` has the sums of
    ``longer_contexts`` over all parts, in the order of their numbers.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], longer: tuple[np.ndarray, np.ndarray] | None = None):
        self.keys: list[list[np.ndarray]] = [[] for _ in levels]
        self.chance: list[list[np.ndarray]] = [[] for _ in levels]
        for bit in range(8):
            self._weigh([_nodes(*level, bit) for level in levels], bit, longer)

    def _weigh(self, nodes: list[_Nodes], bit: int, longer: tuple[np.ndarray, np.ndarray] | None) -> None:
        parents, inner = _parents(nodes, bit), _alone(nodes[-1])
        weight = [np.ones(len(n.keys)) for n in nodes]
        for d in range(len(nodes) - 2, -1, -1):
            if d == SHARED and longer is not None:
                split = longer[1][np.searchsorted(longer[0], _shared_ids(nodes[d], bit))]
            else:
                split = np.bincount(parents[d + 1], inner, len(nodes[d].keys))
            alone = _alone(nodes[d]) - np.log(2)
            inner = np.logaddexp(alone, split - np.log(2))
            weight[d] = np.exp(alone - inner)
        mixed_so_far, left = np.zeros(len(nodes[0].keys)), np.ones(len(nodes[0].keys))
        for d, node in enumerate(nodes):
            if d:
                mixed_so_far, left = mixed_so_far[parents[d]], left[parents[d]]
            own = (node.ones + 0.5) / (node.total + 1)
            self.keys[d].append(node.keys)
            self.chance[d].append(mixed_so_far + left * own)
            mixed_so_far = mixed_so_far + left * weight[d] * own
            left = left * (1 - weight[d])

    def log10_probability(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte after the others."""
        total = np.zeros(len(grams))
        for bit in range(8):
            chance, open_ = np.full(len(grams), 0.5), np.arange(len(grams))
            for d in range(len(self.keys) - 1, -1, -1):
                keys = self.keys[d][bit]
                if not len(open_) or not len(keys):
                    continue
                wanted = (grams[open_] & ((1 << 8 * (d + 1)) - 1)) >> (8 - bit)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                found = keys[at] == wanted
                chance[open_[found]] = self.chance[d][bit][at[found]]
                open_ = open_[~found]
            total += np.log10(np.where((grams >> (7 - bit)) & 1, chance, 1 - chance))
        return total


class GramTable:
    """A hash table from distinct grams to their log10 probabilities."""

    def __init__(self, grams: np.ndarray, answers: np.ndarray):
        self.bits = max(4, int(2 * len(grams)).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int64)
        self.answers = np.zeros(1 << self.bits, np.float32)
        left, probe = np.arange(len(grams)), 0
        while len(left):
            slot = self._slot(grams[left], probe)
            free = self.slots[slot] < 0
            self.slots[slot[free]] = grams[left[free]]  # of several for one slot the last stays
            placed = self.slots[slot] == grams[left]
            self.answers[slot[placed]] = answers[left[placed]]
            left = left[~placed]
            probe += 1

    def _slot(self, grams: np.ndarray, probe: int) -> np.ndarray:
        start = (mixed(grams.view(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)
        return (start + probe) & ((1 << self.bits) - 1)

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The answers, 0 where there is none, and whether there is one."""
        result, known = np.zeros(len(grams), np.float32), np.zeros(len(grams), bool)
        left, wanted, probe = np.arange(len(grams)), grams, 0
        while len(left):
            slot = self._slot(wanted, probe)
            there = self.slots[slot]
            found = there == wanted
            result[left[found]] = self.answers[slot[found]]
            known[left[found]] = True
            onward = ~found & (there >= 0)
            left, wanted, probe = left[onward], wanted[onward], probe + 1
        return result, known
