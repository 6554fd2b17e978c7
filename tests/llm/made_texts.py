"""Made-up prose for the tests of this folder."""

from __future__ import annotations

import random


def prose(seed: int, words: int, stems: str = "ba co di fu ge ha lo mi nu pa re so ti vu") -> str:
    rng, parts = random.Random(seed), stems.split()
    return " ".join("".join(rng.choices(parts, k=rng.choice((1, 2, 2, 3)))) for _ in range(words))


def edited(text: str, seed: int, changes: int) -> str:
    """A near copy: ``changes`` words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"new{seed}x{at}"
    return " ".join(words)
