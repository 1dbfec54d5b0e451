"""Made-up prose for the tests."""

from __future__ import annotations

import random

WORDS = ("river stone light garden winter letter music paper silver window bread market summer engine bridge forest "
         "candle harbour valley island mirror pencil ladder basket thunder copper meadow lantern").split()


def prose(seed: int, n_words: int) -> str:
    """Made-up text that is the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n_words))
