"""Which tokens may stand side by side in a byte-pair encoding.

Byte-pair encoding has two properties that both tokenizer operators build on: every prefix of a
text has one last token, and a row of tokens is an encoding if each neighbouring pair is one.
"""

from __future__ import annotations

from collections.abc import Callable

# Results kept per worker before a cache starts anew, and the longest key that is kept.
CACHE_SIZE = 400_000
REMEMBERED_LENGTH = 48


class Cache(dict):
    """A dict that fills itself by a function and starts anew when full, so its memory is bounded.

    Keys are strings or tuples; results for long strings are made afresh each time.
    """

    def __init__(self, make: Callable, size: int = CACHE_SIZE):
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= self.size:
                self.clear()
            self[key] = value
        return value


def merged(symbols: list[str], rank: Callable[[str, str], float | None]) -> list[str]:
    """Plain byte-pair encoding: join the pair of least rank, leftmost first, until none can be joined."""
    symbols = list(symbols)
    while len(symbols) > 1:
        ranks = [(r, i) for i in range(len(symbols) - 1) if (r := rank(symbols[i], symbols[i + 1])) is not None]
        if not ranks:
            break
        _, i = min(ranks)
        symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


def pair_test(rank: Callable[[str, str], float | None], size: int = CACHE_SIZE) -> Cache:
    """A cache that says of (left, right) whether the encoding of their text is these two tokens.

    With an empty ``left`` it says whether ``right`` is its own encoding.
    """
    return Cache(lambda pair: merged([*pair[0], *pair[1]], rank) == [t for t in pair if t], size)
