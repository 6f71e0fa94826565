"""Helpers for building regular expressions that run efficiently on the JVM.

Java matches an enumerated character class with a single bit set lookup but checks ranges one by one, which is
several times slower. It also matches repeated groups recursively unless the quantifier is possessive, so the
expressions in this package use ``(?:[...]+|...)*+`` to avoid stack overflows on long texts.
"""

from __future__ import annotations

from collections.abc import Iterable

ASCII = frozenset(map(chr, range(128)))
CONTROLS = frozenset(map(chr, range(32)))


def listed(characters: Iterable[str]) -> str:
    """Return the body of a character class that enumerates the given ASCII characters."""
    return "".join(rf"\x{ord(character):02x}" for character in sorted(characters))
