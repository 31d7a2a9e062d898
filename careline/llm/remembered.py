"""A memory of results for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable


class Remembered(dict):
    """Results of ``make`` by argument: the last ``size`` of them, and at most as many older ones.

    When the newer half is full it becomes the older one, so what is asked for often is
    never forgotten and memory stays bounded.  Arguments that are not ``small`` are not kept.
    """

    def __init__(self, make: Callable, size: int, small: Callable[[Hashable], bool]):
        self.make, self.size, self.small, self.older = make, size, small, {}

    def __missing__(self, key: Hashable):
        if not self.small(key):
            return self.make(key)
        if len(self) >= self.size:
            self.age()
        found = self[key] = self.older[key] if key in self.older else self.make(key)
        return found

    def age(self) -> None:
        self.older = dict(self)
        self.clear()

    def learn(self, keys: set, make_all: Callable[[list], Iterable]) -> None:
        """Make the results of all small new arguments at once."""
        new = [key for key in keys.difference(self, self.older) if self.small(key)]
        if len(self) + len(new) > self.size:
            self.age()
        self.update(zip(new, make_all(new)))
