"""Long lists of items that follow one another in a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items that one fold goes through.
BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def fold_in_blocks(items: Column, size: Callable[[Column], Column], fold: Callable[[Column, Column], Column]) -> Column:
    """Join the arrays that ``fold(block, start)`` makes of successive blocks of ``items``.

    ``start`` is the summed ``size`` of all items before the block. A fold that adds to an array copies it each time; over
    blocks this takes a time in proportion to the number of items, not to its square.
    """
    def blocks(whole: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.slice(whole, first, BLOCK))

    def joined(cut: Column) -> Column:
        total = lambda block: F.aggregate(block, F.lit(0), lambda n, item: n + size(item))
        starts = F.aggregate(cut, F.array(F.lit(0)), lambda held, block: F.concat(held, F.array(F.element_at(held, -1) + total(block))))
        return F.flatten(F.zip_with(cut, F.slice(starts, F.lit(1), F.size(cut)), fold))

    return once(once(items, blocks), joined)
