"""Prices of the reservation problem."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Prices:
    """Energy price ``p``, shortfall penalty ``a`` and switching penalty ``b`` (per kW and slot)."""

    p: float = 0.2
    a: float = 2.0
    b: float = 2.0


DEFAULT_PRICES = Prices()

# Plans are searched with prices scaled by this factor. Prices given to one decimal then become
# integers, so the level method's tie tests compare exact values and always pick the lower plan.
PRICE_SCALE = 10.0
