"""Site profiles: what an extraction job must know of a portal, as plain values.

A profile names the portal, the selectors of its unit-type cards, the words that a card
without such an element must contain, and the labels its card texts use. A further portal needs
a further profile (`SiteProfile.from_dict` takes what a JSON file holds) and no code.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field, fields
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina import SOURCE_NAME
from vitrina.functions.html import has_class

_SELECTOR = re.compile(r"([a-zA-Z][\w-]*)?((?:\.[\w-]+|\[[\w-]+=(?:'[^']*'|\"[^\"]*\")\])*)")
_PART = re.compile(r"\.([\w-]+)|\[([\w-]+)=['\"]([^\]]*)['\"]\]")


def selector_matches(selector: str) -> Callable[[Column], Column]:
    """A test of elements for the tag, classes and attribute values of a CSS selector such as ``li.card[role='row']``."""
    found = _SELECTOR.fullmatch(selector)
    if not found or not selector:
        raise ValueError(f"not a selector of one element: {selector!r}")

    def matches(element: Column) -> Column:
        conditions = [element["tag"] == F.lit(found[1].lower())] if found[1] else []
        for name, attribute, value in _PART.findall(found[2]):
            conditions.append(has_class(element, name) if name else F.coalesce(element["attrs"][attribute] == F.lit(value), F.lit(False)))
        return reduce(Column.__and__, conditions)

    return matches


@dataclass(frozen=True)
class CardLabels:
    """The words around the values of a card text; each may be written in several ways, whatever the case."""

    opening: tuple[str, ...] = ("Plano",)
    units: tuple[str, ...] = ("unidades", "unidad")
    available: tuple[str, ...] = ("disponible",)
    price: tuple[str, ...] = ("Desde",)
    model: tuple[str, ...] = ("Modelo",)
    area_unit: tuple[str, ...] = ("m²", "m2", "mÂ²")
    floors: tuple[str, ...] = ("Pisos", "Piso")
    floor_range: tuple[str, ...] = ("al",)
    bedrooms: tuple[str, ...] = ("dorm",)
    bathrooms: tuple[str, ...] = ("baño", "bañÃ±o")

    def pattern(self, name: str) -> str:
        """The label as a part of a regular expression."""
        ways = [re.escape(x) for x in getattr(self, name)]
        if not ways:
            raise ValueError(f"the label {name} has no words")
        return ways[0] if len(ways) == 1 else f"(?:{'|'.join(ways)})"


@dataclass(frozen=True)
class SiteProfile:
    """How one portal shows its unit types; the defaults are those of `SOURCE_NAME`."""

    source: str = SOURCE_NAME
    #: Card containers, tried in this order; the first that matches two or more elements wins.
    card_selectors: tuple[str, ...] = (".modelo-card", ".model-card", "[data-testid='model-card']", ".card-modelo", ".card")
    #: What a block of a page without such elements must contain to count as a card.
    keywords: tuple[str, ...] = ("Modelo", "Desde", "m")
    labels: CardLabels = field(default_factory=CardLabels)

    @classmethod
    def from_dict(cls, values: dict) -> SiteProfile:
        """A profile from plain lists, texts and an object of labels; what is missing keeps its default."""
        def checked(kind: type, given: dict) -> dict:
            if unknown := set(given) - {f.name for f in fields(kind)}:
                raise ValueError(f"a profile has no {', '.join(sorted(unknown))}")
            return {k: tuple(v) if isinstance(v, list) else v for k, v in given.items()}

        values = checked(cls, values)
        return cls(**values | {"labels": CardLabels(**checked(CardLabels, values.get("labels", {})))})


DEFAULT_PROFILE = SiteProfile()
