"""Technology areas of CPC sections."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# CPC section letter -> technology area name. Matching is exact and
# case-sensitive; any other section is "Other".
TECHNOLOGY_AREAS = {
    "A": "Human Necessities",
    "B": "Performing Operations / Transporting",
    "C": "Chemistry / Metallurgy",
    "D": "Textiles / Paper",
    "E": "Fixed Constructions",
    "F": "Mechanical Engineering",
    "G": "Physics",
    "H": "Electricity",
    "Y": "Emerging Technologies",
}
OTHER_AREA = "Other"
AREA_LABELS = tuple(TECHNOLOGY_AREAS.values()) + (OTHER_AREA,)


def technology_area(section: Column) -> Column:
    """The technology area of a CPC section letter."""
    lookup = F.create_map(*[F.lit(v) for v in chain.from_iterable(TECHNOLOGY_AREAS.items())])
    return F.coalesce(F.try_element_at(lookup, section), F.lit(OTHER_AREA))
