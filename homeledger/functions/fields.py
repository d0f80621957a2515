"""Rules for extracting listing fields from a page's text fragments.

The sites have no reliable labels, so fields are extracted by position. Each rule references the
fragment columns by name and returns null if the field cannot be parsed.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger.functions.text import before, decimal, field, integer, get_line, strip

UNKNOWN = "Unknown"

# Canonical furnishing labels mapped to the spelling variants used by advertisers.
FURNISHING_ALIASES = {
    "Furnished": ["yes", "furnish"],
    "Fully Furnished": ["full furnished", "fully", "full furnish", "full"],
    "Unfurnished": ["no furnish", "no", "un-furnish"],
    "Semi Furnished": ["semi", "semi-furnished", "semi frunished", "semi furnish"],
}

# Raw text of the pool facility: a newline, the icon name and the label.
POOL_FACILITY = "\npoolPool"


def extract_raw_location() -> Column:
    """Extract the raw location from the last line of the first ``facts`` item."""
    return F.substring_index(F.get("facts", 0), "\n", -1)


def location() -> Column:
    """Return the location, or ``UNKNOWN`` if it has a hyphen (the sites' missing-value marker)."""
    raw_location = extract_raw_location()
    return F.when(raw_location.contains("-"), UNKNOWN).otherwise(raw_location)


def type_of_sale(text: Column) -> Column:
    """Normalize the sale type, e.g. ``lease hold`` to ``leasehold``."""
    return F.concat(before(text, " "), F.lit("hold"))


def lease_years(text: Column) -> Column:
    """Parse the lease term in years, e.g. 25 from ``/ 25 years``."""
    return integer(strip(before(field(text, "/ ", 1), " y")))


def year_built(text: Column) -> Column:
    """``Year Built: 2019`` as ``2019``, which stays text because sites also write ranges."""
    return field(text, ": ", 1)


def extract_tenure() -> dict[str, Column]:
    """Extract sale type and lease term from the third and fourth lines of ``facts[1]``."""
    tenure_text = F.get("facts", 1)
    sale_type = type_of_sale(get_line(tenure_text, 2))
    years = lease_years(get_line(tenure_text, 3))
    return {
        "type_of_sale": sale_type,
        "lease_years": F.when(sale_type == "leasehold", years).when(
            sale_type.isNotNull(), 0
        ),
    }


def extract_room_counts() -> dict[str, Column]:
    """Extract a villa's bedroom and bathroom counts."""
    return {
        "bedrooms": integer(strip(get_line(F.get("room_nodes", 3), 1))),
        "bathrooms": integer(strip(F.get("room_nodes", 5))),
    }


def pool() -> Column:
    """Return ``yes`` if a villa's available facilities include a pool, otherwise ``no``."""
    return F.when(F.array_contains("facilities", POOL_FACILITY), "yes").otherwise("no")


def extract_land_size() -> Column:
    """Extract the land size in ares, which has the same position in every category."""
    return decimal(_get_description_value(3))


def extract_sale_attributes() -> dict[str, Column]:
    """Extract the year built, land size and building size of a villa for sale."""
    return {
        "year_built": F.when(
            _has_year_built(), year_built(F.get("desc_items", 5))
        ).otherwise(UNKNOWN),
        "land_size_are": extract_land_size(),
        "building_size_sqm": decimal(_get_description_value_after_year(5)),
    }


def extract_rent_sizes() -> dict[str, Column]:
    """Extract a rental villa's land and building sizes. The latter has two possible positions."""
    return {
        "land_size_are": extract_land_size(),
        "building_size_sqm": F.coalesce(
            decimal(_get_description_value(4)), decimal(_get_description_value(5))
        ),
    }


def extract_furnishing() -> Column:
    """Extract the canonical furnishing label of a villa for sale, title-casing unmapped values."""
    raw_label = _get_description_value_after_year(6)
    entries = [
        (alias, label)
        for label, aliases in FURNISHING_ALIASES.items()
        for alias in aliases
    ]
    alias_map = F.create_map(*map(F.lit, chain.from_iterable(entries)))
    canonical_label = F.try_element_at(alias_map, F.lower(raw_label))
    return F.coalesce(canonical_label, F.initcap(raw_label), F.lit(UNKNOWN))


def _get_description_value(index: Column | int) -> Column:
    """Return the value of a description item, which is on the line below its label."""
    return strip(get_line(F.get("desc_items", index), 1))


def _has_year_built() -> Column:
    return F.get("desc_items", 5).contains("Year Built")


def _get_description_value_after_year(index: int) -> Column:
    """Return the description value at ``index``, shifted by one if the page has a year built."""
    return _get_description_value(F.when(_has_year_built(), index + 1).otherwise(index))
