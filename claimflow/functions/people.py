"""Column functions for policyholder names and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column) -> Column:
    """Normalize a name to title-case "First Last". A single comma indicates "last, first" input."""
    first, last = (F.trim(F.substring_index(name, ",", index)) for index in (-1, 1))
    is_inverted = name.rlike(r"^[^,]*+,[^,]*+\z")
    return F.initcap(
        F.when(is_inverted, F.concat_ws(" ", first, last)).otherwise(F.trim(name))
    )


def split_name(name: Column) -> tuple[Column, Column]:
    """Return the first two words of a normalized name. The second is null for a one-word name."""
    words = F.split(name, " ", 3)
    return F.get(words, 0), F.get(words, 1)


def build_address(borough: Column | str, zip_code: Column | str) -> Column:
    """Build the address string used for geocoding. Returns null if either part is null."""
    return F.concat(borough, F.lit(", "), zip_code)
