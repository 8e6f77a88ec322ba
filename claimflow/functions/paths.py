"""Column functions that extract photo metadata from file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# File naming conventions: training photos look like "12-major.png" or "12-major (2).png", and
# claim photo names end at the first "jpg".
_TRAINING_LABEL = r"(?:^|/)\d+-([A-Za-z]+)(?: \(\d+\))?\.png\z"
_CLAIM_IMAGE_NAME = r"(?s)^.*/(.+?jpg)"


def label_from_path(path: Column | str) -> Column:
    """Return the damage label in a training photo's file name, or an empty string."""
    return F.regexp_extract(path, _TRAINING_LABEL, 1)


def image_name_from_path(path: Column | str) -> Column:
    """Return a claim photo's name as used in the metadata files, or an empty string."""
    return F.regexp_extract(path, _CLAIM_IMAGE_NAME, 1)


def unescape_uri(uri: Column | str) -> Column:
    """Decode a percent-encoded URI. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def file_name(path: Column | str) -> Column:
    """Return the basename of a path."""
    return F.substring_index(path, "/", -1)
