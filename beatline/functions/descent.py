"""Victim-descent codes and their names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One-letter victim-descent codes and their names, as published with the records.
DESCENT_LABELS = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}


def decode_descent(c: Column | str) -> Column:
    """Exact, case-sensitive lookup; unknown codes pass through, NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    pairs = []
    for code, label in DESCENT_LABELS.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)
