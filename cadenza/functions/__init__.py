"""Column-to-column functions: name keys, lenient numbers and JSON bodies."""
from cadenza.functions.numbers import (
    decade_of,
    has_fraction,
    is_blank,
    is_unparsable,
    lenient_double,
    lenient_int,
)
from cadenza.functions.text import artist_key, name_key, primary_artist_key, strip_accents

__all__ = [
    "artist_key", "decade_of", "has_fraction", "is_blank", "is_unparsable",
    "lenient_double", "lenient_int", "name_key", "primary_artist_key",
    "strip_accents",
]
