"""Generic DataFrame operators the catalogue jobs are built from."""

from cadenza.operators.dedupe import keep_first_per_key
from cadenza.operators.joins import lookup_join
from cadenza.operators.keys import dense_keys
from cadenza.operators.ordering import asc_nulls_last_key, desc_nulls_last_key, first_by

__all__ = [
    "asc_nulls_last_key", "dense_keys", "desc_nulls_last_key", "first_by", "keep_first_per_key",
     "lookup_join",
]
