"""cadenza: a Spark-native ETL and analytics engine for music-track catalogues.

Raw track lines land as bronze, become typed and deduplicated silver tracks,
are enriched with artist origins through a normalised name key, pass a
quality gate, and are published as a star schema that answers how audio
features relate to popularity, release year, artist country and genre.
"""

__version__ = "0.1.0"
