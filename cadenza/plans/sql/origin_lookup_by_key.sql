-- origin_lookup_by_key: final SELECT over the layers in layers.sql.
SELECT artist_key, country, mb_artist_mbid, area FROM lookup
