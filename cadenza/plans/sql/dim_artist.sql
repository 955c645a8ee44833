-- dim_artist: final SELECT over the layers in layers.sql.
SELECT * FROM dim_artist
