-- gold_load_report: final SELECT over the layers in layers.sql.
SELECT *, (duplicate_track_sk = 0 AND orphan_artist = 0 AND orphan_genre = 0 AND orphan_time = 0) AS passed
FROM (
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM dim_genre) AS dim_genre_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM dim_time) AS dim_time_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM dim_region) AS dim_region_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM dim_artist) AS dim_artist_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM fact_track) AS fact_track_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM fact_track_popularity) AS fact_popularity_rows,
  (SELECT CAST(count(*) - count(DISTINCT track_sk) AS BIGINT) FROM fact_track) AS duplicate_track_sk,
  (SELECT CAST(count(*) AS BIGINT) FROM fact_track f WHERE f.artist_sk IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM dim_artist d WHERE d.artist_sk = f.artist_sk)) AS orphan_artist,
  (SELECT CAST(count(*) AS BIGINT) FROM fact_track f WHERE f.genre_sk IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM dim_genre d WHERE d.genre_sk = f.genre_sk)) AS orphan_genre,
  (SELECT CAST(count(*) AS BIGINT) FROM fact_track f WHERE f.time_sk IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM dim_time d WHERE d.time_sk = f.time_sk)) AS orphan_time,
  (SELECT CAST(count(*) AS BIGINT) FROM fact_track WHERE genre_sk IS NULL) AS null_genre_sk
)
