-- silver_quality_report: final SELECT over the layers in layers.sql.
SELECT
  CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) - count(DISTINCT track_id) AS BIGINT) AS duplicate_ids,
  CAST(count(*) FILTER (WHERE track_id IS NULL) AS BIGINT) AS null_track_id,
  CAST(count(*) FILTER (WHERE popularity IS NULL) AS BIGINT) AS null_popularity,
  CAST(count(*) FILTER (WHERE genre IS NULL) AS BIGINT) AS null_genre,
  CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS null_year,
  CAST(count(*) FILTER (WHERE popularity < 0 OR popularity > 100) AS BIGINT) AS popularity_violations,
  CAST(count(*) FILTER (WHERE danceability < 0 OR danceability > 1 OR energy < 0 OR energy > 1
                          OR valence < 0 OR valence > 1 OR acousticness < 0 OR acousticness > 1) AS BIGINT) AS unit_violations,
  CAST(count(country) AS BIGINT) AS with_country,
  CAST(CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(country) / count(*) END AS DOUBLE) AS country_pct,
  CAST(count(DISTINCT genre) AS BIGINT) AS distinct_genres,
  min(year) AS min_year, max(year) AS max_year,
  CAST(count(*) FILTER (WHERE track_id IS NULL OR popularity < 0 OR popularity > 100
                          OR danceability < 0 OR danceability > 1 OR energy < 0 OR energy > 1
                          OR valence < 0 OR valence > 1 OR acousticness < 0 OR acousticness > 1) AS BIGINT) AS contract_failures,
  (count(*) FILTER (WHERE track_id IS NULL) = 0 AND count(*) - count(DISTINCT track_id) = 0) AS passed
FROM matched
