-- One row per runway row and field whose non-null text does not convert.
SELECT id AS runway_id, airport_ref, 'length_ft' AS field, length_ft AS raw_value FROM runways WHERE length_ft IS NOT NULL AND (CASE WHEN regexp_full_match(length_ft, '[+-]?[0-9]+') THEN TRY_CAST(length_ft AS BIGINT) END) IS NULL
UNION ALL
SELECT id AS runway_id, airport_ref, 'width_ft' AS field, width_ft AS raw_value FROM runways WHERE width_ft IS NOT NULL AND (CASE WHEN regexp_full_match(width_ft, '[+-]?[0-9]+') THEN TRY_CAST(width_ft AS BIGINT) END) IS NULL
UNION ALL
SELECT id AS runway_id, airport_ref, 'le_elevation_ft' AS field, le_elevation_ft AS raw_value FROM runways WHERE le_elevation_ft IS NOT NULL AND (CASE WHEN regexp_full_match(le_elevation_ft, '[+-]?[0-9]+') THEN TRY_CAST(le_elevation_ft AS BIGINT) END) IS NULL
UNION ALL
SELECT id AS runway_id, airport_ref, 'le_displaced_threshold_ft' AS field, le_displaced_threshold_ft AS raw_value FROM runways WHERE le_displaced_threshold_ft IS NOT NULL AND (CASE WHEN regexp_full_match(le_displaced_threshold_ft, '[+-]?[0-9]+') THEN TRY_CAST(le_displaced_threshold_ft AS BIGINT) END) IS NULL
UNION ALL
SELECT id AS runway_id, airport_ref, 'he_elevation_ft' AS field, he_elevation_ft AS raw_value FROM runways WHERE he_elevation_ft IS NOT NULL AND (CASE WHEN regexp_full_match(he_elevation_ft, '[+-]?[0-9]+') THEN TRY_CAST(he_elevation_ft AS BIGINT) END) IS NULL
UNION ALL
SELECT id AS runway_id, airport_ref, 'he_displaced_threshold_ft' AS field, he_displaced_threshold_ft AS raw_value FROM runways WHERE he_displaced_threshold_ft IS NOT NULL AND (CASE WHEN regexp_full_match(he_displaced_threshold_ft, '[+-]?[0-9]+') THEN TRY_CAST(he_displaced_threshold_ft AS BIGINT) END) IS NULL
UNION ALL
SELECT id AS runway_id, airport_ref, 'le_latitude_deg' AS field, le_latitude_deg AS raw_value FROM runways WHERE le_latitude_deg IS NOT NULL AND (CASE WHEN regexp_full_match(le_latitude_deg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(le_latitude_deg AS DECIMAL(18,6)) END) IS NULL
UNION ALL
SELECT id AS runway_id, airport_ref, 'le_longitude_deg' AS field, le_longitude_deg AS raw_value FROM runways WHERE le_longitude_deg IS NOT NULL AND (CASE WHEN regexp_full_match(le_longitude_deg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(le_longitude_deg AS DECIMAL(18,6)) END) IS NULL
UNION ALL
SELECT id AS runway_id, airport_ref, 'le_heading_degT' AS field, le_heading_degT AS raw_value FROM runways WHERE le_heading_degT IS NOT NULL AND (CASE WHEN regexp_full_match(le_heading_degT, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(le_heading_degT AS DECIMAL(18,6)) END) IS NULL
UNION ALL
SELECT id AS runway_id, airport_ref, 'he_latitude_deg' AS field, he_latitude_deg AS raw_value FROM runways WHERE he_latitude_deg IS NOT NULL AND (CASE WHEN regexp_full_match(he_latitude_deg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(he_latitude_deg AS DECIMAL(18,6)) END) IS NULL
UNION ALL
SELECT id AS runway_id, airport_ref, 'he_longitude_deg' AS field, he_longitude_deg AS raw_value FROM runways WHERE he_longitude_deg IS NOT NULL AND (CASE WHEN regexp_full_match(he_longitude_deg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(he_longitude_deg AS DECIMAL(18,6)) END) IS NULL
UNION ALL
SELECT id AS runway_id, airport_ref, 'he_heading_degT' AS field, he_heading_degT AS raw_value FROM runways WHERE he_heading_degT IS NOT NULL AND (CASE WHEN regexp_full_match(he_heading_degT, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(he_heading_degT AS DECIMAL(18,6)) END) IS NULL
