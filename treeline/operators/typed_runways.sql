-- Runway text typed: integers and decimals when the text is plain, flags true unless '0'.
SELECT id AS runway_id,
       airport_ref,
       airport_ident,
       CASE WHEN regexp_full_match(length_ft, '[+-]?[0-9]+') THEN TRY_CAST(length_ft AS BIGINT) END AS length_ft,
       CASE WHEN regexp_full_match(width_ft, '[+-]?[0-9]+') THEN TRY_CAST(width_ft AS BIGINT) END AS width_ft,
       surface,
       CASE WHEN lighted IS NOT NULL THEN lighted <> '0' END AS lighted,
       CASE WHEN closed IS NOT NULL THEN closed <> '0' END AS closed,
       le_ident,
       CASE WHEN regexp_full_match(le_latitude_deg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(le_latitude_deg AS DECIMAL(18,6)) END AS le_latitude_deg,
       CASE WHEN regexp_full_match(le_longitude_deg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(le_longitude_deg AS DECIMAL(18,6)) END AS le_longitude_deg,
       CASE WHEN regexp_full_match(le_elevation_ft, '[+-]?[0-9]+') THEN TRY_CAST(le_elevation_ft AS BIGINT) END AS le_elevation_ft,
       CASE WHEN regexp_full_match(le_heading_degT, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(le_heading_degT AS DECIMAL(18,6)) END AS le_heading_degT,
       CASE WHEN regexp_full_match(le_displaced_threshold_ft, '[+-]?[0-9]+') THEN TRY_CAST(le_displaced_threshold_ft AS BIGINT) END AS le_displaced_threshold_ft,
       he_ident,
       CASE WHEN regexp_full_match(he_latitude_deg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(he_latitude_deg AS DECIMAL(18,6)) END AS he_latitude_deg,
       CASE WHEN regexp_full_match(he_longitude_deg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(he_longitude_deg AS DECIMAL(18,6)) END AS he_longitude_deg,
       CASE WHEN regexp_full_match(he_elevation_ft, '[+-]?[0-9]+') THEN TRY_CAST(he_elevation_ft AS BIGINT) END AS he_elevation_ft,
       CASE WHEN regexp_full_match(he_heading_degT, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(he_heading_degT AS DECIMAL(18,6)) END AS he_heading_degT,
       CASE WHEN regexp_full_match(he_displaced_threshold_ft, '[+-]?[0-9]+') THEN TRY_CAST(he_displaced_threshold_ft AS BIGINT) END AS he_displaced_threshold_ft
FROM runways
