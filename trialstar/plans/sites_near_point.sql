-- Sites within 1500 km of (40.0, -75.0), haversine on a 6371 km sphere.
WITH dst AS (SELECT * FROM stg_sites WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE status = 'SUCCESS') QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY etl_created_at DESC, batch_id DESC) = 1),
d AS (SELECT site_key, facility_name, city, country,
  2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(latitude - 40.0) / 2), 2)
    + cos(radians(40.0)) * cos(radians(latitude)) * pow(sin(radians(longitude + 75.0) / 2), 2)))) AS distance_km
  FROM dst WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT * FROM d WHERE distance_km <= 1500.0
