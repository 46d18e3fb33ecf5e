-- Reference result of the offset_month_shifts query (DuckDB dialect).
WITH typed AS (
    SELECT _batch_id, _row_pos,
           CASE WHEN regexp_full_match(trim(sale_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?))?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$') THEN TRY_CAST(trim(sale_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS sale_date,
           CASE WHEN regexp_full_match(trim(sale_price), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(sale_price) AS DOUBLE) END AS sale_price,
           zip_code, borough, neighborhood, address,
           gross_square_feet AS gross_sqft, land_square_feet AS land_sqft,
           building_class_at_time_of AS building_class, tax_class_at_time_of_sale AS tax_class,
           total_units, block, lot
    FROM sale_feed
)
SELECT t._batch_id, t._row_pos, f.sale_date AS sale_date_raw,
       CAST(date_trunc('month', TRY_CAST(substr(trim(f.sale_date), 1, 10) AS DATE)) AS TIMESTAMP) AS written_month,
       CAST(date_trunc('month', t.sale_date) AS TIMESTAMP) AS month
FROM typed t JOIN sale_feed f USING (_batch_id, _row_pos)
WHERE t.sale_date IS NOT NULL AND t.sale_price IS NOT NULL AND t.sale_price > 0
  AND regexp_full_match(trim(f.sale_date), '^.*[0-9]{2}:[0-9]{2}.*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
  AND CAST(date_trunc('month', TRY_CAST(substr(trim(f.sale_date), 1, 10) AS DATE)) AS TIMESTAMP)
      <> CAST(date_trunc('month', t.sale_date) AS TIMESTAMP)
