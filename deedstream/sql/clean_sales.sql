-- Reference result of the clean_sales query (DuckDB dialect).
WITH typed AS (
    SELECT _batch_id, _row_pos,
           CASE WHEN regexp_full_match(trim(sale_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?))?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$') THEN TRY_CAST(trim(sale_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS sale_date,
           CASE WHEN regexp_full_match(trim(sale_price), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(sale_price) AS DOUBLE) END AS sale_price,
           zip_code, borough, neighborhood, address,
           gross_square_feet AS gross_sqft, land_square_feet AS land_sqft,
           building_class_at_time_of AS building_class, tax_class_at_time_of_sale AS tax_class,
           total_units, block, lot
    FROM sale_feed
),
clean AS (
    SELECT * FROM typed
    WHERE sale_date IS NOT NULL AND sale_price IS NOT NULL AND sale_price > 0
)
SELECT * FROM clean
