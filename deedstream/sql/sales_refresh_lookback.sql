-- Reference result of the sales_refresh_lookback query (DuckDB dialect).
WITH typed AS (
    SELECT _batch_id, _row_pos, _landed_at,
           CASE WHEN regexp_full_match(trim(sale_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?))?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$') THEN TRY_CAST(trim(sale_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS sale_date,
           CASE WHEN regexp_full_match(trim(sale_price), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(sale_price) AS DOUBLE) END AS sale_price,
           zip_code, borough, neighborhood, address,
           gross_square_feet AS gross_sqft, land_square_feet AS land_sqft,
           building_class_at_time_of AS building_class, tax_class_at_time_of_sale AS tax_class,
           total_units, block, lot
    FROM sale_feed
),
latest AS (
    SELECT _batch_id, max(sale_date) FILTER (sale_date <= _landed_at OR _landed_at IS NULL) AS latest
    FROM typed GROUP BY _batch_id
),
cursors AS (
    SELECT _batch_id, max(latest) OVER (PARTITION BY _batch_id % 100 ORDER BY _batch_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS since
    FROM latest
),
clean AS (
    SELECT typed.* FROM typed JOIN cursors USING (_batch_id)
    WHERE (since IS NULL OR sale_date > since - INTERVAL 90 DAY) AND sale_date IS NOT NULL AND sale_price IS NOT NULL AND sale_price > 0
),
sales AS (
    SELECT sale_date, sale_price, zip_code, borough, neighborhood, address, gross_sqft, land_sqft,
           building_class, tax_class, total_units, block, lot, _batch_id, _row_pos
    FROM (
        SELECT *, row_number() OVER (PARTITION BY block, lot, sale_date, sale_price
                                     ORDER BY _batch_id DESC, _row_pos DESC) AS _rn
        FROM clean
    ) WHERE _rn = 1
)
SELECT * FROM sales
