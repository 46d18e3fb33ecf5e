-- Reference result of the metrics_ppsf_borough_monthly query (DuckDB dialect).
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
),
sales AS (
    SELECT sale_date, sale_price, zip_code, borough, neighborhood, address, gross_sqft, land_sqft,
           building_class, tax_class, total_units, block, lot, _batch_id, _row_pos
    FROM (
        SELECT *, row_number() OVER (PARTITION BY block, lot, sale_date, sale_price
                                     ORDER BY _batch_id DESC, _row_pos DESC) AS _rn
        FROM clean
    ) WHERE _rn = 1
),
ppsf_rows AS (
    SELECT *, sale_price / area AS ppsf, CAST(date_trunc('month', sale_date) AS TIMESTAMP) AS month
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(gross_sqft), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(gross_sqft) AS DOUBLE) END AS area FROM sales)
    WHERE area > 0
),
monthly AS (
    SELECT borough, month, CAST(count(*) AS BIGINT) AS ppsf_sales_count, CAST(median(ppsf) AS DOUBLE) AS median_ppsf
    FROM ppsf_rows
    WHERE borough IS NOT NULL
    GROUP BY borough, month
)
SELECT borough, month, ppsf_sales_count, median_ppsf,
       median(median_ppsf) OVER (PARTITION BY borough ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS median_ppsf_rolling_3m,
       median(median_ppsf) OVER (PARTITION BY borough ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS median_ppsf_rolling_6m,
       median(median_ppsf) OVER (PARTITION BY borough ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS median_ppsf_rolling_12m
FROM monthly
