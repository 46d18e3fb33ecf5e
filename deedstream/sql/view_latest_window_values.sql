-- Reference result of the view_latest_window_values query (DuckDB dialect).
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
price_rows AS (
    SELECT *, CAST(date_trunc('month', sale_date) AS TIMESTAMP) AS month FROM sales
),
monthly AS (
    SELECT zip_code, month, CAST(count(*) AS BIGINT) AS sales_count, CAST(median(sale_price) AS DOUBLE) AS median_price
    FROM price_rows
    WHERE zip_code IS NOT NULL
    GROUP BY zip_code, month
),
zipm AS (
SELECT zip_code, month, sales_count, median_price,
       median(median_price) OVER (PARTITION BY zip_code ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS median_price_rolling_3m,
       median(median_price) OVER (PARTITION BY zip_code ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS median_price_rolling_6m,
       median(median_price) OVER (PARTITION BY zip_code ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS median_price_rolling_12m
FROM monthly
),
ppsf_rows AS (
    SELECT *, sale_price / area AS ppsf, CAST(date_trunc('month', sale_date) AS TIMESTAMP) AS month
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(gross_sqft), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(gross_sqft) AS DOUBLE) END AS area FROM sales)
    WHERE area > 0
),
ppsf_monthly AS (
    SELECT zip_code, month, CAST(count(*) AS BIGINT) AS ppsf_sales_count, CAST(median(ppsf) AS DOUBLE) AS median_ppsf
    FROM ppsf_rows
    WHERE zip_code IS NOT NULL
    GROUP BY zip_code, month
),
ppsfm AS (
SELECT zip_code, month, ppsf_sales_count, median_ppsf,
       median(median_ppsf) OVER (PARTITION BY zip_code ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS median_ppsf_rolling_3m,
       median(median_ppsf) OVER (PARTITION BY zip_code ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS median_ppsf_rolling_6m,
       median(median_ppsf) OVER (PARTITION BY zip_code ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS median_ppsf_rolling_12m
FROM ppsf_monthly
),
sel AS (
    SELECT DISTINCT view_id, metric, coalesce(rolling_window, 12) AS w, z AS zip_code
    FROM (SELECT view_id, metric, rolling_window, unnest(zips) AS z FROM zip_views) WHERE z IS NOT NULL
),
rows_ AS (
    SELECT s.view_id, s.zip_code, p.month, s.metric, s.w,
           CASE WHEN s.metric = 'sales_count' THEN CAST(p.sales_count AS DOUBLE) ELSE p.median_price END AS value,
           p.median_price_rolling_3m AS r3, p.median_price_rolling_6m AS r6, p.median_price_rolling_12m AS r12
    FROM sel s JOIN zipm p ON p.zip_code = s.zip_code WHERE s.metric IN ('median_price', 'sales_count')
    UNION ALL
    SELECT s.view_id, s.zip_code, p.month, s.metric, s.w,
           CASE WHEN s.metric = 'ppsf_sales_count' THEN CAST(p.ppsf_sales_count AS DOUBLE) ELSE p.median_ppsf END,
           p.median_ppsf_rolling_3m, p.median_ppsf_rolling_6m, p.median_ppsf_rolling_12m
    FROM sel s JOIN ppsfm p ON p.zip_code = s.zip_code WHERE s.metric IN ('median_ppsf', 'ppsf_sales_count')
)
SELECT view_id, zip_code, metric, month AS last_month, value,
       CASE w WHEN 3 THEN r3 WHEN 6 THEN r6 WHEN 12 THEN r12 END AS rolling
FROM (SELECT *, row_number() OVER (PARTITION BY view_id, zip_code ORDER BY month DESC) AS rn FROM rows_)
WHERE rn = 1
