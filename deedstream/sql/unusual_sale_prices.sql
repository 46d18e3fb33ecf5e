-- Reference result of the unusual_sale_prices query (DuckDB dialect).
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
logs AS (
    SELECT *, ln(sale_price) AS log, median(ln(sale_price)) OVER market AS middle, count(*) OVER market AS market_sales
    FROM sales WHERE zip_code IS NOT NULL
    WINDOW market AS (PARTITION BY zip_code, year(sale_date))
),
spreads AS (
    SELECT *, median(abs(log - middle)) OVER (PARTITION BY zip_code, year(sale_date)) AS spread FROM logs
)
SELECT block, lot, sale_date, sale_price, zip_code, market_sales, exp(middle) AS market_price,
       CASE WHEN spread > 0 THEN 0.6745 * (log - middle) / spread END AS score,
       coalesce(abs(CASE WHEN spread > 0 THEN 0.6745 * (log - middle) / spread END) > 3.5, false) AS unusual
FROM spreads
