-- Reference result of the top_zip_price_growth query (DuckDB dialect).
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
)
SELECT CAST(row_number() OVER (ORDER BY growth DESC, zip_code ASC) AS INTEGER) AS rank,
       zip_code, median_from, median_to, sales_from, sales_to, growth
FROM (
    SELECT zip_code,
           CAST(median(sale_price) FILTER (WHERE year(sale_date) = 2022) AS DOUBLE) AS median_from,
           CAST(median(sale_price) FILTER (WHERE year(sale_date) = 2023) AS DOUBLE) AS median_to,
           CAST(count(*) FILTER (WHERE year(sale_date) = 2022) AS BIGINT) AS sales_from,
           CAST(count(*) FILTER (WHERE year(sale_date) = 2023) AS BIGINT) AS sales_to,
           median(sale_price) FILTER (WHERE year(sale_date) = 2023) / median(sale_price) FILTER (WHERE year(sale_date) = 2022) - 1 AS growth
    FROM sales WHERE zip_code IS NOT NULL GROUP BY zip_code
) WHERE sales_from >= 20 AND sales_to >= 20
QUALIFY rank <= 10
