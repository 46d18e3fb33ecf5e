-- Reference result of the comparable_sales_estimate query (DuckDB dialect).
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
known AS (SELECT * FROM ppsf_rows WHERE zip_code IS NOT NULL AND building_class IS NOT NULL),
ranked AS (
    SELECT s.block, s.lot, s.sale_date, s.sale_price, c.sale_date AS sold, c.ppsf AS their_ppsf,
           row_number() OVER (PARTITION BY s.block, s.lot, s.sale_date, s.sale_price
                              ORDER BY c.sale_date DESC, c.block NULLS FIRST, c.lot NULLS FIRST, c.sale_price) AS place
    FROM known s JOIN known c
      ON s.zip_code = c.zip_code AND s.building_class = c.building_class AND c.sale_date < s.sale_date
),
latest AS (
    SELECT block, lot, sale_date, sale_price, count(*) AS comparables, min(sold) AS oldest_date, median(their_ppsf) AS comparable_ppsf
    FROM ranked WHERE place <= 10 GROUP BY ALL
)
SELECT s.block, s.lot, s.sale_date, s.sale_price, s.zip_code, s.building_class, s.area,
       coalesce(l.comparables, 0) AS comparables, l.oldest_date, l.comparable_ppsf,
       l.comparable_ppsf * s.area AS estimated_price, l.comparable_ppsf * s.area / s.sale_price AS estimate_ratio
FROM known s LEFT JOIN latest l
  ON s.block IS NOT DISTINCT FROM l.block AND s.lot IS NOT DISTINCT FROM l.lot
 AND s.sale_date = l.sale_date AND s.sale_price = l.sale_price
