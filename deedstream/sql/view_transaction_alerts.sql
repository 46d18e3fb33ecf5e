-- Reference result of the view_transaction_alerts query (DuckDB dialect).
WITH usable AS (
    SELECT page_id, run_id, page_offset, page_limit, http_status,
           CAST(json_extract(body, '$[*]') AS JSON[]) AS recs
    FROM feed_pages
    WHERE http_status = 200
      AND coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                        THEN NOT list_contains(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                                              lambda x: json_type(x) <> 'OBJECT'), true) END, false)
),
records AS (
    SELECT page_id, run_id, page_offset, page_offset + idx AS _row_pos, rec,
           rec ->> '$.address' AS address,
           rec ->> '$.block' AS block,
           rec ->> '$.borough' AS borough,
           rec ->> '$.building_class_at_present' AS building_class_at_present,
           rec ->> '$.building_class_at_time_of' AS building_class_at_time_of,
           rec ->> '$.building_class_category' AS building_class_category,
           rec ->> '$.commercial_units' AS commercial_units,
           rec ->> '$.gross_square_feet' AS gross_square_feet,
           rec ->> '$.land_square_feet' AS land_square_feet,
           rec ->> '$.lot' AS lot,
           rec ->> '$.neighborhood' AS neighborhood,
           rec ->> '$.residential_units' AS residential_units,
           rec ->> '$.sale_date' AS sale_date,
           rec ->> '$.sale_price' AS sale_price,
           rec ->> '$.tax_class_at_present' AS tax_class_at_present,
           rec ->> '$.tax_class_at_time_of_sale' AS tax_class_at_time_of_sale,
           rec ->> '$.total_units' AS total_units,
           rec ->> '$.year_built' AS year_built,
           rec ->> '$.zip_code' AS zip_code,
           rec ->> '$.apartment_number' AS apartment_number
    FROM (SELECT page_id, run_id, page_offset, unnest(recs) AS rec, unnest(range(len(recs))) AS idx FROM usable)
),
considered AS (
    SELECT p.* FROM (
        SELECT f.*, (u.page_id IS NOT NULL) AS ok, coalesce(len(u.recs), 0) AS n
        FROM feed_pages f LEFT JOIN usable u USING (page_id)
    ) p LEFT JOIN (SELECT run_id, min(page_offset) AS stop FROM usable WHERE len(recs) = 0 GROUP BY 1) s USING (run_id)
    WHERE s.stop IS NULL OR p.page_offset <= s.stop
),
outcomes AS (
    SELECT run_id,
           CASE WHEN bool_or(NOT ok) THEN 'failed' WHEN sum(n) = 0 THEN 'empty' ELSE 'landed' END AS outcome,
           CAST(sum(n) AS BIGINT) AS n
    FROM considered GROUP BY run_id
),
landed AS (
    SELECT r.* FROM records r
    JOIN considered c USING (page_id)
    JOIN outcomes o ON o.run_id = r.run_id AND o.outcome = 'landed'
),
typed AS (
    SELECT _batch_id, _row_pos,
           CASE WHEN regexp_full_match(trim(sale_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?))?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$') THEN TRY_CAST(trim(sale_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS sale_date,
           CASE WHEN regexp_full_match(trim(sale_price), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(sale_price) AS DOUBLE) END AS sale_price,
           zip_code, borough, neighborhood, address,
           gross_square_feet AS gross_sqft, land_square_feet AS land_sqft,
           building_class_at_time_of AS building_class, tax_class_at_time_of_sale AS tax_class,
           total_units, block, lot
    FROM (
        SELECT _batch_id, _row_pos, address, block, borough, building_class_at_present, building_class_at_time_of, building_class_category, commercial_units, gross_square_feet, land_square_feet, lot, neighborhood, residential_units, sale_date, sale_price, tax_class_at_present, tax_class_at_time_of_sale, total_units, year_built, zip_code, apartment_number FROM sale_feed
        UNION ALL
        SELECT run_id AS _batch_id, _row_pos, address, block, borough, building_class_at_present, building_class_at_time_of, building_class_category, commercial_units, gross_square_feet, land_square_feet, lot, neighborhood, residential_units, sale_date, sale_price, tax_class_at_present, tax_class_at_time_of_sale, total_units, year_built, zip_code, apartment_number FROM landed
    )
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
stored AS (
    SELECT * FROM clean WHERE _batch_id IN (SELECT _batch_id FROM sale_feed)
    QUALIFY row_number() OVER (PARTITION BY block, lot, sale_date, sale_price ORDER BY _batch_id DESC, _row_pos DESC) = 1
),
selected AS (SELECT DISTINCT view_id, zip_code FROM (SELECT view_id, unnest(zips) AS zip_code FROM zip_views)),
old AS (SELECT view_id, s.* FROM stored s JOIN selected USING (zip_code)),
new AS (SELECT view_id, s.* FROM sales s JOIN selected USING (zip_code)),
met AS (
    SELECT o AS o, n AS n, o.view_id AS old_view, n.view_id AS new_view FROM old o FULL JOIN new n
      ON o.view_id = n.view_id AND o.block IS NOT DISTINCT FROM n.block AND o.lot IS NOT DISTINCT FROM n.lot
     AND o.sale_date = n.sale_date AND o.sale_price = n.sale_price
),
told AS (
    SELECT CASE WHEN old_view IS NULL THEN 'added' WHEN new_view IS NULL THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN new_view IS NULL THEN o ELSE n END AS s
    FROM met
    WHERE old_view IS NULL OR new_view IS NULL
       OR (o.address, o.neighborhood, o.borough, o.gross_sqft, o.land_sqft, o.total_units, o.building_class, o.tax_class)
          IS DISTINCT FROM (n.address, n.neighborhood, n.borough, n.gross_sqft, n.land_sqft, n.total_units, n.building_class, n.tax_class)
)
SELECT s.view_id, change, s.sale_date, s.sale_price, s.address, s.neighborhood, s.borough, s.gross_sqft, s.land_sqft,
       s.total_units, s.building_class, s.tax_class, s.block, s.lot
FROM told
