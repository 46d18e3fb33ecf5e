-- Reference result of the ingest_cursor_history query (DuckDB dialect).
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
)
SELECT o.run_id, o.outcome, CASE WHEN o.outcome = 'landed' THEN o.n ELSE 0 END AS records,
       last_value(d.last_date IGNORE NULLS) OVER (ORDER BY o.run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_date
FROM outcomes o LEFT JOIN (
    SELECT run_id, max(sale_date) FILTER (WHERE sale_date IS NOT NULL AND sale_date <> '') AS last_date
    FROM landed GROUP BY run_id
) d USING (run_id)
