-- Reference result of the run_overlap query (DuckDB dialect).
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
)
SELECT r.run_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE f.first_run < r.run_id) AS BIGINT) AS repeated,
       min(CASE WHEN f.first_run < r.run_id THEN f.first_run END) AS earliest_run
FROM records r JOIN (SELECT address, block, borough, building_class_at_present, building_class_at_time_of, building_class_category, commercial_units, gross_square_feet, land_square_feet, lot, neighborhood, residential_units, sale_date, sale_price, tax_class_at_present, tax_class_at_time_of_sale, total_units, year_built, zip_code, apartment_number, min(run_id) AS first_run FROM records GROUP BY ALL) f
  ON r.address IS NOT DISTINCT FROM f.address AND r.block IS NOT DISTINCT FROM f.block AND r.borough IS NOT DISTINCT FROM f.borough AND r.building_class_at_present IS NOT DISTINCT FROM f.building_class_at_present AND r.building_class_at_time_of IS NOT DISTINCT FROM f.building_class_at_time_of AND r.building_class_category IS NOT DISTINCT FROM f.building_class_category AND r.commercial_units IS NOT DISTINCT FROM f.commercial_units AND r.gross_square_feet IS NOT DISTINCT FROM f.gross_square_feet AND r.land_square_feet IS NOT DISTINCT FROM f.land_square_feet AND r.lot IS NOT DISTINCT FROM f.lot AND r.neighborhood IS NOT DISTINCT FROM f.neighborhood AND r.residential_units IS NOT DISTINCT FROM f.residential_units AND r.sale_date IS NOT DISTINCT FROM f.sale_date AND r.sale_price IS NOT DISTINCT FROM f.sale_price AND r.tax_class_at_present IS NOT DISTINCT FROM f.tax_class_at_present AND r.tax_class_at_time_of_sale IS NOT DISTINCT FROM f.tax_class_at_time_of_sale AND r.total_units IS NOT DISTINCT FROM f.total_units AND r.year_built IS NOT DISTINCT FROM f.year_built AND r.zip_code IS NOT DISTINCT FROM f.zip_code AND r.apartment_number IS NOT DISTINCT FROM f.apartment_number
GROUP BY r.run_id
