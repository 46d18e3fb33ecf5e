-- Reference result of the page_records query (DuckDB dialect).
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
SELECT page_id, run_id, _row_pos, address, block, borough, building_class_at_present, building_class_at_time_of, building_class_category, commercial_units, gross_square_feet, land_square_feet, lot, neighborhood, residential_units, sale_date, sale_price, tax_class_at_present, tax_class_at_time_of_sale, total_units, year_built, zip_code, apartment_number FROM records
