-- Reference result of the canonical_projection query (DuckDB dialect).
SELECT _batch_id, _row_pos, sale_date, sale_price, zip_code, borough, neighborhood, address,
       gross_square_feet AS gross_sqft, land_square_feet AS land_sqft,
       building_class_at_time_of AS building_class, tax_class_at_time_of_sale AS tax_class,
       total_units, block, lot
FROM sale_feed
