-- Reference result of the parse_numeric_fields query (DuckDB dialect).
SELECT _batch_id, _row_pos,
       CASE WHEN regexp_full_match(trim(sale_price), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(sale_price) AS DOUBLE) END AS sale_price,
       CASE WHEN regexp_full_match(trim(gross_square_feet), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(gross_square_feet) AS DOUBLE) END AS gross_sqft,
       CASE WHEN regexp_full_match(trim(land_square_feet), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(land_square_feet) AS DOUBLE) END AS land_sqft,
       CASE WHEN regexp_full_match(trim(residential_units), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(residential_units) AS DOUBLE) END AS residential_units,
       CASE WHEN regexp_full_match(trim(commercial_units), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(commercial_units) AS DOUBLE) END AS commercial_units,
       CASE WHEN regexp_full_match(trim(total_units), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(total_units) AS DOUBLE) END AS total_units,
       CASE WHEN regexp_full_match(trim(year_built), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(year_built) AS DOUBLE) END AS year_built
FROM sale_feed
