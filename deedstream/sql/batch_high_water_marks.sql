-- Reference result of the batch_high_water_marks query (DuckDB dialect).
SELECT _batch_id, CAST(count(*) AS BIGINT) AS rows_fetched,
       max(CASE WHEN sale_date IS NOT NULL AND sale_date <> '' THEN sale_date END) AS last_date
FROM sale_feed GROUP BY _batch_id
