-- Reference result of the parse_sale_date query (DuckDB dialect).
SELECT _batch_id, _row_pos, sale_ts, CAST(date_trunc('month', sale_ts) AS TIMESTAMP) AS sale_month
FROM (SELECT _batch_id, _row_pos, CASE WHEN regexp_full_match(trim(sale_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?))?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$') THEN TRY_CAST(trim(sale_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS sale_ts FROM sale_feed)
