-- Reference result of the bad_pages query (DuckDB dialect).
SELECT page_id, run_id, page_offset, http_status,
       CASE WHEN http_status <> 200 THEN 'status' ELSE 'malformed' END AS reason
FROM feed_pages
WHERE http_status <> 200
   OR NOT coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                        THEN NOT list_contains(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                                              lambda x: json_type(x) <> 'OBJECT'), true) END, false)
