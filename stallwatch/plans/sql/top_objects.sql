WITH @include(request_windows),
names AS (SELECT report, rtrim(object_name, ' ') AS object_name, count(object_name) AS timeout_count FROM report_rows GROUP BY 1, 2)
SELECT report AS request_id, row_number() OVER (PARTITION BY report ORDER BY timeout_count DESC, object_name) AS pos,
       object_name, timeout_count
FROM names QUALIFY pos <= 10
