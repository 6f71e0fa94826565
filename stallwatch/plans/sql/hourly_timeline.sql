WITH @include(request_windows),
legend AS (
    @include(top_objects)
),
cells AS (
    SELECT request_id, strftime(event_time, '%H') AS hour, histogram(pos) AS counts
    FROM report_rows JOIN legend ON report = request_id AND rtrim(report_rows.object_name, ' ') = legend.object_name
    GROUP BY 1, 2
)
SELECT request_id, hour, counts[1]::BIGINT AS pos1, counts[2]::BIGINT AS pos2, counts[3]::BIGINT AS pos3,
       counts[4]::BIGINT AS pos4, counts[5]::BIGINT AS pos5, counts[6]::BIGINT AS pos6, counts[7]::BIGINT AS pos7,
       counts[8]::BIGINT AS pos8, counts[9]::BIGINT AS pos9, counts[10]::BIGINT AS pos10
FROM (SELECT request_id, printf('%02d', unnest(range(24))) AS hour FROM requests) LEFT JOIN cells USING (request_id, hour)
