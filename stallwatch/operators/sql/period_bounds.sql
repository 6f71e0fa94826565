-- The runs around the column local_time, and of those the two that bound its period.
list_filter(generate_series(local_time::DATE - INTERVAL 4 DAY, local_time::DATE + INTERVAL 4 DAY, INTERVAL 2 HOUR),
            lambda run: isodow(run) <= 5 AND hour(run) IN (6, 16)) AS runs,
list_max(list_filter(runs, lambda run: run < local_time)) AS period_start,
list_min(list_filter(runs, lambda run: run >= local_time)) AS period_end
