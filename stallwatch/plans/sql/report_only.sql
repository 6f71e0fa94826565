WITH @include(request_windows),
@include(top_groups)
SELECT request_id, top_groups.* EXCLUDE (report), total, should_alert, should_send
FROM decisions JOIN top_groups ON report = request_id
