WITH @include(request_windows)
SELECT * FROM decisions
