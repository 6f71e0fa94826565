WITH @include(retry_links)
SELECT * FROM retry_links
