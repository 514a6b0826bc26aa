"""DuckDB batch queries equivalent to running the streaming jobs over all available input."""

from eigenlens.queries.inputs_sql import ARCHIVE_SCORES, LABEL, REPORT_LINES

IMAGE_CATALOG = f"""
SELECT path, {LABEL} AS label, event_id, event_time, octet_length(content) AS n_bytes
FROM image_uploads
QUALIFY row_number() OVER (PARTITION BY path ORDER BY event_time DESC, event_id DESC) = 1 AND event_kind = 'put'
"""

UPLOAD_WINDOWS = f"""
SELECT date_trunc('hour', event_time) AS window_start, {LABEL} AS label,
    count(*) FILTER (event_kind = 'put') AS n_puts, count(*) FILTER (event_kind = 'delete') AS n_deletes,
    coalesce(sum(octet_length(content)) FILTER (event_kind = 'put'), 0)::BIGINT AS put_bytes,
    count(*) FILTER (arrived_at > event_time + INTERVAL 10 MINUTE) AS n_late
FROM (SELECT DISTINCT * FROM image_uploads) GROUP BY ALL
"""

CLASS_POSITIONS = f"""
WITH {ARCHIVE_SCORES}
SELECT extracted_at::DATE AS extraction_day, label, count(*) AS n_rows,
    avg(scores[1]) AS mean_f1, avg(scores[2]) AS mean_f2
FROM scored GROUP BY ALL
"""

REPORTED_TIMINGS = f"""
WITH {REPORT_LINES}
SELECT nb_images, nb_slaves, count(*) AS n_runs, min(elapsed) AS min_elapsed, avg(elapsed) AS mean_elapsed,
    max(elapsed) AS max_elapsed, max(modification_time) AS last_landed
FROM counted_lines GROUP BY ALL
"""
