"""DuckDB equivalents of the queries on run reports and artifacts."""

from eigenlens.queries.inputs_sql import FILE_NAME, REPORT_LINES, finite_or_null

_TIMED = "timed AS (FROM run_reports WHERE nb_images > 0 AND nb_slaves > 0 AND elapsed > 0 AND isfinite(elapsed))"

GATHERED_RUN_REPORTS = f"""
SELECT path, {FILE_NAME} AS file_name, modification_time, body, strlen(body) AS n_bytes
FROM run_artifacts WHERE starts_with({FILE_NAME}, 'report_')
"""

REPORT_FILE_LINES = f"""
WITH {REPORT_LINES}
SELECT file_path, nb_images, nb_slaves, elapsed, run_ts FROM report_lines
"""

ALL_RUN_REPORTS = f"""
WITH {REPORT_LINES}
SELECT 'table' AS origin, run_id, nb_images, nb_slaves, elapsed, run_ts FROM run_reports
UNION ALL
SELECT 'file', NULL, nb_images, nb_slaves, elapsed, run_ts FROM report_lines
"""

CHART_RUNS = f"""
WITH runs AS ({ALL_RUN_REPORTS})
SELECT 'by_workers' AS series, nb_images AS group_value, nb_slaves AS x_value, elapsed, origin, run_id, run_ts
FROM runs WHERE nb_images = 512
UNION ALL
SELECT 'by_images', nb_slaves, nb_images, elapsed, origin, run_id, run_ts FROM runs WHERE nb_slaves = 3
"""

SCALABILITY_SERIES = f"""
WITH {REPORT_LINES},
settings AS (
    SELECT nb_images, nb_slaves, count(*) AS n_runs, list(elapsed ORDER BY elapsed) AS elapsed_values
    FROM counted_lines GROUP BY ALL
)
SELECT 'by_workers' AS series, nb_images AS group_value, nb_slaves AS x_value, n_runs, elapsed_values FROM settings
UNION ALL
SELECT 'by_images', nb_slaves, nb_images, n_runs, elapsed_values FROM settings
"""

SCALABILITY_POINTS = f"""
WITH timed AS (
    SELECT nb_images, nb_slaves, elapsed, count(*) AS n_runs FROM ({ALL_RUN_REPORTS})
    WHERE nb_images > 0 AND nb_slaves > 0 AND elapsed > 0 AND isfinite(elapsed) GROUP BY ALL
)
SELECT 'by_workers' AS series, nb_images AS group_value, nb_slaves AS x_value, elapsed, n_runs FROM timed
UNION ALL
SELECT 'by_images', nb_slaves, nb_images, elapsed, n_runs FROM timed
"""

RUN_ARTIFACT_CATALOG = r"""
WITH named AS (
    SELECT modification_time, unnest(regexp_extract(
        path,
        '^[^/]*//[^/]*/(report|pca|results)_([0-9]{1,9})_([0-9]{1,9})_([0-9]{8}_[0-9]{6})(\.csv|/[^/]+)$',
        ['kind', 'images', 'workers', 'stamp', 'rest']
    ))
    FROM run_artifacts
),
outputs AS (
    SELECT *, try_strptime(stamp, '%Y%m%d_%H%M%S') AS run_ts FROM named WHERE (kind = 'results') = (rest <> '.csv')
)
SELECT images::INTEGER AS nb_images, workers::INTEGER AS nb_slaves, run_ts,
    bool_or(kind = 'report') AS has_report, bool_or(kind = 'pca') AS has_projection,
    count(*) FILTER (ends_with(rest, '.parquet')) AS n_result_files,
    CASE WHEN bool_or(rest = '/_SUCCESS') THEN 'complete' WHEN bool_or(kind = 'results') THEN 'unfinished'
        ELSE 'none' END AS results_state,
    max(modification_time) AS last_modified
FROM outputs WHERE run_ts IS NOT NULL GROUP BY 1, 2, 3
"""

NAMED_RUN_REPORTS = f"""
SELECT run_id, nb_images, nb_slaves, {finite_or_null("elapsed")} AS elapsed, run_stamp,
    'report_' || run || '.csv' AS report_name, 'pca_' || run || '.csv' AS projection_name,
    'results_' || run AS results_name
FROM (
    SELECT DISTINCT *, strftime(run_ts, '%Y%m%d_%H%M%S') AS run_stamp,
        nb_images || '_' || nb_slaves || '_' || run_stamp AS run
    FROM run_reports
)
WHERE run IS NOT NULL
"""

WORKER_SCALABILITY = f"""
WITH {_TIMED},
settings AS (
    SELECT nb_images, nb_slaves, count(*) AS n_runs, min(elapsed) AS min_elapsed, median(elapsed) AS median_elapsed,
        max(elapsed) AS max_elapsed
    FROM timed GROUP BY ALL
)
SELECT own.*, alone.median_elapsed / own.median_elapsed AS speedup, speedup / own.nb_slaves AS efficiency
FROM settings own LEFT JOIN settings alone ON alone.nb_images = own.nb_images AND alone.nb_slaves = 1
"""

IMAGE_SCALABILITY = f"""
WITH {_TIMED}
SELECT nb_slaves, count(*) AS n_runs, count(DISTINCT nb_images) AS n_sizes,
    CASE WHEN n_sizes > 1 THEN regr_slope(elapsed, nb_images) END AS seconds_per_image,
    CASE WHEN n_sizes > 1 THEN regr_intercept(elapsed, nb_images) END AS startup_seconds,
    CASE WHEN n_sizes > 1 AND min(elapsed) < max(elapsed) THEN pow(corr(elapsed, nb_images), 2) END AS r_squared,
    sum(nb_images) / sum(elapsed) AS images_per_second
FROM timed GROUP BY nb_slaves
"""

RUN_GRID_COVERAGE = """
WITH grid AS (
    SELECT nb_images, unnest((SELECT list(DISTINCT nb_slaves) FROM run_reports WHERE nb_slaves > 0)) AS nb_slaves
    FROM (SELECT DISTINCT nb_images FROM run_reports WHERE nb_images > 0)
)
SELECT nb_images, nb_slaves, count(DISTINCT run_id) AS n_runs,
    count(DISTINCT run_id) FILTER (elapsed > 0 AND isfinite(elapsed)) AS n_timed, max(run_ts) AS last_run
FROM grid LEFT JOIN run_reports USING (nb_images, nb_slaves) GROUP BY ALL
"""

SLOW_RUNS = f"""
WITH {_TIMED}
SELECT run_id, nb_images, nb_slaves, run_ts, elapsed,
    median(elapsed) OVER (PARTITION BY nb_images, nb_slaves) AS median_elapsed, elapsed / median_elapsed AS slowdown
FROM (SELECT DISTINCT * FROM timed) QUALIFY elapsed > 1.5 * median_elapsed
"""
