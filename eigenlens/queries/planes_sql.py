"""DuckDB equivalents of the saved-projection queries that can be expressed in SQL."""

from eigenlens.queries.inputs_sql import (
    ARCHIVE_SCORES,
    ARTIFACT_LINES,
    FILE_NAME,
    LABEL,
    finite_or_null,
    parse_double,
    parse_integer,
)

_IN_VIEW = "x BETWEEN 170 AND 420 AND y BETWEEN -300 AND 400"

_POINTS = f"points AS (SELECT *, {LABEL} AS label FROM (SELECT DISTINCT * FROM projected_points))"

_PLANE_POINTS = f"""{_POINTS},
placed AS (
    SELECT * FROM (
        SELECT *, 'F1_F2' AS plane, scores[1] AS x, scores[2] AS y FROM points
        UNION ALL
        SELECT *, 'F3_F4', scores[3], scores[4] FROM points
    )
    WHERE isfinite(x) AND isfinite(y)
)"""

_POINTS_WITH_CENTROIDS = f"""{_PLANE_POINTS},
labelled AS (FROM placed WHERE plane = 'F1_F2' AND label IS NOT NULL),
centres AS (SELECT run_id, label, favg(x) AS centre_x, favg(y) AS centre_y FROM labelled GROUP BY ALL),
centred AS (
    SELECT *, pow(x - centre_x, 2) + pow(y - centre_y, 2) AS to_own FROM labelled JOIN centres USING (run_id, label)
)"""

_FILE_POINTS = rf"""{ARTIFACT_LINES},
laid_out AS (
    SELECT *, string_split(file_path, '/')[-1] AS name,
        CASE header WHEN ';F1;F2;Path' THEN 'wide' WHEN ';pcaFeatures;Path' THEN 'vector'
            WHEN ';tsne1;tsne2;label' THEN 'tsne' END AS layout,
        CASE WHEN layout = 'vector' THEN string_split(regexp_extract(cells[2], '^\[(.*)\]$', 1), ',')
            ELSE cells[2:3] END AS pair,
        nullif(cells[-1], '') AS path
    FROM artifact_lines
    WHERE len(cells) = len(string_split(header, ';'))
),
file_points AS (
    SELECT * FROM (
        SELECT file_path, name, layout, {parse_integer("cells[1]", "BIGINT")} AS row_no,
            {parse_double("pair[1]")} AS x, {parse_double("pair[2]")} AS y,
            CASE WHEN layout = 'tsne' THEN path ELSE {LABEL} END AS label,
            CASE WHEN layout <> 'tsne' THEN path END AS image_path
        FROM laid_out
        WHERE layout IS NOT NULL AND len(pair) = 2 AND (name GLOB 'pca_*.csv' OR name = 'result.csv')
    )
    WHERE row_no IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
)"""

PROJECTION_FILE_POINTS = f"""
WITH {_FILE_POINTS}
SELECT file_path, layout, row_no, x, y, image_path AS path, label FROM file_points
"""

FIRST_PLANE_FILE_POINTS = f"""
WITH {_FILE_POINTS}
SELECT file_path, row_no, x, y, image_path AS path, label,
    CASE WHEN label IS NOT NULL THEN dense_rank() OVER (PARTITION BY file_path ORDER BY label NULLS LAST)
        END::INTEGER AS legend_no,
    {_IN_VIEW} AS visible
FROM file_points WHERE layout = 'wide' AND name <> 'result.csv'
"""

NUMBERED_ARCHIVE_SCORES = f"""
WITH {ARCHIVE_SCORES}
SELECT row_number() OVER (ORDER BY scored.path NULLS LAST, image_id) - 1 AS row_no,
    scores[1] AS f1, scores[2] AS f2, nullif(scored.path, '') AS path
FROM scored
"""

VALID_POINTS = f"""
WITH {_POINTS}
SELECT run_id, row_no, path, scores AS pca_features FROM points
WHERE len(scores) >= 2 AND len(list_filter(scores, lambda score: isfinite(score))) = len(scores)
"""

ATTACHED_PATHS = f"""
WITH {_POINTS}
SELECT run_id, row_no, coalesce(points.path, listed.path) AS path,
    {finite_or_null("scores[1]")} AS f1, {finite_or_null("scores[2]")} AS f2,
    CASE WHEN points.run_id IS NULL THEN 'no_point' WHEN points.path IS NOT NULL THEN 'own'
        WHEN listed.path IS NOT NULL THEN 'attached' ELSE 'no_path' END AS status
FROM points FULL JOIN (SELECT DISTINCT * FROM run_manifests) listed USING (run_id, row_no)
"""

LABELLED_POINTS = f"""
WITH {_POINTS}
SELECT run_id, row_no, path, label, coalesce(len(scores), 0)::INTEGER AS n_components,
    {finite_or_null("scores[1]")} AS f1, {finite_or_null("scores[2]")} AS f2, {finite_or_null("scores[3]")} AS f3, {finite_or_null("scores[4]")} AS f4
FROM points
"""

FACTORIAL_PLANES = f"""
WITH {_PLANE_POINTS}
SELECT run_id, row_no, plane, x, y, label, {FILE_NAME} AS point_name FROM placed
"""

CLASS_GROUPS = f"""
WITH {_PLANE_POINTS}
SELECT run_id, plane, label, count(*) AS n_points, avg(x) AS mean_x, avg(y) AS mean_y,
    min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM placed GROUP BY ALL
"""

PLANE_BOUNDS = f"""
WITH {_PLANE_POINTS}
SELECT run_id, plane, 1.1 * max(greatest(abs(x), abs(y))) AS boundary,
    if(plane = 'F1_F2', 170, -boundary) AS x_min, if(plane = 'F1_F2', 420, boundary) AS x_max,
    if(plane = 'F1_F2', -300, -boundary) AS y_min, if(plane = 'F1_F2', 400, boundary) AS y_max,
    count(*) AS n_points, count(*) FILTER (plane <> 'F1_F2' OR ({_IN_VIEW})) AS n_visible
FROM placed GROUP BY run_id, plane
"""

CLASS_LEGEND = f"""
WITH {_POINTS}
SELECT run_id, label, (row_number() OVER (PARTITION BY run_id ORDER BY label))::INTEGER AS legend_no,
    count(*) AS n_points
FROM points WHERE label IS NOT NULL GROUP BY run_id, label
"""

PLANE_DENSITY_GRID = f"""
WITH {_PLANE_POINTS},
counts AS (
    SELECT run_id, TRY_CAST(floor(x / 10) AS BIGINT) AS cell_x, TRY_CAST(floor(y / 10) AS BIGINT) AS cell_y, label,
        count(*) AS n, count(label) AS n_labelled
    FROM placed WHERE plane = 'F1_F2' GROUP BY ALL
)
SELECT run_id, cell_x, cell_y, sum(n)::BIGINT AS n_points,
    first(label ORDER BY n_labelled DESC, label) AS top_label, max(n_labelled) AS n_top
FROM counts WHERE cell_x IS NOT NULL AND cell_y IS NOT NULL GROUP BY ALL
"""

CLASS_SEPARATION = f"""
WITH {_POINTS_WITH_CENTROIDS},
runs AS (SELECT run_id, favg(x) AS mean_x, favg(y) AS mean_y FROM labelled GROUP BY ALL),
rivals AS (SELECT run_id, list([centre_x, centre_y]) AS places FROM centres GROUP BY ALL)
SELECT run_id, count(*) AS n_points, count(DISTINCT label) AS n_classes,
    sum(pow(centre_x - mean_x, 2) + pow(centre_y - mean_y, 2))
        / nullif(sum(pow(x - mean_x, 2) + pow(y - mean_y, 2)), 0) AS between_share,
    count(*) FILTER (
        to_own <= list_min(list_transform(places, lambda place: pow(x - place[1], 2) + pow(y - place[2], 2)))
    ) AS n_nearest_own
FROM centred JOIN runs USING (run_id) JOIN rivals USING (run_id)
GROUP BY run_id HAVING n_classes > 1
"""

CLASS_OUTLIERS = f"""
WITH {_POINTS_WITH_CENTROIDS}
SELECT run_id, row_no, path, label, sqrt(to_own) AS centre_distance,
    sqrt(avg(to_own) OVER (PARTITION BY run_id, label)) AS class_radius
FROM centred QUALIFY class_radius >= 1e-9 AND centre_distance > 2.5 * class_radius
"""

AXIS_EXTREMES = f"""
WITH {_POINTS},
ends AS (
    SELECT *, scores[component] AS score, unnest(['high', 'low']) AS side
    FROM (SELECT *, unnest([1, 2]) AS component FROM points)
)
SELECT run_id, component, side,
    (row_number() OVER (PARTITION BY run_id, component, side ORDER BY if(side = 'high', -score, score), row_no)
    )::INTEGER AS rank_no,
    row_no, path, score
FROM ends WHERE isfinite(score) QUALIFY rank_no <= 5
"""

REPEAT_RUN_AGREEMENT = f"""
WITH {_PLANE_POINTS}
SELECT path, count(DISTINCT run_id) AS n_runs, max(abs(x)) - min(abs(x)) AS spread_f1,
    max(abs(y)) - min(abs(y)) AS spread_f2, spread_f1 <= 0.0001 AND spread_f2 <= 0.0001 AS agrees
FROM placed WHERE plane = 'F1_F2' AND path IS NOT NULL GROUP BY path HAVING n_runs > 1
"""
