"""DuckDB equivalents of the feature queries that can be expressed in SQL."""

from eigenlens.queries.inputs_sql import VALID_VECTORS

_FLAT_MAPS = """
flat_maps AS (
    SELECT map_id, path, flatten(flatten(activations)) AS features FROM feature_maps
    WHERE len(activations) = 7
        AND len(list_filter(activations, lambda cells: len(cells) = 7)) = 7
        AND len(list_filter(flatten(activations), lambda cell: len(cell) = 2048)) = 49
        AND len(list_filter(flatten(flatten(activations)), lambda v: isfinite(v))) = 100352
)"""

_ENTRIES = f"""{VALID_VECTORS},
entries AS (SELECT image_id, unnest(range(128))::INTEGER AS dim, unnest(features) AS value FROM vectors)"""

FLATTENED_FEATURE_MAPS = f"WITH {_FLAT_MAPS} SELECT * FROM flat_maps"

POOLED_FEATURE_MAPS = f"""
WITH {_FLAT_MAPS},
channels AS (
    SELECT map_id, path, place % 2048 AS channel, avg(value) AS mean_value, max(value) AS max_value
    FROM (SELECT map_id, path, unnest(range(100352)) AS place, unnest(features) AS value FROM flat_maps)
    GROUP BY ALL
)
SELECT map_id, path, list(mean_value ORDER BY channel) AS mean_pooled, list(max_value ORDER BY channel) AS max_pooled
FROM channels GROUP BY ALL
"""

VALIDATED_FEATURE_VECTORS = """
SELECT image_id, status, len(features)::INTEGER AS n_features,
    CASE WHEN status = 'ok' THEN features::DOUBLE[] END AS dense_features
FROM (
    SELECT *, CASE
        WHEN features IS NULL THEN 'missing'
        WHEN len(features) <> 128 THEN 'wrong_width'
        WHEN list_count(features) < 128 THEN 'null_value'
        WHEN len(list_filter(features, lambda v: isfinite(v))) < 128 THEN 'not_finite'
        ELSE 'ok' END AS status
    FROM feature_vectors
)
"""

FEATURE_COLUMN_STATS = f"""
WITH {_ENTRIES}
SELECT dim, count(*) AS n_rows, count(*) FILTER (value <> 0) AS n_nonzero, avg(value) AS mean_value,
    var_samp(value) AS sample_variance, min(value) AS min_value, max(value) AS max_value
FROM entries GROUP BY dim
"""

FEATURE_COVARIANCE = f"""
WITH {_ENTRIES}
SELECT a.dim AS dim_a, b.dim AS dim_b, sum(a.value * b.value) AS product_sum,
    covar_samp(a.value, b.value) AS covariance,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM entries a JOIN entries b ON a.image_id = b.image_id AND a.dim <= b.dim
GROUP BY a.dim, b.dim HAVING count(*) > 1
"""
