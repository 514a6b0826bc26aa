"""DuckDB equivalents of the image queries that can be expressed in SQL."""

from eigenlens.queries.inputs_sql import FILE_NAME, LABEL, TREE

_HIDDEN = "regexp_matches(path, '(^|/)[_.]')"

_IMAGES = f"""
images AS (
    SELECT *, {TREE} AS tree, {LABEL} AS label FROM image_files
    WHERE length > 0 AND ends_with(path, '.jpg') AND NOT {_HIDDEN}
)"""

# One row per pixel and colour channel; channels 0, 1 and 2 are blue, green and red.
_PIXEL_VALUES = """
frames AS (
    SELECT *, regexp_extract_all(hex(pixels), '..') AS bytes FROM image_frames
    WHERE height > 0 AND width > 0 AND n_channels IN (1, 3, 4)
        AND octet_length(pixels) = height::HUGEINT * width * n_channels
),
stored AS (
    SELECT frame_id, path, height, width, n_channels,
        unnest(range(len(bytes))) AS place, ('0x' || unnest(bytes))::INTEGER AS level
    FROM frames
),
levels AS (
    SELECT *, [103.939, 116.779, 123.68][colour + 1]::DOUBLE AS assumed_mean
    FROM (
        SELECT *, place // n_channels AS pixel,
            unnest(CASE WHEN n_channels = 1 THEN [0, 1, 2] ELSE [place % n_channels] END) AS colour
        FROM stored
    )
    WHERE colour < 3
)"""

IMAGE_MANIFEST = f"""
WITH {_IMAGES}
SELECT path, tree, label, {FILE_NAME} AS file_name, length, modification_time FROM images
"""

SKIPPED_FILE_AUDIT = f"""
SELECT * FROM (
    SELECT
        path,
        CASE WHEN {_HIDDEN} THEN 'hidden' WHEN NOT ends_with(path, '.jpg') THEN 'suffix'
            WHEN length = 0 THEN 'empty' END AS reason,
        length,
        regexp_matches(hex(content), '^(FFD8FF|89504E470D0A1A0A)') AS looks_like_image
    FROM image_files
)
WHERE reason IS NOT NULL
"""

TREE_CLASS_INVENTORY = f"""
WITH {_IMAGES}
SELECT tree, label, count(*) AS n_files, sum(length)::BIGINT AS total_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY tree) AS tree_share, max(modification_time) AS last_modified
FROM images GROUP BY tree, label
"""

IMAGE_TENSORS = f"""
WITH {_PIXEL_VALUES}
SELECT frame_id, height, width, list(level::FLOAT ORDER BY pixel, colour DESC) AS tensor FROM levels GROUP BY ALL
"""

NORMALIZED_CHANNELS = f"""
WITH {_PIXEL_VALUES}
SELECT frame_id, height, width, list((level - assumed_mean)::FLOAT ORDER BY pixel, colour) AS tensor
FROM levels GROUP BY ALL
"""

CHANNEL_STATISTICS = f"""
WITH {_PIXEL_VALUES}
SELECT {TREE} AS tree, ['blue', 'green', 'red'][colour + 1] AS channel, count(*) AS n_pixels,
    avg(level) AS mean_level, stddev_pop(level) AS sd_level, min(level) AS min_level, max(level) AS max_level,
    avg(level) - any_value(assumed_mean) AS mean_offset
FROM levels GROUP BY ALL
"""
