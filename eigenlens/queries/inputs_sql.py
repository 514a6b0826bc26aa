"""DuckDB SQL fragments shared by the cross-checks. Each table must be registered as a view of the same name."""

TREE = "CASE WHEN len(string_split(path, '/')) > 4 THEN string_split(path, '/')[4] END"
LABEL = "CASE WHEN len(string_split(path, '/')) > 5 THEN string_split(path, '/')[5] END"
FILE_NAME = "string_split(path, '/')[-1]"

VALID_VECTORS = """
vectors AS (
    SELECT * REPLACE (features::DOUBLE[] AS features) FROM feature_vectors
    WHERE len(features) = 128 AND len(list_filter(features, lambda v: isfinite(v))) = 128
)"""

ARCHIVE_SCORES = f"""{VALID_VECTORS},
scored AS (
    SELECT *, list_transform(axes, lambda weights: list_dot_product(features, weights)) AS scores
    FROM (
        SELECT *, (SELECT list(weights ORDER BY component) FROM saved_axes WHERE basis = 'archive') AS axes
        FROM vectors
    )
)"""

ARTIFACT_LINES = r"""
split_files AS (
    SELECT path AS file_path, modification_time, regexp_split_to_array(body, '\r?\n') AS lines FROM run_artifacts
),
artifact_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    ) AS cells
    FROM (SELECT file_path, modification_time, lines[1] AS header, unnest(lines[2:]) AS line FROM split_files)
    WHERE line <> ''
)"""


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_integer(cell: str, data_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({cell}, '-?[0-9]+') THEN TRY_CAST({cell} AS {data_type}) END"


def parse_double(cell: str) -> str:
    parsed = finite_or_null(f"TRY_CAST({cell} AS DOUBLE)")
    return rf"CASE WHEN regexp_full_match({cell}, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') THEN {parsed} END"


REPORT_LINES = rf"""{ARTIFACT_LINES},
report_lines AS (
    SELECT
        file_path,
        modification_time,
        {parse_integer("cells[list_position(names, 'nb_images')]")} AS nb_images,
        {parse_integer("cells[list_position(names, 'nb_slaves')]")} AS nb_slaves,
        {parse_double("cells[list_position(names, 'elapsed')]")} AS elapsed,
        try_strptime(
            regexp_extract(file_path, '/report_[0-9]+_[0-9]+_([0-9]{{8}}_[0-9]{{6}})\.csv$', 1), '%Y%m%d_%H%M%S'
        ) AS run_ts
    FROM (SELECT *, string_split(header, ';') AS names FROM artifact_lines)
    WHERE regexp_full_match(file_path, '[^/]*//[^/]*/report_[^/]*\.csv')
),
counted_lines AS (
    SELECT * FROM report_lines WHERE nb_images IS NOT NULL AND nb_slaves IS NOT NULL AND elapsed IS NOT NULL
)"""
