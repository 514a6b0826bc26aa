"""DuckDB equivalents of the dimensionality reduction queries that can be expressed in SQL."""

from eigenlens.queries.inputs_sql import ARCHIVE_SCORES

SAVED_AXIS_SCORES = f"""
WITH {ARCHIVE_SCORES}
SELECT image_id, path, scores[1] AS f1, scores[2] AS f2, scores[3] AS f3, scores[4] AS f4 FROM scored
"""
