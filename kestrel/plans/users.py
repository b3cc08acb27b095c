"""Named jobs over the ``user_rows`` table (a user dump, one XML element per line).

``*_SQL`` constants state the results in DuckDB SQL over a view ``user_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.users import top_user_cells, top_users as rank_users
from kestrel.operators.users import top_users_by_views as rank_by_views
from kestrel.session import fresh_path
from kestrel.sources.keyed import read_latest, upsert_by_key
from kestrel.sources.tables import read_table
from kestrel.sources.userdump import ATTRIBUTE_RE, parse_xml_rows

CELL_KEY = ["row_key", "family", "qualifier"]


def _users(spark: SparkSession, base: str) -> DataFrame:
    return parse_xml_rows(read_table(spark, base, "user_rows"))


def user_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Id and attribute map of every row element that has an Id."""
    return _users(spark, base)


def top_users(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest distinct reputations, one user each."""
    return rank_users(_users(spark, base))


def top_users_by_views(spark: SparkSession, base: str) -> DataFrame:
    """The ten most viewed users of the dump."""
    return rank_by_views(_users(spark, base))


def export_top_users(users: DataFrame, path: str, batch_id: int = 0, k: int = 10) -> DataFrame:
    """Rank the top ``k`` users and upsert their cells into the wide-column table at ``path``.

    Cells are keyed by (row_key, family, qualifier); a later export replaces
    earlier cells with the same key.  Returns the cells written.
    """
    cells = top_user_cells(rank_users(users, k))
    upsert_by_key(cells, batch_id, path, CELL_KEY)
    return cells


def top_users_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the top ten users as cells to a fresh table in the shared folder and read it back."""
    path = fresh_path(spark, "top_users_cells")
    export_top_users(_users(spark, base), path)
    return read_latest(spark, path, CELL_KEY).select("row_key", "family", "qualifier", "value")


USER_ATTRIBUTES_SQL = f"""
WITH r AS (
  SELECT regexp_extract_all(line, '{ATTRIBUTE_RE}', 1) AS names,
         regexp_extract_all(line, '{ATTRIBUTE_RE}', 2) AS vals
  FROM user_rows
  WHERE starts_with(trim(line), '<row ') AND ends_with(trim(line), '/>')
), m AS (
  SELECT map_from_entries(list_filter(
           list_transform(names, lambda n, i: {{'k': n, 'v': vals[i]}}),
           lambda e, i: NOT list_contains(names[i + 1:], e.k))) AS attrs
  FROM r
)
SELECT attrs['Id'] AS id, attrs FROM m WHERE map_contains(attrs, 'Id')
"""

TOP_USERS_SQL = f"""
WITH u AS ({USER_ATTRIBUTES_SQL})
SELECT CAST(attrs['Reputation'] AS INT) AS reputation, max(id) AS id
FROM u
WHERE regexp_matches(attrs['Reputation'], '^-?[0-9]+$')
  AND try_cast(attrs['Reputation'] AS INT) IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT 10
"""

TOP_USERS_EXPORT_SQL = f"""
WITH t AS ({TOP_USERS_SQL})
SELECT CAST(reputation AS VARCHAR) AS row_key, 'info' AS family, 'rep' AS qualifier,
       CAST(reputation AS VARCHAR) AS value FROM t
UNION ALL
SELECT CAST(reputation AS VARCHAR), 'info', 'id', id FROM t
"""

TOP_USERS_BY_VIEWS_SQL = f"""
WITH u AS ({USER_ATTRIBUTES_SQL})
SELECT id, max(CAST(attrs['Views'] AS BIGINT)) AS views
FROM u
WHERE regexp_matches(attrs['Views'], '^-?[0-9]+$') AND try_cast(attrs['Views'] AS BIGINT) IS NOT NULL
GROUP BY id ORDER BY views DESC, id ASC LIMIT 10
"""
