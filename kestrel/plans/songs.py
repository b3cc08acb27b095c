"""Named jobs over the song tables.

``song_lines`` (catalogue lines), ``song_tag_lines`` (``line_no``, tag-id
line) and ``tag_name_lines`` (dictionary lines).  ``*_SQL`` constants state
the results in DuckDB SQL over views of the same names; the pair queries
there are brute force over all pairs, fine for checking small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.graph import Graph, connected_components
from kestrel.operators.similarity import jaccard_join, jaccard_links, minhash_join
from kestrel.sources.songs import (attach_tags, read_songs, read_tag_names, read_tag_sets,
                                   stored_position)
from kestrel.sources.tables import read_table

GRAPH_COLUMNS = ["src", "src_title", "src_artist", "dst", "dst_title", "dst_artist", "similarity"]


def song_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue as (id, title, artist, tags) with empty tags."""
    return read_songs(read_table(spark, base, "song_lines"))


def song_tag_ids(spark: SparkSession, base: str) -> DataFrame:
    """Tag-id sets per song id (the line number)."""
    return read_tag_sets(read_table(spark, base, "song_tag_lines"))


def tag_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Tag id to name; the last stored line wins for a repeated id."""
    return read_tag_names(read_table(spark, base, "tag_name_lines"), stored_position())


def song_tags(spark: SparkSession, base: str) -> DataFrame:
    """Songs with their tag names.

    The short lines are dealt out by song before they are parsed, so that a
    file of one row group keeps all cores busy and decoded names need not move.
    """
    songs = read_table(spark, base, "song_lines").repartition(F.substring_index("line", "\t", 1))
    tag_lines = read_table(spark, base, "song_tag_lines").repartition("line_no")
    return attach_tags(read_songs(songs), read_tag_sets(tag_lines), tag_dictionary(spark, base))


def similar_song_pairs(spark, base, threshold: float = 0.7):
    """Ordered pairs of different songs with Jaccard similarity above ``threshold``."""
    return jaccard_join(song_tags(spark, base), threshold).select("src", "dst", "similarity")


def song_similarity_graph(spark, base, threshold: float = 0.7, more_than: int = 5):
    """Similar-song edges among songs with more than ``more_than`` tags, with song attributes.

    The tag-count filter runs before pairing, so small sets never reach the join.
    """
    songs = song_tags(spark, base).filter(F.size("tags") > more_than)
    return jaccard_join(songs, threshold, keep=("title", "artist")).select(*GRAPH_COLUMNS)


def song_similarity_components(spark, base, threshold: float = 0.7):
    """Families of similar songs: connected components of the similar-pair graph over all songs."""
    links = jaccard_links(song_tags(spark, base), threshold)
    return connected_components(Graph(song_catalogue(spark, base).select("id"), links))


def approx_similar_song_pairs(spark, base, threshold: float = 0.7):
    """Similar-song pairs found by MinHash banding; every returned score is exact."""
    return minhash_join(song_tags(spark, base), threshold).select("src", "dst", "similarity")


SONG_CATALOGUE_SQL = """
SELECT CAST(p[1] AS BIGINT) AS id, p[2] AS title, p[3] AS artist, CAST([] AS VARCHAR[]) AS tags
FROM (SELECT string_split(line, chr(9)) AS p FROM song_lines)
WHERE regexp_matches(p[1], '^-?[0-9]+$') AND try_cast(p[1] AS BIGINT) IS NOT NULL
"""

SONG_TAG_IDS_SQL = """
SELECT line_no AS id,
       list_sort(list_distinct(list_filter(
         list_transform(string_split(line, ' '),
           lambda t: CASE WHEN regexp_matches(t, '^-?[0-9]+$') THEN try_cast(t AS INT) END),
         lambda x: x IS NOT NULL))) AS tag_ids
FROM song_tag_lines
"""

TAG_DICTIONARY_SQL = """
WITH d AS (
  SELECT p[1] AS k, p[2] AS name, pos
  FROM (SELECT string_split(line, ', ') AS p, row_number() OVER () AS pos FROM tag_name_lines)
  WHERE regexp_matches(p[1], '^-?[0-9]+$') AND try_cast(p[1] AS INT) IS NOT NULL
)
SELECT CAST(k AS INT) AS tag_id, arg_max(name, pos) AS name FROM d GROUP BY 1
"""

SONG_TAGS_SQL = f"""
WITH c AS ({SONG_CATALOGUE_SQL}), s AS ({SONG_TAG_IDS_SQL}), d AS ({TAG_DICTIONARY_SQL}),
n AS (
  SELECT s.id, list_sort(list_distinct(list(d.name))) AS names
  FROM (SELECT id, unnest(tag_ids) AS tag_id FROM s) s JOIN d ON d.tag_id = s.tag_id
  GROUP BY s.id
)
SELECT c.id, c.title, c.artist, coalesce(n.names, CAST([] AS VARCHAR[])) AS tags
FROM c LEFT JOIN n ON n.id = c.id
"""


def _pairs_sql(where: str, cols: str) -> str:
    return f"""
WITH t AS ({SONG_TAGS_SQL}),
p AS (
  SELECT a.id AS src, a.title AS src_title, a.artist AS src_artist,
         b.id AS dst, b.title AS dst_title, b.artist AS dst_artist,
         len(list_intersect(a.tags, b.tags)) AS c,
         len(a.tags) + len(b.tags) - len(list_intersect(a.tags, b.tags)) AS u
  FROM t a JOIN t b ON a.id <> b.id {where}
)
SELECT {cols} FROM p
WHERE c > u * CAST(0.7 AS DOUBLE)
  AND NOT (src_title IS NOT DISTINCT FROM dst_title AND src_artist IS NOT DISTINCT FROM dst_artist)
"""


SIMILAR_SONG_PAIRS_SQL = _pairs_sql("", "src, dst, CAST(c AS DOUBLE) / u AS similarity")

SONG_SIMILARITY_GRAPH_SQL = _pairs_sql(
    "AND len(a.tags) > 5 AND len(b.tags) > 5",
    "src, src_title, src_artist, dst, dst_title, dst_artist, CAST(c AS DOUBLE) / u AS similarity")

SONG_SIMILARITY_COMPONENTS_SQL = f"""
WITH RECURSIVE c AS ({SONG_CATALOGUE_SQL}),
e AS (SELECT src AS a, dst AS b FROM ({SIMILAR_SONG_PAIRS_SQL})),
r(id, comp) AS (
  SELECT id, id FROM c
  UNION
  SELECT r.id, e.b FROM r JOIN e ON e.a = r.comp
)
SELECT id, min(comp) AS component FROM r GROUP BY id
"""
