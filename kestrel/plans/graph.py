"""Named jobs over the follower graph: ``people(id, name, age)`` and ``follows(src, dst, likes)``.

``src`` follows ``dst``.  The graph's vertex table is people plus any id
that appears in follows but not in people (with NULL name and age).
``*_SQL`` constants state the results in DuckDB SQL over views of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.operators import influence as I
from kestrel.sources.tables import read_table

TRIPLET_COLUMNS = ["src", "src_name", "src_age", "dst", "dst_name", "dst_age", "likes"]


def follow_graph(spark: SparkSession, base: str) -> G.Graph:
    """The follower graph with people as vertices and follows as edges (not completed)."""
    people = read_table(spark, base, "people").select("id", "name", "age")
    follows = read_table(spark, base, "follows").select("src", "dst", "likes")
    return G.Graph(people, follows)


def _complete(spark, base) -> G.Graph:
    g = follow_graph(spark, base)
    return G.build_graph(g.vertices, g.edges)


def follow_graph_vertices(spark, base):
    """People plus edge endpoints missing from people."""
    return _complete(spark, base).vertices


def older_people(spark, base, min_age: int = 30):
    """People aged ``min_age`` or more."""
    return G.filter_vertices(follow_graph(spark, base), F.col("age") >= min_age)


def follow_triplets(spark, base):
    """Every follow edge with both people's name and age."""
    return G.triplets(follow_graph(spark, base)).select(*TRIPLET_COLUMNS)


def strong_follow_triplets(spark, base, more_than: int = 5):
    """Follow edges with more than ``more_than`` likes, with both people's attributes."""
    g = follow_graph(spark, base)
    return G.filter_triplets(g, F.col("likes") > more_than).select(*TRIPLET_COLUMNS)


def in_degrees(spark, base):
    """Incoming edges per vertex that has any."""
    return G.degrees(follow_graph(spark, base).edges, "in")


def out_degrees(spark, base):
    """Outgoing edges per vertex that has any."""
    return G.degrees(follow_graph(spark, base).edges, "out")


def people_degrees(spark, base):
    """In- and out-degree of every vertex, 0 when none."""
    return G.with_degrees(_complete(spark, base)).select("id", "name", "in_degree", "out_degree")


def balanced_people(spark, base):
    """Vertices with as many followers as followees."""
    return G.balanced_vertices(_complete(spark, base)).select("id", "name")


def oldest_follower(spark, base):
    """Every vertex with its oldest follower's name and age."""
    return G.oldest_follower(_complete(spark, base))


def average_follower_age(spark, base):
    """Every vertex with the mean age of its followers."""
    return G.average_follower_age(_complete(spark, base))


def older_people_subgraph(spark, base, min_age: int = 30):
    """Follow edges whose two ends are both aged ``min_age`` or more."""
    return G.subgraph(follow_graph(spark, base), F.col("age") >= min_age).edges


def older_people_components(spark, base, min_age: int = 30):
    """Connected components of the subgraph of people aged ``min_age`` or more."""
    return G.connected_components(G.subgraph(follow_graph(spark, base), F.col("age") >= min_age))


def likes_by_age_band(spark, base):
    """Likes given and received per ten-year age band."""
    return G.likes_by_age_band(_complete(spark, base))


def follower_summary(spark, base):
    """Degrees, oldest follower and mean follower age per vertex."""
    return G.follower_summary(_complete(spark, base))


def influential_people(spark, base, d: float = 0.85):
    """Every vertex with its influence: PageRank with damping ``d``, within 1 percent of the exact value."""
    g = _complete(spark, base)
    return g.vertices.select("id", "name").join(I.influence(g, d), "id")


def follow_suggestions(spark, base, k: int = 10):
    """Up to ``k`` people to follow for each person: those whom most of the people they follow already follow."""
    return I.follow_suggestions(follow_graph(spark, base), k)


VERTICES_SQL = """
SELECT id, name, age FROM people
UNION ALL
SELECT DISTINCT e.id, CAST(NULL AS VARCHAR), CAST(NULL AS INT)
FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows) e
WHERE e.id NOT IN (SELECT id FROM people)
"""

FOLLOW_GRAPH_VERTICES_SQL = VERTICES_SQL

OLDER_PEOPLE_SQL = "SELECT id, name, age FROM people WHERE age >= 30"

FOLLOW_TRIPLETS_SQL = """
SELECT f.src, s.name AS src_name, s.age AS src_age, f.dst, d.name AS dst_name, d.age AS dst_age, f.likes
FROM follows f LEFT JOIN people s ON s.id = f.src LEFT JOIN people d ON d.id = f.dst
"""

STRONG_FOLLOW_TRIPLETS_SQL = f"SELECT * FROM ({FOLLOW_TRIPLETS_SQL}) WHERE likes > 5"

IN_DEGREES_SQL = "SELECT dst AS id, CAST(count(*) AS BIGINT) AS in_degree FROM follows GROUP BY dst"
OUT_DEGREES_SQL = "SELECT src AS id, CAST(count(*) AS BIGINT) AS out_degree FROM follows GROUP BY src"

PEOPLE_DEGREES_SQL = f"""
SELECT v.id, v.name, coalesce(i.in_degree, 0) AS in_degree, coalesce(o.out_degree, 0) AS out_degree
FROM ({VERTICES_SQL}) v
LEFT JOIN ({IN_DEGREES_SQL}) i ON i.id = v.id
LEFT JOIN ({OUT_DEGREES_SQL}) o ON o.id = v.id
"""

BALANCED_PEOPLE_SQL = f"SELECT id, name FROM ({PEOPLE_DEGREES_SQL}) WHERE in_degree = out_degree"

OLDEST_FOLLOWER_SQL = f"""
WITH f AS (
  SELECT f.dst, f.src, p.name, p.age,
         row_number() OVER (PARTITION BY f.dst ORDER BY p.age DESC, f.src ASC) AS rk
  FROM follows f JOIN people p ON p.id = f.src WHERE p.age IS NOT NULL
)
SELECT v.id, v.name, f.name AS follower, f.age AS follower_age
FROM ({VERTICES_SQL}) v LEFT JOIN f ON f.dst = v.id AND f.rk = 1
"""

AVERAGE_FOLLOWER_AGE_SQL = f"""
WITH a AS (
  SELECT f.dst, avg(p.age) AS avg_age FROM follows f JOIN people p ON p.id = f.src
  WHERE p.age IS NOT NULL GROUP BY f.dst
)
SELECT v.id, v.name, a.avg_age FROM ({VERTICES_SQL}) v LEFT JOIN a ON a.dst = v.id
"""

OLDER_PEOPLE_SUBGRAPH_SQL = """
SELECT src, dst, likes FROM follows
WHERE src IN (SELECT id FROM people WHERE age >= 30)
  AND dst IN (SELECT id FROM people WHERE age >= 30)
"""

OLDER_PEOPLE_COMPONENTS_SQL = f"""
WITH RECURSIVE v AS (SELECT id FROM people WHERE age >= 30),
e AS (
  SELECT src AS a, dst AS b FROM ({OLDER_PEOPLE_SUBGRAPH_SQL}) WHERE src <> dst
  UNION SELECT dst, src FROM ({OLDER_PEOPLE_SUBGRAPH_SQL}) WHERE src <> dst
),
r(id, c) AS (
  SELECT id, id FROM v
  UNION
  SELECT r.id, e.b FROM r JOIN e ON e.a = r.c
)
SELECT id, min(c) AS component FROM r GROUP BY id
"""

FOLLOWER_SUMMARY_SQL = f"""
SELECT d.id, d.name, d.in_degree, d.out_degree, o.follower, o.follower_age, a.avg_age
FROM ({PEOPLE_DEGREES_SQL}) d
JOIN ({OLDEST_FOLLOWER_SQL}) o ON o.id = d.id
JOIN ({AVERAGE_FOLLOWER_AGE_SQL}) a ON a.id = d.id
"""

LIKES_BY_AGE_BAND_SQL = """
WITH v AS (SELECT id, age FROM people UNION ALL
           SELECT DISTINCT id, CAST(NULL AS INT) FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
           WHERE id NOT IN (SELECT id FROM people)),
b AS (SELECT id, CAST(floor(age / 10) * 10 AS INT) AS age_from FROM v),
l AS (SELECT src AS id, likes AS given, 0 AS received FROM follows UNION ALL SELECT dst, 0, likes FROM follows)
SELECT age_from, CAST(coalesce(sum(given), 0) AS BIGINT) AS likes_given, CAST(coalesce(sum(received), 0) AS BIGINT) AS likes_received
FROM b LEFT JOIN l USING (id) GROUP BY age_from
"""

FOLLOW_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
c AS (SELECT a.src AS id, b.dst AS suggestion, count(*) AS common
      FROM f a JOIN f b ON a.dst = b.src
      WHERE a.src <> b.dst AND a.src IN (SELECT id FROM people) AND b.dst IN (SELECT id FROM people)
        AND NOT EXISTS (SELECT 1 FROM f WHERE f.src = a.src AND f.dst = b.dst)
      GROUP BY 1, 2)
SELECT id, suggestion, common, CAST(place AS INT) AS place
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY common DESC, suggestion) AS place FROM c)
WHERE place <= 10
"""
