"""Reading a song catalogue, its tag sets and the tag dictionary from text lines.

* catalogue lines: ``id<TAB>title<TAB>artist``, no quoting;
* tag-set lines: space-separated tag ids (``#`` for none); the line number
  is the song id, carried in a ``line_no`` column;
* dictionary lines: ``id, name`` split on comma-space; when an id repeats,
  the line stored last wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import whole_number

# Whole numbers between blanks; a line end may follow, as in files with carriage returns.
_WHOLE_NUMBERS = r"(?<![^ ])-?[0-9]+(?=(?:\r\n|\r|\n)?(?: |\z))"


def read_songs(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(id, title, artist, tags)`` for lines whose first field is a 64-bit whole number.

    Missing fields are NULL, fields after the third are ignored, and
    ``tags`` starts as an empty array.
    """
    parts = F.split(F.col(column), "\t")
    out = lines.select(whole_number(F.substring_index(F.col(column), "\t", 1), "bigint").alias("id"),
                       F.get(parts, 1).alias("title"), F.get(parts, 2).alias("artist"))
    return (out.filter(F.col("id").isNotNull())
               .withColumn("tags", F.array().cast("array<string>")))


def read_tag_sets(lines: DataFrame, id_column: str = "line_no", column: str = "line") -> DataFrame:
    """``(id, tag_ids)``: distinct 32-bit whole-number tokens, ascending; other tokens dropped."""
    numbers = F.regexp_extract_all(F.col(column), F.lit(_WHOLE_NUMBERS), F.lit(0)).try_cast("array<int>")
    return lines.select(F.col(id_column).cast("bigint").alias("id"),
                        F.sort_array(F.array_except(numbers, F.array(F.lit(None).cast("int")))).alias("tag_ids"))


def read_tag_names(lines: DataFrame, position: Column, column: str = "line") -> DataFrame:
    """``(tag_id, name)`` with one row per id: the line with the greatest ``position`` wins.

    ``position`` orders the lines as stored (for example file name and row
    index).  The name is the piece after the first comma-space, cut at the
    next one, exactly as written.
    """
    parts = F.split(F.col(column), ", ")
    rows = lines.select(whole_number(F.get(parts, 0), "int").alias("tag_id"),
                        F.get(parts, 1).alias("name"), position.alias("_pos"))
    return (rows.filter(F.col("tag_id").isNotNull())
                .groupBy("tag_id").agg(F.max_by("name", "_pos").alias("name")))


def stored_position() -> Column:
    """Position of a Parquet row as stored: (file name, row index within the file)."""
    return F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index"))


def attach_tags(songs: DataFrame, tag_sets: DataFrame, tag_names: DataFrame) -> DataFrame:
    """Songs with their tag ids decoded to a sorted set of names.

    Ids missing from the dictionary vanish; songs without a tag line or
    without known tags get an empty array.  The dictionary join is planned
    by size: broadcast when the statistics show it small, shuffled otherwise.
    The decoded sets are always merged by song id: they are many times larger
    than the compressed lines that their size is estimated from.
    """
    # The outer form keeps Spark from computing every set once more to filter out empty ones.
    pairs = (tag_sets.select("id", F.explode_outer("tag_ids").alias("tag_id"))
                     .join(tag_names, "tag_id", "inner"))
    names = pairs.groupBy("id").agg(F.sort_array(F.collect_set("name")).alias("_names"))
    return (songs.drop("tags").join(names.hint("merge"), "id", "left")
                 .select("id", "title", "artist",
                         F.coalesce("_names", F.array().cast("array<string>")).alias("tags")))
