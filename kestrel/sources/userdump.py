"""Reading a user dump written one ``<row ... />`` XML element per line.

Attributes are taken exactly as written between their double quotes, so
XML entities such as ``&amp;`` stay undecoded (Spark's XML reader would
decode them).  Declaration and wrapper lines carry no row and give nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.relational import evaluate_once

# One attribute: a blank, a name without blanks, '=', a double-quoted value.
ATTRIBUTE_RE = r'\s([^\s="<>/]+)="([^"]*)"'


def attribute_map(line) -> F.Column:
    """Map of attribute name to value for one element line; a repeated name keeps its later value."""
    names = F.regexp_extract_all(line, F.lit(ATTRIBUTE_RE), F.lit(1))
    values = F.regexp_extract_all(line, F.lit(ATTRIBUTE_RE), F.lit(2))
    entries = F.arrays_zip(names.alias("k"), values.alias("v"))
    # Keep an entry only if its name does not occur again later in the line.
    last_wins = F.filter(
        entries,
        lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.greatest(F.size(names), F.lit(1))), e["k"]))
    return F.map_from_entries(last_wins)


def parse_xml_rows(lines: DataFrame, column: str = "line", required: str = "Id") -> DataFrame:
    """One row ``(id, attrs)`` per ``<row .../>`` line that has the ``required`` attribute."""
    text = F.trim(F.col(column))
    rows = lines.filter(text.startswith("<row ") & text.endswith("/>"))
    parsed = evaluate_once(rows, attribute_map(F.col(column)).alias("attrs"))
    return (parsed.filter(F.map_contains_key("attrs", required))
                  .select(F.col("attrs")[required].alias("id"), "attrs"))
