"""CSV lines parsed with column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field: quoted (commas literal, "" is one quote) or plain.  The possessive
# groups never step back, so long titles need no deep recursion.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def parse_csv_fields(lines: DataFrame, n_fields: int, line: str = "line") -> DataFrame:
    """Add ``__ok`` and ``f0..f{n-1}`` (raw field text) for lines of exactly ``n_fields`` fields."""
    pattern = "^" + ",".join([_FIELD] * n_fields) + r"\z"
    df = lines.withColumn("__ok", F.col(line).rlike(pattern))
    return df.withColumns({f"f{i}": F.when(F.col("__ok"), F.regexp_extract(line, pattern, i + 1))
                           for i in range(n_fields)})


def unquote(col) -> Column:
    """Field text without its enclosing quotes, with doubled quotes undone."""
    c = F.col(col) if isinstance(col, str) else col
    body = F.substring(c, 2, 1 << 30)
    return F.when(c.startswith('"'),
                  F.regexp_replace(F.regexp_replace(body, '"$', ""), '""', '"')).otherwise(c)


def movies(lines: DataFrame) -> DataFrame:
    """Typed movie rows from raw CSV lines, skipping headers and invalid lines."""
    df = parse_csv_fields(lines.where(F.col("line_no") != 1), 3)
    return (df.where("__ok").withColumn("f0", unquote("f0")).where(F.col("f0").rlike(r"^[0-9]+\z"))
            .select("file", "line_no", F.col("f0").try_cast("bigint").alias("movie_id"),
                    unquote("f1").alias("title"), unquote("f2").alias("genres"))
            .where(F.col("movie_id").isNotNull()))


def has_genre(genres: Column, genre: str) -> Column:
    """Exact membership in a ``|``-separated list."""
    return F.array_contains(F.split(genres, r"\|", -1), genre)
