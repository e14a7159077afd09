"""Reading landed review files by path, however many, in one plan.

Every line knows the file it came from and is joined to that file's own header
line, so columns in another order, or extra ones, line up by name. Spark's text
source reads compressed files (``.tsv.gz``) as they are, and ends lines at a
newline, a carriage return or both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.landing import REVIEW_FIELDS

# With a tab before every field: a quoted field and what follows it up to the next tab, a quote that is never
# closed and takes the rest of the line, or a plain field.
_FIELD = r'\t("[^"]*+"[^\t]*|"[^"]*\z|[^\t]*)'


def split_fields(line: str | Column) -> Column:
    """The fields of a line. Tabs inside double quotes belong to the field, whose quotes go."""
    text = F.concat(F.lit("\t"), F.col(line) if isinstance(line, str) else line)
    return F.transform(F.regexp_extract_all(text, F.lit(_FIELD), F.lit(1)), lambda f: F.regexp_replace(f, r'\A"([^"]*)"?', "$1"))


def read_review_files(spark: SparkSession, paths: str | list[str], skip_long: bool = False) -> DataFrame:
    """Review columns, all text, of every data line with visible text, and the ``path`` of its file.

    ``paths`` are files, folders or patterns. Empty fields, fields that a line lacks and
    columns that a file lacks are NULL; ``NA`` stays text. Lines with more fields than
    their header lose the surplus ones; ``skip_long`` leaves such lines out.
    """
    source = spark.read.option("recursiveFileLookup", True).text(paths)
    lines = source.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                          F.monotonically_increasing_id().alias("place"))
    # The first line of a file is the first of its first block.
    headers = lines.where("block = 0").groupBy("path").agg(F.min_by("value", "place").alias("header"), F.min("place").alias("header_place"))
    headers = headers.withColumn("header", split_fields("header"))
    rows = lines.where(F.col("value").rlike(r"\S")).join(headers, "path").where(F.col("place") != F.col("header_place"))
    rows = rows.withColumn("fields", split_fields("value"))
    if skip_long:
        rows = rows.where(F.size("fields") <= F.size("header"))
    place = {name: F.array_position("header", F.lit(name)).cast("int") for name in REVIEW_FIELDS}
    found = {name: F.when(at > 0, F.try_element_at("fields", at)) for name, at in place.items()}
    return rows.select("path", *(F.nullif(value, F.lit("")).alias(name) for name, value in found.items()))
