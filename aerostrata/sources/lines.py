"""Line-level parsing and validation of JSON and CSV source files, shared by all loaders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.functions.json_text import json_members, json_number
from aerostrata.functions.text import is_blank
from aerostrata.operators.screening import with_parsed
from aerostrata.sources.declared import BATCH, Source
from aerostrata.sources.files import percent_decode

# A line is loaded as a row, rejected as malformed, or skipped if it is blank or a header.
LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"
# Matches a comma and the following field, which may contain commas inside quotes.
_CSV_FIELD = r',((?:"[^"]*+")*+[^,]*+)'


def get_line_columns(source: Source) -> list[str]:
    """Return the source columns stored in each line, which excludes the batch column."""
    return [column for column in source.columns if column != BATCH]


def parse_lines(lines: DataFrame, source: Source, is_first_line: Column) -> DataFrame:
    """Parse `line_text` into the source's declared fields and add a `verdict` column.

    A JSON line must be exactly one well-formed object. CSV fields are mapped by position: empty
    and missing fields are null, and extra fields are ignored.
    """
    text, parsed = F.col("line_text"), F.col("parsed")
    should_skip = (
        is_blank(text) | is_first_line if source.has_header else is_blank(text)
    )
    if source.file_format == "json":
        parse_expr = json_members(text)
        values = {name: _json_value(source, name) for name in get_line_columns(source)}
    else:
        parse_expr = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_CSV_FIELD))
        values = {
            name: _unquote(F.get(parsed, i))
            for i, name in enumerate(get_line_columns(source))
        }
    for column, header_value in source.stray_header.items():
        should_skip |= values[column].eqNullSafe(header_value)
    verdict = (
        F.when(should_skip, SKIPPED).when(parsed.isNull(), REJECTED).otherwise(LOADED)
    )
    return with_parsed(lines, {"parsed": parse_expr}, {"verdict": verdict, **values})


def parse_files(lines: DataFrame, source: Source) -> DataFrame:
    """Apply `parse_lines` to a text `FileSet`'s lines, taking the batch from the partition path."""
    if source.batched:
        partition_value = percent_decode(
            F.regexp_extract("file", f"/{BATCH}=([^/]*)/", 1)
        )
        has_batch = ~partition_value.isin("", "__HIVE_DEFAULT_PARTITION__")
        lines = lines.withColumn(BATCH, F.when(has_batch, partition_value))
    if source.has_header:
        # A task reads each block in order from its first line, and the block size is bounded.
        first_row_id = F.min("turn").over(Window.partitionBy("file", "block"))
        lines = lines.withColumn("turn", F.monotonically_increasing_id()).withColumn(
            "first", first_row_id
        )
    return parse_lines(lines, source, F.expr("block = 0 AND turn = first"))


def _json_value(source: Source, column: str) -> Column:
    name = source.stored_name(column)
    if column in source.numeric:
        return json_number(F.col("line_text"), name).cast("double")
    return F.col("parsed")[name]


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
