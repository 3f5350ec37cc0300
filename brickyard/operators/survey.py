"""Building Permits Survey release files: header merge, record parse, long form.

A release file has two header lines, one blank line and then comma-separated
data records: some id columns followed by 12 measures, {1-unit, 2-units, 3-4
units, 5+ units} x {Bldgs, Units, Value}.  The id column names differ between
layouts, so each file's names are built from its own two header lines.

Files are handled as a *lines* table ``file_url, line_no, line`` (0-based
line numbers), which :func:`lines_of_files` builds from stored files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.cells import file_name_of
from brickyard.sources.store import write_partitions

# Measure columns after the ids, in file order: unit group first, then measure.
UNIT_GROUP_NAMES = ["1_unit", "2_units", "3_4_units", "5+_units"]
MEASURE_NAMES = ["Bldgs", "Units", "Value"]
MEASURE_COLUMNS = [(g, m) for g in UNIT_GROUP_NAMES for m in MEASURE_NAMES]

# Id columns of the long survey table, covering every known layout.
SURVEY_ID_COLUMNS = ["Survey_Date", "State_Code", "County_Code", "Place_Name", "FIPS_State",
                     "FIPS_County", "Region_Code", "Division_Code", "CBSA_Code"]

VALUE_COLUMNS = ["value", "unit_group", "measure"]
LONG_COLUMNS = ["partition_key", "line_no", *SURVEY_ID_COLUMNS, *VALUE_COLUMNS]

HEADER_LINES = 2
FIRST_DATA_LINE = 3


def lines_of_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``file_url, line_no, line`` of text files (each file read whole, split on newlines)."""
    files = spark.read.text(paths, wholetext=True)
    return (files.select(F.col("_metadata.file_path").alias("file_url"),
                         F.posexplode(F.split(F.col("value"), "\r?\n", -1)).alias("line_no", "line"))
            .select("file_url", F.col("line_no").cast("long"), "line"))


def csv_field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counted."""
    unquoted = F.regexp_replace(line, r'"([^"]|"")*"', "q")
    return F.size(F.split(unquoted, ",", -1))


def _merged_name(top: Column, bottom: Column) -> Column:
    joined = F.concat(F.trim(F.coalesce(top, F.lit(""))), F.lit("_"), F.trim(F.coalesce(bottom, F.lit(""))))
    stripped = F.regexp_replace(joined, r"^_+|_+$", "")
    return F.translate(stripped, " -", "__")


def _dedupe(names: Column) -> Column:
    """Suffix repeated names with _2, _3 ... in position order."""
    def rename(x, i):
        seen = F.size(F.filter(F.slice(names, 1, i), lambda y: y == x))
        return F.when(seen > 0, F.concat(x, F.lit("_"), (seen + 1).cast("string"))).otherwise(x)
    return F.transform(names, rename)


def file_layouts(lines: DataFrame) -> DataFrame:
    """``file_url, partition_key, n_fields, id_columns`` per file with a data record.

    One grouped pass over the lines (partial aggregation before the shuffle)
    picks the two header lines and the field count of the data records.
    A file with fewer than two lines raises.
    """
    data_line = (F.col("line_no") >= FIRST_DATA_LINE) & (F.trim("line") != "")
    per_file = lines.groupBy("file_url").agg(
        F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("h0"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("h1"),
        F.count("*").alias("n_lines"),
        F.max(F.when(data_line, csv_field_count(F.col("line")))).alias("n_fields"))
    # The check is part of the filter, so it runs whichever columns are wanted.
    short = F.raise_error(F.concat(F.lit("survey file has fewer than two lines: "), "file_url")).cast("boolean")
    has_records = F.when(F.col("n_lines") < HEADER_LINES, short).otherwise(F.col("n_fields").isNotNull())
    top = F.split(F.col("h0"), ",", -1)
    bottom = F.split(F.col("h1"), ",", -1)
    n_ids = F.col("n_fields") - len(MEASURE_COLUMNS)
    names = F.transform(F.sequence(F.lit(0), n_ids - 1),
                        lambda i: _merged_name(F.get(top, i), F.get(bottom, i)))
    names = F.when(n_ids > 0, names).otherwise(F.array().cast("array<string>"))
    return (per_file.where(has_records)
            .select("file_url", file_name_of("file_url").alias("partition_key"),
                    "n_fields", _dedupe(names).alias("id_columns")))


def merged_headers(lines: DataFrame) -> DataFrame:
    """``partition_key, id_columns`` per file."""
    return file_layouts(lines).select("partition_key", "id_columns")


def header_layouts(lines: DataFrame) -> DataFrame:
    """Files grouped by id-column layout."""
    return (merged_headers(lines).groupBy(F.array_join("id_columns", ",").alias("layout"))
            .agg(F.count("*").alias("files"), F.min("partition_key").alias("first_file"),
                 F.max("partition_key").alias("last_file")))


def survey_records(lines: DataFrame, max_fields: int | None = None) -> DataFrame:
    """Wide survey records: ``partition_key, line_no``, the nine id columns and 12 measures.

    Each data line is parsed with CSV rules (quoted commas kept) by
    ``from_csv`` with ``max_fields`` string fields; the file's merged header
    names the leading fields.
    """
    layouts = file_layouts(lines)
    if max_fields is None:
        max_fields = layouts.agg(F.max("n_fields")).first()[0] or len(MEASURE_COLUMNS)
    schema = ", ".join(f"c{i} string" for i in range(max_fields))
    data = lines.where((F.col("line_no") >= FIRST_DATA_LINE) & (F.trim("line") != ""))
    parsed = (data.join(layouts, "file_url")
              .select("partition_key", "line_no", "n_fields", "id_columns",
                      F.from_csv("line", schema, {"quote": '"', "escape": '"'}).alias("r")))
    fields = F.array(*[F.col(f"r.c{i}") for i in range(max_fields)])
    n_ids = F.col("n_fields") - len(MEASURE_COLUMNS)

    def id_value(name: str) -> Column:
        pos = F.array_position("id_columns", name)
        return F.when(pos > 0, F.get(fields, (pos - 1).cast("int")))

    measures = [F.get(fields, (n_ids + k).cast("int")).alias(f"{g}|{m}")
                for k, (g, m) in enumerate(MEASURE_COLUMNS)]
    return parsed.select("partition_key", "line_no",
                         *[id_value(c).alias(c) for c in SURVEY_ID_COLUMNS], *measures)


def melt(records: DataFrame, measures: list[str] = MEASURE_NAMES) -> DataFrame:
    """Long rows per wide record, one per unit group and wanted measure: ``value, unit_group, measure`` (nulls kept)."""
    stacked = F.inline(F.array(*[
        F.struct(F.col(f"`{g}|{m}`").alias("value"), F.lit(g).alias("unit_group"), F.lit(m).alias("measure"))
        for g, m in MEASURE_COLUMNS if m in measures]))
    return records.select("partition_key", "line_no", *SURVEY_ID_COLUMNS, stacked)


def long_survey(lines: DataFrame, measures: list[str] = MEASURE_NAMES) -> DataFrame:
    return melt(survey_records(lines), measures).select(*LONG_COLUMNS)


def store_long_survey(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Store long rows, one partition per file with only the id columns that its header has.

    Returns the stored table and the columns of each partition (``partition_key, column_names``).
    """
    files = file_layouts(lines).select(
        "file_url", "partition_key", F.array_intersect(F.array(*map(F.lit, SURVEY_ID_COLUMNS)), "id_columns").alias("ids")).checkpoint()
    for (ids,) in files.select("ids").distinct().collect():
        own = files.where(F.col("ids") == F.array(*map(F.lit, ids)).cast("array<string>"))
        rows = long_survey(lines.join(own, "file_url", "left_semi"))
        write_partitions(rows.select("partition_key", "line_no", *ids, *VALUE_COLUMNS), root, "partition_key", cluster_by="line_no")
    schema = ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in LONG_COLUMNS)
    columns = F.concat(F.array(F.lit("line_no")), "ids", F.array(*map(F.lit, VALUE_COLUMNS)))
    return lines.sparkSession.read.schema(schema).parquet(root), files.select("partition_key", columns.alias("column_names"))


def state_code(rows: DataFrame) -> Column:
    return F.coalesce(F.col("State_Code"), F.col("FIPS_State"))


def state_totals(long_rows: DataFrame) -> DataFrame:
    """Buildings, units and values by state, month, unit group and measure."""
    return (long_rows.groupBy(state_code(long_rows).alias("state_code"), "Survey_Date", "unit_group", "measure")
            .agg(F.count("*").alias("row_count"),
                 F.count_if(F.col("value").isNull()).alias("null_count"),
                 F.sum(F.col("value").try_cast("bigint")).alias("total")))
