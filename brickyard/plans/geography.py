"""Official county subdivisions for permits, found by the spelling of their place names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard import sqlparts as Q
from brickyard.functions import fields as rules
from brickyard.sources.tables import PERMIT_KEYS, load_table

MOST_EDITS = 2
CODES = ["STATEFP", "COUNTYFP", "COUSUBFP", "COUSUBNAME"]


def place_key(name: str | Column) -> Column:
    """A place name as it is compared: upper case, without outer spaces."""
    return F.trim(F.upper(name))


def best_fits(places: DataFrame, county_codes: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """``place``, ``state`` and the ``fit`` of each distinct pair that has one.

    A subdivision goes by its name with and without a final "township".  The fit takes the fewest edits, then the
    lowest county and subdivision codes.  The names of one state, which are a few thousand at most, are held as
    one array, so the search makes no row per pair of names and needs no second grouping.
    """
    name = place_key("COUSUBNAME")
    short = F.trim(F.regexp_replace(name, r"(^|\s+)TOWNSHIP$", ""))
    known = (county_codes.where("STATE is not null and COUSUBNAME is not null")
             .groupBy(F.col("STATE").alias("state"))
             .agg(F.collect_set(F.struct(name.alias("name"), short.alias("short"), *CODES)).alias("known")))

    def edits(known_name: Column) -> Column:
        # Beyond the threshold the distance comes out as -1, which counts as no fit.
        distance = F.levenshtein(F.col("place"), known_name, most_edits)
        return F.when(distance >= 0, distance)

    scored = F.transform("known", lambda k: F.struct(
        F.least(edits(k["name"]), edits(k["short"])).alias("distance"),
        k["COUNTYFP"].alias("COUNTYFP"), k["COUSUBFP"].alias("COUSUBFP"),
        k["STATEFP"].alias("STATEFP"), k["COUSUBNAME"].alias("COUSUBNAME")))
    fit = F.array_min(F.filter(scored, lambda s: s["distance"].isNotNull()))
    return (places.where("place is not null and state is not null").distinct().join(known, "state")
            .select("place", "state", fit.alias("fit")).where("fit is not null"))


def permit_subdivisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The official subdivision of every vendor and hand-typed permit, null where no name comes near.

    Names are compared once per distinct place and state, and the fits are joined back to the records.
    """
    records = None
    for table in ("permit_rows", "keyed_permits"):
        rows = load_table(spark, tables_dir, table)
        place = rules.jurisdiction_columns(rows.columns)
        part = rows.select(F.lit(table).alias("source"), *PERMIT_KEYS, place["jurisdiction"].alias("jurisdiction"),
                           place["state"].alias("state"))
        records = part if records is None else records.unionByName(part)
    records = records.withColumn("place", place_key("jurisdiction"))
    fits = best_fits(records.select("place", "state"), load_table(spark, tables_dir, "county_codes"))
    return records.join(fits, ["place", "state"], "left").select(
        "source", *PERMIT_KEYS, "jurisdiction", "state", F.col("fit.STATEFP").alias("state_fips"),
        F.col("fit.COUNTYFP").alias("county_fips"), F.col("fit.COUSUBFP").alias("cousub_fips"),
        F.col("fit.COUSUBNAME").alias("cousub_name"), F.col("fit.distance").alias("distance"))


# Reference SQL (DuckDB) of the job above, over the input tables as views.

PERMIT_GEOGRAPHY_MATCH_SQL = f"""
WITH r AS (
        SELECT 'permit_rows' AS source, file_name, line_no, upper({Q.na('SITE_JURIS')}) AS jurisdiction,
               upper({Q.na('SITE_STATE')}) AS state FROM permit_rows
        UNION ALL
        SELECT 'keyed_permits', file_name, line_no, upper({Q.na('SITE_JURIS')}), upper({Q.na('SITE_STATE')})
        FROM keyed_permits),
    names AS (
        SELECT *, trim(upper(COUSUBNAME), ' ') AS name FROM county_codes
        UNION
        SELECT *, trim(regexp_replace(trim(upper(COUSUBNAME), ' '), '(^|\\s+)TOWNSHIP$', ''), ' ') FROM county_codes),
    places AS (SELECT DISTINCT trim(jurisdiction, ' ') AS place, state FROM r),
    fits AS (
        SELECT place, p.state, STATEFP, COUNTYFP, COUSUBFP, COUSUBNAME, levenshtein(place, name) AS distance,
               row_number() OVER (PARTITION BY place, p.state
                                  ORDER BY levenshtein(place, name), COUNTYFP, COUSUBFP) AS n
        FROM places p JOIN names c ON p.state = c.STATE WHERE levenshtein(place, name) <= {MOST_EDITS})
SELECT source, file_name, line_no, jurisdiction, r.state, STATEFP AS state_fips, COUNTYFP AS county_fips,
       COUSUBFP AS cousub_fips, COUSUBNAME AS cousub_name, CAST(distance AS INTEGER) AS distance
FROM r LEFT JOIN fits f ON trim(r.jurisdiction, ' ') = f.place AND r.state = f.state AND f.n = 1"""
