"""Expression fragments for the reference SQL (DuckDB dialect) of the jobs.

The reference SQL states each job's result independently of the Spark code,
over the input tables registered as views; tests compare the two.
"""

from __future__ import annotations

from brickyard.functions.cells import NA_TOKENS

NA_LIST = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS) + ")"


def na(c: str) -> str:
    """NA token -> '' (null stays null)."""
    return f"(CASE WHEN {c} IN {NA_LIST} THEN '' ELSE {c} END)"


def blank(c: str) -> str:
    """NA token or null -> ''."""
    return f"COALESCE({na(c)}, '')"


def file_name(path: str) -> str:
    return f"regexp_extract({path}, '([^/]*)$', 1)"


def folder(path: str) -> str:
    return f"regexp_extract({path}, '^(.*)/[^/]*$', 1)"


def permit_month(c: str = "PMT_DATE") -> str:
    d = na(c)
    return f"""strftime(COALESCE(
        CASE WHEN regexp_full_match({d}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({d}, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match({d}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
             THEN try_strptime({d}, '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match({d}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({d}, '%m/%d/%Y') END),
        '%Y%m')"""


def unit_count(c: str = "PMT_UNITS") -> str:
    u = f"trim({na(c)}, ' ')"
    return f"""(CASE WHEN regexp_full_match({u}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
                  THEN TRY_CAST({u} AS DOUBLE)
                  WHEN regexp_full_match(lower({u}), '[+-]?(inf|infinity)')
                  THEN CASE WHEN {u} LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END)"""


def unit_group_of(x: str) -> str:
    return f"""(CASE WHEN {x} IS NULL OR isnan({x}) THEN 'unknown' WHEN {x} = 0 THEN '0'
                  WHEN {x} = 1 THEN '1_unit' WHEN {x} = 2 THEN '2_units'
                  WHEN {x} >= 3 AND {x} <= 4 THEN '3_4_units' WHEN {x} >= 5 THEN '5+_units'
                  ELSE 'unknown' END)"""


def unit_group(c: str = "PMT_UNITS") -> str:
    return unit_group_of(unit_count(c))


def jurisdiction_fields() -> str:
    return (f"upper({na('SITE_JURIS')}) AS jurisdiction, upper({na('SITE_STATE')}) AS state, "
            f"COALESCE({na('SITE_STATE_FIPS')}, '') AS state_fips, "
            f"COALESCE({na('SITE_CNTY_FIPS')}, '') AS county_fips")


def dwellings(c: str = "PMT_UNITS") -> str:
    return f"COALESCE({na(c)}, '0')"


WEEKLY = "'^([A-Za-z]+)-([A-Za-z]+)-(\\d{4})-(\\d+)'"


def canonical_name(name: str) -> str:
    y = f"TRY_CAST(regexp_extract({name}, {WEEKLY}, 3) AS INTEGER)"
    w = f"TRY_CAST(regexp_extract({name}, {WEEKLY}, 4) AS BIGINT)"
    jan4 = f"make_date({y}, 1, 4)"
    monday1 = f"({jan4} - (isodow({jan4}) - 1) * INTERVAL 1 DAY)"
    weeks = f"week(make_date({y}, 12, 28))"
    d = f"CAST({monday1} + ({w} - 1) * INTERVAL 7 DAY AS DATE)"
    return f"""(CASE WHEN regexp_matches({name}, {WEEKLY}) THEN
                  CASE WHEN {w} BETWEEN 1 AND {weeks} THEN 'cm_orig_' || strftime({d}, '%Y_%m_%d') END
                ELSE {name} END)"""


def survey_long(lines: str = "survey_lines") -> str:
    """A CTE body list giving ``survey_long`` rows (the long survey table) from a lines table."""
    meas = ("['1_unit|Bldgs','1_unit|Units','1_unit|Value','2_units|Bldgs','2_units|Units','2_units|Value',"
            "'3_4_units|Bldgs','3_4_units|Units','3_4_units|Value','5+_units|Bldgs','5+_units|Units',"
            "'5+_units|Value']")
    fields = ("list_transform(regexp_extract_all(line || ',', '(\"(?:[^\"]|\"\")*\"|[^,]*),', 1), "
              "lambda f: CASE WHEN f = '' THEN NULL WHEN f LIKE '\"%' "
              "THEN replace(f[2:length(f)-1], '\"\"', '\"') ELSE f END)")
    return f"""
    sl_data AS (
        SELECT file_url, line_no, {fields} AS fields FROM {lines}
        WHERE line_no >= 3 AND trim(line) <> ''),
    sl_files AS (
        SELECT file_url,
               max(CASE WHEN line_no = 0 THEN line END) AS h0,
               max(CASE WHEN line_no = 1 THEN line END) AS h1
        FROM {lines} GROUP BY file_url),
    sl_n AS (SELECT file_url, max(len(fields)) AS n FROM sl_data GROUP BY file_url),
    sl_layout AS (
        SELECT f.file_url, n.n,
               list_transform(range(n.n - 12), lambda i: translate(regexp_replace(
                   trim(COALESCE(string_split(f.h0, ',')[i + 1], '')) || '_' ||
                   trim(COALESCE(string_split(f.h1, ',')[i + 1], '')), '^_+|_+$', '', 'g'), ' -', '__')) AS names
        FROM sl_files f JOIN sl_n n USING (file_url)),
    sl_wide AS (
        SELECT {file_name('d.file_url')} AS partition_key, d.line_no, d.fields, l.names, l.n
        FROM sl_data d JOIN sl_layout l USING (file_url)),
    survey_long AS (
        SELECT partition_key, line_no,
               CASE WHEN list_position(names, 'Survey_Date') > 0 THEN fields[list_position(names, 'Survey_Date')] END AS Survey_Date,
               CASE WHEN list_position(names, 'State_Code') > 0 THEN fields[list_position(names, 'State_Code')] END AS State_Code,
               CASE WHEN list_position(names, 'County_Code') > 0 THEN fields[list_position(names, 'County_Code')] END AS County_Code,
               CASE WHEN list_position(names, 'Place_Name') > 0 THEN fields[list_position(names, 'Place_Name')] END AS Place_Name,
               CASE WHEN list_position(names, 'FIPS_State') > 0 THEN fields[list_position(names, 'FIPS_State')] END AS FIPS_State,
               CASE WHEN list_position(names, 'FIPS_County') > 0 THEN fields[list_position(names, 'FIPS_County')] END AS FIPS_County,
               CASE WHEN list_position(names, 'Region_Code') > 0 THEN fields[list_position(names, 'Region_Code')] END AS Region_Code,
               CASE WHEN list_position(names, 'Division_Code') > 0 THEN fields[list_position(names, 'Division_Code')] END AS Division_Code,
               CASE WHEN list_position(names, 'CBSA_Code') > 0 THEN fields[list_position(names, 'CBSA_Code')] END AS CBSA_Code,
               fields[n - 12 + k + 1] AS value,
               split_part({meas}[k + 1], '|', 1) AS unit_group,
               split_part({meas}[k + 1], '|', 2) AS measure
        FROM sl_wide, range(12) t(k))"""


def listing_entries(pages: str = "index_pages") -> str:
    """CTE bodies giving ``entries`` (parsed directory-page rows) from a pages table."""
    def text(c: str) -> str:
        t = f"regexp_replace({c}, '(?s)<[^>]*>', '', 'g')"
        for ref, ch in [("&nbsp;", "chr(160)"), ("&lt;", "'<'"), ("&gt;", "'>'"), ("&quot;", "'\"'"),
                        ("&#39;", "''''"), ("&apos;", "''''"), ("&amp;", "'&'")]:
            t = f"replace({t}, '{ref}', {ch})"
        return f"regexp_replace({t}, '^[\\s\\x{{00a0}}]+|[\\s\\x{{00a0}}]+$', '', 'g')"
    name = text("td[2]")
    return f"""
    le_rows AS (
        SELECT url, unnest(trs) AS tr, generate_subscripts(trs, 1) AS pos
        FROM (SELECT url, regexp_extract_all(html, '(?is)<tr\\b[^>]*>(.*?)</tr>', 1) AS trs FROM {pages})),
    le_cells AS (
        SELECT url, regexp_extract_all(tr, '(?is)<td\\b[^>]*>(.*?)</td>', 1) AS td FROM le_rows WHERE pos > 3),
    entries AS (
        SELECT url,
               regexp_replace(regexp_extract(td[1], '(?is)<img\\b[^>]*\\balt\\s*=\\s*["'']([^"'']*)["'']', 1),
                              '^[\\[\\]]+|[\\[\\]]+$', '', 'g') AS type,
               {name} AS filename,
               CASE WHEN regexp_matches({name}, '^[a-zA-Z][a-zA-Z0-9+.-]*:') THEN {name}
                    WHEN {name} LIKE '/%' THEN regexp_extract(url, '^([a-zA-Z][a-zA-Z0-9+.-]*://[^/]*)', 1) || {name}
                    WHEN {name} = '' THEN url
                    ELSE regexp_extract(url, '^(.*/)', 1) || {name} END AS file_url,
               {text('td[3]')} AS last_modified,
               {text('td[4]')} AS size
        FROM le_cells WHERE len(td) = 5)"""
