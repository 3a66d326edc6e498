"""Shared SQL fragments for the DuckDB queries in the `*_sql` modules.

Those queries independently validate the Spark code, so they redefine every rule and threshold
instead of importing it. Constants ending in `_CTES` are lists of common table expressions; each
documents the relations that must be defined before it.
"""

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

POSTING_COLUMNS = {
    "metadata_jobpostid": "VARCHAR",
    "categories": "VARCHAR",
    "employmenttypes": "VARCHAR",
    "metadata_expirydate": "VARCHAR",
    "metadata_ispostedonbehalf": "BOOLEAN",
    "metadata_newpostingdate": "VARCHAR",
    "metadata_originalpostingdate": "VARCHAR",
    "metadata_repostcount": "INTEGER",
    "minimumyearsexperience": "INTEGER",
    "occupationid": "VARCHAR",
    "positionlevels": "VARCHAR",
    "postedcompany_name": "VARCHAR",
    "salary_maximum": "DOUBLE",
    "salary_minimum": "DOUBLE",
    "salary_type": "VARCHAR",
    "status_id": "INTEGER",
    "status_jobstatus": "VARCHAR",
    "title": "VARCHAR",
    "average_salary": "DOUBLE",
}
JOB_COLUMNS = {
    name: sql_type for name, sql_type in POSTING_COLUMNS.items() if name != "categories"
}

NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def column_with_nan_as_null(name: str) -> str:
    """Return SQL for a posting column, replacing NaN with null if the column is a DOUBLE."""
    return nan_to_null(name) if POSTING_COLUMNS.get(name) == "DOUBLE" else name


def stripped(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def blank(text: str) -> str:
    """Return a SQL predicate that matches null, empty or whitespace-only text."""
    return f"coalesce(regexp_full_match({text}, '[{WHITESPACE_CHARS}]*'), true)"


def clean_text(text: str) -> str:
    """Return SQL that normalizes special characters and whitespace, preserving case."""
    sanitized = f"regexp_replace(replace({text}, '&', 'and'), '[^a-zA-Z0-9.{WHITESPACE_CHARS}]', '', 'g')"
    return f"regexp_replace({stripped(sanitized)}, '[{WHITESPACE_CHARS}]+', ' ', 'g')"


def parse_date(text: str) -> str:
    """Return SQL that parses a yyyy-MM-dd date, yielding null for invalid input."""
    matches_format = (
        rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS DATE) END"


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds to two decimal places using half-even rounding."""
    return f"round_even(({amount}) * 100, 0) / 100"


COMPANY = f"upper({clean_text('postedcompany_name')})"
POSTING_DATE = parse_date("metadata_newpostingdate")
POSTING_MONTH = f"date_trunc('month', {POSTING_DATE})::DATE"
IS_PLAUSIBLE_SALARY = "average_salary BETWEEN 1000 AND 50000"
CATEGORIZED_POSTINGS = f"(SELECT * FROM postings_raw WHERE NOT {blank('categories')})"

IS_SALARY_RANGE_INVERTED = f"coalesce({nan_to_null('salary_minimum')} > {nan_to_null('salary_maximum')}, false)"
IS_SALARY_OUT_OF_RANGE = f"""(coalesce({nan_to_null("average_salary")} < {nan_to_null("salary_minimum")}, false)
    OR coalesce({nan_to_null("average_salary")} > {nan_to_null("salary_maximum")}, false))"""

HAS_EXCLUDED_TITLE_KEYWORD = f"""coalesce(regexp_matches(lower({clean_text("title")}),
    'parttime|part time|intern|temp|freelance|flexible'), false)"""
HAS_HOURLY_TITLE = rf"""coalesce(regexp_matches(lower({clean_text("title")}),
    '\d ?(hour|hr|per hour|per hr)'), false)"""

REJECTION_REASON = f"""CASE
    WHEN {blank("categories")} THEN 'blank_categories'
    WHEN coalesce(employmenttypes, '') NOT IN ('Permanent', 'Full Time', 'Contract')
        THEN 'employment_type'
    WHEN {HAS_EXCLUDED_TITLE_KEYWORD} THEN 'title_keyword'
    WHEN {HAS_HOURLY_TITLE} THEN 'hourly_title'
    WHEN NOT coalesce(average_salary <= 400000, false) THEN 'salary_cap'
    WHEN metadata_jobpostid IN (SELECT metadata_jobpostid FROM posting_denylist) THEN 'denylist'
END"""

EXPERIENCE_LEVEL_NAMES = """['No experience', '0-2 years', '3-5 years', '6-8 years', '9-10 years',
    '11-15 years', '16-20 years', '21-30 years', '30+ years', 'Unknown']"""

EXPERIENCE_LEVEL = """CASE
    WHEN minimumyearsexperience = 0 THEN 'No experience'
    WHEN minimumyearsexperience BETWEEN 1 AND 2 THEN '0-2 years'
    WHEN minimumyearsexperience BETWEEN 3 AND 5 THEN '3-5 years'
    WHEN minimumyearsexperience BETWEEN 6 AND 8 THEN '6-8 years'
    WHEN minimumyearsexperience BETWEEN 9 AND 10 THEN '9-10 years'
    WHEN minimumyearsexperience BETWEEN 11 AND 15 THEN '11-15 years'
    WHEN minimumyearsexperience BETWEEN 16 AND 20 THEN '16-20 years'
    WHEN minimumyearsexperience BETWEEN 21 AND 30 THEN '21-30 years'
    WHEN minimumyearsexperience > 30 THEN '30+ years'
    ELSE 'Unknown'
END"""

EXPERIENCE_BIN = """CASE
    WHEN minimumyearsexperience BETWEEN 0 AND 5 THEN '0-5'
    WHEN minimumyearsexperience BETWEEN 6 AND 40
        THEN ((minimumyearsexperience - 1) // 5 * 5 + 1) || '-'
             || ((minimumyearsexperience - 1) // 5 * 5 + 5)
    ELSE '40+'
END"""

LATEST_VERSIONS = """(
    SELECT * FROM posting_feed WHERE metadata_jobpostid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY metadata_jobpostid ORDER BY changed_at DESC, change_id DESC) = 1
)"""
DISTINCT_VERSIONS = "(SELECT DISTINCT ON (change_id) * FROM posting_feed)"

# In CSV exports, the job ID is the fifth column rather than the first.
_COLUMN_NAMES = list(POSTING_COLUMNS)
CSV_COLUMNS = [*_COLUMN_NAMES[1:5], _COLUMN_NAMES[0], *_COLUMN_NAMES[5:]]


def _cast_expr(name: str) -> str:
    double_expr = f"CASE WHEN regexp_full_match({name}, '{NUMBER_PATTERN}') THEN {name}::DOUBLE END"
    return {
        "VARCHAR": name,
        "BOOLEAN": f"CASE lower({name}) WHEN 'true' THEN true WHEN 'false' THEN false END",
        "INTEGER": f"CASE WHEN {double_expr} % 1 = 0 THEN try_cast({double_expr} AS INTEGER) END",
        "DOUBLE": double_expr,
    }[POSTING_COLUMNS[name]]


_FIELDS = ", ".join(
    f"cells[{position}] AS {name}" for position, name in enumerate(CSV_COLUMNS, 1)
)
_TYPED_FIELDS = ", ".join(f"{_cast_expr(name)} AS {name}" for name in POSTING_COLUMNS)

# Defines `csv_fields` (strings) and `ingested` (typed).
CSV_CTES = f"""
csv_tokens AS (
    SELECT file_name, record_no,
           regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS tokens
    FROM posting_csv WHERE record_no > 0 AND record_text <> ''
), csv_cells AS (
    SELECT file_name, record_no, [
        CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
            '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
        THEN cell END
        FOR cell IN [if(t LIKE '"%', replace(t[2:-2], '""', '"'), t) FOR t IN tokens]] AS cells
    FROM csv_tokens WHERE len(tokens) <= 19
), csv_fields AS MATERIALIZED (
    SELECT file_name, record_no, {_FIELDS} FROM csv_cells
), ingested AS (
    SELECT {_TYPED_FIELDS} FROM csv_fields
)"""

# Requires `uncleaned`. Defines `judged` (with the rejection `reason`) and `tiers` (tier A with flags).
TIER_CTES = f"""
judged AS (
    SELECT *, {REJECTION_REASON} AS reason FROM uncleaned
), tiers AS (
    SELECT * EXCLUDE (occupationid, status_id, salary_type, reason)
             REPLACE ({clean_text("title")} AS title, {COMPANY} AS postedcompany_name),
           coalesce(minimumyearsexperience <= 40, false) AS in_tier_b,
           coalesce(minimumyearsexperience <= 40 AND average_salary >= 3000, false) AS in_tier_c
    FROM judged WHERE reason IS NULL
)"""
RAW_TIER_CTES = f"uncleaned AS (FROM postings_raw), {TIER_CTES}"

# Requires `listed`. Defines `parsed` (one row per posting) and `items` (one row per listed category).
# DuckDB's JSON parser accepts trailing commas, so a separate check rejects them.
ITEM_CTES = rf"""
arrays AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(categories) THEN CASE
        WHEN json_type(categories) = 'ARRAY' AND NOT regexp_matches(
            regexp_replace(categories, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[\]}}]')
        THEN json_extract(categories, '$[*]') END END AS elements
    FROM listed
), parsed AS MATERIALIZED (
    SELECT *, [
        struct_pack(
            id := CASE
                WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast(trunc(try_cast(e ->> '$.id' AS DOUBLE)) AS BIGINT)
                WHEN regexp_full_match(e ->> '$.id', '\s*[+-]?\d+\s*')
                    THEN try_cast(e ->> '$.id' AS BIGINT) END,
            name := {stripped("e ->> '$.category'")})
        FOR e IN elements IF (e ->> '$.id') IS NOT NULL AND (e ->> '$.category') IS NOT NULL
    ] AS found
    FROM arrays
), items AS (
    SELECT metadata_jobpostid AS job_id, (place - 1)::INTEGER AS list_position,
           item.id AS category_id, item.name AS category_name
    FROM (SELECT metadata_jobpostid, unnest(found) AS item, generate_subscripts(found, 1) AS place
          FROM parsed WHERE len([i FOR i IN found IF i.id IS NULL]) = 0)
)"""
RAW_ITEM_CTES = f"listed AS (FROM postings_raw), {ITEM_CTES}"

# Requires `parsed`. Defines `listed_industry`: each posting with the industry of its first category.
PRIMARY_INDUSTRY_CTES = """
listed_industry AS (
    SELECT named.*, CASE WHEN main IS NULL THEN 'Unknown'
                         ELSE coalesce(industry, 'Other / Miscellaneous') END AS industry
    FROM (SELECT *, if(len([i FOR i IN found IF i.id IS NULL]) = 0, found[1].name, NULL) AS main
          FROM parsed) named
    LEFT JOIN industry_map ON main = category_name
)"""

# Both define the star schema (`job`, `link`, `category`), from stored tables or built from `listed`.
STORED_STAR_CTES = """
job AS (FROM jobs), link AS (FROM job_categories), category AS (FROM categories)"""
BUILT_STAR_CTES = f"""{ITEM_CTES},
job AS (
    SELECT * EXCLUDE (categories) FROM listed
), link AS (
    SELECT job_id, category_id, min(list_position) AS list_position FROM items GROUP BY ALL
), category AS (
    SELECT DISTINCT category_id, category_name,
           coalesce(industry, 'Other / Miscellaneous') AS sector
    FROM items LEFT JOIN industry_map USING (category_name)
)"""

# Requires the star schema. Defines `enriched`, `plausible`, `fences`, `kept` and `staged`.
SALARY_CTES = f"""
first_industry AS (
    SELECT job_id, coalesce(industry, 'Other / Miscellaneous') AS chosen
    FROM link JOIN category USING (category_id) LEFT JOIN industry_map USING (category_name)
    WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY list_position, chosen) = 1
), enriched AS (
    SELECT job.*, {EXPERIENCE_LEVEL} AS experience_level, coalesce(chosen, 'Unknown') AS industry,
           {nan_to_null("average_salary")} AS salary
    FROM job LEFT JOIN first_industry ON job_id = metadata_jobpostid
), plausible AS (
    SELECT * FROM enriched WHERE {IS_PLAUSIBLE_SALARY}
), fences AS (
    SELECT experience_level, greatest(q1 - 1.5 * (q3 - q1), 1000) AS low,
           q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT experience_level, quantile_cont(salary, 0.25) AS q1,
                 quantile_cont(salary, 0.75) AS q3
          FROM plausible GROUP BY ALL HAVING count(*) >= 10)
), kept AS (
    SELECT plausible.* FROM plausible LEFT JOIN fences USING (experience_level)
    WHERE low IS NULL OR salary BETWEEN low AND high
), staged AS (
    SELECT 'original' AS stage, * FROM enriched
    UNION ALL SELECT 'plausible', * FROM plausible
    UNION ALL SELECT 'iqr', * FROM kept
), industry_stats AS (
    SELECT industry, count(*) AS postings, {round_to_cents("avg(salary)")} AS mean_salary,
           {round_to_cents("median(salary)")} AS median_salary, {round_to_cents("min(salary)")} AS min_salary,
           {round_to_cents("max(salary)")} AS max_salary, {round_to_cents("stddev_samp(salary)")} AS std_salary
    FROM kept GROUP BY industry
), ranking AS (
    SELECT *, row_number() OVER (ORDER BY mean_salary DESC, industry)::INTEGER AS pay_rank
    FROM industry_stats WHERE postings >= 10
)"""
STORED_SALARY_CTES = f"{STORED_STAR_CTES}, {SALARY_CTES}"

# Requires the star schema. Defines `sector_totals`, `sector_statuses` and `sector_report`.
SECTOR_CTES = """
sector_totals AS (
    SELECT sector, count(*) AS postings, count(*) / sum(count(*)) OVER () AS share_of_total
    FROM link JOIN category USING (category_id) GROUP BY sector
), sector_statuses AS (
    SELECT sector,
           nullif(count(*) FILTER (status_jobstatus = 'Open'), 0) AS open_postings,
           nullif(count(*) FILTER (status_jobstatus = 'Closed'), 0) AS closed_postings,
           nullif(count(*) FILTER (status_jobstatus = 'Re-open'), 0) AS reopen_postings
    FROM link JOIN category USING (category_id) JOIN job ON job_id = metadata_jobpostid
    GROUP BY sector
), sector_report AS (
    SELECT t.sector, share_of_total, postings,
           open_postings, open_postings / postings AS open_share,
           closed_postings, closed_postings / postings AS closed_share,
           reopen_postings, reopen_postings / postings AS reopen_share
    FROM sector_totals t JOIN sector_statuses s ON t.sector IS NOT DISTINCT FROM s.sector
)"""
