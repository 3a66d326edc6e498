"""DuckDB reference SQL for the expected results of the queries in `loading`."""

from jobmill.queries import shared_sql as sql

INGEST_POSTINGS_CSV = f"WITH {sql.CSV_CTES} FROM ingested"

_EXPORTED_COLUMNS = ", ".join(
    (
        f"nullif({name}, '') AS {name}"
        if sql_type == "VARCHAR"
        else f"{sql.column_with_nan_as_null(name)} AS {name}"
    )
    for name, sql_type in sql.POSTING_COLUMNS.items()
)
EXPORT_POSTINGS_CSV = f"SELECT {_EXPORTED_COLUMNS} FROM postings_raw"

INFER_CSV_TYPES = rf"""
WITH {sql.CSV_CTES}, numbered AS (
    SELECT * EXCLUDE (record_no),
           row_number() OVER (PARTITION BY file_name ORDER BY record_no) <= 1000 AS sampled
    FROM csv_fields
), tested AS (
    SELECT *, coalesce(lower(cell) IN ('true', 'false'), false) AS is_boolean,
           coalesce(regexp_full_match(cell, '[+-]?\d+'), false) AS is_int,
           coalesce(regexp_full_match(cell, '{sql.NUMBER_PATTERN}'), true) AS is_float
    FROM numbered UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(sql.CSV_COLUMNS)}))
), chosen AS (
    SELECT file_name, column_name, count(*) AS sample_rows, count(DISTINCT cell) AS distinct_values,
           CASE WHEN column_name = 'categories' THEN 'text'
                WHEN bool_and(is_boolean) THEN 'boolean'
                WHEN bool_and(is_int) THEN 'int'
                WHEN bool_and(is_float) THEN 'float'
                WHEN count(DISTINCT cell) < count(*) / 2 THEN 'category'
                ELSE 'text' END AS inferred_type
    FROM tested WHERE sampled GROUP BY file_name, column_name
)
SELECT chosen.*, count(cell) FILTER (NOT CASE inferred_type WHEN 'boolean' THEN is_boolean
    WHEN 'int' THEN is_int WHEN 'float' THEN is_float ELSE true END) AS misfits
FROM chosen JOIN tested USING (file_name, column_name) GROUP BY ALL
"""

EXPLODE_POSTING_CATEGORIES = f"WITH {sql.RAW_ITEM_CTES} FROM items"

CATEGORY_DIMENSION = f"""
WITH {sql.RAW_ITEM_CTES}
SELECT category_id, category_name, count(*) AS mentions,
       count(*) OVER (PARTITION BY category_id) AS names_for_id,
       row_number() OVER (ORDER BY category_id, category_name) AS category_order
FROM items GROUP BY category_id, category_name
"""

CATEGORY_PARSE_AUDIT = f"""
WITH {sql.RAW_ITEM_CTES}, outcomes AS (
    SELECT CASE WHEN {sql.blank("categories")} THEN 'blank'
                WHEN elements IS NULL THEN 'not_array'
                WHEN len(found) = 0 THEN 'no_items'
                WHEN len([i FOR i IN found IF i.id IS NULL]) > 0 THEN 'bad_id'
                WHEN len(found) < len(elements) THEN 'partial'
                ELSE 'complete' END AS seen
    FROM parsed
)
SELECT outcome, count(seen) AS postings,
       count(seen) / (SELECT nullif(count(*), 0) FROM postings_raw) AS share
FROM unnest(['blank', 'not_array', 'no_items', 'bad_id', 'partial', 'complete']) AS known(outcome)
LEFT JOIN outcomes ON seen = outcome GROUP BY outcome
"""

NORMALIZE_POSTINGS = f"""
WITH listed AS (FROM postings_raw), {sql.BUILT_STAR_CTES}
SELECT job_id, category_id, category_name, list_position, job_rows
FROM link JOIN category USING (category_id)
JOIN (SELECT metadata_jobpostid, count(*) AS job_rows FROM job GROUP BY ALL)
  ON job_id IS NOT DISTINCT FROM metadata_jobpostid
"""

SQL_OVER_STAR = """
SELECT category_id AS cat_id, category_name AS cat_name, sector,
       (SELECT count(*) FROM job_categories l WHERE l.category_id = c.category_id) AS links,
       (SELECT count(*) FROM jobs) AS total_jobs,
       (SELECT count(*) FROM job_categories) AS total_links
FROM categories c
"""

STAR_LOOKUP_BY_KEY = """
SELECT metadata_jobpostid, title, status_jobstatus, average_salary, category_id, list_position
FROM jobs LEFT JOIN job_categories ON job_id = metadata_jobpostid
WHERE metadata_jobpostid IN (SELECT metadata_jobpostid FROM posting_feed)
"""

_STAR_COLUMNS = {
    "jobs": list(sql.JOB_COLUMNS),
    "job_categories": ["job_id", "category_id", "list_position"],
    "categories": ["category_id", "category_name", "sector"],
}
STAR_VALIDATION_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               {len(columns)} AS column_count, count(*) * {len(columns)} AS cell_count,
               count(DISTINCT {sql.column_with_nan_as_null(name)}) AS distinct_values
        FROM {table}""" for table, columns in _STAR_COLUMNS.items() for name in columns
)

STAR_INTEGRITY_AUDIT = """
WITH job AS (SELECT metadata_jobpostid AS job_id FROM jobs), offending AS (
    SELECT 'null_job_id' AS finding, job_id, NULL::BIGINT AS category_id
        FROM job WHERE job_id IS NULL
    UNION ALL SELECT 'repeated_job_id', job_id, NULL
        FROM job WHERE job_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY job_id) > 1
    UNION ALL SELECT 'job_without_link', job_id, NULL
        FROM job ANTI JOIN job_categories USING (job_id) WHERE job_id IS NOT NULL
    UNION ALL SELECT 'link_without_job', job_id, NULL
        FROM job_categories ANTI JOIN job USING (job_id)
    UNION ALL SELECT 'link_without_category', NULL, category_id
        FROM job_categories ANTI JOIN categories USING (category_id)
    UNION ALL SELECT 'several_names', NULL, category_id
        FROM categories QUALIFY count(*) OVER (PARTITION BY category_id) > 1
    UNION ALL SELECT 'unused_category', NULL, category_id
        FROM categories ANTI JOIN job_categories USING (category_id)
)
SELECT *, count(*) AS row_count FROM offending GROUP BY ALL
"""

CATEGORY_INDUSTRY_COVERAGE = """
SELECT category_id, category_name, coalesce(m.industry, 'Other / Miscellaneous') AS industry,
       if(m.industry IS NULL, 'default', 'mapped') AS mapping,
       (SELECT count(*) FROM job_categories l WHERE l.category_id = c.category_id) AS links
FROM categories c LEFT JOIN industry_map m USING (category_name)
UNION ALL
SELECT category_id, NULL, NULL, 'orphan', count(*)
FROM job_categories ANTI JOIN categories USING (category_id) GROUP BY category_id
"""

STAR_LOOKUP_BY_CATEGORY = """
SELECT category_id, job_id, list_position, metadata_jobpostid IS NOT NULL AS job_found,
       title, postedcompany_name, status_jobstatus, average_salary
FROM job_categories LEFT JOIN jobs ON job_id = metadata_jobpostid
WHERE category_id IN (SELECT category_id FROM categories WHERE sector = 'Digital')
"""

EXPORT_DRIFT_REPORT = f"""
WITH {sql.STORED_SALARY_CTES}, {sql.RAW_ITEM_CTES}, {sql.PRIMARY_INDUSTRY_CTES}, sides AS (
    SELECT false AS is_new, employmenttypes, status_jobstatus, experience_level, industry, salary
    FROM enriched
    UNION ALL
    SELECT true, employmenttypes, status_jobstatus, {sql.EXPERIENCE_LEVEL}, industry,
           {sql.nan_to_null("average_salary")}
    FROM listed_industry
), bucketed AS (
    SELECT * EXCLUDE (salary, quartiles), CASE
        WHEN salary IS NULL THEN 'missing'
        WHEN salary NOT BETWEEN 1000 AND 50000 THEN 'implausible'
        ELSE 'Q' || (1 + coalesce(len([q FOR q IN quartiles IF q < salary]), 0))
    END AS average_salary
    FROM sides, (SELECT quantile_cont(salary, [0.25, 0.5, 0.75]) AS quartiles FROM plausible)
), counted AS (
    SELECT measure, bucket,
           count(*) FILTER (NOT is_new) AS stored_rows, count(*) FILTER (is_new) AS new_rows
    FROM bucketed UNPIVOT INCLUDE NULLS (bucket FOR measure IN (
        employmenttypes, status_jobstatus, experience_level, industry, average_salary))
    GROUP BY measure, bucket
), shares AS (
    SELECT *, stored_rows / (SELECT nullif(count(*), 0) FROM jobs) AS stored_share,
           new_rows / (SELECT nullif(count(*), 0) FROM postings_raw) AS new_share
    FROM counted
)
SELECT *, sum(abs(stored_share - new_share)) OVER (PARTITION BY measure) / 2 AS drift FROM shares
"""
