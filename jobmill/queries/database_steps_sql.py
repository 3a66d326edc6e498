"""DuckDB reference SQL for the queries in `database_steps`."""

from jobmill.queries import shared_sql as sql

_WITH_SECTOR_CTES = f"WITH {sql.STORED_STAR_CTES}, {sql.SECTOR_CTES}"

CSV_SCAN = f"WITH {sql.CSV_CTES} SELECT * EXCLUDE (file_name, record_no), file_name FROM csv_fields"
CSV_SCAN_IN_SPLITS = f"WITH {sql.CSV_CTES} FROM ingested"

PARSE_CATEGORIES = f"""
WITH {sql.RAW_ITEM_CTES}
SELECT metadata_jobpostid, categories,
       CASE WHEN len([i FOR i IN found IF i.id IS NULL]) = 0
            THEN to_json([{{'category_id': i.id, 'category_name': i.name}} FOR i IN found])::VARCHAR
            ELSE '[]' END AS parsed
FROM parsed
"""

JOB_CATEGORY_BRIDGE = (
    f"WITH listed AS (FROM postings_raw), {sql.BUILT_STAR_CTES} FROM link"
)

TABLE_SHAPES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, {column_count} AS column_count,
               count(*) * {column_count} AS cell_count FROM {table}"""
    for table, column_count in {
        "jobs": 18,
        "job_categories": 3,
        "categories": 3,
    }.items()
)
STAR_WRITE = TABLE_SHAPES

KEYED_LAYOUT = """
SELECT job_categories.*, status_jobstatus
FROM job_categories JOIN jobs ON job_id = metadata_jobpostid
"""

RENAME_REORDER = (
    "SELECT job_id AS metadata_jobpostid, category_id AS cat_id FROM job_categories"
)

LINKS_WITH_SECTOR = """
SELECT category_id, job_id, list_position, category_name, sector
FROM job_categories JOIN categories USING (category_id)
"""

STAR_JOIN = """
SELECT metadata_jobpostid, category_id, list_position, category_name, sector,
       jobs.* EXCLUDE (metadata_jobpostid)
FROM job_categories JOIN categories USING (category_id) JOIN jobs ON job_id = metadata_jobpostid
"""

SECTOR_COUNTS = f"{_WITH_SECTOR_CTES} FROM sector_totals"
SECTOR_STATUS_PIVOT = f"{_WITH_SECTOR_CTES} FROM sector_statuses"

_STATUS_LABELS = ", ".join(
    f"""format('{{:,}}', {status}_postings) AS {status}_postings,
        format('{{:,.2f}}%', {status}_share * 100) AS {status}_share"""
    for status in ("open", "closed", "reopen")
)
FORMAT_REPORT_LABELS = f"""{_WITH_SECTOR_CTES}
SELECT sector, format('{{:.2f}}%', share_of_total * 100) AS share_of_total,
       format('{{:,}}', postings) AS postings, {_STATUS_LABELS}
FROM sector_report
"""
