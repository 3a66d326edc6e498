"""DuckDB reference SQL for the queries in `dashboard`."""

from jobmill.queries import shared_sql as sql

SECTOR_STATUS_REPORT = (
    f"WITH {sql.STORED_STAR_CTES}, {sql.SECTOR_CTES} FROM sector_report"
)

CSV_TO_SECTOR_REPORT = f"""
WITH {sql.CSV_CTES}, uncleaned AS (FROM ingested), {sql.TIER_CTES},
listed AS (FROM tiers), {sql.BUILT_STAR_CTES}, {sql.SECTOR_CTES}
FROM sector_report
"""

STATUS_COUNTS = """
SELECT status_jobstatus, count(*) AS postings, count(*) / (SELECT count(*) FROM jobs) AS share
FROM jobs GROUP BY status_jobstatus
"""

HEADLINE_METRICS = """
WITH figures AS (
    SELECT count(*) AS total_postings,
           (SELECT count(DISTINCT sector) FROM categories) AS sector_count,
           (SELECT count(*) FROM categories) AS category_count,
           count(*) FILTER (status_jobstatus = 'Open') AS open_postings,
           open_postings / nullif(count(*), 0) AS open_share,
           count(*) FILTER (status_jobstatus = 'Closed') AS closed_postings,
           closed_postings / nullif(count(*), 0) AS closed_share,
           count(*) FILTER (status_jobstatus = 'Re-open') AS reopen_postings,
           reopen_postings / nullif(count(*), 0) AS reopen_share
    FROM jobs
)
SELECT *, format('{:,}', total_postings) AS total_label,
       format('{} ({})', sector_count, category_count) AS sectors_label,
       format('{:,} ({:.2f}%)', open_postings, open_share * 100) AS open_label,
       format('{:,} ({:.2f}%)', closed_postings, closed_share * 100) AS closed_label,
       format('{:,} ({:.2f}%)', reopen_postings, reopen_share * 100) AS reopen_label
FROM figures
"""

SECTOR_CATEGORY_LIST = """
SELECT sector, string_agg(category_name, ', ' ORDER BY category_name) AS category_list,
       count(*) AS category_count
FROM categories WHERE sector IS NOT NULL GROUP BY sector
"""

SECTOR_STATUS_COUNTS = """
SELECT sector, status_jobstatus, count(*) AS links, count(DISTINCT job_id) AS distinct_postings
FROM job_categories JOIN categories USING (category_id) JOIN jobs ON job_id = metadata_jobpostid
GROUP BY ALL
"""

EXPERIENCE_YEAR_COUNTS = f"""
SELECT minimumyearsexperience, {sql.EXPERIENCE_BIN} AS exp_bin, count(*) AS postings FROM jobs GROUP BY ALL
"""

EXPERIENCE_HISTOGRAM = f"""
SELECT *, (row_number() OVER (ORDER BY min_years NULLS LAST) - 1)::INTEGER AS bin_sequence
FROM (SELECT {sql.EXPERIENCE_BIN} AS exp_bin, count(*) AS postings, min(minimumyearsexperience) AS min_years
      FROM jobs GROUP BY ALL)
"""

CATEGORY_COOCCURRENCE = """
WITH sized AS (
    SELECT job_id, category_id, count(*) OVER (PARTITION BY category_id) AS size
    FROM job_categories WHERE job_id IS NOT NULL
), pairs AS (
    SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS jobs_both,
           a.size AS jobs_a, b.size AS jobs_b
    FROM sized a JOIN sized b ON a.job_id = b.job_id AND a.category_id < b.category_id GROUP BY ALL
)
SELECT *, jobs_both * (SELECT count(DISTINCT job_id) FROM sized) / (jobs_a * jobs_b) AS lift
FROM pairs
"""

MONTHLY_POSTINGS_BY_LEVEL = f"""
SELECT *, postings / sum(postings) OVER (PARTITION BY posting_month) AS share_of_month
FROM (SELECT {sql.POSTING_MONTH} AS posting_month, {sql.EXPERIENCE_LEVEL} AS experience_level, count(*) AS postings
      FROM jobs GROUP BY ALL)
"""

DAILY_LIVE_POSTINGS = f"""
WITH spans AS (
    SELECT min(posted) AS first_day, max(expiry) AS last_day
    FROM (SELECT metadata_jobpostid, {sql.POSTING_DATE} AS posted,
                 {sql.parse_date("metadata_expirydate")} AS expiry FROM postings_raw)
    WHERE metadata_jobpostid IS NOT NULL AND expiry >= posted GROUP BY metadata_jobpostid
), days AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 DAY))::DATE
           AS calendar_day
    FROM spans
)
SELECT calendar_day, count(*) FILTER (first_day = calendar_day) AS started,
       count(*) FILTER (last_day = calendar_day) AS expired, count(first_day) AS live
FROM days LEFT JOIN spans ON calendar_day BETWEEN first_day AND last_day GROUP BY calendar_day
"""
