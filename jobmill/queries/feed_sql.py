"""DuckDB reference SQL for the queries in `feed`."""

from jobmill.queries import shared_sql as sql

UPSERT_JOBS = f"""
SELECT *, NULL::BIGINT AS change_id FROM jobs ANTI JOIN posting_feed USING (metadata_jobpostid)
UNION ALL
SELECT {", ".join(sql.JOB_COLUMNS)}, change_id FROM {sql.LATEST_VERSIONS}
"""

MERGE_CATEGORY_LINKS = f"""
WITH listed AS {sql.LATEST_VERSIONS}, {sql.ITEM_CTES}
SELECT job_id, category_id, min(list_position) AS list_position, 'feed' AS origin
FROM items GROUP BY job_id, category_id
UNION ALL
SELECT job_id, category_id, list_position, 'stored'
FROM job_categories ANTI JOIN posting_feed ON job_id = metadata_jobpostid
"""

POSTING_STATUS_HISTORY = """
WITH counted AS (
    SELECT metadata_jobpostid, changed_at, status_jobstatus
    FROM posting_feed WHERE metadata_jobpostid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY metadata_jobpostid, changed_at ORDER BY change_id DESC) = 1
), marked AS (
    SELECT *, row_number() OVER history = 1
              OR status_jobstatus IS DISTINCT FROM lag(status_jobstatus) OVER history AS starts
    FROM counted WINDOW history AS (PARTITION BY metadata_jobpostid ORDER BY changed_at)
), numbered AS (
    SELECT *,
           count(*) FILTER (starts) OVER (PARTITION BY metadata_jobpostid ORDER BY changed_at) AS n
    FROM marked
)
SELECT metadata_jobpostid, n::INTEGER AS period_no, status_jobstatus, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY metadata_jobpostid ORDER BY n) AS valid_to,
       count(*) AS versions
FROM numbered GROUP BY metadata_jobpostid, n, status_jobstatus
"""

REFRESH_STAR_FROM_FEED = f"""
WITH named AS (
    WITH listed AS (FROM posting_feed WHERE metadata_jobpostid IS NOT NULL), {sql.ITEM_CTES}
    SELECT category_id, category_name, sector FROM categories
    UNION ALL
    SELECT DISTINCT category_id, category_name, NULL
    FROM items ANTI JOIN categories USING (category_id, category_name)
)
SELECT metadata_jobpostid, change_id, title, status_jobstatus, average_salary,
       category_id, list_position, category_name, sector
FROM ({UPSERT_JOBS})
LEFT JOIN ({MERGE_CATEGORY_LINKS}) ON job_id = metadata_jobpostid
LEFT JOIN named USING (category_id)
"""

POSTING_TIME_TO_CLOSE = f"""
WITH listed AS (
    FROM posting_feed QUALIFY row_number() OVER (
        PARTITION BY metadata_jobpostid, changed_at ORDER BY change_id DESC) = 1
), {sql.ITEM_CTES}, {sql.PRIMARY_INDUSTRY_CTES}, periods AS (
    SELECT *, lead(status_jobstatus) OVER (PARTITION BY metadata_jobpostid ORDER BY period_no)
              IS NOT DISTINCT FROM 'Closed' AS closed,
           coalesce(valid_to, (SELECT max(changed_at) FROM posting_feed)) AS ended
    FROM ({POSTING_STATUS_HISTORY})
), lengths AS (
    SELECT industry, p.status_jobstatus, date_sub('day', valid_from, ended)::INTEGER AS days_open,
           count(*) FILTER (closed) AS closed_periods,
           count(*) FILTER (NOT closed) AS censored_periods
    FROM periods p JOIN listed_industry v
        ON p.metadata_jobpostid = v.metadata_jobpostid AND valid_from = changed_at
    WHERE p.status_jobstatus IN ('Open', 'Re-open')
    GROUP BY ALL
), risks AS (
    SELECT industry, status_jobstatus, days_open, sum(closed_periods + censored_periods) OVER (
               PARTITION BY industry, status_jobstatus ORDER BY days_open DESC)::BIGINT AS at_risk,
           closed_periods, censored_periods
    FROM lengths
)
SELECT *, product(1 - closed_periods / at_risk) OVER (
    PARTITION BY industry, status_jobstatus ORDER BY days_open) AS still_open_share
FROM risks
"""

STREAM_CLEAN_POSTINGS = f"""
WITH uncleaned AS {sql.DISTINCT_VERSIONS}, {sql.TIER_CTES}
SELECT change_id, metadata_jobpostid, title, postedcompany_name,
       CASE WHEN in_tier_c THEN 'C' WHEN in_tier_b THEN 'B' ELSE 'A' END AS tier,
       NULL::VARCHAR AS reason
FROM tiers
UNION ALL
SELECT change_id, metadata_jobpostid, {sql.clean_text("title")}, {sql.COMPANY}, NULL, reason
FROM judged WHERE reason IS NOT NULL
"""

STREAM_NORMALIZE_POSTINGS = f"""
WITH {sql.CSV_CTES}, listed AS (FROM ingested), {sql.BUILT_STAR_CTES} FROM link
"""

STREAM_SECTOR_STATUS = f"""
WITH listed AS {sql.LATEST_VERSIONS}, {sql.ITEM_CTES}
SELECT coalesce(industry, 'Other / Miscellaneous') AS sector, status_jobstatus,
       count(DISTINCT job_id) AS postings
FROM items JOIN listed ON job_id = metadata_jobpostid LEFT JOIN industry_map USING (category_name)
GROUP BY ALL
"""

STREAM_DAILY_SALARIES = f"""
SELECT changed_at::DATE AS change_day, {sql.EXPERIENCE_LEVEL} AS experience_level, count(*) AS versions,
       count(*) FILTER ({sql.IS_PLAUSIBLE_SALARY}) AS plausible_versions,
       avg(average_salary) FILTER ({sql.IS_PLAUSIBLE_SALARY}) AS mean_salary
FROM {sql.DISTINCT_VERSIONS} GROUP BY ALL
"""

STREAM_SALARY_ALERTS = f"""
WITH {sql.STORED_SALARY_CTES}
SELECT change_id, metadata_jobpostid, experience_level, average_salary,
       coalesce(low, 1000) AS lower_bound, least(coalesce(high, 50000), 50000) AS upper_bound,
       if(average_salary < lower_bound, 'low', 'high') AS direction
FROM (SELECT *, {sql.EXPERIENCE_LEVEL} AS experience_level FROM {sql.DISTINCT_VERSIONS})
LEFT JOIN fences USING (experience_level)
WHERE NOT isnan(average_salary) AND average_salary NOT BETWEEN lower_bound AND upper_bound
"""

STREAM_QUALITY_MONITOR = f"""
SELECT received_at::DATE AS received_day, count(*) AS deliveries,
       count(DISTINCT change_id) AS versions,
       count(DISTINCT change_id) FILTER (metadata_jobpostid IS NULL) AS null_ids,
       count(DISTINCT change_id) FILTER ({sql.blank("categories")}) AS blank_categories,
       count(DISTINCT change_id) FILTER ({sql.IS_SALARY_RANGE_INVERTED}) AS inverted_ranges,
       count(DISTINCT change_id) FILTER ({sql.IS_SALARY_OUT_OF_RANGE}) AS averages_outside,
       count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 24 HOUR)
           AS late_versions
FROM posting_feed GROUP BY ALL
"""
