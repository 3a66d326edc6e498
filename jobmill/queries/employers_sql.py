"""DuckDB reference SQL for the queries in `employers`."""

from jobmill.queries import shared_sql as sql

EMPLOYER_PROFILES = f"""
SELECT {sql.COMPANY} AS company, count(*) AS postings,
       count(DISTINCT metadata_jobpostid) AS distinct_ids, count(DISTINCT title) AS distinct_titles,
       median(average_salary) FILTER ({sql.IS_PLAUSIBLE_SALARY}) AS median_salary,
       count(*) FILTER (metadata_ispostedonbehalf) / count(*) AS on_behalf_share,
       min({sql.POSTING_DATE}) AS first_posted, max({sql.POSTING_DATE}) AS last_posted
FROM postings_raw WHERE company <> '' GROUP BY company
"""

TOP_EMPLOYERS_BY_SECTOR = f"""
WITH sizes AS (
    SELECT sector, {sql.COMPANY} AS company, count(DISTINCT job_id) AS postings
    FROM job_categories JOIN categories USING (category_id) JOIN jobs ON job_id = metadata_jobpostid
    WHERE sector IS NOT NULL AND company <> '' GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY sector ORDER BY postings DESC, company)::INTEGER
           AS employer_rank,
       postings / sum(postings) OVER (PARTITION BY sector) AS sector_share
FROM sizes QUALIFY employer_rank <= 10
"""

COMPANY_NAME_CLUSTERS = f"""
WITH RECURSIVE names AS MATERIALIZED (
    SELECT company, replace(replace(company, ' ', ''), '.', '') AS stem, count(*) AS postings
    FROM (SELECT {sql.COMPANY} AS company FROM postings_raw) WHERE company <> '' GROUP BY company
), linked AS MATERIALIZED (
    SELECT a.company, b.company AS other FROM names a JOIN names b
      ON length(b.stem) BETWEEN length(a.stem) - 1 AND length(a.stem) + 1
    WHERE a.stem = b.stem
       OR (least(length(a.stem), length(b.stem)) >= 10 AND levenshtein(a.stem, b.stem) = 1)
), reached(company, other) AS (
    SELECT company, company FROM names
    UNION
    SELECT reached.company, linked.other FROM reached JOIN linked ON reached.other = linked.company
)
SELECT own.company, own.postings,
       first(peer.company ORDER BY peer.postings DESC, peer.company) AS canonical_company,
       count(*) AS cluster_names, sum(peer.postings)::BIGINT AS cluster_postings
FROM reached JOIN names own USING (company) JOIN names peer ON peer.company = reached.other
GROUP BY own.company, own.postings
"""

READVERTISED_RUNS = f"""
WITH adverts AS (
    SELECT {sql.COMPANY} AS company, upper({sql.clean_text("title")}) AS job_title,
           {sql.POSTING_DATE} AS posted, metadata_jobpostid
    FROM postings_raw
    WHERE metadata_jobpostid IS NOT NULL AND posted IS NOT NULL
      AND company <> '' AND job_title <> ''
), gaps AS (
    SELECT *, posted - lag(posted) OVER (PARTITION BY company, job_title ORDER BY posted) AS gap
    FROM adverts
), runs AS (
    SELECT *,
           count(*) FILTER (gap > 30) OVER (PARTITION BY company, job_title ORDER BY posted) AS run
    FROM gaps
)
SELECT company, job_title, min(posted) AS first_posted, max(posted) AS last_posted,
       count(DISTINCT metadata_jobpostid) AS postings
FROM runs GROUP BY company, job_title, run HAVING postings >= 2
"""
