"""DuckDB reference SQL for the expected results of the queries in `salaries`."""

from jobmill.queries import shared_sql as sql

_WITH_SALARY_CTES = f"WITH {sql.STORED_SALARY_CTES}"
_STAGES = "unnest(['original', 'plausible', 'iqr']) AS stages(stage)"
_LEVEL_ORDER = (
    f"list_position({sql.EXPERIENCE_LEVEL_NAMES}, experience_level) AS level_order"
)

SALARY_ANALYSIS = f"""{_WITH_SALARY_CTES}
SELECT metadata_jobpostid, title, postedcompany_name,
       minimumyearsexperience::FLOAT AS minimumyearsexperience, experience_level,
       average_salary::FLOAT AS average_salary, industry AS industry_category, status_jobstatus
FROM kept
"""

POSTINGS_TO_INDUSTRY_SALARIES = f"""
WITH {sql.RAW_TIER_CTES}, listed AS (FROM tiers WHERE in_tier_b), {sql.BUILT_STAR_CTES},
{sql.SALARY_CTES}
FROM ranking
"""

ENRICH_JOBS = f"""{_WITH_SALARY_CTES}
SELECT metadata_jobpostid, minimumyearsexperience, average_salary, experience_level,
       {_LEVEL_ORDER}, industry
FROM enriched
"""

SALARY_OUTLIERS = f"""{_WITH_SALARY_CTES}
SELECT metadata_jobpostid, experience_level, salary AS average_salary,
       if(salary IS NULL, 'missing', 'implausible') AS reason,
       1000::DOUBLE AS lower_bound, 50000::DOUBLE AS upper_bound
FROM enriched WHERE salary IS NULL OR salary < 1000 OR salary > 50000
UNION ALL
SELECT metadata_jobpostid, experience_level, salary,
       if(salary < low, 'below_fence', 'above_fence'), low, high
FROM plausible JOIN fences USING (experience_level) WHERE salary < low OR salary > high
"""

SALARY_OVERVIEW = f"""{_WITH_SALARY_CTES}
SELECT stage, count(experience_level) AS postings, avg(salary) AS mean_salary,
       median(salary) AS median_salary, min(salary) AS min_salary, max(salary) AS max_salary
FROM {_STAGES} LEFT JOIN staged USING (stage) GROUP BY stage
"""

SALARY_BY_EXPERIENCE = f"""{_WITH_SALARY_CTES}
SELECT stage, experience_level, {_LEVEL_ORDER}, count(salary) AS salary_count,
       {sql.round_to_cents("avg(salary)")} AS mean_salary, {sql.round_to_cents("median(salary)")} AS median_salary,
       {sql.round_to_cents("stddev_samp(salary)")} AS std_salary
FROM (SELECT stage, unnest({sql.EXPERIENCE_LEVEL_NAMES}) AS experience_level FROM {_STAGES})
LEFT JOIN staged USING (stage, experience_level) GROUP BY stage, experience_level
"""

SALARY_BOX_STATS = f"""{_WITH_SALARY_CTES}, boxes AS (
    SELECT stage, experience_level, count(*) AS salary_count,
           (sum(count(*)) OVER (PARTITION BY stage))::BIGINT AS stage_count,
           quantile_cont(salary, 0.25) AS q1, median(salary) AS median_salary,
           quantile_cont(salary, 0.75) AS q3, list(salary) AS salaries
    FROM staged WHERE salary IS NOT NULL GROUP BY stage, experience_level
), whiskers AS (
    SELECT *,
           least(q1, list_min([s FOR s IN salaries IF s >= q1 - 1.5 * (q3 - q1)])) AS whisker_low,
           greatest(q3, list_max([s FOR s IN salaries IF s <= q3 + 1.5 * (q3 - q1)]))
               AS whisker_high
    FROM boxes
)
SELECT * EXCLUDE (salaries), len([s FOR s IN salaries IF s < whisker_low]) AS low_outliers,
       len([s FOR s IN salaries IF s > whisker_high]) AS high_outliers
FROM whiskers
"""

LEVEL_FILTER_EFFECTS = f"""{_WITH_SALARY_CTES}
SELECT experience_level, count(*) FILTER (stage = 'original') AS original_rows,
       count(*) FILTER (stage = 'iqr') AS iqr_rows, 100 * iqr_rows / original_rows AS retention_pct,
       avg(salary) FILTER (stage = 'original') AS original_mean,
       avg(salary) FILTER (stage = 'plausible') AS plausible_mean,
       avg(salary) FILTER (stage = 'iqr') AS iqr_mean,
       max(salary) FILTER (stage = 'iqr') - min(salary) FILTER (stage = 'iqr') AS salary_range
FROM staged GROUP BY experience_level
"""

EXPERIENCE_SALARY_CORRELATION = f"{_WITH_SALARY_CTES} " + " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure,
               {sql.nan_to_null(f"corr({measure}, minimumyearsexperience)")} AS with_years,
               {sql.nan_to_null(f"corr({measure}, average_salary)")} AS with_salary,
               count(*) AS pair_count
        FROM kept WHERE minimumyearsexperience IS NOT NULL"""
    for measure in ("minimumyearsexperience", "average_salary")
)

JOB_SALARY_PERCENTILES = f"""{_WITH_SALARY_CTES}
SELECT metadata_jobpostid, experience_level, average_salary,
       cume_dist() OVER (PARTITION BY experience_level ORDER BY salary) AS salary_percentile,
       salary / median(salary) OVER (PARTITION BY experience_level) AS ratio_to_median
FROM plausible
"""

TITLE_SALARY_BENCHMARKS = f"""
SELECT lower({sql.clean_text("title")}) AS job_title, {sql.EXPERIENCE_LEVEL} AS experience_level,
       count(*) AS postings, quantile_cont(average_salary, 0.25) AS q1,
       median(average_salary) AS median_salary, quantile_cont(average_salary, 0.75) AS q3
FROM postings_raw WHERE {sql.IS_PLAUSIBLE_SALARY} AND job_title <> '' GROUP BY ALL HAVING count(*) >= 10
"""

INDUSTRY_SALARY_RANKING = f"""{_WITH_SALARY_CTES}
SELECT *, pay_rank <= 10 AS in_top_10, pay_rank <= 15 AS in_top_15,
       row_number() OVER (ORDER BY pay_rank DESC) <= 10 AS in_bottom_10
FROM ranking
"""

INDUSTRY_INSIGHTS = f"""{_WITH_SALARY_CTES}
SELECT first(industry ORDER BY pay_rank) AS highest_industry,
       first(mean_salary ORDER BY pay_rank) AS highest_mean,
       last(industry ORDER BY pay_rank) AS lowest_industry,
       last(mean_salary ORDER BY pay_rank) AS lowest_mean,
       count(*) AS industries, count(*) FILTER (postings > 1000) AS large_industries
FROM ranking
"""

INDUSTRY_EXPERIENCE_PIVOT = f"""{_WITH_SALARY_CTES}
SELECT industry, count(*) AS postings,
       avg(salary) FILTER (experience_level = 'No experience') AS no_experience,
       avg(salary) FILTER (experience_level = '0-2 years') AS years_0_2,
       avg(salary) FILTER (experience_level = '3-5 years') AS years_3_5,
       avg(salary) FILTER (experience_level = '6-8 years') AS years_6_8,
       avg(salary) FILTER (experience_level = '9-10 years') AS years_9_10,
       avg(salary) FILTER (experience_level = '11-15 years') AS years_11_15,
       avg(salary) FILTER (experience_level = '16-20 years') AS years_16_20,
       avg(salary) FILTER (experience_level = '21-30 years') AS years_21_30,
       avg(salary) FILTER (experience_level = '30+ years') AS years_30_plus,
       avg(salary) FILTER (experience_level = 'Unknown') AS unknown_level
FROM kept GROUP BY industry ORDER BY postings DESC, industry LIMIT 8
"""

INDUSTRY_LEVEL_SALARY_TOTALS = f"""{_WITH_SALARY_CTES}
SELECT industry, experience_level, count(*) AS postings, avg(salary) AS mean_salary,
       median(salary) AS median_salary
FROM kept GROUP BY CUBE (industry, experience_level) HAVING count(*) > 0
"""

INDUSTRY_SALARY_TREND = f"""{_WITH_SALARY_CTES}, months AS (
    SELECT industry, {sql.POSTING_MONTH} AS posting_month, count(*) AS postings,
           median(salary) AS median_salary
    FROM plausible WHERE posting_month IS NOT NULL GROUP BY ALL
)
SELECT now.*, now.median_salary / m.median_salary AS month_ratio,
       now.median_salary / y.median_salary AS year_ratio
FROM months now
LEFT JOIN months m
       ON m.industry = now.industry AND m.posting_month = now.posting_month - INTERVAL 1 MONTH
LEFT JOIN months y
       ON y.industry = now.industry AND y.posting_month = now.posting_month - INTERVAL 12 MONTH
"""

SALARY_PER_YEAR_OF_EXPERIENCE = f"""{_WITH_SALARY_CTES}
SELECT industry, count(*) AS postings, regr_intercept(salary, minimumyearsexperience) AS intercept,
       regr_slope(salary, minimumyearsexperience) AS slope,
       if(min(salary) < max(salary), regr_r2(salary, minimumyearsexperience), NULL) AS r_squared
FROM kept WHERE minimumyearsexperience BETWEEN 0 AND 40
GROUP BY industry HAVING count(*) >= 10 AND count(DISTINCT minimumyearsexperience) >= 2
"""
