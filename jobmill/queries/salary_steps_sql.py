"""DuckDB reference SQL for the expected results of the queries in `salary_steps`."""

from jobmill.queries import shared_sql as sql
from jobmill.queries.salaries_sql import LEVEL_FILTER_EFFECTS

_WITH_SALARY_CTES = f"WITH {sql.STORED_SALARY_CTES}"
_LARGEST_INDUSTRIES = """
SELECT industry, count(*) AS postings FROM kept
GROUP BY ALL ORDER BY postings DESC, industry LIMIT 8
"""

DROP_IF_PRESENT = """
SELECT metadata_jobpostid, minimumyearsexperience, postedcompany_name, status_jobstatus, title,
       average_salary
FROM jobs
"""

_MEASURES = ", ".join(
    f"CASE WHEN regexp_full_match({name}, '{sql.NUMBER_PATTERN}') THEN {name}::DOUBLE END AS {name}"
    for name in ("minimumyearsexperience", "average_salary")
)
COERCE_NUMERIC = (
    f"WITH {sql.CSV_CTES} SELECT metadata_jobpostid, {_MEASURES} FROM csv_fields"
)

LINKS_WITH_INDUSTRY = """
SELECT job_categories.*, industry FROM job_categories LEFT JOIN (
    SELECT category_id, coalesce(industry, 'Other / Miscellaneous') AS industry
    FROM categories LEFT JOIN industry_map USING (category_name)
) USING (category_id)
"""

PRIMARY_INDUSTRY = f"""{_WITH_SALARY_CTES}
SELECT job_id AS metadata_jobpostid, chosen AS industry FROM first_industry
"""

PLAUSIBLE_SALARY = f"SELECT * FROM jobs WHERE {sql.IS_PLAUSIBLE_SALARY}"
GROUPED_IQR_FILTER = (
    f"{_WITH_SALARY_CTES} SELECT * EXCLUDE (industry, salary) FROM kept"
)

UNION_SLICES = f"""{_WITH_SALARY_CTES}
SELECT metadata_jobpostid, experience_level, average_salary, stage FROM staged
"""

COMPLETE_CASES = """
SELECT metadata_jobpostid, minimumyearsexperience, average_salary
FROM jobs WHERE minimumyearsexperience IS NOT NULL AND NOT isnan(average_salary)
"""

STAGE_MEAN_SALARY = f"""{_WITH_SALARY_CTES}
SELECT stage, experience_level, avg(salary) AS mean_salary
FROM staged WHERE salary IS NOT NULL GROUP BY ALL
"""

RETENTION_BY_LEVEL = (
    f"SELECT experience_level, retention_pct FROM ({LEVEL_FILTER_EFFECTS})"
)

SALARY_RANGE_BY_LEVEL = f"""{_WITH_SALARY_CTES}
SELECT experience_level, max(salary) - min(salary) AS salary_range FROM kept GROUP BY ALL
"""

INDUSTRY_SALARY_STATS = f"{_WITH_SALARY_CTES} FROM industry_stats"
MINIMUM_SUPPORT = f"{_WITH_SALARY_CTES} FROM ranking"
TOP_INDUSTRIES = f"{_WITH_SALARY_CTES} FROM ranking ORDER BY pay_rank LIMIT 10"
BOTTOM_INDUSTRIES = f"{_WITH_SALARY_CTES} FROM ranking ORDER BY pay_rank DESC LIMIT 10"
MOST_FREQUENT_INDUSTRIES = f"{_WITH_SALARY_CTES} {_LARGEST_INDUSTRIES}"

ROWS_IN_TOP_INDUSTRIES = f"""{_WITH_SALARY_CTES}
SELECT industry, metadata_jobpostid, experience_level, average_salary
FROM kept SEMI JOIN ({_LARGEST_INDUSTRIES}) USING (industry)
"""
