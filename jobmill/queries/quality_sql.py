"""DuckDB reference SQL for the expected results of the queries in `quality`."""

from jobmill.queries import shared_sql as sql

CLEAN_POSTINGS_TIERS = f"WITH {sql.RAW_TIER_CTES} FROM tiers"

BLANK_PROFILE = " UNION ALL ".join(
    f"""SELECT '{scope}' AS scope, '{name}' AS column_name, count(*) AS total_rows,
               count({sql.column_with_nan_as_null(name)}) AS non_null,
               count(*) FILTER ({sql.blank(f"({sql.column_with_nan_as_null(name)})::VARCHAR")}) AS blanks,
               blanks > 0 AS has_blank
        FROM {relation}"""
    for scope, relation in {
        "raw": "postings_raw",
        "categorized": sql.CATEGORIZED_POSTINGS,
    }.items()
    for name in sql.POSTING_COLUMNS
)

DISTINCT_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(DISTINCT {sql.column_with_nan_as_null(name)}) AS distinct_values,
               ['empty', 'constant', 'varied'][least(distinct_values, 2) + 1] AS kind
        FROM postings_raw"""
    for name in sql.POSTING_COLUMNS
)

SALARY_RANGE_VIOLATIONS = f"""
SELECT metadata_jobpostid, {sql.nan_to_null("salary_minimum")} AS salary_minimum,
       {sql.nan_to_null("salary_maximum")} AS salary_maximum,
       {sql.nan_to_null("average_salary")} AS average_salary,
       {sql.IS_SALARY_RANGE_INVERTED} AS inverted_range, {sql.IS_SALARY_OUT_OF_RANGE} AS average_outside
FROM {sql.CATEGORIZED_POSTINGS} WHERE inverted_range OR average_outside
"""

_COMPARED_COLUMNS = ", ".join(
    sql.column_with_nan_as_null(name)
    for name in sql.POSTING_COLUMNS
    if name not in ("occupationid", "status_id", "salary_type")
)
DUPLICATE_AUDIT = f"""
SELECT metadata_jobpostid, count(*) AS row_count, count(DISTINCT row({_COMPARED_COLUMNS})) AS versions,
       row_count - 1 AS repeated_ids, row_count - versions AS repeated_rows
FROM {sql.CATEGORIZED_POSTINGS} GROUP BY metadata_jobpostid HAVING count(*) > 1
"""

COMPANY_NAME_AUDIT = f"""
SELECT raw_name, row_number() OVER (ORDER BY raw_name NULLS LAST) AS name_order,
       upper(replace(raw_name, 'ß', 'SS')) AS upper_name, company, postings,
       count(*) OVER (PARTITION BY company) AS spellings
FROM (SELECT postedcompany_name AS raw_name, {sql.COMPANY} AS company, count(*) AS postings
      FROM {sql.CATEGORIZED_POSTINGS} GROUP BY ALL)
"""

EMPLOYMENT_MIX = f"""
SELECT employmenttypes, count(*) AS postings,
       100 * count(*) / (SELECT count(*) FROM {sql.CATEGORIZED_POSTINGS}) AS percentage,
       row_number() OVER (ORDER BY count(*) DESC, employmenttypes)::INTEGER AS type_rank
FROM {sql.CATEGORIZED_POSTINGS} WHERE employmenttypes IS NOT NULL GROUP BY employmenttypes
"""

_PHASES = {
    "before": "reason IS NULL OR reason IN ('salary_cap', 'denylist')",
    "after": "reason IS NULL",
}
DESCRIBE_SALARIES = f"WITH {sql.RAW_TIER_CTES} " + " UNION ALL ".join(
    f"""SELECT '{phase}' AS phase, '{name}' AS column_name, count(x) AS value_count,
               avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
               quantile_cont(x, 0.25) AS q1, median(x) AS median_value,
               quantile_cont(x, 0.75) AS q3, max(x) AS max_value
        FROM (SELECT {sql.nan_to_null(name)} AS x FROM judged WHERE {condition})"""
    for phase, condition in _PHASES.items()
    for name in ("salary_minimum", "salary_maximum", "average_salary")
)

REJECTED_POSTINGS = f"""
WITH {sql.RAW_TIER_CTES}
SELECT metadata_jobpostid, title, employmenttypes,
       {sql.nan_to_null("average_salary")} AS average_salary, reason
FROM judged WHERE reason IS NOT NULL
"""

_STEPS = """['blank_categories', 'employment_type', 'title_keyword', 'hourly_title', 'salary_cap',
    'denylist', 'experience_cap', 'salary_floor']"""
CLEANING_FUNNEL = f"""
WITH {sql.RAW_TIER_CTES}, failures AS (
    SELECT CASE WHEN reason IS NOT NULL THEN list_position({_STEPS}, reason)
                WHEN coalesce(minimumyearsexperience > 40, true) THEN 7
                WHEN average_salary < 3000 THEN 8 ELSE 9 END AS fails_at
    FROM judged
)
SELECT n::INTEGER AS step_no, {_STEPS}[n] AS step, count(fails_at) AS rows_in,
       count(*) FILTER (fails_at = n) AS rows_removed, count(*) FILTER (fails_at > n) AS rows_out
FROM range(1, 9) AS steps(n) LEFT JOIN failures ON fails_at >= n GROUP BY n
"""

TITLE_EXCLUSION_AUDIT = f"""
WITH titles AS (
    SELECT row_number() OVER () AS posting, lower({sql.clean_text("title")}) AS words FROM postings_raw
), occurrences AS (
    SELECT *, unnest([p FOR p IN range(1, length(words) + 1)
                      IF substr(words, p, length(keyword)) = keyword]) AS place
    FROM titles
    JOIN unnest(['parttime', 'part time', 'intern', 'temp', 'freelance', 'flexible']) AS k(keyword)
      ON contains(words, keyword)
), extended AS (
    SELECT posting, keyword,
           regexp_extract(left(words, place - 1), '[a-z]*$') || keyword
           || regexp_extract(substr(words, place + length(keyword)), '^[a-z]*') AS matched_text
    FROM occurrences
)
SELECT keyword, matched_text, count(DISTINCT posting) AS postings,
       matched_text = keyword AS whole_word
FROM extended GROUP BY keyword, matched_text
"""

TIER_COMPARISON = f"""
WITH {sql.RAW_TIER_CTES}, members AS (
    SELECT 'A' AS tier, * FROM tiers
    UNION ALL SELECT 'B', * FROM tiers WHERE in_tier_b
    UNION ALL SELECT 'C', * FROM tiers WHERE in_tier_c
)
SELECT tier, employmenttypes, count(*) AS postings,
       count(DISTINCT nullif(postedcompany_name, '')) AS companies,
       avg(average_salary) AS mean_salary, median(average_salary) AS median_salary,
       count(*) / any_value(size_a) AS share_of_tier_a
FROM members
JOIN (SELECT employmenttypes, count(*) AS size_a FROM tiers GROUP BY ALL) USING (employmenttypes)
GROUP BY tier, employmenttypes
"""
