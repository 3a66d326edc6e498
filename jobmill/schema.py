"""Column names and schemas for the jobs' input and output tables."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

JOB_ID = "metadata_jobpostid"
CATEGORIES = "categories"
EMPLOYMENT_TYPE = "employmenttypes"
EXPIRY_DATE = "metadata_expirydate"
ON_BEHALF = "metadata_ispostedonbehalf"
POSTING_DATE = "metadata_newpostingdate"
YEARS_EXPERIENCE = "minimumyearsexperience"
POSITION_LEVEL = "positionlevels"
COMPANY_NAME = "postedcompany_name"
SALARY_MAX = "salary_maximum"
SALARY_MIN = "salary_minimum"
STATUS = "status_jobstatus"
TITLE = "title"
SALARY = "average_salary"

SALARY_COLUMNS = (SALARY_MIN, SALARY_MAX, SALARY)

# Derived columns that the salary analysis adds to each job.
EXPERIENCE_LEVEL = "experience_level"
INDUSTRY = "industry"

POSTING_SCHEMA = StructType(
    [
        StructField(JOB_ID, StringType()),
        StructField(CATEGORIES, StringType()),
        StructField(EMPLOYMENT_TYPE, StringType()),
        StructField(EXPIRY_DATE, StringType()),
        StructField(ON_BEHALF, BooleanType()),
        StructField(POSTING_DATE, StringType()),
        StructField("metadata_originalpostingdate", StringType()),
        StructField("metadata_repostcount", IntegerType()),
        StructField(YEARS_EXPERIENCE, IntegerType()),
        StructField("occupationid", StringType()),
        StructField(POSITION_LEVEL, StringType()),
        StructField(COMPANY_NAME, StringType()),
        StructField(SALARY_MAX, DoubleType()),
        StructField(SALARY_MIN, DoubleType()),
        StructField("salary_type", StringType()),
        StructField("status_id", IntegerType()),
        StructField(STATUS, StringType()),
        StructField(TITLE, StringType()),
        StructField(SALARY, DoubleType()),
    ]
)

# Column order of the job board's CSV exports.
EXPORT_COLUMNS = (
    CATEGORIES,
    EMPLOYMENT_TYPE,
    EXPIRY_DATE,
    ON_BEHALF,
    JOB_ID,
    *POSTING_SCHEMA.names[5:],
)

LINK_SCHEMA = StructType(
    [
        StructField("job_id", StringType()),
        StructField("category_id", LongType()),
        StructField("list_position", IntegerType()),
    ]
)

# Change feed: each row is one delivery of a full snapshot of a posting.
FEED_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *POSTING_SCHEMA,
    ]
)
