"""Predefined queries over a data directory. Each is a function of `(spark, data_dir)`.

The directory contains the following Parquet tables; a query reads only those it needs.

    postings_raw       exported postings, typed but not cleaned
    posting_csv        archived CSV exports, one row per record
    posting_denylist   ids to drop during cleaning
    posting_feed       change feed of new and updated postings, one row per delivered version
    jobs, job_categories, categories   the job database
    industry_map       mapping from category name to industry

A query that runs a job writes to a new directory under `spark.checkpoint.dir`, never to the data
directory. Each module has a companion `*_sql` module that defines the equivalent DuckDB SQL under
the query's name in upper case. The tests compare the results of the two.
"""
