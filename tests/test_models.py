"""Tests for fitted models, using reference solutions, holdout data and handcrafted postings."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, pmod, when, xxhash64

from jobmill.models import category_model, occupations, pay_period, segments
from jobmill.models.pay_premium import employer_pay_premium
from jobmill.models.ridge import fit_ridge
from jobmill.operators.employers import with_company
from jobmill.operators.enrich import enrich_jobs
from jobmill.operators.outliers import filter_plausible_salaries
from jobmill.plans import modeling
from jobmill.queries import shared_sql as sql
from jobmill.queries.modeling import employer_segments
from jobmill.schema import (
    INDUSTRY,
    JOB_ID,
    EXPERIENCE_LEVEL,
    SALARY,
    SALARY_COLUMNS,
    TITLE,
)
from jobmill.sources.star import read_star
from jobmill.sources.tables import load, table_path
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    categories_json,
    connect_duckdb,
    make_df,
    physical_plan,
    posting,
    collect_sorted_rows,
    settings,
    write_data_dir,
)

IS_HOLDOUT = f"coalesce({sql.POSTING_DATE} >= DATE '2024-04-01', false)"
CATEGORY_MODEL_SCHEMA = "token string, category string, weight double"


def holdout_posting(job_id: str | None, **overrides: object) -> dict:
    return posting(job_id, metadata_newpostingdate="2024-04-01", **overrides)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_pay_factors_match_direct_ridge_solution(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    enriched_df = enrich_jobs(
        read_star(spark, input_dir), load(spark, input_dir, "industry_map")
    )
    jobs_pdf = with_company(filter_plausible_salaries(enriched_df)).toPandas()
    company_dummies = pd.get_dummies(jobs_pdf["company"], dtype=float)
    design_matrix = np.hstack(
        [
            company_dummies,
            pd.get_dummies(jobs_pdf[[EXPERIENCE_LEVEL, INDUSTRY]], dtype=float),
        ]
    )
    penalty = np.sqrt(10) * np.eye(company_dummies.shape[1], design_matrix.shape[1])
    targets = np.concatenate([np.log(jobs_pdf[SALARY]), np.zeros(len(penalty))])
    coefficients = np.linalg.lstsq(np.vstack([design_matrix, penalty]), targets)[0]

    posting_counts = company_dummies.sum().astype(int).tolist()
    expected = zip(
        company_dummies.columns, posting_counts, np.exp(coefficients).tolist()
    )
    assert_same_rows(employer_pay_premium(enriched_df), expected)


def test_segments_are_compact_and_profiles_match_sql(spark, data_dir):
    segments_df = employer_segments(spark, data_dir)
    profiles_sql = f"""
        SELECT {sql.COMPANY} AS company, count(*) AS postings, avg(average_salary) AS mean_salary,
               avg(minimumyearsexperience) AS mean_years,
               count(*) FILTER (employmenttypes = 'Contract') / count(*) AS contract_share
        FROM postings_raw
        WHERE {sql.IS_PLAUSIBLE_SALARY} AND minimumyearsexperience BETWEEN 0 AND 40 AND company <> ''
        GROUP BY company HAVING postings >= 5"""
    assert_matches_sql(segments_df.drop("segment"), profiles_sql, data_dir)

    segments_pdf = segments_df.toPandas()
    log_features = np.log(segments_pdf[["postings", "mean_salary"]])
    features = log_features.join(segments_pdf[["mean_years", "contract_share"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments_pdf["segment"]).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(segments_pdf)), segments_pdf["segment"] - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.55 * (features**2).to_numpy().sum()


def test_identical_companies_share_one_segment(spark):
    rows = [posting(postedcompany_name=name) for name in ("A", "B") for _ in range(5)]
    profiles_df = segments.build_hiring_profiles(make_df(spark, rows, "postings_raw"))
    assert collect_sorted_rows(
        segments.segment_employers(profiles_df).select("segment")
    ) == [(1,), (1,)]


def test_salary_model_beats_median_baseline_and_scores_identically_after_reload(
    spark, data_dir, tmp_path
):
    options = {"industry_map_path": table_path(data_dir, "industry_map")}
    result = modeling.run_salary_training(spark, data_dir, str(tmp_path), **options)
    holdout_sql = (
        f"WITH {sql.STORED_SALARY_CTES} SELECT {{}} FROM kept k WHERE {IS_HOLDOUT}"
    )
    columns = [JOB_ID, EXPERIENCE_LEVEL, SALARY]
    assert_matches_sql(
        result.table.select(*columns), holdout_sql.format(", ".join(columns)), data_dir
    )

    median_sql = f"(SELECT median(salary) FROM kept WHERE NOT {IS_HOLDOUT} AND {EXPERIENCE_LEVEL} = k.{EXPERIENCE_LEVEL})"
    [(baseline_mae,)] = (
        connect_duckdb(data_dir)
        .sql(holdout_sql.format(f"avg(abs(salary - {median_sql}))"))
        .fetchall()
    )
    scored_pdf = result.table.toPandas()
    report = result.reports["holdout_error"].first()
    model_mae = (scored_pdf["predicted_salary"] - scored_pdf[SALARY]).abs().mean()
    assert (report.model_error, report.baseline_error) == pytest.approx(
        (model_mae, baseline_mae)
    )
    assert model_mae <= 0.85 * baseline_mae

    model_path = str(tmp_path / modeling.SALARY_MODEL_FOLDER)
    rescored = modeling.run_salary_scoring(
        spark, data_dir, model_path, str(tmp_path / "all"), **options
    )
    holdout_df, rescored_df = (
        run.table.select(JOB_ID, "predicted_salary") for run in (result, rescored)
    )
    assert set(holdout_df.collect()) <= set(rescored_df.collect())
    assert all(1000 <= predicted <= 50_000 for _, predicted in rescored_df.collect())


def test_holdout_salaries_do_not_leak_into_training(spark, tmp_path):
    null_features = {
        "title": None,
        "postedcompany_name": None,
        "minimumyearsexperience": None,
    }
    jobs = [
        *[posting("old", average_salary=salary) for salary in (2900.0, 3100.0)],
        holdout_posting("same", average_salary=40_000.0),
        holdout_posting(None, average_salary=40_000.0, **null_features),
    ]
    input_dir = write_data_dir(tmp_path / "both", jobs=jobs)
    scored_df = modeling.run_salary_training(
        spark, input_dir, str(tmp_path / "out")
    ).table
    assert [2900 < row.predicted_salary < 3100 for row in scored_df.collect()] == [
        True,
        True,
    ]

    input_dir = write_data_dir(tmp_path / "only-recent", jobs=jobs[2:])
    assert (
        modeling.run_salary_training(
            spark, input_dir, str(tmp_path / "none")
        ).table.count()
        == 0
    )


def test_category_suggestions_beat_majority_class_baseline(spark, data_dir, tmp_path):
    result = modeling.run_category_suggestions(
        load(spark, data_dir, "postings_raw"), str(tmp_path)
    )
    scoring_set_sql = f"""WITH {sql.RAW_ITEM_CTES}
        SELECT metadata_jobpostid, title,
               if(len([i FOR i IN found IF i.id IS NULL]) = 0, found[1].name, NULL)
                   AS actual_category
        FROM parsed WHERE actual_category IS NULL OR {IS_HOLDOUT}"""
    assert_matches_sql(
        result.table.select(JOB_ID, TITLE, "actual_category"), scoring_set_sql, data_dir
    )

    suggestions_pdf = result.table.toPandas()
    report = result.reports["holdout_accuracy"].first()
    assert suggestions_pdf["suggested_category"].notna().all()
    labelled_pdf = suggestions_pdf.dropna(subset="actual_category")
    accuracy = (
        labelled_pdf["actual_category"] == labelled_pdf["suggested_category"]
    ).mean()
    assert report.model_accuracy == pytest.approx(accuracy)
    assert accuracy >= report.baseline_accuracy + 0.4 and report.baseline_accuracy > 0


def test_suggestions_come_only_from_training_labels(spark, tmp_path):
    rows = [
        *[posting(title="Pastry Chef", categories=categories_json((1, "Kitchens")))]
        * 30,
        *[
            posting(
                title="Ward Nurse",
                categories=categories_json((2, "Clinics"), (1, "Kitchens")),
            )
        ]
        * 20,
        *[
            holdout_posting(
                "held out",
                title="Night NURSE",
                categories=categories_json((3, "Unseen")),
            )
        ]
        * 50,
        posting("blank", title="nurse", categories=" "),
        posting("unknown", title=None, postedcompany_name=None, categories="[]"),
    ]
    result = modeling.run_category_suggestions(
        make_df(spark, rows, "postings_raw"), str(tmp_path)
    )
    assert result.table.count() == 52
    suggestions = dict(result.table.select(JOB_ID, "suggested_category").collect())
    assert suggestions == {
        "held out": "Clinics",
        "blank": "Clinics",
        "unknown": "Kitchens",
    }


@pytest.mark.parametrize("shared_weights", [0, 100, category_model.SHARED_WEIGHTS])
def test_suggests_category_with_highest_total_weight(spark, shared_weights):
    rng = random.Random(1)
    categories = [f"category {n}" for n in range(30)]
    vocabulary = [first + second for first in "abcdef" for second in "abcdef"]
    weights = {("", name): rng.choice([-4.0, -2.0, -1.0]) for name in categories}
    for word in vocabulary[:-3]:
        word_categories = rng.sample(categories, rng.choice([1, 3, 30]))
        weights |= {
            (word, name): rng.choice([0.25, 0.5, 1.0, 2.0]) for name in word_categories
        }
    titles = [" ".join(rng.sample(vocabulary, rng.randint(0, 6))) for _ in range(400)]

    def predict_category(title: str) -> str:
        tokens = ["", *title.split()]
        scores = {
            name: sum(weights.get((t, name), 0) for t in tokens) for name in categories
        }
        return max(categories, key=lambda name: (scores[name], name))

    model_df = make_df(
        spark,
        [(*key, weight) for key, weight in weights.items()],
        CATEGORY_MODEL_SCHEMA,
    )
    postings_df = make_df(
        spark, [posting(title=title) for title in titles], "postings_raw"
    )
    suggestions_df = category_model.suggest_categories(
        model_df, postings_df, shared_weights
    )
    expected = [(title, predict_category(title)) for title in titles]
    assert_same_rows(suggestions_df.select(TITLE, "suggested_category"), expected)


def test_suggest_categories_does_not_shuffle_by_text_and_category(spark):
    rows = [
        (token, f"category {n}", n / 100) for token in ("", "senior") for n in range(50)
    ]
    postings_df = make_df(spark, [posting(title="Senior Chef")], "postings_raw")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        suggestions_df = category_model.suggest_categories(
            make_df(spark, rows, CATEGORY_MODEL_SCHEMA), postings_df
        )
        assert [row.suggested_category for row in suggestions_df.collect()] == [
            "category 49"
        ]
    shuffle_keys = re.findall(
        r"hashpartitioning\(.*text_key.*", physical_plan(suggestions_df)
    )
    assert shuffle_keys and not any("category" in key for key in shuffle_keys)


def test_infers_pay_period_from_peer_salaries(spark):
    junior = {"minimumyearsexperience": 0}
    executive = {"minimumyearsexperience": 25}
    null_salaries = dict.fromkeys(SALARY_COLUMNS)
    cases = [
        (posting("junior", average_salary=30_000.0, **junior), "yearly", 2500.0),
        (posting("chief", average_salary=30_000.0, **executive), "monthly", 30_000.0),
        (posting("underpaid", average_salary=1500.0, **executive), "monthly", 1500.0),
        (posting("by the hour", average_salary=15.0, **junior), "hourly", 2600.0),
        (posting("range only", average_salary=NAN, **junior), "monthly", 5000.0),
        (posting("placeholder", average_salary=1.0, **junior), "unknown", None),
        (posting("negative", average_salary=-2500.0, **junior), "unknown", None),
        (posting("absurd", average_salary=9e6, **executive), "unknown", None),
        (posting("nothing", positionlevels="Rare", **null_salaries), "missing", None),
    ]
    peers = [
        *[posting(None, average_salary=2500.0, **junior)] * 100,
        *[posting(None, average_salary=18_000.0, **executive)] * 100,
    ]
    postings_df = make_df(spark, peers + [row for row, _, _ in cases], "postings_raw")
    converted_df = pay_period.infer_pay_period(postings_df).dropna(subset=JOB_ID)
    assert_same_rows(
        converted_df.select(JOB_ID, "pay_period", "monthly_salary"),
        [
            (row[JOB_ID], period, monthly_salary)
            for row, period, monthly_salary in cases
        ],
    )


def test_recovers_pay_periods_from_rescaled_monthly_salaries(spark, data_dir):
    hash_bucket = pmod(xxhash64(JOB_ID), 25)
    true_period = (
        when(hash_bucket == 0, "yearly")
        .when(hash_bucket == 1, "hourly")
        .otherwise("monthly")
    )
    scale = (
        when(hash_bucket == 0, 12.0).when(hash_bucket == 1, 1 / 173.3).otherwise(1.0)
    )
    monthly_df = load(spark, data_dir, "postings_raw").where(
        f"{SALARY} BETWEEN 1000 AND 20000"
    )
    rescaled_df = monthly_df.withColumns(
        {"planted": true_period, SALARY: col(SALARY) * scale}
    )
    is_correct = (col("pay_period") == col("planted")).cast("int")
    recalls = (
        pay_period.infer_pay_period(rescaled_df)
        .groupBy("planted")
        .agg(avg(is_correct))
        .collect()
    )
    assert len(recalls) == 3 and all(recall > 0.99 for _, recall in recalls)


def test_extracts_occupation_and_seniority_from_noisy_titles(spark):
    frequent_titles = [
        "Data Engineer",
        "Team Lead",
        "C++ Developer",
        "Engineer",
        "N/A",
    ] * 5
    five_word_title = "heating ventilation air conditioning technician"
    frequent_titles += [five_word_title.title()] * 5
    expected = {
        "URGENT!! Senior DATA ENGINEER (Harbour Park) $5,000": (
            "data engineer",
            "senior",
        ),
        "Data Engineer, Night Shift": ("data engineer", None),
        "word " * 2000 + "data engineer": ("data engineer", None),
        "Junior C++ Developer 🚀": ("c++ developer", "junior"),
        "Part-Time Team Lead": ("team lead", "lead"),
        f"Senior {five_word_title} (West)": (five_word_title, "senior"),
        "Heating Ventilation Technician!": ("technician", None),
        "Submarine Engineer": ("engineer", None),
        "Game Developer": ("developer", None),
        "Lighthouse Keeper": (None, None),
        "Diver (Harbour Park)": (None, None),
        "N/A": (None, None),
        "***": (None, None),
        None: (None, None),
    }
    titles = [
        *frequent_titles,
        *expected,
        "Data Engineer, Night Shift",
        "Diver (Harbour Park)",
    ]
    postings_df = make_df(
        spark, [posting(title=title) for title in titles], "postings_raw"
    )
    assigned_rows = occupations.assign_occupations(postings_df).collect()
    assert len(assigned_rows) == len(titles)
    actual = {row.title: (row.occupation, row.seniority) for row in assigned_rows}
    assert {title: actual[title] for title in expected} == expected
    ids = {(row.occupation, row.occupationid) for row in assigned_rows}
    assert (
        len(ids) == len(dict(ids)) == len(set(dict(ids).values()))
        and (None, None) in ids
    )


def test_occupations_cover_most_postings_and_reduce_title_cardinality(spark, data_dir):
    assigned_pdf = occupations.assign_occupations(
        load(spark, data_dir, "postings_raw")
    ).toPandas()
    assert assigned_pdf["occupation"].notna().mean() > 0.97
    assert assigned_pdf["occupation"].nunique() < assigned_pdf[TITLE].nunique() / 5


def test_occupation_salaries_match_pandas_on_edge_cases(spark, odd_dir):
    assigned_df = occupations.assign_occupations(load(spark, odd_dir, "postings_raw"))
    expected = [
        (
            *keys,
            len(salaries),
            *salaries[salaries.between(1000, 50_000)]
            .quantile([0.25, 0.5, 0.75])
            .tolist(),
        )
        for keys, salaries in assigned_df.toPandas().groupby(
            ["occupationid", "occupation"]
        )[SALARY]
    ]
    assert expected
    assert_same_rows(occupations.occupation_salaries(assigned_df), expected)


def test_pay_period_summary_matches_pandas_and_counts_all_edge_case_rows(
    spark, odd_dir
):
    postings_df = load(spark, odd_dir, "postings_raw")
    converted_df = pay_period.infer_pay_period(postings_df)
    expected = []
    for period, group_pdf in converted_df.toPandas().groupby("pay_period"):
        monthly_salaries = group_pdf["monthly_salary"]
        is_recovered = monthly_salaries.between(1000, 50_000) & ~group_pdf[
            SALARY
        ].between(1000, 50_000)
        mean = (
            float(monthly_salaries.mean()) if monthly_salaries.notna().any() else None
        )
        expected.append((period, len(group_pdf), int(is_recovered.sum()), mean))
    assert sum(row[1] for row in expected) == postings_df.count()
    assert_same_rows(pay_period.pay_period_summary(converted_df), expected)


def test_fit_ridge_matches_closed_form_solution_or_warns_if_not_converged(
    spark, caplog
):
    rng = np.random.default_rng(0)
    tokens = np.array(list("abcde"))
    token_masks = rng.random((60, 5)) < 0.5
    labels = rng.normal(size=60)
    rows = [
        (tokens[mask].tolist(), label)
        for mask, label in zip(token_masks, labels.tolist())
    ]
    train_df = make_df(spark, rows, "tokens array<string>, label double")
    design_matrix = token_masks.astype(float)
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 2 * np.eye(5), design_matrix.T @ labels
    )
    weights = [
        weight for _, weight in sorted(fit_ridge(train_df, 2, 1e-6, 20).collect())
    ]
    assert (
        weights == pytest.approx(expected.tolist(), abs=1e-5)
        and "converged" not in caplog.text
    )
    fit_ridge(train_df, 2, 1e-6, 1)
    assert "not converged" in caplog.text
