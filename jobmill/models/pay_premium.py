"""Estimate each employer's pay relative to the market, controlling for level and industry.

Log salary is modelled as a level effect plus an industry effect plus a company effect, with a
ridge penalty on the company effects only. Given the market effects, the optimal company effect is

    (sum of the company's residuals) / (its row count + penalty).

Substituting this into the normal equations eliminates the company effects and leaves a small
system with one unknown per level and industry. The solution is therefore exact and non-iterative,
regardless of the number of companies.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    get,
    lit,
    log,
    map_from_arrays,
    posexplode,
    transform,
    when,
    zeroifnull,
)

from jobmill.operators.employers import with_company
from jobmill.operators.outliers import filter_plausible_salaries
from jobmill.rules import SALARY_RULES, SalaryRules
from jobmill.schema import INDUSTRY, EXPERIENCE_LEVEL, SALARY
from jobmill.session import checkpoint

# Maximum number of (level, industry) combinations supported by the dense solver.
MAX_MARKET_CELLS = 10_000

Term = tuple[str, str]


def employer_pay_premium(
    enriched: DataFrame, penalty: float = 10.0, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Return each company's plausible posting count and `pay_factor` (1.1 is 10% above market)."""
    cells = checkpoint(
        with_company(filter_plausible_salaries(enriched, rules))
        .groupBy("company", EXPERIENCE_LEVEL, INDUSTRY)
        .agg(count("*").alias("rows"), F.sum(log(SALARY)).alias("log_sum"))
    )
    effects = _solve_market_effects(cells, penalty)
    market_log_pay = _lookup_effect(EXPERIENCE_LEVEL, effects) + _lookup_effect(
        INDUSTRY, effects
    )
    residual_sum = F.sum(col("log_sum") - col("rows") * market_log_pay)
    return cells.groupBy("company").agg(
        F.sum("rows").alias("postings"),
        exp(residual_sum / (F.sum("rows") + penalty)).alias("pay_factor"),
    )


def _solve_market_effects(cells: DataFrame, penalty: float) -> dict[Term, float]:
    """Solve the normal equations for the level and industry effects."""
    totals = cells.groupBy(EXPERIENCE_LEVEL, INDUSTRY).agg(
        F.sum("rows"), F.sum("log_sum")
    )
    market_cells = totals.take(MAX_MARKET_CELLS + 1)
    if len(market_cells) > MAX_MARKET_CELLS:
        raise ValueError(
            "too many industries; map the categories to a coarser grouping"
        )
    terms = sorted(
        {
            (name, cell[name])
            for cell in market_cells
            for name in (EXPERIENCE_LEVEL, INDUSTRY)
        }
    )
    if not terms:
        return {}

    gram = np.zeros((len(terms), len(terms)))
    moments = np.zeros(len(terms))
    for level, industry, row_count, log_sum in market_cells:
        indices = [
            terms.index((EXPERIENCE_LEVEL, level)),
            terms.index((INDUSTRY, industry)),
        ]
        gram[np.ix_(indices, indices)] += row_count
        moments[indices] += log_sum
    for term_index, gram_row, moment in _compute_company_corrections(
        cells, terms, penalty
    ).collect():
        gram[term_index] -= gram_row
        moments[term_index] -= moment
    # The system is rank-deficient: a constant can be shifted between the level and industry
    # effects without changing the fit, so any solution works.
    solution = np.linalg.lstsq(gram, moments, rcond=1e-13)[0]
    return dict(zip(terms, solution.tolist(), strict=True))


def _compute_company_corrections(
    cells: DataFrame, terms: list[Term], penalty: float
) -> DataFrame:
    """Return per-term corrections that eliminate company effects from the normal equations."""
    exposures = [F.sum(when(col(name) == value, col("rows"))) for name, value in terms]
    company_stats = cells.groupBy("company").agg(
        array(*exposures).alias("exposures"),
        (F.sum("rows") + penalty).alias("damped_rows"),
        F.sum("log_sum").alias("log_sum"),
    )
    weight = col("exposure") / col("damped_rows")
    gram_row = array(*[F.sum(weight * get("exposures", i)) for i in range(len(terms))])
    return (
        company_stats.select("*", posexplode("exposures").alias("term", "exposure"))
        .filter(col("exposure").isNotNull())
        .groupBy("term")
        .agg(transform(gram_row, zeroifnull), F.sum(weight * col("log_sum")))
    )


def _lookup_effect(col_name: str, effects: dict[Term, float]) -> Column:
    effect_by_value = {
        value: effect for (name, value), effect in effects.items() if name == col_name
    }
    lookup = map_from_arrays(
        lit(list(effect_by_value)), lit(list(effect_by_value.values()))
    )
    return lookup.cast("map<string, double>")[col(col_name)]
