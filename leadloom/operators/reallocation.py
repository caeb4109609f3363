"""Reallocate a fixed total spend across campaigns to maximize expected leads.

With diminishing returns, the optimal allocation has the same marginal return in every campaign that
isn't at a bound. This *shadow price* determines each campaign's spend. It is found by grid search: each
pass over the campaigns totals their spend at many candidate prices and narrows the search interval.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from leadloom.operators.joins import lookup
from leadloom.operators.spend import fit_spend_response, filter_campaigns_with_spend
from leadloom.session import materialize, observed

_PRICES_PER_PASS = 128
# Stop searching once the log-price interval is this narrow, and interpolate between the allocations at its ends.
_CONVERGENCE_TOLERANCE = 1e-8


def reallocate_spend(
    campaigns: DataFrame,
    leads: DataFrame,
    min_factor: float = 0.5,
    max_factor: float = 2.0,
    elasticity_limits: tuple[float, float] = (0.05, 0.95),
) -> DataFrame:
    """Compute `planned_spend` and `expected_leads` for each campaign with spend and leads.

    Planned spend stays between `min_factor` and `max_factor` times the current spend. Leads are assumed
    proportional to spend raised to the channel's `elasticity`, as fitted by `fit_spend_response` and
    clamped to `elasticity_limits`. A campaign whose channel has no fit keeps its spend.
    """
    min_elasticity, max_elasticity = elasticity_limits
    if not (
        0 < min_factor <= 1 <= max_factor and 0 < min_elasticity <= max_elasticity < 1
    ):
        raise ValueError(
            "The factors must be positive and lie around 1, and the elasticities between 0 and 1"
        )
    campaign_spend = materialize(
        filter_campaigns_with_spend(campaigns, leads).select(
            "campaign_id", "channel", "spend", "lead_rows"
        )
    )
    fits = fit_spend_response(campaign_spend).where("elasticity IS NOT NULL")
    clamped_fits = fits.selectExpr(
        "channel",
        f"least(greatest(elasticity, {min_elasticity}D), {max_elasticity}D) AS elasticity",
    )
    # `margin` is the log of the marginal return (leads per additional unit of spend) at the current spend.
    marginal_returns = lookup(
        campaign_spend, clamped_fits, "channel", nulls_match=True
    ).withColumn("margin", expr("ln(elasticity * lead_rows) - ln(spend)"))
    marginal_returns, (low, high) = observed(
        marginal_returns, materialize, "min(margin)", "max(margin)"
    )

    def build_factor_sql(log_price: str) -> str:
        return f"least(greatest(exp((margin - ({log_price})) / (1 - elasticity)), {min_factor}D), {max_factor}D)"

    search_grid = marginal_returns.where("margin IS NOT NULL").withColumn(
        "nth", expr(f"explode(sequence(0, {_PRICES_PER_PASS}))")
    )
    low, high, weight = low or 0.0, high or 0.0, 0.0
    while high - low > _CONVERGENCE_TOLERANCE:
        step = (high - low) / _PRICES_PER_PASS
        overspend = expr(
            f"sum(spend * ({build_factor_sql(f'{low!r}D + nth * {step!r}D')} - 1))"
        )
        excess = [
            total
            for _, total in sorted(search_grid.groupBy("nth").agg(overspend).collect())
        ]
        index = max((i for i, total in enumerate(excess[:-1]) if total > 0), default=0)
        low, high = low + index * step, low + (index + 1) * step
        weight = min(
            excess[index] / (excess[index] - excess[index + 1] or math.inf), 1.0
        )

    low_price_factor = build_factor_sql(f"{low!r}D")
    high_price_factor = build_factor_sql(f"{high!r}D")
    factor = expr(
        f"if(margin IS NULL, 1, {low_price_factor} + {weight!r}D * ({high_price_factor} - {low_price_factor}))"
    )
    return marginal_returns.withColumn("factor", factor).selectExpr(
        "campaign_id",
        "channel",
        "spend",
        "lead_rows AS leads",
        "elasticity",
        "spend * factor AS planned_spend",
        "lead_rows * pow(factor, zeroifnull(elasticity)) AS expected_leads",
    )
