"""Top-down forecasting of weekly unit sales per product.

Most products sell too rarely to estimate their own seasonality. Shop-wide weekly totals are therefore
forecast first, as the same weeks of the prior year times a growth factor, and then allocated to
products by their share of past sales. The weighting scheme for those sales is selected by backtesting
on the last weeks before the cutoff.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

_WEEKS_PER_YEAR = 52

# Candidate weighting schemes for sales history: (measure column, decay half-life in weeks).
_WEIGHTING_SCHEMES = [
    (measure, half_life)
    for measure in ("lines", "units")
    for half_life in (104, 52, 26, 13, 6)
]


def forecast_units(
    items: DataFrame,
    orders: DataFrame,
    cutoff: date,
    horizon_weeks: int,
    growth_weeks: int = 26,
) -> DataFrame:
    """Return forecast and actual weekly units for ``horizon_weeks`` from the cutoff, per product sold before it.

    ``baseline_units`` is the weekly mean over the same number of weeks before the cutoff. Growth is measured over
    the last ``growth_weeks``; a shop with no prior-year history to compare is forecast at its current level.
    """
    if not 0 < horizon_weeks < _WEEKS_PER_YEAR:
        raise ValueError(
            f"A forecast reaches from 1 to {_WEEKS_PER_YEAR - 1} weeks ahead, got {horizon_weeks}"
        )
    week_offset = F.floor(F.datediff("order_date", F.lit(cutoff)) / 7).cast("int")
    week = F.col("week")
    orders = materialize(orders.select("order_id", week_offset.alias("week")).dropna())
    sold_items = lookup_join(
        items.filter((F.col("quantity") > 0) & F.isnotnull("product_id")),
        orders,
        "order_id",
        how="inner",
    )
    sales = materialize(
        sold_items.groupBy("product_id", week).agg(
            *alias_columns(units=F.sum("quantity"), lines=F.count("*"))
        )
    )

    history = sales.filter(week < 0)
    recent_units = null_to_zero(F.sum(F.when(week >= -horizon_weeks, F.col("units"))))
    end_weeks = {"trial": -horizon_weeks, "final": 0}
    weights = {
        f"{name}_{scheme}": _sum_weighted_sales(scheme, end)
        for name, end in end_weeks.items()
        for scheme in range(len(_WEIGHTING_SCHEMES))
    }
    products = materialize(
        history.groupBy("product_id").agg(
            *alias_columns(recent_units=recent_units, **weights)
        )
    )
    totals = products.agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in products.columns[1:])
    ).first()

    def share_of_total(name: str) -> Column:
        return F.col(name) / (totals[name] or 1)

    errors = (
        share_of_total(f"trial_{scheme}") - share_of_total("recent_units")
        for scheme in range(len(_WEIGHTING_SCHEMES))
    )
    best_scheme = np.argmin(
        products.agg(*(null_to_zero(F.sum(F.abs(error))) for error in errors)).first()
    )
    weekly_totals = (
        history.groupBy(week).sum("units"),
        orders.filter(week < 0).groupBy(week).count(),
    )
    shop_units = _forecast_total_units(
        *(dict(series.collect()) for series in weekly_totals),
        horizon_weeks,
        growth_weeks,
    )
    product_weeks = products.select(
        "*", F.posexplode(F.lit(shop_units)).alias("week", "shop_units")
    )
    columns = alias_columns(
        week_start=F.date_add(F.lit(cutoff), 7 * week),
        actual_units=null_to_zero("units"),
        baseline_units=F.col("recent_units") / horizon_weeks,
        forecast_units=share_of_total(f"final_{best_scheme}") * F.col("shop_units"),
    )
    return product_weeks.join(sales, ["product_id", "week"], "left").select(
        "product_id", *columns
    )


def _sum_weighted_sales(scheme_index: int, end_week: int) -> Column:
    """Return an aggregate of a product's sales before ``end_week``, decayed by the given weighting scheme."""
    (measure, half_life), age = _WEIGHTING_SCHEMES[scheme_index], end_week - F.col(
        "week"
    )
    return null_to_zero(
        F.sum(F.when(age > 0, F.col(measure) * F.pow(0.5, age / half_life)))
    )


def _forecast_total_units(
    units: dict[int, int],
    order_counts: dict[int, int],
    horizon_weeks: int,
    growth_weeks: int,
) -> list[float]:
    """Forecast shop-wide units for each week of the horizon from historical weekly units and order counts.

    Seasonality is estimated from order counts, so a single bulk order does not cause a spike. It is
    smoothed over adjacent weeks because holidays shift from year to year.
    """
    # Exclude the first week of history, which may be incomplete.
    comparison_weeks = [
        week
        for week in range(-growth_weeks, 0)
        if week - _WEEKS_PER_YEAR > min(order_counts, default=0)
    ]
    prior_year_orders = sum(
        order_counts.get(week - _WEEKS_PER_YEAR, 0) for week in comparison_weeks
    )
    if prior_year_orders == 0:
        return [
            sum(units.get(week, 0) for week in range(-horizon_weeks, 0)) / horizon_weeks
        ] * horizon_weeks
    seasonality = (
        np.convolve(
            [
                order_counts.get(week - _WEEKS_PER_YEAR, 0)
                for week in range(-1, horizon_weeks + 1)
            ],
            (1, 2, 1),
            "valid",
        )
        / 4
    )
    return (
        seasonality
        * sum(units.get(week, 0) for week in comparison_weeks)
        / prior_year_orders
    ).tolist()
