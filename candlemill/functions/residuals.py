"""Full-precision residual variance of a least-squares fit, computed with a single mergeable aggregate.

Subtracting variances causes catastrophic cancellation for a tight fit, and computing residuals directly needs a second
pass. Instead, each price is converted to fixed point and split into three *limbs*, small enough that sums of their
products are exact in doubles. The subtractions are then done once per group, in 38-digit integer arithmetic.
"""

from collections.abc import Iterable
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql.functions import expr

_FIXED_POINT_SCALE = 2**26
_LIMB_BASE = 2**18
# Upper bound on row count * maximum price that keeps every intermediate integer within 38 digits.
_EXACT_ARITHMETIC_LIMIT = 5e10


def limb_columns(y: str) -> list[str]:
    """Return the limb expressions to select alongside ``y`` for :func:`mean_squared_residual`. ``y`` must be finite."""
    scaled = [f"rint({y} * {_FIXED_POINT_SCALE / _LIMB_BASE**i}D)" for i in range(3)]
    return [
        f"{scaled[i]} - {_LIMB_BASE} * {high_part} AS {y}_{i}"
        for i, high_part in enumerate([*scaled[1:], 0])
    ]


def mean_squared_residual(y: str, x: str) -> Column:
    """Aggregate the mean squared residual of ``y`` regressed on integer ``x``, using zero slope if ``x`` is constant.

    Groups too large for exact arithmetic fall back to subtracting variances, with RMSE accurate to about 1e-8 of ``y``.
    """

    def exact_sum(terms: Iterable[tuple[str, int]]) -> str:
        total = " + ".join(
            f"cast(sum(double({term})) AS decimal(38, 0)) * {weight}BD"
            for term, weight in terms
        )
        return (
            f"if(count(*) * max(abs({y})) < {_EXACT_ARITHMETIC_LIMIT}D, {total}, NULL)"
        )

    limbs = [(f"{y}_{i}", _LIMB_BASE**i) for i in range(3)]
    pairs = combinations_with_replacement(limbs, 2)
    squares = [
        (f"{a} * {b}", weight_a * weight_b * (1 if a == b else 2))
        for (a, weight_a), (b, weight_b) in pairs
    ]
    products = [(f"{x} * {limb}", weight) for limb, weight in limbs]
    sums = f"""struct(count(*) AS n, {exact_sum([(x, 1)])} AS x, {exact_sum([(f"double({x}) * {x}", 1)])} AS xx,
        {exact_sum(limbs)} AS y, {exact_sum(products)} AS xy, {exact_sum(squares)} AS yy)"""
    centred = "struct(s.n * s.xx - s.x * s.x AS xx, s.n * s.xy - s.x * s.y AS xy, s.n * s.yy - s.y * s.y AS yy)"
    # Computes yy - xy^2 / xx, subtracting the integer part of the slope while the arithmetic is still exact.
    scaled_rss = "if(s.xx > 0, s.yy - (s.xy DIV s.xx) * (s.xy + s.xy % s.xx) - pow(s.xy % s.xx, 2) / s.xx, s.yy)"
    precise_mse = f"transform(transform(array({sums}), s -> {centred}), s -> {scaled_rss})[0] / pow(count(*) * {_FIXED_POINT_SCALE}D, 2)"
    fallback_mse = f"var_pop({y}) - coalesce(try_divide(pow(covar_pop({y}, {x}), 2), var_pop({x})), 0)"
    return expr(f"greatest(coalesce({precise_mse}, {fallback_mse}), 0)")
