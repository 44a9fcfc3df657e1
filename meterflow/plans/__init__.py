"""Power-reservation plans per home and two-week planning period.

A plan reserves ``x_t >= 0`` kW for each half-hour slot ``t`` of a period; with demand ``y`` it costs

    cost = sum_t  p*x_t + a*max(0, y_t - x_t) + b*|x_t - x_{t-1}|,    x_0 = 0

(energy price ``p``, shortfall penalty ``a``, switching penalty ``b``). Demand and forecasts are held as
one row per (home, period) with fixed-length arrays, so every policy runs inside one task per group
with Spark SQL higher-order functions and needs no shuffle beyond building the arrays.

Plan arrays are exploded with the ``_outer`` generators: the arrays are never empty, and the plain
generators would make Spark infer a ``size(array) > 0`` filter and push it below joins, where the plan
expression is evaluated a second time.
"""
