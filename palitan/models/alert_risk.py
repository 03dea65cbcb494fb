"""Predict whether a pair's next quote moves by the alert threshold, training on all pairs."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from palitan.defaults import ALERT_THRESHOLD_PCT
from palitan.functions.dates import date_sql
from palitan.functions.fixed_point import change_meets_threshold
from palitan.functions.windows import PAIR_DATE_WINDOW, PRECEDING_WINDOW
from palitan.operators.series import compute_log_returns
from palitan.runtime import checkpoint

RECENT_WINDOW_SIZES = (5, 20, 100)


def predict_alert_risk(
    quotes: DataFrame, cutoff: date, threshold_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Train a logistic regression on the quotes before ``cutoff`` and score those on or after it.

    If the training set lacks either class, every quote gets the smoothed base rate instead.
    """
    examples = checkpoint(build_labelled_examples(quotes, threshold_pct))
    train_df = examples.filter(f"rate_date < {date_sql(cutoff)}")
    test_df = examples.filter(f"rate_date >= {date_sql(cutoff)}")

    n_train, n_positive = train_df.selectExpr("count(*)", "count_if(big_move)").first()
    base_rate = lit((n_positive + 1) / (n_train + 2))
    probability = (
        _fit_probability_expr(train_df) if 0 < n_positive < n_train else base_rate
    )
    return test_df.select(
        "currency_pair", "rate_date", "big_move", probability.alias("probability")
    )


def build_labelled_examples(
    quotes: DataFrame, threshold_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Label each quote and build features using only its date and its pair's earlier quotes.

    The features are the logarithms of the days since the previous quote, the pair's historical odds
    of a big move, and its mean absolute move over several trailing windows.
    """
    # Scale moves by the threshold and clip them so that a misplaced decimal point cannot dominate.
    moves = compute_log_returns(quotes).withColumns(
        {
            "big_move": change_meets_threshold(
                "ticks", "previous_ticks", threshold_pct
            ),
            "size": expr(f"least(abs(log_return) * 100 / {threshold_pct}, 4)"),
        }
    )
    running_totals = moves.selectExpr(
        "*",
        f"count(*) OVER {PRECEDING_WINDOW} AS n_past",
        f"coalesce(sum(int(big_move)) OVER {PRECEDING_WINDOW}, 0) AS n_big",
        f"coalesce(sum(size) OVER {PRECEDING_WINDOW}, 0) AS total",
    )
    features = [
        "ln(datediff(rate_date, previous_date))",
        "ln((n_big + 0.5) / (n_past - n_big + 2))",
        *(
            f"ln((total - lag(total, {n}, 0) OVER {PAIR_DATE_WINDOW} + 0.5) / (least(n_past, {n}) + 1))"
            for n in RECENT_WINDOW_SIZES
        ),
    ]
    return running_totals.selectExpr(
        "currency_pair",
        "rate_date",
        "big_move",
        f"array({', '.join(features)}) AS features",
    )


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit the model and return it as an expression over ``features``, so scoring needs no UDF."""
    examples = train_df.select(
        array_to_vector(col("features")).alias("features"),
        expr("double(big_move) AS label"),
    )
    model = LogisticRegression(maxIter=30, regParam=1e-3, tol=1e-3).fit(examples)
    terms = (
        f"{weight}D * features[{i}]"
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")
