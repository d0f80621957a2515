"""Predict which listings will be delisted by the next crawl run."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.models.ridge import build_linear_predictor
from homeledger.operators.joins import lookup_join
from homeledger.operators.runs import Calendar, in_runs
from homeledger.schemas import CRAWL_ORDER
from homeledger.sources.scratch import materialize

# New listings push a category's last cards onto a page that the crawler never visits, so proximity
# to the end of the category is the strongest predictor. Rentals also turn over faster than sales.
_FEATURES = {
    "nearness_to_end": "1 / (1 + least(cards_behind, 30))",
    "on_last_page": "page_no = last_card.page_no",
    "land": "property_type = 'land'",
    "rental": "type_of_sale = 'Unknown'",
    "on_request": "last_price_usd = 0",
    "price_cut": "last_price_usd BETWEEN 1 AND before.last_price_usd - 1",
    "returned": "before.run_no < run_no - 1 OR before.listed <> 'Listed'",
    "new": "before IS NULL AND run_no > 0",
}


def predict_delisting_risk(listings: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the predicted risk and actual outcome for each code active in the second-latest run.

    The model is trained on transitions between earlier runs; the latest run only supplies labels.
    """
    test_run_no = len(calendar.finished) - 2
    examples = materialize(_build_labeled_examples(listings, calendar))
    risk = _fit_logistic_regression(
        examples.filter(f"run_no < {test_run_no} AND crawled_next")
    )
    test_df = examples.filter(f"run_no = {test_run_no} AND run_no > 0")
    return test_df.select("code", "run_id", risk.alias("risk"), "delisted")


def _build_labeled_examples(listings: DataFrame, calendar: Calendar) -> DataFrame:
    """Build features and a next-run delisting label for each observation of an active listing."""
    category_bounds = (
        listings.filter(in_runs(calendar.finished))
        .groupBy("run_id", "start_ord")
        .agg(
            F.max(F.struct("page_no", "link_pos")).alias("last_card"),
            F.expr("max(link_pos) + 1D").alias("page_size"),
        )
    )
    # Labels are meaningless for a category that the next run missed entirely.
    next_run_no = F.lead("run_no").over(
        Window.partitionBy("start_ord").orderBy("run_no")
    )
    categories = calendar.attach(category_bounds).select(
        *category_bounds.columns,
        (next_run_no == F.col("run_no") + 1).alias("crawled_next"),
    )

    input_cols = [
        "listed",
        "last_price_usd",
        "property_type",
        "type_of_sale",
        *CRAWL_ORDER,
    ]
    code_window = Window.partitionBy("code").orderBy("run_no")
    state = F.struct("run_no", "listed", "last_price_usd")
    active_listings = (
        calendar.sightings(listings, *input_cols)
        .withColumns(
            {
                "before": F.lag(state).over(code_window),
                "after": F.lead(state).over(code_window),
            }
        )
        .filter("listed = 'Listed'")
    )
    pages_to_end = "(double(last_card.page_no) - page_no)"
    cards_to_end = f"{pages_to_end} * page_size + last_card.link_pos - link_pos"
    return (
        lookup_join(
            active_listings, categories, ["run_id", "start_ord"], row_id=["code"]
        )
        .withColumn("cards_behind", F.expr(f"greatest({cards_to_end}, 0)"))
        .selectExpr(
            "code",
            "run_id",
            "run_no",
            "crawled_next",
            "(after.run_no = run_no + 1 AND after.listed = 'Listed') IS NOT TRUE AS delisted",
            *[
                f"coalesce(double({expr}), 0) AS {name}"
                for name, expr in _FEATURES.items()
            ],
        )
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    The features have low cardinality, so the solver runs on distinct examples weighted by count.
    """
    example_counts = materialize(examples.groupBy("delisted", *_FEATURES).count())
    labels = [
        row.delisted for row in example_counts.select("delisted").distinct().collect()
    ]
    if len(labels) < 2:
        return F.lit(float(labels[0]) if labels else 0.5)
    train_df = example_counts.select(
        array_to_vector(F.array(*_FEATURES)).alias("features"),
        F.col("delisted").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        train_df
    )
    coefficients = dict(
        zip(_FEATURES, model.coefficients.tolist()), intercept=model.intercept
    )
    return 1 / (1 + F.exp(-build_linear_predictor(coefficients)))
