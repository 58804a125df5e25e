"""Model inference: request prioritisation, call lists and product comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadlens.functions import scores
from leadlens.functions.sql import (
    with_sql_columns,
    literal,
    window_clause,
    quoted,
    stack_expr,
)
from leadlens.models.purchase_model import PurchaseModel
from leadlens.operators.cleaning import latest_rows, normalize_text
from leadlens.operators.ranking import with_range_buckets, with_row_numbers
from leadlens.runtime import materialize

SCORE_COLUMNS = ("probability", "prediction", "priority", "percent_text")


def with_priority(df: DataFrame) -> DataFrame:
    """Add prediction, priority and percent_text columns. All are null unless `probability` is in [0, 1]."""
    validated = df.selectExpr(
        "*", f"IF({scores.is_probability('probability')}, probability, NULL) AS _p"
    )
    return validated.selectExpr(
        *map(quoted, df.columns),
        f"{scores.prediction('_p')} AS prediction",
        f"{scores.priority('_p')} AS priority",
        f"{scores.percent_text('_p')} AS percent_text",
    )


def score_form_requests(requests: DataFrame, model: PurchaseModel) -> DataFrame:
    """Add `probability` to requests containing the form's fields.

    The model may have been trained on features that the form does not collect. These are treated as
    missing values.
    """
    missing_features = [
        name for name in model.encoder.names if name not in requests.columns
    ]
    return model.score(
        with_sql_columns(requests, dict.fromkeys(missing_features, "NULL"))
    ).drop(*missing_features)


def score_valid_requests(
    validated: DataFrame, model: PurchaseModel
) -> tuple[DataFrame, DataFrame]:
    """Split the output of `validate_domains` into scored valid requests and unscored invalid requests.

    Both outputs include model_version, and each scans `validated` separately.
    """
    validated = with_sql_columns(
        validated, {"model_version": f"int({literal(model.metadata.get('version'))})"}
    )
    valid_requests = validated.filter("valid").drop("broken_count", "broken_fields")
    return with_priority(score_form_requests(valid_requests, model)), validated.filter(
        "NOT valid"
    )


def get_undecided_customers(prospects: DataFrame) -> DataFrame:
    """Return each customer's latest record, with text normalised, if its prod_taken is null."""
    return normalize_text(
        latest_rows(prospects, "customer_id", "row_no").filter("prod_taken IS NULL")
    )


def build_call_list(customers: DataFrame, model: PurchaseModel) -> DataFrame:
    """Assign each customer a call_order by descending purchase probability, breaking ties by customer_id."""
    scored = materialize(
        model.score(customers).select("customer_id", "row_no", "probability")
    )
    sort_keys = ["-probability", "customer_id"]
    return with_row_numbers(
        with_range_buckets(scored, sort_keys), [], sort_keys, "call_order"
    ).selectExpr(
        "customer_id",
        "row_no",
        "probability",
        f"{scores.priority('probability')} AS priority",
        "call_order",
    )


def explain_scores(
    customers: DataFrame, model: PurchaseModel, features: Sequence[str]
) -> DataFrame:
    """Return the probability contribution per customer and feature. Features the model does not use contribute 0."""
    contribution_exprs = {
        name: f"contributions[{i}]" for i, name in enumerate(model.encoder.names)
    }
    unpivot = stack_expr(
        {name: [contribution_exprs.get(name, "0D")] for name in features},
        "column_name",
        "contribution",
    )
    explained = model.explain(customers).selectExpr(
        "customer_id", "probability", "base_probability", unpivot
    )
    return explained.select(
        "customer_id", "column_name", "probability", "base_probability", "contribution"
    )


def what_if_products(
    customers: DataFrame, model: PurchaseModel, products: Sequence[str]
) -> DataFrame:
    """Score every customer-product pair. is_best flags each customer's top product, with ties broken by list order."""
    offers = customers.drop("product_pitched").selectExpr(
        "*", f"posexplode({literal(products)}) AS (product_no, product_pitched)"
    )
    return model.score(offers).selectExpr(
        "customer_id",
        "product_pitched AS product",
        "row_no",
        "probability",
        f"row_number() {window_clause(['customer_id'], ['probability DESC', 'product_no'])} = 1 AS is_best",
    )
