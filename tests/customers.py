"""Synthetic customers whose purchase labels follow a learnable rule."""

import random

from leadlens.operators.encoding import FeatureRoles
from leadlens.schema import FEATURE_FIELDS

SCHEMA = (
    "id bigint, prod_taken int, age int, income double, passport int, product string"
)
ROLES = FeatureRoles(("age", "income", "passport"), ("product",))


def make_customers(count, seed=0, noise=0.05):
    """Generate customers who buy if they are passport holders under 35 or were offered the King product.

    Labels are flipped with probability `noise`. Features include nulls, non-finite values and special characters.
    """
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        age = rng.randrange(18, 70)
        passport = rng.randrange(2)
        product = rng.choice(["Basic"] * 4 + ["Deluxe", 'it\'s "odd", é', "King", None])
        is_buyer = (passport == 1 and age < 35) or product == "King"
        rows.append(
            {
                "id": i,
                "prod_taken": int(is_buyer != (rng.random() < noise)),
                "age": None if i % 53 == 7 else age,
                "income": rng.choice(
                    [rng.uniform(1e4, 9e4)] * 20 + [None, float("nan"), float("inf")]
                ),
                "passport": passport,
                "product": product,
            }
        )
    return rows


def with_all_features(rows):
    """Map customer fields to the standard feature names and fill the remaining features with constants."""
    defaults = {
        f.name: {"int": 1, "double": 3.0, "string": "Male"}[f.dtype]
        for f in FEATURE_FIELDS
    }
    return [
        defaults
        | row
        | {"monthly_income": row["income"], "product_pitched": row["product"]}
        for row in rows
    ]
