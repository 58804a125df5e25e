"""Per-feature score contributions for both learners. The hand-built customer records are synthetic."""

import numpy as np
import pytest

from leadlens.forest.examples import TrainingSet
from leadlens.forest.settings import ForestSettings
from leadlens.forest.trees import FeatureSlots, Trees
from leadlens.models.purchase_model import PurchaseModel
from leadlens.plans.scoring import explain_call_list, pre_contact_call_list
from leadlens.schema import PRE_CONTACT_FEATURES
from tests.customers import ROLES, SCHEMA, make_customers
from tests.support import connect_duckdb, create_df, get_physical_plan


def test_value_change_is_attributed_to_split_feature():
    # The root splits on the numeric feature. Its right child tests whether the categorical feature equals 1.
    slot = np.array([0, 0, 2, 0, 0])
    cut = np.array([1, 0, 0, 0, 0], "i2")
    left = np.array([1, 0, 3, 0, 0])
    tree = Trees(slot, cut, left, np.array([0.5, 0.25, 0.75, 1, 0.625]))
    codes = np.array([[1, 1], [2, 1], [2, 0], [3, -1]]).astype("u1")
    expected = [[-0.25, 0], [0.25, 0.25], [0.25, -0.125], [0.25, -0.125]]
    assert tree.contributions(codes, FeatureSlots.of([3], [2])).tolist() == expected


@pytest.mark.parametrize("learner", ["mllib", "deep"])
def test_contributions_are_additive_and_identify_predictive_features(spark, learner):
    training = TrainingSet.of(
        create_df(spark, SCHEMA, make_customers(800, noise=0)), ROLES
    )
    model = PurchaseModel.fit(
        training, ForestSettings(20, max_depth=8, learner=learner)
    )
    cases = [
        (0, None, 60, 5e4, 0, "King"),
        (1, None, 20, 5e4, 1, "Basic"),
        (2, *[None] * 4, "unseen"),
    ]
    explained_df = model.explain(create_df(spark, SCHEMA, cases * 2))
    assert "Exchange" not in get_physical_plan(explained_df)
    rows = explained_df.collect()
    assert rows[:3] == rows[3:]
    for row in rows:
        assert row.base_probability == pytest.approx(0.5, abs=0.03)
        assert row.base_probability + sum(row.contributions) == pytest.approx(
            row.probability, abs=1e-12
        )
    king_lead, young_lead = (
        dict(zip(model.encoder.names, row.contributions)) for row in rows[:2]
    )
    assert (
        king_lead["product"] > 0.4 and max(king_lead["age"], king_lead["passport"]) < 0
    )
    assert young_lead["product"] < 0 and min(
        young_lead["age"], young_lead["passport"]
    ) > 0.1 > abs(young_lead["income"])


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_call_list_explanations_cover_all_pre_contact_features(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    explained_pdf = explain_call_list(spark, data_dir).toArrow().to_pandas()
    expected_scores = dict(
        pre_contact_call_list(spark, data_dir)
        .select("customer_id", "probability")
        .collect()
    )
    contributions = explained_pdf.pivot(
        index="customer_id", columns="column_name", values="contribution"
    )
    (base_probability,) = explained_pdf.base_probability.unique()
    assert set(contributions.columns) == set(
        PRE_CONTACT_FEATURES
    ) and contributions.notna().all(axis=None)
    assert (
        dict(zip(explained_pdf.customer_id, explained_pdf.probability))
        == expected_scores
    )
    assert (base_probability + contributions.sum(axis=1)).to_dict() == pytest.approx(
        expected_scores, abs=1e-12
    )
    if folder == "small_dir":
        passports = connect_duckdb(data_dir).sql(
            "SELECT customer_id, arg_max_null(passport, row_no) FROM prospects GROUP BY 1"
        )
        passport_effect = contributions.passport.groupby(
            dict(passports.fetchall())
        ).mean()
        assert (
            "passport" in contributions.abs().mean().nlargest(3)
            and passport_effect[0] < 0 < passport_effect[1]
        )
