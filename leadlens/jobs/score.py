"""Batch scoring: validate requests against the form and assign each a probability and a priority."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.sql import with_sql_columns, literal, aliased_columns, quoted
from leadlens.models.scoring import (
    score_form_requests,
    score_valid_requests,
    with_priority,
)
from leadlens.models.store import load_model
from leadlens.operators.cleaning import trim_headers, with_table_names
from leadlens.operators.forms import (
    STANDARD_FORM,
    Form,
    conform_columns,
    conform_records,
    validate_domains,
)
from leadlens.schema import SchemaError
from leadlens.sources.customers import read_customers
from leadlens.sources.tables import ANSWERS_DDL, create_summary_df, write_table


def validate_requests(
    spark: SparkSession, requests_path: str, output: str, form: Form = STANDARD_FORM
) -> DataFrame:
    """Overwrite the `requests` table under `output`, partitioned into `outcome=valid` and `outcome=quarantine`."""
    return _write_requests(
        _read_and_validate_requests(spark, requests_path, form), output, "valid"
    )


def score_requests(
    spark: SparkSession,
    requests_path: str,
    output: str,
    model_store: str,
    form: Form = STANDARD_FORM,
    multi_line: bool = False,
) -> DataFrame:
    """Score a table of requests with the store's current model, in one pass.

    Overwrites and returns the `requests` table under `output`, partitioned into `outcome=scored` and
    `outcome=quarantine`. Both partitions preserve the input columns.
    """
    model = load_model(spark, model_store)
    scored = score_form_requests(
        _read_and_validate_requests(spark, requests_path, form, multi_line), model
    )
    score_exprs = {
        "model_version": literal(model.metadata["version"]),
        "probability": "IF(valid, probability, NULL)",
    }
    return _write_requests(
        with_priority(with_sql_columns(scored, score_exprs)), output, "scored"
    )


def score_answers(
    spark: SparkSession,
    answers: Mapping[str, str],
    model_store: str,
    form: Form = STANDARD_FORM,
) -> dict[str, Any]:
    """Score one form submission keyed by field name; return the record with its prediction or `broken_fields`."""
    unknown_fields = set(answers).difference(
        question.field_name for question in form.questions.values()
    )
    if unknown_fields:
        raise SchemaError(
            f"The form has no such fields: {', '.join(sorted(unknown_fields))}."
        )
    submission = create_summary_df(
        spark, [{"answers": list(answers.items())}], ANSWERS_DDL
    )
    validated = validate_domains(conform_records(submission, form), form)
    scored, rejected = score_valid_requests(validated, load_model(spark, model_store))
    return (rejected.first() or scored.first()).asDict()


def _read_and_validate_requests(
    spark: SparkSession, path: str, form: Form, multi_line: bool = False
) -> DataFrame:
    """Read and validate requests, filling missing feature columns with the form's defaults.

    Identical rows are deduplicated only if they have a request_id. Without one, they are treated as
    different customers who gave the same answers.
    """
    requests = with_table_names(trim_headers(read_customers(spark, path, multi_line)))
    if "request_id" in requests.columns:
        row_counts = requests.groupBy(*map(quoted, requests.columns)).agg(
            *aliased_columns(_copies="count(*)")
        )
        copies_expr = "explode(sequence(1, IF(request_id IS NULL, _copies, 1)))"
        requests = with_sql_columns(row_counts, {"_copy": copies_expr}).drop(
            "_copies", "_copy"
        )
    return validate_domains(conform_columns(requests, form), form)


def _write_requests(validated: DataFrame, output: str, valid_outcome: str) -> DataFrame:
    with_outcome = with_sql_columns(
        validated, {"outcome": f"IF(valid, '{valid_outcome}', 'quarantine')"}
    )
    return write_table(with_outcome, f"{output}/requests", partition_by="outcome")
