"""Apply the scoring form's defaults, bounds and allowed values to tables and streams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from leadlens.functions.sql import literal, aliased_columns, is_in, quoted, stack_expr
from leadlens.operators.parsing import parse_columns
from leadlens.schema import FEATURE_FIELDS, PRODUCTS, Field
from leadlens.sources.tables import create_summary_df


@dataclass(frozen=True)
class FormField:
    """A feature's form field name, default and validation rules. Rules set to None are not enforced."""

    field_name: str
    default_text: str
    min_value: float | None = None
    max_value: float | None = None
    allowed_numbers: Sequence[float] | None = None
    allowed_texts: Sequence[str] | None = None


@dataclass(frozen=True)
class Form:
    """Form fields keyed by feature name. They are inlined as literals, so applying them needs no join."""

    questions: Mapping[str, FormField]
    fields: Sequence[Field] = FEATURE_FIELDS

    @classmethod
    def from_table(
        cls, definition: DataFrame, fields: Sequence[Field] = FEATURE_FIELDS
    ) -> Form:
        """Build a form from a table with one row per column_name and the attributes of `FormField`."""
        field_definitions = definition.filter(
            is_in("column_name", [field.name for field in fields])
        )
        rows = field_definitions.selectExpr(
            "column_name", *FormField.__dataclass_fields__
        ).collect()
        return cls({name: FormField(*attributes) for name, *attributes in rows}, fields)

    def offered_texts(self) -> dict[str, Sequence[str] | None]:
        """Return the allowed values for each text feature, or None if it is unrestricted."""
        names = [field.name for field in self.fields if field.dtype == "string"]
        return {
            n: self.questions[n].allowed_texts if n in self.questions else None
            for n in names
        }

    def breaks(self, field: Field) -> str:
        """Return a SQL predicate that is true if the field's value violates a rule. Missing values pass."""
        form_field = self.questions.get(field.name)
        value = quoted(field.name)
        if form_field is None:
            return "false"
        violations = []
        if field.dtype == "string":
            choices, is_present = form_field.allowed_texts, f"{value} IS NOT NULL"
        else:
            value = f"double({value})"
            choices, is_present = (
                form_field.allowed_numbers,
                f"{value} IS NOT NULL AND NOT isnan({value})",
            )
            if form_field.min_value is not None:
                violations.append(f"{value} < {literal(form_field.min_value)}")
            if form_field.max_value is not None:
                violations.append(f"{value} > {literal(form_field.max_value)}")
        if choices is not None:
            # An IN list generates code for every choice, too much for the JVM to compile.
            violations.append(
                f"NOT array_contains({literal([c for c in choices if c is not None])}, {value})"
            )
        return f"({is_present} AND ({' OR '.join(violations) or 'false'}))"


# The sales form's defaults, inclusive bounds and allowed values.
STANDARD_FORM = Form(
    {
        "age": FormField("Age", "35", 18.0, 100.0),
        "type_of_contact": FormField(
            "TypeofContact",
            "Company Invited",
            allowed_texts=("Company Invited", "Self Enquiry"),
        ),
        "city_tier": FormField("CityTier", "1", allowed_numbers=(1.0, 2.0, 3.0)),
        "duration_of_pitch": FormField("DurationOfPitch", "15.0", 0.0, 120.0),
        "occupation": FormField(
            "Occupation",
            "Salaried",
            allowed_texts=(
                "Salaried",
                "Small Business",
                "Large Business",
                "Free Lancer",
            ),
        ),
        "gender": FormField("Gender", "Male", allowed_texts=("Male", "Female")),
        "number_of_person_visiting": FormField(
            "NumberOfPersonVisiting", "2", 1.0, 20.0
        ),
        "number_of_followups": FormField("NumberOfFollowups", "3.0", 0.0, 20.0),
        "product_pitched": FormField("ProductPitched", "Basic", allowed_texts=PRODUCTS),
        "preferred_property_star": FormField(
            "PreferredPropertyStar", "3.0", allowed_numbers=(3.0, 4.0, 5.0)
        ),
        "marital_status": FormField(
            "MaritalStatus", "Single", allowed_texts=("Single", "Married", "Divorced")
        ),
        "number_of_trips": FormField("NumberOfTrips", "2.0", 0.0, 50.0),
        "passport": FormField("Passport", "0", allowed_numbers=(0.0, 1.0)),
        "pitch_satisfaction_score": FormField(
            "PitchSatisfactionScore", "1", allowed_numbers=(1.0, 2.0, 3.0, 4.0, 5.0)
        ),
        "own_car": FormField("OwnCar", "0", allowed_numbers=(0.0, 1.0)),
        "number_of_children_visiting": FormField(
            "NumberOfChildrenVisiting", "0.0", 0.0, 10.0
        ),
        "designation": FormField(
            "Designation",
            "Executive",
            allowed_texts=("Executive", "Manager", "Senior Manager", "AVP", "VP"),
        ),
        "monthly_income": FormField("MonthlyIncome", "25000.0", 0.0, 1_000_000.0),
    }
)


def conform_records(submissions: DataFrame, form: Form) -> DataFrame:
    """Replace `answers`, an array of (field_name, field_text), with one typed column per feature.

    If a field name is duplicated, its last value is used. An omitted field takes its default,
    whereas a null or unparseable value becomes null and is left for the model to impute.
    """
    answers = submissions.selectExpr(
        "*",
        "reverse(answers.field_name) AS _names",
        "reverse(answers.field_text) AS _texts",
    )
    position_exprs, text_exprs = [], {}
    for i, field in enumerate(form.fields):
        form_field = form.questions.get(field.name)
        if form_field is None:
            text_exprs[field] = "string(NULL)"
        else:
            position_exprs.append(
                f"int(array_position(_names, {literal(form_field.field_name)})) AS _at{i}"
            )
            text_exprs[field] = (
                f"IF(_at{i} > 0, get(_texts, _at{i} - 1), {literal(form_field.default_text)})"
            )
    passthrough_columns = [name for name in submissions.columns if name != "answers"]
    return parse_columns(
        answers.selectExpr("*", *position_exprs), text_exprs, passthrough_columns
    )


def conform_columns(requests: DataFrame, form: Form) -> DataFrame:
    """Ensure every feature column exists and is string or numeric, as the form specifies.

    A missing column takes the form's default. Unparseable text in a numeric field becomes null.
    """
    dtypes, text_exprs = dict(requests.dtypes), {}
    for field in form.fields:
        if field.name not in dtypes:
            form_field = form.questions.get(field.name)
            text_exprs[field] = (
                f"string({literal(form_field and form_field.default_text)})"
            )
        elif (dtypes[field.name] == "string") != (field.dtype == "string"):
            text_exprs[field] = f"string({quoted(field.name)})"
    changed_columns = {field.name for field in text_exprs}
    return (
        parse_columns(
            requests,
            text_exprs,
            [c for c in requests.columns if c not in changed_columns],
        )
        if text_exprs
        else requests
    )


def validate_domains(requests: DataFrame, form: Form) -> DataFrame:
    """Add valid, broken_count and broken_fields (comma-separated, in feature order)."""
    flags = {f"_breaks{i}": field for i, field in enumerate(form.fields)}
    violation_count = " + ".join(f"int({flag})" for flag in flags)
    invalid_names = ", ".join(
        f"IF({flag}, {literal(field.name)}, NULL)" for flag, field in flags.items()
    )
    flagged_df = requests.selectExpr(
        "*", *(f"{form.breaks(f)} AS {flag}" for flag, f in flags.items())
    )
    return flagged_df.selectExpr(
        *map(quoted, requests.columns),
        f"NOT ({' OR '.join(flags)}) AS valid",
        f"{violation_count} AS broken_count",
        f"concat_ws(',', {invalid_names}) AS broken_fields",
    )


def form_coverage(df: DataFrame, form: Form) -> DataFrame:
    """Report missing values, rule violations and the numeric range per feature, even for empty input.

    Rows are grouped only by their invalid values, so nearly all aggregate into a single group.
    """
    invalid_exprs, agg_exprs = {}, {"n": "count(*)"}
    for i, field in enumerate(form.fields):
        column = quoted(field.name)
        numeric_expr = (
            "double(NULL)"
            if field.dtype == "string"
            else f"nanvl(double({column}) + 0D, NULL)"
        )
        value_expr = column if field.dtype == "string" else numeric_expr
        invalid_exprs[f"broken{i}"] = f"IF({form.breaks(field)}, {value_expr}, NULL)"
        agg_exprs |= {
            f"known{i}": f"count({value_expr})",
            f"low{i}": f"min({numeric_expr})",
            f"high{i}": f"max({numeric_expr})",
        }
    stack_rows = {
        field.name: ["n", f"n - known{i}", f"string(broken{i})", f"low{i}", f"high{i}"]
        for i, field in enumerate(form.fields)
    }
    group_stats = (
        df.groupBy(*aliased_columns(**invalid_exprs))
        .agg(*aliased_columns(**agg_exprs))
        .selectExpr(
            stack_expr(stack_rows, "column_name", "n", "gaps", "broken", "low", "high")
        )
    )
    feature_names_df = create_summary_df(
        df.sparkSession, [{"column_name": c} for c in stack_rows], "column_name string"
    )
    return (
        group_stats.unionByName(feature_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                row_count="coalesce(sum(n), 0)",
                missing_count="coalesce(sum(gaps), 0)",
                broken_count="sum(IF(broken IS NULL, 0, n))",
                broken_values="count(DISTINCT broken)",
                lowest="min(low)",
                highest="max(high)",
            )
        )
    )
