"""PMML 4.4 export and import of the logistic model, for serving outside Spark.

The document expects preprocessed features, so it must be deployed with the
preprocessor's JSON.
"""

from __future__ import annotations

from dataclasses import replace
from xml.etree import ElementTree

from clickloom.errors import ArtifactError
from clickloom.features.preprocessor import Preprocessor
from clickloom.functions.literals import text
from clickloom.layout import UNKNOWN_CODE
from clickloom.models.linear import Equation, LogisticModel, Term
from clickloom.sources.outputs import write_text_file
from clickloom.sources.tables import SCHEMAS, create_small_table

NAMESPACE = "http://www.dmg.org/PMML-4_4"
NUMERIC_FIELD_ATTRIBUTES = {"optype": "continuous", "dataType": "double"}


def save_pmml(model: LogisticModel, path: str) -> None:
    """Write a PMML regression model with derived fields that map, centre and scale the features.

    The code mapping rows are written by executors, so the mapping tables can be of any size.
    """
    model.require_fitted()
    template_lines = (
        _build_template(model)
        .replace("<InlineTable />", "<InlineTable>\n</InlineTable>")
        .split("\n")
    )
    table_starts = (
        i for i, line in enumerate(template_lines) if line.endswith("<InlineTable>")
    )
    map_args = ", ".join(
        f"{text(name)}, {i}" for name, i in zip(model.layout.categorical, table_starts)
    )
    xml_rows_df = model.recoding.selectExpr(
        f"map({map_args})[term] AS after",
        "code_in AS place",
        "concat('<row><input>', code_in, '</input><output>', code_out, '</output></row>') AS line",
    )
    write_text_file(template_lines, xml_rows_df.filter("after IS NOT NULL"), path)


def _build_template(model: LogisticModel) -> str:
    """Build the PMML document with empty code mapping tables."""
    features = model.layout.features
    terms = model.equation.terms

    def build_derived_field(name: str) -> ElementTree.Element:
        expression = _build_element("FieldRef", field=name)
        if name in model.layout.categorical:
            column_pair = _build_element("FieldColumnPair", field=name, column="input")
            attributes = {
                "outputColumn": "output",
                "defaultValue": UNKNOWN_CODE,
                "dataType": "double",
            }
            expression = _build_element(
                "MapValues", column_pair, _build_element("InlineTable"), **attributes
            )
        for function, operand in (("-", terms[name].center), ("/", terms[name].spread)):
            constant = _build_element("Constant", value_of=operand, dataType="double")
            expression = _build_element(
                "Apply", expression, constant, function=function
            )
        return _build_element(
            "DerivedField",
            expression,
            name=f"input({name})",
            **NUMERIC_FIELD_ATTRIBUTES,
        )

    labels = (_build_element("Value", value=label) for label in (0, 1))
    predictors = (
        _build_element(
            "NumericPredictor",
            name=f"input({name})",
            coefficient=terms[name].coefficient,
        )
        for name in features
    )
    output_fields = (
        _build_element(
            "OutputField",
            name=f"probability({label})",
            feature="probability",
            value=label,
            **NUMERIC_FIELD_ATTRIBUTES,
        )
        for label in (0, 1)
    )
    document = _build_element(
        "PMML",
        _build_element("Header", _build_element("Application", name="clickloom")),
        _build_element(
            "DataDictionary",
            _build_element(
                "DataField",
                *labels,
                name="label",
                optype="categorical",
                dataType="integer",
            ),
            *(
                _build_element("DataField", name=name, **NUMERIC_FIELD_ATTRIBUTES)
                for name in features
            ),
        ),
        _build_element(
            "RegressionModel",
            _build_element(
                "MiningSchema",
                _build_element("MiningField", name="label", usageType="target"),
                *(_build_element("MiningField", name=name) for name in features),
            ),
            _build_element("Output", *output_fields),
            _build_element("LocalTransformations", *map(build_derived_field, features)),
            _build_element(
                "RegressionTable",
                *predictors,
                intercept=model.equation.intercept,
                targetCategory=1,
            ),
            _build_element("RegressionTable", intercept=0.0, targetCategory=0),
            functionName="classification",
            normalizationMethod="logit",
        ),
        xmlns=NAMESPACE,
        version="4.4",
    )
    ElementTree.indent(document)
    return ElementTree.tostring(
        document, encoding="utf-8", xml_declaration=True
    ).decode()


def from_pmml(model_bytes: bytes, preprocessor: Preprocessor) -> LogisticModel:
    """Load a PMML logistic regression whose inputs are mapped, centred and scaled features.

    Documents from other exporters are supported if they have the same structure. Feature names
    are matched case-insensitively.
    """
    try:
        regression = ElementTree.fromstring(model_bytes).find("{*}RegressionModel")
    except ElementTree.ParseError as error:
        raise ArtifactError(f"the PMML document is not valid XML: {error}") from error
    if regression is None or regression.get("normalizationMethod") != "logit":
        raise ArtifactError("the PMML document holds no logistic regression")
    derived_fields = {
        field.get("name"): field[0]
        for field in regression.iterfind(".//{*}DerivedField")
    }
    feature_names = {name.lower(): name for name in preprocessor.layout.features}
    code_mappings: dict[str, list[list[float]]] = {}

    def resolve_field(field: str) -> tuple[str, Term]:
        return (
            parse_expression(derived_fields[field])
            if field in derived_fields
            else (feature_names.get(field.lower()), Term())
        )

    def parse_expression(node: ElementTree.Element) -> tuple[str, Term]:
        """Return an expression's source feature and scaling, recording any code mapping."""
        operation = node.get("function") or node.tag.rpartition("}")[2]
        if operation == "FieldRef":
            return resolve_field(node.get("field"))
        if (
            operation == "MapValues"
            and float(node.get("defaultValue", "nan")) == UNKNOWN_CODE
        ):
            column_pair = node.find("{*}FieldColumnPair")
            name, term = resolve_field(column_pair.get("field"))
            if name in preprocessor.layout.categorical and term == Term():
                code_mappings[name] = _parse_inline_table(
                    node, column_pair.get("column"), node.get("outputColumn")
                )
                return name, term
        if operation in ("-", "/"):
            (name, term), operand = parse_expression(node[0]), float(node[1].text)
            if operation == "-":
                return name, replace(term, center=term.center + operand * term.spread)
            return name, replace(term, spread=term.spread * operand)
        raise ArtifactError(f"the PMML transformation {operation!r} is not supported")

    positive_class_table = regression.find("{*}RegressionTable[@targetCategory='1']")
    terms = {}
    for predictor in positive_class_table.iterfind("{*}NumericPredictor"):
        name, term = resolve_field(predictor.get("name"))
        terms[name] = replace(term, coefficient=float(predictor.get("coefficient")))
    if set(terms) != set(feature_names.values()):
        raise ArtifactError(
            f"the PMML predictors are not exactly {list(feature_names.values())}"
        )
    if unmapped_features := set(preprocessor.layout.categorical) - set(code_mappings):
        raise ArtifactError(
            f"the PMML document has no code table for {sorted(unmapped_features)}"
        )
    records = [(name, *row) for name, rows in code_mappings.items() for row in rows]
    spark = preprocessor.codes.entries.sparkSession
    return LogisticModel(
        preprocessor,
        recoding=create_small_table(spark, records, SCHEMAS["linear_codes"]),
        equation=Equation(terms, float(positive_class_table.get("intercept"))),
    )


def _parse_inline_table(table: ElementTree.Element, *columns: str) -> list[list[float]]:
    tags = ["{*}" + column.rpartition(":")[2] for column in columns]
    return [
        [float(row.findtext(tag)) for tag in tags]
        for row in table.iterfind(".//{*}row")
    ]


def _build_element(
    tag: str, *children, value_of: float | None = None, **attributes
) -> ElementTree.Element:
    element = ElementTree.Element(
        tag, {key: str(value) for key, value in attributes.items()}
    )
    element.extend(children)
    element.text = None if value_of is None else repr(value_of)
    return element
