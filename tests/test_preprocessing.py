import json
import math
from dataclasses import replace

import pytest

from clickloom.errors import ArtifactError, MissingInputError, NotFittedError
from clickloom.features.catalogue import (
    validate_preprocessors,
    load_preprocessor,
    load_category_codes,
)
from clickloom.features.preprocessor import Preprocessor, PreprocessorConfig
from clickloom.layout import Layout
from clickloom.operators.joins import BROADCAST_CONFIG_KEY
from clickloom.sources.tables import SCHEMAS, create_small_table
from tests.support import LARGE_DATA_SETTINGS, TOY_LAYOUT, assert_same_rows

TWO_FEATURE_LAYOUT = Layout(("x",), ("c",), "id")
PREPROCESSING_PARAMS = {
    "num_params": {"x": {"median": 3, "mean": 1.0, "scale": 2.0}},
    "cat_params": {
        "c": {"high_freq": ["a", "uncoded"], "code_map": {"a": 4, "b": 5, "UNK": 9}}
    },
    "config": {"num_cols": ["x"], "cat_cols": ["c"]},
}


def pair_rows(spark, categories):
    return create_small_table(
        spark,
        [(n, None, c) for n, c in enumerate(categories)],
        TWO_FEATURE_LAYOUT.schema(False),
    )


def codes(preprocessor, spark, categories):
    rows = preprocessor.transform(pair_rows(spark, categories)).orderBy("id").collect()
    return [row.c for row in rows]


@pytest.mark.parametrize(
    "recipe, expected",
    [
        (PreprocessorConfig(min_count=2), [2, 3, 0, -1, -1, -1]),
        (PreprocessorConfig(ordinal=True, min_count=2), [2, 3, 4, 1, 1, 1]),
    ],
)
def test_encodes_frequent_rare_missing_and_unseen_categories(spark, recipe, expected):
    train_df = pair_rows(spark, [*"ccccbbaaA", None, None, "UNK"])
    fitted = Preprocessor(recipe, TWO_FEATURE_LAYOUT).fit(train_df)
    assert codes(fitted, spark, ["a", "b", "c", "A", None, "new"]) == expected


@pytest.mark.parametrize(
    "recipe",
    [PreprocessorConfig(decimals=3), PreprocessorConfig(ordinal=True, min_count=1)],
)
@pytest.mark.parametrize("budget", [1 << 26, 100])
def test_preprocessor_save_load_round_trip(
    spark, toy_rows, tmp_path, configure, recipe, budget
):
    configure({BROADCAST_CONFIG_KEY: budget})
    fitted = Preprocessor(recipe, TOY_LAYOUT).fit(toy_rows)
    path = tmp_path / "preprocessor.json"
    fitted.save(str(path))
    loaded = Preprocessor.load(spark, str(path), TOY_LAYOUT)
    assert_same_rows(
        loaded.transform(toy_rows), fitted.transform(toy_rows), tolerance=0
    )
    assert_same_rows(loaded.describe(), fitted.describe(), tolerance=0)
    with pytest.raises(ArtifactError, match="cat_cols"):
        Preprocessor.load(
            spark,
            str(path),
            replace(TOY_LAYOUT, categorical=TOY_LAYOUT.categorical[::-1]),
        )


def test_saved_json_is_complete_and_independent_of_broadcast_budget(
    spark, tmp_path, configure
):
    # Synthetic categories that exercise JSON quoting and escaping.
    categories = ["", '"', "\\", "a,", "[x]", '": 1,', "a\nb\r", " \U0001f600", "null"]
    df = pair_rows(
        spark, [name for n, name in enumerate(categories) for _ in range(20 - n)]
    )
    for budget in (1 << 26, 100):
        configure(LARGE_DATA_SETTINGS | {BROADCAST_CONFIG_KEY: budget})
        Preprocessor(PreprocessorConfig(min_count=2), TWO_FEATURE_LAYOUT).fit(df).save(
            str(tmp_path / f"{budget}.json")
        )
    [content] = {path.read_text("utf-8") for path in tmp_path.glob("*.json")}
    code_map = {name: code for code, name in enumerate(categories)} | {"UNK": -1}
    assert json.loads(content)["cat_params"]["c"] == {
        "high_freq": categories,
        "code_map": code_map,
    }

    catalogue_df = create_small_table(
        spark, [("new", content)], SCHEMAS["saved_preprocessors"]
    )
    assert validate_preprocessors(catalogue_df, TWO_FEATURE_LAYOUT).head() == (
        "new",
        "ok",
        len(categories),
    )
    assert (
        dict(
            load_category_codes(catalogue_df, "new", TWO_FEATURE_LAYOUT)
            .drop("feature")
            .collect()
        )
        == code_map
    )
    from_file = Preprocessor.load(spark, str(tmp_path / "100.json"), TWO_FEATURE_LAYOUT)
    for loaded in (
        from_file,
        load_preprocessor(catalogue_df, "new", TWO_FEATURE_LAYOUT),
    ):
        assert codes(loaded, spark, code_map) == list(code_map.values())
    for corrupt_json in (content.replace('"[x]",', '"[x],'), content[:-30]):
        (tmp_path / "damaged").write_text(corrupt_json)
        with pytest.raises(ArtifactError):
            Preprocessor.load(spark, str(tmp_path / "damaged"), TWO_FEATURE_LAYOUT)


@pytest.mark.parametrize("indent", [None, 2, 4])
def test_only_high_frequency_categories_use_saved_codes(spark, tmp_path, indent):
    (tmp_path / "saved.json").write_text(
        json.dumps(PREPROCESSING_PARAMS, indent=indent)
    )
    loaded = Preprocessor.load(spark, str(tmp_path / "saved.json"), TWO_FEATURE_LAYOUT)
    assert codes(loaded, spark, ["a", "b", "uncoded", None]) == [4, 9, -1, 9]
    assert loaded.transform(pair_rows(spark, "a")).head().x == pytest.approx(
        (math.log(4) - 1) / 2
    )


@pytest.mark.parametrize("numbers", [{}, {"x": {"median": 1, "mean": 0, "scale": 0}}])
def test_rejects_invalid_numeric_parameters(spark, numbers):
    with pytest.raises(ArtifactError):
        Preprocessor.from_json(
            spark,
            json.dumps(PREPROCESSING_PARAMS | {"num_params": numbers}),
            TWO_FEATURE_LAYOUT,
        )


def test_unfitted_preprocessor_raises_on_transform_and_save(toy_rows, tmp_path):
    with pytest.raises(NotFittedError):
        Preprocessor(layout=TOY_LAYOUT).transform(toy_rows)
    with pytest.raises(NotFittedError):
        Preprocessor(layout=TOY_LAYOUT).save(str(tmp_path / "preprocessor.json"))


def test_validator_and_loader_agree_on_invalid_documents(spark):
    # Two valid documents, followed by deliberately corrupted ones.
    valid_json = json.dumps(PREPROCESSING_PARAMS)
    cases = [
        ("ok", valid_json),
        ("ok", json.dumps(dict(reversed(PREPROCESSING_PARAMS.items())), indent=3)),
        ("unreadable", valid_json[:-1]),
        ("unreadable", valid_json + valid_json),
        ("unreadable", f"[{valid_json}]"),
        ("unreadable", ""),
        ("unreadable", json.dumps(PREPROCESSING_PARAMS | {"num_params": "{}"})),
        ("unreadable", json.dumps(PREPROCESSING_PARAMS | {"cat_params": []})),
        ("unreadable", json.dumps(PREPROCESSING_PARAMS | {"config": None})),
        ("numeric_mismatch", json.dumps(PREPROCESSING_PARAMS | {"config": {}})),
        (
            "numeric_mismatch",
            json.dumps(PREPROCESSING_PARAMS | {"config": {"num_cols": '["x"]'}}),
        ),
        ("numeric_mismatch", valid_json.replace('["x"]', '["X"]')),
        ("categorical_mismatch", valid_json.replace('["c"]', '["c", null]')),
    ]
    records = [(str(index), content) for index, (_, content) in enumerate(cases)]
    catalogue_df = create_small_table(spark, records, SCHEMAS["saved_preprocessors"])
    results = {
        int(row[0]): row[1:]
        for row in validate_preprocessors(catalogue_df, TWO_FEATURE_LAYOUT).collect()
    }
    for index, (status, _) in enumerate(cases):
        assert results[index] == (status, 2 if status == "ok" else None)
        if status != "ok":
            with pytest.raises(ArtifactError):
                load_preprocessor(catalogue_df, str(index), TWO_FEATURE_LAYOUT)
    with pytest.raises(MissingInputError):
        load_preprocessor(catalogue_df, "absent", TWO_FEATURE_LAYOUT)
