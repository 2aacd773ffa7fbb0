from collections import Counter

from clickloom.llm import queries
from clickloom.llm.quality import assess_quality, clean_documents
from clickloom.sources.tables import table_path
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, collect_multiset, documents, generate_text

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_base_metrics_match_brute_force(spark, corpus):
    rows = (
        EDGE_CASE_ROWS
        + corpus
        + [(0, "a\n\n \na\n \na \nA\na\r"), (0, "x x x x y"), (0, "<#> a|b")]
    )
    actual = collect_multiset(
        assess_quality(documents(spark, rows)), "doc_id", *BASE_METRIC_COLUMNS
    )
    assert actual == Counter(
        (doc_id, *plain.compute_base_metrics(text)) for doc_id, text in rows
    )


def test_filters_lines_then_drops_heavily_filtered_documents(spark):
    body = generate_text(1, 300).replace("\n", " ")
    noise_lines = {
        "n_navigation_lines": ["Home | News | About us", "» Read more"],
        "n_boilerplate_lines": ["This site uses cookies.", "A header."],
        "n_punctuation_lines": [
            "cheap flights cheap hotels",
            "BUY!! NOW!!",
            "win$$$ big###.",
        ],
    }
    page = "\n".join(["A header.", body, "", *sum(noise_lines.values(), [])])
    docs_df = documents(
        spark, [(1, page), (2, f"{body}\n{generate_text(2, 300).replace(' ', ' | ')}")]
    )
    first, second = assess_quality(docs_df).orderBy("doc_id").collect()
    assert all(first[metric] == len(lines) for metric, lines in noise_lines.items())
    assert first.kept and not second.kept and not second.base_failed

    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert list(collect_multiset(cleaned_df, "doc_id", "text")) == [
        (1, f"A header.\n{body}\n")
    ]


def test_quality_filter_matches_labels(spark, small_dir):
    labels_df = spark.read.parquet(table_path(small_dir, "labels"))
    assessed_df = queries.document_quality(spark, small_dir).join(labels_df, "doc_id")
    confusion_matrix = collect_multiset(
        assessed_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] == confusion_matrix[0, True] == 0
    assert confusion_matrix[1, True] and confusion_matrix[0, False]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The bytes are deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF2062') AS text")
    assert assess_quality(docs_df).select("n_words", "word_chars").head() == (2, 3)
