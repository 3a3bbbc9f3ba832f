"""Test boilerplate removal against a reference implementation that uses exact distinct site counts."""

from collections import defaultdict
from pathlib import Path

import pytest

import corpus_pipeline
from lapledger.llm.boilerplate import remove_boilerplate
from lapledger.workspace import get_shared_folder
from tests.llm.corpus import (
    to_multiset,
    make_document,
    replace_random_words,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

WHITESPACE = " \t\v\f\r"
ARTICLE = "\n".join(generate_text(f"paragraph {n}", 60) for n in range(5))


def reference_remove_boilerplate(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, _, source, _ in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(WHITESPACE)].add(source)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not line.strip(WHITESPACE)
            or len(sites_by_line[line.strip(WHITESPACE)]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def run_remove_boilerplate(spark, rows, **options):
    return to_multiset(
        remove_boilerplate(create_documents_df(spark, rows), **options).select(
            "doc_id", "text", "n_removed_lines"
        )
    )


def make_documents_on_distinct_sites(texts):
    return [make_document(n, text, source=f"site {n}") for n, text in enumerate(texts)]


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [
        make_document(n, f"Home\n{generate_text(n, 9)}\n\nOur motto", source="a")
        for n in range(20)
    ]
    rows += [
        make_document(20, " Home\r\nOur motto\n\nHome", source="b"),
        make_document(21, "Home", source=None),
    ]
    rows += make_edge_case_documents()
    result = run_remove_boilerplate(spark, rows, min_sites=3)
    assert result == to_multiset(reference_remove_boilerplate(rows, 3))
    assert result[20, "Our motto\n", 2] == result[21, "", 1] == 1


def test_low_precision_sketch_falls_back_to_exact_counts(spark):
    site_counts = [*range(90, 111), 5, 300]
    rows = [
        make_document(
            site,
            "\n".join(f"on {n} sites" for n in site_counts if (site + 7 * n) % 300 < n),
            source=f"site {site}",
        )
        for site in range(300)
    ]
    assert run_remove_boilerplate(
        spark, rows, min_sites=100, sketch_bits=6
    ) == to_multiset(reference_remove_boilerplate(rows, 100))


def test_spare_copies_keeps_article_and_removes_navigation(spark):
    bodies = [ARTICLE] * 4 + [generate_text(n, 30) for n in range(7)]
    rows = make_documents_on_distinct_sites(
        [f"Home\n{body}" for body in bodies] + ["Home"]
    )
    expected = [(n, body, 1) for n, body in enumerate([*bodies, ""])]
    result = run_remove_boilerplate(
        spark,
        rows + rows[:1] * 20 + make_edge_case_documents(),
        min_sites=3,
        spare_copies=True,
    )
    assert result == to_multiset(
        [
            *expected,
            *expected[:1] * 20,
            *reference_remove_boilerplate(make_edge_case_documents(), 3),
        ]
    )


def test_line_kept_in_duplicates_is_removed_from_other_documents(spark):
    unique_bodies = [generate_text(n, 30) for n in range(2)]
    rows = make_documents_on_distinct_sites(
        f"Home\n{body}" for body in unique_bodies + [ARTICLE] * 30
    )
    expected = [(n, body, 1) for n, body in enumerate(unique_bodies)] + [
        (*row[:2], 0) for row in rows[2:]
    ]
    assert run_remove_boilerplate(spark, rows, spare_copies=True) == to_multiset(
        expected
    )


def test_document_with_exactly_half_shared_text_is_not_a_duplicate(spark):
    rows = make_documents_on_distinct_sites(f"Home\n{n:03}" for n in range(8))
    assert run_remove_boilerplate(spark, rows, spare_copies=True) == to_multiset(
        (n, f"{n:03}", 1) for n in range(8)
    )


def test_pipeline_keeps_one_intact_copy_of_syndicated_article(spark, sample_dir):
    docs = create_documents_df(
        spark,
        make_documents_on_distinct_sites(
            [ARTICLE] * 10 + [replace_random_words(ARTICLE, n, 1) for n in range(10)]
        ),
    )
    for stage in (corpus_pipeline.strip_boilerplate, corpus_pipeline.drop_duplicates):
        docs = stage(spark, docs, sample_dir)
    assert to_multiset(docs) == to_multiset(make_documents_on_distinct_sites([ARTICLE]))


def test_long_footer_on_distinct_short_pages_appears_once_after_deduplication(
    spark, sample_dir
):
    footer = generate_text("footer", 60)
    notice = generate_text("notice", 60)
    terms = generate_text("terms", 600)
    bodies = [generate_text(n, 40) for n in range(30)]
    texts = [f"{body}\n{footer}" for body in bodies[:20] + bodies[:10]]
    # These pages stop being near-duplicates once the terms, which a larger cluster retains, are stripped from them.
    texts += [f"{body}\n{notice}\n{terms}" for body in bodies[20:]] + [
        f"{ARTICLE}\n{terms}"
    ] * 12
    docs = create_documents_df(spark, make_documents_on_distinct_sites(texts))
    for stage in (corpus_pipeline.strip_boilerplate, corpus_pipeline.drop_duplicates):
        docs = stage(spark, docs, sample_dir)
    lines = [line for row in docs.collect() for line in row.text.split("\n")]
    assert sorted(lines) == sorted(
        [*bodies, footer, notice, terms, *ARTICLE.split("\n")]
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.strip_boilerplate, corpus_pipeline.drop_duplicates]
)
def test_stage_cleans_up_intermediate_text_line_and_shingle_tables(spark, stage):
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.glob("lapledger/*"))
    result = stage(
        spark,
        create_documents_df(
            spark,
            make_documents_on_distinct_sites(
                [ARTICLE] * 10 + [replace_random_words(ARTICLE, 1, 1)]
            ),
        ),
        "",
    )
    new_paths = set(shared_dir.glob("lapledger/*")) - existing_paths
    columns = {
        name for path in new_paths for name in spark.read.parquet(str(path)).columns
    }
    assert columns and not columns & {"text", "line_hash", "signatures", "shingles"}
    assert ARTICLE in {row.text for row in result.collect()}
