"""Test local alignment against a Smith-Waterman reference, and detection of injected benchmark items."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from lapledger.llm.decontamination import (
    ContaminationRules,
    decontaminate,
    find_contamination,
)
from lapledger.llm.kernels.alignment import align
from tests.llm.corpus import (
    to_multiset,
    make_document,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def reference_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if item_word == passage_word else -1),
                    prev_row[i + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=30)
)
def test_alignment_score_and_span_match_reference(item, passage):
    score, start, end = align(np.array(item, np.int64), np.array(passage, np.int64))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_detects_verbatim_edited_and_partial_copies_without_false_positives(spark):
    item = generate_text("item", 40)
    words = item.split()
    copies = [
        item,
        ", ".join(words).replace("k", "K").replace("é", "É") + "?",
        " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words)),
        " ".join(
            f"{word} more" if i % 5 == 4 else word for i, word in enumerate(words)
        ),
        " ".join(word for i, word in enumerate(words) if i % 6),
        " ".join(words[20:] + words[:20]),
        " ".join(words[10:23]),
        "what is seven squared",
    ]
    non_matches = [
        " ".join(words[10:18]),
        " ".join(reversed(words)),
        "what is seven times two",
        "yes",
    ]
    contaminated_rows = make_documents(
        f"{generate_text(n, 50)}\n{copy} {generate_text(~n, 50)}"
        for n, copy in enumerate(copies)
    )
    contaminated_rows += [contaminated_rows[0], make_document(None, item)]
    clean_rows = [
        make_document(100 + n, f"{generate_text(n, 50)} {text}")
        for n, text in enumerate(non_matches)
    ]
    clean_rows += [
        make_document(0, generate_text("same id", 30)),
        *make_edge_case_documents(),
    ]
    items = [
        (7, item),
        (8, item),
        (None, "What is seven squared?"),
        (9, "yes"),
        (10, None),
        (11, generate_text("unseen", 30)),
    ]
    docs = create_documents_df(spark, contaminated_rows + clean_rows)
    benchmark = create_benchmark_df(spark, items)

    result = find_contamination(docs, benchmark).collect()
    assert to_multiset(row[:5] for row in result if row.contaminated) == to_multiset(
        contaminated_rows
    )
    assert all(row.leaks == [] for row in result if not row.contaminated)
    leaks = {row.doc_id: row.leaks for row in result if row.contaminated}
    assert leaks[0] == leaks[1] == [(7, 80, 1.0, 50, 90)]
    assert leaks[2][0].similarity == pytest.approx((2 * 30 - 9) / 80)
    assert to_multiset(decontaminate(docs, benchmark)) == to_multiset(clean_rows)


def test_detects_widely_leaked_item_and_ignores_shared_template(spark):
    template = generate_text("template", 14)
    items = [(n, f"{template} {generate_text(n, 30)}") for n in range(6)]
    rows = make_documents(
        [f"{generate_text(~n, 5)} {items[0][1]}" for n in range(300)]
        + [f"{template} {generate_text('own', 30)}"]
    )
    result = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        ContaminationRules(max_seed_items=3),
    )
    assert [
        row.item_id
        for row in result.orderBy("doc_id").select("leaks.item_id").collect()
    ] == [[0]] * 300 + [[]]


def test_detects_text_shared_by_many_items_unless_overlap_is_small(spark):
    def make_question(number):
        return f"{generate_text('before', 20)} {number} {generate_text('after', 19)}"

    passage = generate_text("passage", 60)
    template = generate_text("template", 14)
    items = [(n, make_question(n)) for n in range(300)]
    items += [(n, f"{passage} {generate_text(n, 20)}") for n in range(300, 370)]
    items += [(n, f"{template} {generate_text(n, 30)}") for n in range(400, 470)]
    edited_text = " ".join(
        word if i % 3 else "other"
        for i, word in enumerate(generate_text(400, 30).split())
    )
    copies = [
        make_question(999),
        make_question(7),
        passage,
        f"{template} {edited_text}",
        template,
    ]
    rows = make_documents(
        [f"{generate_text(~n, 10)} {copy}" for n, copy in enumerate(copies)]
        + [generate_text("clean", 20000)]
    )
    docs = create_documents_df(spark, rows)
    benchmark = create_benchmark_df(spark, items)

    result = (
        find_contamination(docs, benchmark)
        .select("doc_id", inline("leaks"))
        .select("doc_id", "item_id", "score")
    )
    expected = [(0, n, 77) for n in range(300)] + [
        (1, n, 80 if n == 7 else 77) for n in range(300)
    ]
    expected += [(2, n, 120) for n in range(300, 370)] + [(3, 400, 2 * 34 - 10)]
    assert to_multiset(result) == to_multiset(expected)
    assert to_multiset(decontaminate(docs, benchmark)) == to_multiset(rows[4:])
