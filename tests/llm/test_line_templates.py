"""Test template-based boilerplate line removal on synthetic documents."""

import re
from collections import defaultdict

from tests.helpers import get_executed_plan, table
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    without_broadcasts,
    words,
)
from txnrisk.llm import queries
from txnrisk.llm.line_templates import BoilerplateLineRemover


def test_query_drops_exact_duplicate_lines_and_keeps_unique_lines(spark, small_dir):
    result = queries.documents_without_boilerplate(spark, small_dir)
    assert not re.search("Python|Arrow", get_executed_plan(result))
    rows = collect_by_id(result)
    docs = table(small_dir, "documents")
    doc_ids_by_line = defaultdict(set)
    doc_ids_by_leaf = defaultdict(set)
    lines = [
        (doc.doc_id, line)
        for doc in docs.itertuples()
        for line in doc.text.split("\n")
        if line.strip()
    ]

    def leaf_key(line):
        return len(line.split()), *re.sub(r"\S*[0-9]\S*", "0", line).split()[:2]

    for doc_id, line in lines:
        doc_ids_by_line[line].add(doc_id)
        doc_ids_by_leaf[leaf_key(line)].add(doc_id)
    for doc_id, line in lines:
        is_kept = line in rows[doc_id].text.split("\n")
        is_duplicate = len(doc_ids_by_line[line]) >= (
            2 if len(line.split()) > 50 else 3
        ) and doc_id != min(doc_ids_by_line[line])
        assert is_kept or is_duplicate or len(doc_ids_by_leaf[leaf_key(line)]) >= 3
        assert not (is_kept and is_duplicate)


def test_deduplicates_lines_over_fifty_words_on_exact_match_in_two_documents(spark):
    long_line = generate_text(51, 0)
    short_line = generate_text(50, 1)
    dated_line = generate_text(60, 2)
    repeated_line = generate_text(60, 3)
    first_doc = f"{long_line}\n{short_line}\n{dated_line} 1999"
    expected = [
        (0, first_doc, first_doc, 0),
        (1, f"{short_line}\n {long_line}\nown", f"{short_line}\nown", 1),
        (2, f"{dated_line} 2001", f"{dated_line} 2001", 0),
        *[
            (
                3,
                f"{repeated_line}\n{repeated_line}",
                f"{repeated_line}\n{repeated_line}",
                0,
            )
        ]
        * 2,
        (
            4,
            replace_random_words(repeated_line, 1, 0),
            replace_random_words(repeated_line, 1, 0),
            0,
        ),
        (5, f"7 {long_line}", f"7 {long_line}", 0),
        (6, f"7 {long_line}", "", 1),
    ]
    cleaned = BoilerplateLineRemover().drop_recurring(
        documents(spark, [row[:2] for row in expected])
    )
    actual = (
        cleaned.orderBy("doc_id").select("doc_id", "text", "n_lines_dropped").collect()
    )
    assert actual == [
        (doc_id, text, n_dropped) for doc_id, _, text, n_dropped in expected
    ]


def test_drops_templated_lines_and_keeps_prose_and_numeric_lines_without_broadcasts(
    spark,
):
    def content_lines(doc_id):
        return [
            generate_text(12, doc_id),
            "",
            f"Posted by {generate_text(8, -doc_id - 1)}",
            f"{doc_id} {doc_id * 7} 1.5",
        ]

    def boilerplate_lines(doc_id):
        author = "".join(words(3, doc_id))
        topic = ("sports", "arts", "news")[doc_id % 3]
        return [
            f"Page {doc_id} of 40",
            f" Posted by {author}  in {topic} on the community forum today\r",
            "Share this",
        ]

    texts = [
        "\n".join(
            [*boilerplate_lines(n)[:1], *content_lines(n), *boilerplate_lines(n)[1:]]
        )
        for n in range(40)
    ]
    with without_broadcasts(spark):
        rows = collect_by_id(
            BoilerplateLineRemover().drop_recurring(documents(spark, texts))
        )
    assert (rows[0].text, rows[0].n_lines_dropped) == (texts[0], 0)
    assert [(rows[n].text, rows[n].n_lines_dropped) for n in range(1, 40)] == [
        ("\n".join(content_lines(n)), 3) for n in range(1, 40)
    ]


def test_detects_templates_regardless_of_leaf_size(spark):
    unique_lines = [
        f"2020-01-01 10:00 {generate_text(8, seed)}" for seed in range(3_000)
    ]
    names = ["q" + "".join(words(4, seed)) for seed in range(100)]
    frequent_lines = [
        f"2020-01-02 11:00 member {name} signed in from the front desk"
        for name in names
    ]
    rare_lines = [
        f"2020-01-03 12:00 nightly backup was started by hand by {name}"
        for name in names[:3]
    ]
    rows = collect_by_id(
        BoilerplateLineRemover().drop_recurring(
            documents(spark, unique_lines + frequent_lines + rare_lines)
        )
    )
    assert [row.text for _, row in sorted(rows.items()) if row.text] == [
        *unique_lines,
        frequent_lines[0],
        rare_lines[0],
    ]


def test_handles_edge_case_rows_with_keep_first_disabled(spark):
    long_line = generate_text(100_000, 0)
    many_lines = "\n".join(generate_text(6, seed) for seed in range(20_000))
    expected = [
        (None, "footer\nno id", "no id", 1),
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "footer\nfooter", "", 2),
        *[(4, "twin\n \nfooter", "twin\n ", 1)] * 3,
        (5, "echo\necho\necho\nfooter\n", "echo\necho\necho\n", 1),
        (5, "same id", "same id", 0),
        *(
            (doc_id, f"{long_line}\n{content}", content, 1)
            for doc_id, content in ((6, "a"), (7, "b"), (8, many_lines))
        ),
    ]
    docs = documents(spark, [row[:2] for row in expected])
    cleaned = BoilerplateLineRemover(keep_first=False).drop_recurring(docs)
    assert cleaned.columns == [*docs.columns, "n_lines_dropped"]
    actual = (
        cleaned.orderBy("doc_id", "text")
        .select("doc_id", "text", "n_lines_dropped", "row")
        .collect()
    )
    assert actual == [
        (doc_id, text, n_dropped, "own row") for doc_id, _, text, n_dropped in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert BoilerplateLineRemover().drop_recurring(documents(spark, [])).collect() == []
