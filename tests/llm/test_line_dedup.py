from __future__ import annotations

from swipeguard.llm.line_dedup import remove_boilerplate_lines
from tests.llm.corpora import documents, collect_results


def test_removes_lines_by_distinct_site_count_not_document_count(spark):
    rows = [
        ("a", "first\nAccept cookies\n\nsecond\n"),
        ("b", " Accept cookies\r\n\nthird\nAccept cookies"),
        ("c", "Accept cookies"),
        (None, "Accept cookies\naccept cookies\n\nOur motto"),
        ("b", "Our motto"),
        ("c", None),
        ("c", ""),
        *[("a", "Our motto")] * 20,
    ]
    cleaned_df = remove_boilerplate_lines(
        documents(spark, [{"source": site, "text": text} for site, text in rows]), 3
    )
    assert collect_results(cleaned_df, "text", "removed_lines") == [
        ("first\n\nsecond\n", [1]),
        ("\nthird", [0, 3]),
        ("", [0]),
        ("accept cookies\n\nOur motto", [0]),
        *((text, []) for _, text in rows[4:]),
    ]


def test_site_threshold_is_exact_with_low_precision_sketch(spark):
    site_counts = [*range(190, 211), 20, 900]
    rows = [
        {
            "source": f"site-{site}",
            "text": "\n".join(
                f"on {count} sites" for count in site_counts if site < count
            ),
        }
        for site in range(900)
    ]
    cleaned_df = remove_boilerplate_lines(
        documents(spark, rows), min_sites=200, sketch_bits=7
    )
    assert collect_results(cleaned_df, "text")[0] == (
        "\n".join(f"on {count} sites" for count in site_counts if count < 200),
    )


def test_handles_null_and_duplicate_ids_duplicate_rows_and_long_texts(spark):
    rows = [
        (None, "a", "footer\nx"),
        (None, "b", "y\nfooter"),
        (1, "a", "footer\nz"),
        (1, "a", "footer\nz"),
        (1, "a", "zz\nfooter"),
        (2, "a", "footer\nbody\n" * 50_000),
    ]
    docs = documents(
        spark, [dict(zip(("doc_id", "source", "text"), row)) for row in rows]
    )
    actual = collect_results(
        remove_boilerplate_lines(docs, 2), "text", order=["doc_id", "text"]
    )
    assert [text for (text,) in actual] == ["x", "y", "z", "z", "zz", "body\n" * 50_000]
