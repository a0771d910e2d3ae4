"""Command line: run a job that writes files, or print a query's result.

    python -m lexlink write top_titles_job TABLES_DIR OUT_DIR
    python -m lexlink show link_count TABLES_DIR [--rows 20]
"""

from __future__ import annotations

import argparse

from lexlink.plans import graph, link_times, links, sampling, saved_counts, subjects, titles
from lexlink.session import build_session

WRITERS = {
    "title_count_job": titles.run_title_count_job,
    "top_titles_job": titles.run_top_titles_job,
    "top_title_statistics_job": titles.run_top_title_statistics_job,
    "word_count_job": titles.run_word_count_job,
    "top_cased_words_job": titles.run_top_cased_words_job,
    "sort_by_frequency": titles.run_sort_by_frequency,
    "title_tokens": titles.run_title_tokens,
    "word_line_index": titles.run_word_line_index,
    "validate_title_lines": titles.run_validate_title_lines,
    "link_edges": links.run_link_edges,
    "orphan_pages_job": links.run_orphan_pages_job,
    "top_popular_links_job": links.run_top_popular_links_job,
    "popularity_league_job": links.run_popularity_league_job,
    "link_history_job": links.run_link_history_job,
    "word_popularity_job": subjects.run_word_popularity_job,
    "orphan_link_suggestions_job": subjects.run_orphan_link_suggestions_job,
    "title_phrases_job": subjects.run_title_phrases_job,
    "distinctive_words_job": subjects.run_distinctive_words_job,
    "duplicate_pages_job": subjects.run_duplicate_pages_job,
    "unlinked_mentions_job": subjects.run_unlinked_mentions_job,
    "daily_linker_sketches": link_times.write_linker_sketches,
    "sampled_top_words_job": sampling.run_sampled_top_words_job,
    "merge_saved_word_counts": saved_counts.run_merge_saved_word_counts,
    "merge_saved_link_counts": saved_counts.run_merge_saved_link_counts,
}

QUERY_MODULES = (titles, links, link_times, graph, subjects, sampling, saved_counts)


def _query(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lexlink")
    sub = parser.add_subparsers(dest="command", required=True)
    write = sub.add_parser("write", help="run a job and write its output folder")
    write.add_argument("job", choices=sorted(WRITERS))
    write.add_argument("tables_dir")
    write.add_argument("out_dir")
    show = sub.add_parser("show", help="print the first rows of a query")
    show.add_argument("query")
    show.add_argument("tables_dir")
    show.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "write":
        WRITERS[args.job](spark, args.tables_dir, args.out_dir)
    else:
        _query(args.query)(spark, args.tables_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
