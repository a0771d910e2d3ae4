"""SQL fragments shared by the DuckDB reference queries of the jobs.

DuckDB lower-cases a dotted capital I and a word-final capital sigma
differently from the JVM's full case mapping; the fragments spell out that
mapping so both engines give the same words.
"""

# Title tokens: runs outside white space and the title delimiters.
TITLE_TOKEN_RE = r"'[^ \t\n\r,;.?!\-:@\[\](){}_*/]+'"
WHITESPACE_TOKEN_RE = r"'[^ \t\n\r\f]+'"
ALPHA_TOKEN_RE = r"'[^ \t\n\r!-;?@\[\]_{}]+'"


def trim(x: str) -> str:
    """Remove characters up to U+0020 at both ends."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def lower(x: str) -> str:
    """Lower-case with the dotted-I and final-sigma rules of full case mapping."""
    return (rf"lower(regexp_replace(replace({x}, 'İ', 'i' || chr(775)), "
            rf"'(\pL)Σ(\PL|$)', '\1ς\2', 'g'))")


def normalize(x: str) -> str:
    return lower(trim(x))


STOPS_CTE = "stops AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL)"

TITLE_WORDS_CTE = (
    "title_tok AS (SELECT line_no, unnest(range(len(toks))) AS seq, unnest(toks) AS token "
    f"FROM (SELECT line_no, regexp_extract_all(text, {TITLE_TOKEN_RE}) AS toks FROM title_lines "
    "WHERE text IS NOT NULL)), "
    f"title_words AS (SELECT line_no, seq, token, {normalize('token')} AS word FROM title_tok), "
    f"{STOPS_CTE}, "
    "kept AS (SELECT line_no, seq, token, word FROM title_words WHERE word NOT IN (SELECT word FROM stops)), "
    "title_counts AS (SELECT word, count(*)::BIGINT AS cnt FROM kept GROUP BY word)"
)

_WS = r"' \t\n' || chr(11) || chr(12) || chr(13)"
_INT = r"'[+-]?[0-9]+'"

# Link feed: one copy per line_id, parsed into good lines and edges.
LINKS_CTE = (
    "dedup AS (SELECT line_id, any_value(fetched_at) AS fetched_at, any_value(line) AS line "
    "FROM link_lines GROUP BY line_id), "
    "split AS (SELECT line_id, fetched_at, line, "
    r"line IS NULL OR regexp_full_match(line, '[ \t\n\x0B\f\r]*') AS blank, "
    "strpos(line, ':') > 0 AS has_colon, "
    f"trim(split_part(line, ':', 1), {_WS}) AS src_text, "
    r"regexp_extract_all(split_part(line, ':', 2), '[^ \t\n\x0B\f\r]+') AS pieces FROM dedup), "
    "classified AS (SELECT line_id, fetched_at, line, "
    "CASE WHEN blank THEN 'blank' WHEN NOT has_colon THEN 'malformed' "
    f"WHEN NOT regexp_full_match(src_text, {_INT}) OR try_cast(src_text AS BIGINT) IS NULL THEN 'malformed' "
    f"WHEN len(list_filter(pieces, lambda p: NOT regexp_full_match(p, {_INT}) "
    "OR try_cast(p AS BIGINT) IS NULL)) > 0 THEN 'malformed' ELSE 'good' END AS status, "
    "src_text, pieces FROM split), "
    "good AS (SELECT line_id, fetched_at, CAST(src_text AS BIGINT) AS src, "
    "list_transform(pieces, lambda p: CAST(p AS BIGINT)) AS dsts FROM classified WHERE status = 'good'), "
    "edges AS (SELECT line_id, fetched_at, src, unnest(dsts) AS dst, unnest(range(len(dsts)))::INT AS seq "
    "FROM good), "
    "pages AS (SELECT page_id, max(has_line) AS has_line, sum(inb)::BIGINT AS cnt FROM ("
    "SELECT src AS page_id, 1 AS has_line, 0 AS inb FROM good UNION ALL "
    "SELECT dst, 0, 1 FROM edges) GROUP BY page_id)"
)

# League members: trimmed integer spellings, one row per league and id.
LEAGUE_CTE = (
    "league_parsed AS (SELECT league, member, CASE WHEN regexp_full_match("
    r"trim(member, ' \t' || chr(10) || chr(13)), '[+-]?[0-9]+') THEN "
    r"try_cast(trim(member, ' \t' || chr(10) || chr(13)) AS BIGINT) END AS page_id FROM league_entries), "
    "members AS (SELECT league, page_id, count(*)::BIGINT AS entries FROM league_parsed "
    "WHERE page_id IS NOT NULL GROUP BY league, page_id)"
)

# Saved count outputs: distinct lines, split at the first tab, typed per run kind.
COUNTS_CTE = (
    "cl AS (SELECT DISTINCT run, kind, line FROM count_lines), "
    r"cb AS (SELECT run, kind, line, regexp_replace(line, '\r$', '') AS body FROM cl), "
    "cp AS (SELECT run, kind, line, strpos(body, chr(9)) > 0 AS has_tab, "
    "CASE WHEN strpos(body, chr(9)) > 0 THEN substr(body, 1, strpos(body, chr(9)) - 1) END AS raw_key, "
    "CASE WHEN strpos(body, chr(9)) > 0 THEN substr(body, strpos(body, chr(9)) + 1) END AS cnt_text FROM cb), "
    f"ct AS (SELECT run, kind, line, has_tab, raw_key, CASE WHEN regexp_full_match(cnt_text, {_INT}) "
    "THEN try_cast(cnt_text AS BIGINT) END AS cnt, "
    f"CASE WHEN regexp_full_match(trim(raw_key, {_WS}), {_INT}) THEN try_cast(trim(raw_key, {_WS}) AS BIGINT) "
    "END AS link_id FROM cp), "
    "count_classified AS (SELECT run, kind, line, CASE WHEN kind = 'link' THEN CAST(link_id AS VARCHAR) "
    "ELSE raw_key END AS key, cnt, CASE WHEN NOT has_tab THEN 'no_tab' WHEN cnt IS NULL THEN 'bad_count' "
    "WHEN kind = 'link' AND link_id IS NULL THEN 'bad_key' END AS reason FROM ct), "
    "saved AS (SELECT run, any_value(kind) AS kind, key, sum(cnt)::BIGINT AS cnt FROM count_classified "
    "WHERE reason IS NULL GROUP BY run, key)"
)

# Seeded samples: normalised users, hashed draws, line positions by line_no.
SAMPLE_CTE = (
    f"users AS (SELECT DISTINCT {normalize('user_key')} AS user_key FROM sample_requests "
    f"WHERE user_key IS NOT NULL AND length({normalize('user_key')}) > 0), "
    "pop AS (SELECT count(*) AS p FROM title_lines), "
    "numbered AS (SELECT line_no, text, (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS position "
    "FROM title_lines), "
    "draws AS (SELECT u.user_key, d.range::INT AS draw, "
    "(('0x' || substr(sha1(u.user_key || ':' || CAST(d.range AS VARCHAR)), 1, 15))::BIGINT % pop.p)::BIGINT "
    "AS position FROM users u CROSS JOIN range(10000) d CROSS JOIN pop), "
    "drawn AS (SELECT d.user_key, d.draw, d.position, n.line_no, n.text FROM draws d "
    "JOIN numbered n USING (position)), "
    "sampled AS (SELECT user_key, line_no, any_value(text) AS text, count(*)::BIGINT AS weight FROM drawn "
    "GROUP BY user_key, line_no), "
    "sample_words AS (SELECT user_key, weight, word FROM (SELECT user_key, weight, "
    f"{normalize('piece')} AS word FROM (SELECT user_key, weight, unnest(regexp_extract_all(text, "
    f"{ALPHA_TOKEN_RE})) AS piece FROM sampled)) WHERE length(word) > 0 AND word NOT IN "
    "(SELECT word FROM stop_words WHERE word IS NOT NULL)), "
    "sample_counts AS (SELECT user_key, word, sum(weight)::BIGINT AS cnt FROM sample_words GROUP BY user_key, word), "
    "sample_top AS (SELECT user_key, position, word, cnt FROM (SELECT user_key, word, cnt, "
    "row_number() OVER (PARTITION BY user_key ORDER BY cnt DESC, word ASC)::INT AS position "
    "FROM sample_counts) WHERE position <= 20)"
)
